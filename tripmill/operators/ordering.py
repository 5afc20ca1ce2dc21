"""Global ranks and running aggregates that avoid moving the whole table into a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    zeroifnull,
)

from tripmill.functions.names import quoted
from tripmill.operators.keyed import join_lookup
from tripmill.session import get_shuffle_partitions
from tripmill.workspace import checkpoint

COPIES_PER_CHUNK = 10_000


def rank_top_n(rows: DataFrame, order_by: Sequence[Column], count: int) -> DataFrame:
    """Return the top `count` rows with a 1-based `rank_no` prepended. Each task emits only its local top rows."""
    top_rows = rows.orderBy(*order_by).limit(count)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
    )


def rank_rows(rows: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Prepend a 1-based `rank_no` to all rows according to `order_by`. Intended for orderings with few ties."""
    with_offsets = with_preceding_sum(rows, order_by, lit(1), "_rows_before")
    return with_offsets.select(
        (col("_rows_before") + 1).alias("rank_no"), *map(quoted, rows.columns)
    )


def rank_rows_with_duplicates(rows: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Like `rank_rows`, but for data with any number of duplicate rows. Duplicates get consecutive ranks.

    A sort cannot spread identical rows across partitions, so they are counted first and then re-expanded in chunks.
    """
    columns = list(map(quoted, rows.columns))
    row_counts = rows.groupBy(*columns).agg(F.count("*").alias("_copies"))
    with_offsets = with_preceding_sum(
        row_counts, order_by, col("_copies"), "_rows_before"
    )
    last_rank = col("_rows_before") + col("_copies")
    chunk_starts = sequence(col("_rows_before") + 1, last_rank, lit(COPIES_PER_CHUNK))
    # Without an explicit partition count, AQE would coalesce the chunks, since they are tiny until exploded.
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    chunks = with_offsets.withColumn("_chunk_start", explode(chunk_starts)).repartition(
        num_partitions, "_chunk_start"
    )
    ranks = sequence(
        "_chunk_start", least(col("_chunk_start") + COPIES_PER_CHUNK - 1, last_rank)
    )
    return chunks.select(explode(ranks).alias("rank_no"), *columns)


def with_preceding_sum(
    rows: DataFrame, order_by: Sequence[Column], value: Column, name: str
) -> DataFrame:
    """Add the sum of `value` over all preceding rows; it is 0 for the first row."""
    running_sum = zeroifnull("_earlier_ranges") + zeroifnull("_own_range")
    return _prefix_scan(rows, order_by, value, F.sum).select(
        *map(quoted, rows.columns), running_sum.alias(name)
    )


def with_preceding_max(
    rows: DataFrame, order_by: Sequence[Column], value: Column, name: str
) -> DataFrame:
    """Add the maximum of `value` over all preceding rows; it is null for the first row."""
    running_max = greatest("_earlier_ranges", "_own_range")
    return _prefix_scan(rows, order_by, value, F.max).select(
        *map(quoted, rows.columns), running_max.alias(name)
    )


def _prefix_scan(
    rows: DataFrame,
    order_by: Sequence[Column],
    value: Column,
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    """Range-partition by `order_by` and aggregate each row's predecessors in its own partition and in earlier ones.

    Only the subtotals, at most one per shuffle partition, go through a single task and are broadcast.
    Spark samples to choose the range boundaries, so the data is checkpointed to keep them the same for both aggregations.
    """
    partitioned = checkpoint(
        rows.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    range_prefixes = (
        partitioned.groupBy("_range")
        .agg(agg_fn(value).alias("subtotal"))
        .select(
            "_range",
            agg_fn(col("subtotal")).over(preceding.orderBy("_range")).alias("carried"),
        )
    )
    # Hash partitioning on the range id would give some tasks several ranges and others none.
    by_range = partitioned.repartitionById(
        max(partitioned.rdd.getNumPartitions(), 1), "_range"
    )
    local_scan = by_range.withColumn(
        "_own_range",
        agg_fn(value).over(preceding.partitionBy("_range").orderBy(*order_by)),
    )
    return join_lookup(
        local_scan,
        "_range",
        broadcast(range_prefixes),
        "_range",
        _earlier_ranges="carried",
    )
