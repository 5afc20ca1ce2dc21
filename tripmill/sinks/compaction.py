"""Compact the small files that appends and late-arriving rows create in a partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, xxhash64

from tripmill.functions.names import quoted
from tripmill.sinks.tables import (
    new_load_path,
    get_partition_columns,
    set_partition_locations,
)
from tripmill.workspace import materialize

TARGET_FILE_BYTES = 128 << 20


def compact_table(
    spark: SparkSession, table_name: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite only the partitions that have more files than their size requires at `target_bytes` per file.

    Requires exactly one partition column. Returns that column with `bytes_before`, `files_before` and `files_after`.
    Each partition switches to its new files atomically, so an interrupted compaction is safe to retry. Replaced
    files are no longer part of the table but are kept for in-flight readers; see `list_unreferenced_folders`.
    """
    partition_columns = get_partition_columns(spark, table_name)
    if len(partition_columns) != 1:
        raise ValueError(f"{table_name} must have exactly one partition column")
    partition_col = col(quoted(partition_columns[0]))

    def compute_partition_stats() -> DataFrame:
        spark.catalog.refreshTable(table_name)
        files = spark.table(table_name).select(
            partition_col.alias("_partition"),
            "_metadata.file_path",
            "_metadata.file_size",
        )
        aggregates = F.sum("file_size").alias("bytes"), count("*").alias("files")
        return materialize(files.distinct().groupBy("_partition").agg(*aggregates))

    stats_before = compute_partition_stats()
    fragmented_partitions = stats_before.withColumn(
        "_quota", ceil(col("bytes") / target_bytes)
    ).filter("files > _quota")
    target_file_counts = dict(
        fragmented_partitions.selectExpr("string(_partition)", "_quota").collect()
    )
    if target_file_counts:
        # Assign one task per output file. The unpartitioned window is safe: it has one row per table partition.
        task_ranges = fragmented_partitions.select(
            "_partition",
            "_quota",
            F.sum("_quota").over(Window.orderBy("_partition")).alias("_end"),
        )
        partition_filter = partition_col.cast("string").isin(
            list(target_file_counts)
        ) | partition_col.isNull() & (None in target_file_counts)
        source_df = spark.table(table_name).filter(partition_filter)
        repartitioned_df = (
            source_df.withColumn(
                "_luck", xxhash64("_metadata.file_path", "_metadata.row_index")
            )
            .join(task_ranges, partition_col.eqNullSafe(col("_partition")))
            .repartitionById(
                sum(target_file_counts.values()),
                expr("int(_end - 1 - pmod(_luck, _quota))"),
            )
        )
        output_path = new_load_path(spark, table_name)
        writer = repartitioned_df.select(*map(quoted, source_df.columns)).write.option(
            "maxRecordsPerFile", 0
        )
        writer.partitionBy(*partition_columns).parquet(output_path)
        set_partition_locations(spark, table_name, output_path)
    stats_after = compute_partition_stats().selectExpr(
        "_partition AS _same", "files AS files_after"
    )
    return stats_before.join(stats_after, expr("_partition <=> _same")).selectExpr(
        f"_partition AS {quoted(partition_columns[0])}",
        "bytes AS bytes_before",
        "files AS files_before",
        "files_after",
    )
