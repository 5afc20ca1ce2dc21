"""Mix sources according to target weights, producing shards that each resemble a random sample of the whole mix.

Each source's documents are shuffled, repeated as needed, and split into fixed-size blocks of words. The source's
target sets an exact block quota. A binary tree over the output shards splits the quotas: each node assigns its left
child a multivariate hypergeometric sample of its blocks. A node's sample depends only on the seed and the node, so
each shard traverses the tree independently to find its index range within each source. A keyed permutation maps
those indices to blocks, disjoint across shards, which are then shuffled within the shard. This avoids a global sort.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    sort_array,
    xxhash64,
    zeroifnull,
)

from tripmill.llm.arrays import mix64, lengths_to_offsets, concat_ranges
from tripmill.llm.documents import row_as_struct
from tripmill.operators.ordering import with_preceding_sum
from tripmill.workspace import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]


@dataclass(frozen=True)
class SourceMix:
    """A sampled mix of sources, split into `shards` shards.

    `rows` holds each input `row` as a struct, with a unique `row_no`, its `size`, and its source's `source_size` and
    `target`. `spans` defines the mix: each span places `length` words of `row_no`, from word offset `start`, at
    `position` in the block at `slot` of `shard`. `copy_words` is the total words sampled from that copy of the row.
    """

    rows: DataFrame
    spans: DataFrame
    shards: int

    def usage(self) -> DataFrame:
        """Return `rows` with the number of words `taken` from each, including repeats, and their sorted `shards`."""
        shards = sort_array(collect_set("shard")).alias("shards")
        usage_df = self.spans.groupBy("row_no").agg(
            F.sum("length").alias("taken"), shards
        )
        null_defaults = {
            "taken": zeroifnull("taken"),
            "shards": coalesce("shards", array()),
        }
        return self.rows.join(usage_df, "row_no", "left").withColumns(null_defaults)

    def documents(self) -> DataFrame:
        """Return the input rows, once per sampled copy, with one partition per shard and in sampled order.

        Each copy is placed at the position of its first word. At most one document per source is partially sampled,
        and that copy is included if at least half of its words were sampled.
        """
        first_spans_df = (
            self.spans.filter("start = 0")
            .join(self.rows, "row_no")
            .filter("2 * copy_words >= size")
        )
        partitioned_df = first_spans_df.repartitionById(
            max(self.shards, 1), col("shard").cast("int")
        )
        return partitioned_df.sortWithinPartitions("shard", "slot", "position").select(
            "row.*"
        )


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
    max_sources: int = 100_000,
) -> SourceMix:
    """Sample `fraction` of all words in `docs`, which needs `doc_id` and `source`, approximating the source weights.

    `weights` is either a mapping from source to weight (0 if missing) or a function from the sorted sources (null
    last) to their weights. No source is repeated more than `max_epochs` times; see `compute_capped_targets`. Each
    source meets its target to the nearest word, and the repeat counts of its documents differ by at most one.

    Null is a valid source. A null or negative size counts as 0, and such rows are never sampled. A long document
    spans several blocks, and duplicate rows are separate documents. Other columns are passed through, so drop the
    text if only the plan is needed. Sources are broadcast, so more than `max_sources` of them raises `ValueError`.
    """
    spark = docs.sparkSession
    materialized_df = materialize(
        docs.select(
            monotonically_increasing_id().alias("row_no"),
            col("source").cast("string").alias("source"),
            greatest(size.cast("bigint"), lit(0)).alias("size"),
            xxhash64(lit(seed), "doc_id").alias("luck"),
            row_as_struct(docs),
        )
    )
    size_by_source = dict(
        materialized_df.groupBy("source").sum("size").limit(max_sources + 1).collect()
    )
    if len(size_by_source) > max_sources:
        raise ValueError(f"there are more than {max_sources} sources")
    names = sorted(size_by_source, key=lambda name: (name is None, name))
    sizes = [size_by_source[name] for name in names]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = compute_capped_targets(
        sizes, source_weights, Fraction(fraction) * sum(sizes), max_epochs
    )
    target_words = [round(target) for target in targets]
    plan = zip(
        names,
        range(len(names)),
        sizes,
        lengths_to_offsets(np.array(sizes, int)).tolist(),
        map(float, targets),
        target_words,
    )
    schema = "name string, source_no bigint, source_size bigint, source_start bigint, target double, words bigint"
    rows_df = materialized_df.join(
        broadcast(spark.createDataFrame(list(plan), schema)), expr("source <=> name")
    )

    quotas = -(-np.array(target_words, np.int64) // block_words)
    num_shards = math.ceil(quotas.sum() / shard_blocks)
    assignments_df = _assign_blocks_to_shards(spark, quotas, num_shards, seed)
    # Force a sort-merge join: Spark estimates the assignments' size from the few shard ids and would broadcast them.
    spans_df = _compute_block_spans(rows_df, block_words).join(
        assignments_df.hint("merge"), ["source_no", "block"]
    )
    return SourceMix(
        rows_df.select("row_no", "row", "size", "source_size", "target"),
        spans_df.select(
            "shard", "slot", "position", "row_no", "start", "length", "copy_words"
        ),
        num_shards,
    )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: Fraction, max_epochs: int
) -> list[Fraction]:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    if len(weights) != len(sizes) or any(weight < 0 for weight in weights):
        raise ValueError("every source needs a weight of at least 0")
    exact_weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(sizes)
    remaining_weight = sum(exact_weights)
    for source in sorted(
        (s for s in range(len(sizes)) if exact_weights[s]),
        key=lambda s: sizes[s] / exact_weights[s],
    ):
        targets[source] = min(
            total * exact_weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - exact_weights[source]
    return targets


def sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Return per-category counts for a sample without replacement. Exact even beyond NumPy's limit of 10^9 items.

    Binomial draws give a uniform sample of approximately the right size, then a few uniform picks correct the size.
    """
    sampled = rng.binomial(counts, sample_size / max(counts.sum(), 1))
    shortfall = sample_size - sampled.sum()
    pool = counts - sampled if shortfall > 0 else sampled
    picks = np.searchsorted(
        pool.cumsum(),
        rng.choice(pool.sum(), abs(shortfall), replace=False),
        side="right",
    )
    return sampled + np.sign(shortfall) * np.bincount(picks, minlength=len(counts))


def compute_shard_quotas(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-source block counts for all earlier shards and for `shard`. Shard sizes differ by at most one."""
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low, high = 0, num_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total * middle // num_shards - total * low // num_shards
        left_quotas = sample_hypergeometric(
            np.random.default_rng([seed, low, high]), quotas, left_capacity
        )
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            low = middle
    return offsets, quotas


def feistel_permute(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the permutation of `range(size)` selected by its key.

    A Feistel network permutes the range up to the next power of four, with cycle walking for out-of-range results.
    """
    half_widths = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        half_width = half_widths[pending]
        key = keys[pending]
        mask = (1 << half_width) - 1
        left = permuted[pending] >> half_width
        right = permuted[pending] & mask
        for _ in range(6):
            key = mix64(key + 1)
            left, right = right, left ^ mix64(right + key) & mask
        permuted[pending] = left << half_width | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, num_shards: int, seed: int
) -> DataFrame:
    """Return the `shard` and `slot` assigned to each `block` of each source."""

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.random.default_rng(seed).integers(
            2**64, size=len(quotas), dtype=np.uint64
        )
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            offsets, shard_quotas = compute_shard_quotas(
                quotas, num_shards, shard, seed
            )
            sources = np.repeat(np.arange(len(shard_quotas)), shard_quotas)
            blocks = feistel_permute(
                concat_ranges(offsets, shard_quotas), quotas[sources], keys[sources]
            )
            slots = np.random.default_rng([seed, shard, shard + 1]).permutation(
                len(blocks)
            )
            columns = [sources, blocks, np.full(len(blocks), shard), slots]
            yield pa.record_batch(columns, ["source_no", "block", "shard", "slot"])

    return spark.range(num_shards).mapInArrow(
        assign_blocks, "source_no bigint, block bigint, shard bigint, slot bigint"
    )


def _compute_block_spans(rows_df: DataFrame, block_words: int) -> DataFrame:
    """Return the document spans in each block within the quotas. Large sources are split across range partitions."""
    sort_keys = [col(name) for name in ("source_no", "luck", "size", "row_no")]
    non_empty_df = rows_df.filter("size > 0").select(
        *sort_keys, "source_size", "source_start", "words"
    )
    offsets_df = with_preceding_sum(non_empty_df, sort_keys, col("size"), "before")
    return (
        offsets_df.filter("before - source_start < words")
        .selectExpr(
            "*",
            "explode(sequence(before - source_start, words - 1, source_size)) AS first",
        )
        .selectExpr("*", "least(first + size, words) AS end")
        .selectExpr(
            "*",
            f"explode(sequence(first div {block_words}, (end - 1) div {block_words})) AS block",
        )
        .selectExpr("*", f"greatest(first, block * {block_words}) AS at")
        .selectExpr(
            "source_no",
            "block",
            f"at % {block_words} AS position",
            "row_no",
            "at - first AS start",
            f"least(end, (block + 1) * {block_words}) - at AS length",
            "end - first AS copy_words",
        )
    )
