"""Batch sequences by length, using bucket boundaries that minimize padding."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    xxhash64,
)
from tokenizers import Tokenizer

from tripmill.llm.arrays import lengths_to_offsets
from tripmill.llm.documents import map_texts
from tripmill.operators.ordering import rank_rows_with_duplicates
from tripmill.workspace import materialize


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """Count the tokens in the full text (0 for null), using the target model's `tokenizers` JSON file.

    The file is read on the driver. Special tokens are not added, and any in the input are tokenized as plain text.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_tokens(texts: pa.Array) -> pa.Array:
        tokenizer.encode_special_tokens = True
        return pa.array(
            [
                len(tokenizer.encode(doc, add_special_tokens=False))
                for doc in texts.to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(text, count_tokens, pa.int64())


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to `buckets` padded lengths that minimize total padding for a histogram of sequence lengths.

    Uses dynamic programming. If `cost[j]` is the minimum padded size of the j shortest lengths, adding a bucket gives
    `min over i < j of cost[i] + lengths[j] * (cumulative_counts[j] - cumulative_counts[i])`.
    """
    lengths = np.array([0, *sorted(histogram)], np.int64)
    cumulative_counts = lengths_to_offsets(
        np.array([histogram[length] for length in lengths[1:]], np.int64)
    )
    cost = lengths * cumulative_counts
    backpointers = []
    for _ in range(1, min(buckets, len(histogram))):
        cost, best_split = _add_bucket(cost, lengths, cumulative_counts)
        backpointers.append(best_split)
    ends = [len(histogram)]
    for best_split in reversed(backpointers):
        ends.append(best_split[ends[-1]])
    return [int(lengths[end]) for end in reversed(ends) if end]


def pack_by_length(
    docs: DataFrame,
    num_tokens: Column,
    max_length: int = 2048,
    buckets: int = 16,
    budget: int = 65536,
    seed: int = 0,
) -> DataFrame:
    """Pack all tokens of every document into batches with a padded size of at most `budget`.

    `num_tokens` is a count column such as `word_count` or `token_count`.

    Returns one row per sequence: `doc_id`, the zero-based `piece` index, the `start` offset in the document,
    `n_tokens`, `bucket`, the bucket's `padded_length`, and `batch_id` and `slot`, both contiguous from 0. Documents
    longer than `max_length` are split into several sequences. A null or non-positive count produces one empty
    sequence in the first bucket. Duplicate rows are packed separately, and null ids are preserved.

    Sequences are shuffled deterministically within each bucket, and only a bucket's last batch can be partial.
    The histogram collected to the driver has at most `max_length` rows.
    """
    if buckets < 1 or not 1 <= max_length <= budget:
        raise ValueError(
            "packing needs at least one bucket and 1 <= max_length <= budget"
        )
    total = greatest(num_tokens.cast("bigint"), lit(0)).alias("total")
    starts = sequence(lit(0), greatest(col("total") - 1, lit(0)), lit(max_length))
    sequences_df = materialize(
        docs.select("doc_id", total)
        .select("doc_id", "total", posexplode(starts).alias("piece", "start"))
        .select(
            "doc_id",
            "piece",
            "start",
            least(expr("total - start"), lit(max_length)).alias("n_tokens"),
        )
    )
    histogram = dict(
        sequences_df.groupBy(greatest("n_tokens", lit(1))).count().collect()
    )
    boundaries = np.array(find_optimal_boundaries(histogram, buckets) or [max_length])
    bucket_counts = np.zeros(len(boundaries), np.int64)
    np.add.at(
        bucket_counts,
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
    )
    batch_sizes = budget // boundaries

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return lit(values.tolist()).cast("array<bigint>")[col("bucket")]

    bucket = size(
        F.filter(lit(boundaries.tolist()), lambda boundary: boundary < col("n_tokens"))
    )
    sort_keys = [
        col("bucket"),
        xxhash64(lit(seed), "doc_id", "piece"),
        *map(col, sequences_df.columns),
    ]
    index_in_bucket = (
        col("rank_no") - 1 - lookup_by_bucket(lengths_to_offsets(bucket_counts))
    )
    batch_id = lookup_by_bucket(
        lengths_to_offsets(-(-bucket_counts // batch_sizes))
    ) + call_function("div", index_in_bucket, lookup_by_bucket(batch_sizes))
    return rank_rows_with_duplicates(
        sequences_df.withColumn("bucket", bucket), sort_keys
    ).select(
        *sequences_df.columns,
        "bucket",
        lookup_by_bucket(boundaries).alias("padded_length"),
        batch_id.alias("batch_id"),
        (index_in_bucket % lookup_by_bucket(batch_sizes)).alias("slot"),
    )


def _add_bucket(
    cost: np.ndarray, lengths: np.ndarray, cumulative_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute one step of the recurrence by divide and conquer, as the optimal `i` is non-decreasing in `j`."""
    new_cost = np.zeros_like(cost)
    best_split = np.zeros_like(cost)
    stack = [(1, len(cost) - 1, 0, len(cost) - 2)]
    while stack:
        first, last, low, high = stack.pop()
        if first <= last:
            middle = (first + last) // 2
            splits = slice(low, min(high, middle - 1) + 1)
            split_costs = cost[splits] + lengths[middle] * (
                cumulative_counts[middle] - cumulative_counts[splits]
            )
            new_cost[middle], best_split[middle] = (
                split_costs.min(),
                low + split_costs.argmin(),
            )
            stack += [
                (first, middle - 1, low, best_split[middle]),
                (middle + 1, last, best_split[middle], high),
            ]
    return new_cost, best_split
