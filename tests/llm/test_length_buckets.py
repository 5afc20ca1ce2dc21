"""Test that bucket boundaries match exhaustive search and that batches stay within the token budget."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    reference_tokenize,
)
from tripmill.llm.documents import word_count
from tripmill.llm.length_buckets import (
    find_optimal_boundaries,
    pack_by_length,
    token_count,
)


def total_padded_size(histogram, boundaries):
    return sum(
        count * min(boundary for boundary in boundaries if boundary >= length)
        for length, count in histogram.items()
    )


@pytest.mark.parametrize("buckets", [1, 2, 3, 5, 20])
def test_boundaries_minimize_padding(buckets):
    rng = random.Random(buckets)
    for size in [*range(1, 13)] * 3:
        histogram = {
            length: rng.choice([1, 2, 50, 10**9])
            for length in rng.sample(range(1, 60), size)
        }
        *shorter, longest = sorted(histogram)
        min_padded_size = min(
            total_padded_size(histogram, [*splits, longest])
            for splits in combinations(shorter, min(buckets, size) - 1)
        )
        boundaries = find_optimal_boundaries(histogram, buckets)
        assert len(boundaries) <= buckets and boundaries == sorted(set(boundaries))
        assert total_padded_size(histogram, boundaries) == min_padded_size


def test_packs_every_token_exactly_once_within_budget(spark):
    rng = random.Random(1)
    rows = [(doc_id, "w " * int(rng.paretovariate(0.7))) for doc_id in range(200)]
    rows += [(7, "w w w")] * 100 + make_edge_case_rows()
    packed_df = pack_by_length(
        documents(spark, rows), word_count(), max_length=500, buckets=4, budget=1000
    )
    actual = packed_df.collect()
    expected = [
        (doc_id, start // 500, start, min(500, len(reference_tokenize(text)) - start))
        for doc_id, text in rows
        for start in range(0, max(len(reference_tokenize(text)), 1), 500)
    ]
    assert sort_rows(row[:4] for row in actual) == sort_rows(expected)
    histogram = Counter(max(row.n_tokens, 1) for row in actual)
    assert sum(row.padded_length for row in actual) == total_padded_size(
        histogram, find_optimal_boundaries(histogram, 4)
    )

    batches = defaultdict(list)
    for row in actual:
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for batch in batches.values():
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert (
            len({row.bucket for row in batch}) == 1
            and len(batch) * batch[0].padded_length <= 1000
        )
    assert (
        sum(len(batch) < 1000 // batch[0].padded_length for batch in batches.values())
        <= 4
    )

    repacked_df = pack_by_length(
        documents(spark, rows[::-1], 3),
        word_count(),
        max_length=500,
        buckets=4,
        budget=1000,
    )
    assert collect_sorted_rows(repacked_df) == sort_rows(actual)


def test_null_token_count_is_treated_as_empty_sequence(spark):
    packed_df = pack_by_length(documents(spark, [(1, "a")]), lit(None))
    assert collect_sorted_rows(packed_df, "n_tokens", "padded_length", "batch_id") == [
        (0, 1, 0)
    ]


def test_counts_tokens_with_tokenizer(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    token_count_col = token_count(
        "text", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    docs = documents(
        spark, list(enumerate([None, "Hello, world", "<|endoftext|>", " the" * 5000]))
    )
    assert collect_sorted_rows(docs.select("doc_id", token_count_col)) == list(
        enumerate([0, 3, 7, 5000])
    )


def test_rejects_max_length_above_budget(spark):
    with pytest.raises(ValueError):
        pack_by_length(documents(spark, []), word_count(), max_length=100, budget=99)
