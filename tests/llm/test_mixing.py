"""Tests for source mixing: capped targets, shard quota splitting and the resulting mix."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, fetch_sql_rows
from tripmill.llm.documents import word_count
from tripmill.llm.duckdb_sql import DOCUMENT_AND_SOURCE_SIZES
from tripmill.llm.mixing import (
    compute_capped_targets,
    sample_hypergeometric,
    mix_sources,
    feistel_permute,
    compute_shard_quotas,
)
from tripmill.llm.queries import source_mix


def test_capped_targets_redistribute_all_excess():
    assert compute_capped_targets([10, 100, 890], [5, 2, 1], Fraction(1000), 3) == [
        30,
        300,
        670,
    ]
    assert compute_capped_targets([0, 50, 50, 50], [5, 2, 1, 0], Fraction(150), 3) == [
        0,
        100,
        50,
        0,
    ]
    assert compute_capped_targets([1, 2], [1, 1], Fraction(100), 3) == [3, 6]


@pytest.mark.parametrize("scale", [1, 10**9])
def test_samples_match_hypergeometric_mean_and_variance(scale):
    group_sizes = np.array([12, 0, 6, 2]) * scale
    sample_size = 8 * scale
    rng = np.random.default_rng(0)
    draws = np.array(
        [sample_hypergeometric(rng, group_sizes, sample_size) for _ in range(600)]
    )
    assert (
        (draws.sum(axis=1) == sample_size).all()
        and (draws >= 0).all()
        and (draws <= group_sizes).all()
    )
    total = group_sizes.sum()
    shares = group_sizes / group_sizes.sum()
    variances = (
        sample_size * shares * (1 - shares) * (total - sample_size) / (total - 1)
    )
    assert (
        np.abs(draws.mean(axis=0) - sample_size * shares)
        <= 4 * np.sqrt(variances / 600)
    ).all()
    np.testing.assert_allclose(draws.var(axis=0), variances, rtol=0.2)


def test_shards_get_disjoint_blocks_that_fill_quotas():
    quotas = np.array([1000, 1, 0, 64, 333])
    blocks_by_source = defaultdict(list)
    for shard in range(13):
        offsets, shard_quotas = compute_shard_quotas(quotas, 13, shard, seed=5)
        assert shard_quotas.sum() in (107, 108)
        for source, (start, count) in enumerate(zip(offsets, shard_quotas)):
            indices = np.arange(start, start + count)
            blocks_by_source[source] += feistel_permute(
                indices, np.full(count, quotas[source]), np.full(count, 9, np.uint64)
            ).tolist()
    assert [sorted(blocks_by_source[source]) for source in range(5)] == [
        list(range(quota)) for quota in quotas
    ]
    assert blocks_by_source[0] != sorted(blocks_by_source[0])


def test_mix_meets_word_count_targets(spark):
    rng = random.Random(3)
    sources = ["hot"] * 150 + ["mid"] * 40 + ["tiny"] * 2 + ["unwanted"] * 5
    rows = [
        (doc_id, "w " * rng.randrange(400), None, source)
        for doc_id, source in enumerate(sources)
    ]
    rows += make_edge_case_rows() + [(500, None, None, "blank")]
    weights = {"hot": 1, "mid": 0.5, "tiny": 5, "blank": 1, None: 1}

    def build_mix(rows, num_partitions):
        return mix_sources(
            documents(spark, rows, num_partitions),
            word_count(),
            weights,
            block_words=64,
            shard_blocks=50,
        )

    mix = build_mix(rows, 2)
    assert "SortMergeJoin" in get_physical_plan(mix.spans)
    usage = mix.usage().collect()
    spans = mix.spans.collect()
    assert sort_rows(row.row[:2] for row in usage) == sort_rows(row[:2] for row in rows)
    by_source = defaultdict(list)
    for row in usage:
        by_source[row.row.source].append(row)
    assert sum(
        source_rows[0].target for source_rows in by_source.values()
    ) == pytest.approx(sum(row.size for row in usage))
    assert (
        by_source["tiny"][0].target == 3 * by_source["tiny"][0].source_size
        and not by_source["unwanted"][0].target
    )
    for source_rows in by_source.values():
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 0.5
        assert all(row.taken <= 3 * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1

    word_positions = [
        (span.shard, span.slot, span.position + offset)
        for span in spans
        for offset in range(span.length)
    ]
    assert (
        len(set(word_positions))
        == len(word_positions)
        == sum(row.taken for row in usage)
    )
    block_sizes = Counter(position[:2] for position in word_positions)
    assert (
        max(block_sizes.values()) == 64
        and sum(length < 64 for length in block_sizes.values()) <= 4
    )
    blocks_per_shard = Counter(shard for shard, _ in block_sizes)
    assert (
        len(blocks_per_shard) > 10
        and max(blocks_per_shard.values()) - min(blocks_per_shard.values()) <= 1
    )

    expected_docs = [
        tuple(row.row)
        for row in usage
        if row.size
        for _ in range(int(row.taken / row.size + 0.5))
    ]
    assert collect_sorted_rows(build_mix(rows[::-1], 3).documents()) == sort_rows(
        expected_docs
    )


def test_output_files_match_sampled_shards(spark, tmp_path):
    docs = documents(
        spark,
        [
            (doc_id, "w " * 10, None, "rare" if doc_id < 20 else "usual")
            for doc_id in range(120)
        ],
    )
    mix = mix_sources(
        docs, word_count(), {"rare": 1, "usual": 1}, block_words=16, shard_blocks=20
    )
    usage = {row.row_no: row for row in mix.usage().collect()}
    doc_ids_by_shard = defaultdict(list)
    shards_by_row = defaultdict(set)
    for span in sorted(mix.spans.collect()):
        shards_by_row[span.row_no].add(span.shard)
        if span.start == 0:
            doc_ids_by_shard[span.shard].append(usage[span.row_no].row.doc_id)
    mix.documents().write.parquet(str(tmp_path / "mix"))
    written_ids = [
        pq.read_table(file)["doc_id"].to_pylist()
        for file in sorted(tmp_path.glob("mix/*.parquet"))
    ]
    assert len(written_ids) == 4 and written_ids == list(doc_ids_by_shard.values())
    assert all(
        row.shards == sorted(shards_by_row[row_no]) for row_no, row in usage.items()
    )


def test_rejects_too_many_sources(spark):
    with pytest.raises(ValueError, match="sources"):
        mix_sources(
            documents(spark, [(1, "a", None, "x"), (2, "b", None, "y")]),
            word_count(),
            {},
            max_sources=1,
        )


def test_sample_sizes_match_sql(spark, small_data):
    actual = collect_sorted_rows(source_mix(spark, small_data))
    assert [row[:3] for row in actual] == fetch_sql_rows(
        DOCUMENT_AND_SOURCE_SIZES, small_data
    )
    assert sum(row[4] for row in actual) == pytest.approx(
        sum(row[1] for row in actual), abs=10
    )
    assert {(row[4] > 0, row[5]) for row in actual} == {(True, "0"), (False, "")}
