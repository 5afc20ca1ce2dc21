"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    reference_tokenize,
)
from tripmill.llm import documents as blocks
from tripmill.llm import jaccard_join, shards
from tripmill.llm.arrays import lengths_to_offsets
from tripmill.llm.jaccard_join import find_jaccard_groups
from tripmill.llm.set_skipping import SkippingIndex


def build_skipping_index(sets, singleton_counts, threshold):
    tokens = np.array([token for members in sets for token in sorted(members)])
    lengths = np.array(list(map(len, sets)))
    return SkippingIndex(
        tokens, lengths_to_offsets(lengths), lengths + singleton_counts, threshold
    )


@pytest.mark.parametrize("threshold", ["1/20", "1/2", "4/5", "9/10", "1"])
def test_skipping_index_matches_brute_force(threshold):
    rng, threshold = random.Random(threshold), Fraction(threshold)
    base_sets = [
        set(rng.sample(range(150), rng.choice([1, 3, 10, 40, 90]))) for _ in range(12)
    ]
    sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(150), rng.randrange(7))) or {0}
        for _ in range(200)
    ]
    singleton_counts = np.array([rng.choice([0, 0, 1, 3]) for _ in sets])
    results = list(
        build_skipping_index(sets, singleton_counts, threshold).answers(
            np.arange(50, 200)
        )
    )
    assert sorted(set_id for set_id, _ in results) == list(range(50, 200))
    for a, matches in results:
        union_sizes = [
            len(sets[a] | other) + singleton_counts[a] + singleton_counts[b]
            for b, other in enumerate(sets)
        ]
        expected = [
            b
            for b in range(200)
            if b != a and len(sets[a] & sets[b]) >= threshold * union_sizes[b]
        ]
        assert matches.tolist() == expected


def test_near_duplicates_share_one_probe_and_late_positions_are_skipped(monkeypatch):
    sets = [set(range(100, 200)) - {100 + i} for i in range(60)] + [{*range(99), 150}]
    index = build_skipping_index(sets, 0, Fraction(9, 10))
    probed_pivots = []
    original_probe = index.probe
    monkeypatch.setattr(
        index,
        "probe",
        lambda pivot, slack: probed_pivots.append(pivot)
        or original_probe(pivot, slack),
    )
    assert [len(matches) for _, matches in index.answers(np.arange(60))] == [59] * 60
    assert probed_pivots == [0] and 60 not in index.candidates(0, 0)


def brute_force_jaccard_groups(rows, width, threshold):
    tokenized_texts = [reference_tokenize(text) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in tokenized_texts
    ]
    neighbors = [
        [
            b
            for b, other in enumerate(shingle_sets)
            if a != b
            and shingles
            and meets_jaccard_threshold(shingles, other, threshold)
        ]
        for a, shingles in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = {
                other for member in frontier for other in neighbors[member]
            } - visited
        min_doc_id = min(
            (rows[member][0] for member in visited if rows[member][0] is not None),
            default=None,
        )
        yield doc_id, len(shingle_sets[i]), min_doc_id, len(neighbors[i])


def meets_jaccard_threshold(left, right, threshold):
    overlap = len(left & right)
    return overlap >= threshold * (len(left) + len(right) - overlap)


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(30)}"
    return " ".join(words)


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8")])
def test_groups_and_edge_counts_match_brute_force_across_shards_and_cells(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 30_000)
    monkeypatch.setattr(shards, "SHARD_BYTES", 50_000)
    monkeypatch.setattr(jaccard_join, "CELL_SETS", 15)
    rng = random.Random(width)
    passage = generate_text(70, "passage")
    texts = [
        apply_random_edits(generate_text(150, "template"), rng.randrange(4), rng)
        for _ in range(120)
    ]
    texts += [
        f"{passage} {generate_text(rng.randrange(1, 40), seed)}" for seed in range(40)
    ]
    texts += [
        " ".join(generate_text(600, "chain").split()[step * 8 :][:200])
        for step in range(25)
    ]
    texts += [
        " ".join(generate_text(40, "edge").split()[:length]) for length in range(1, 25)
    ]
    texts += [generate_text(30, "copy")] * 50 + [
        generate_text(30, "copy").upper(),
        "one",
        "one two",
        "two one",
        "one " * 9,
    ]
    rows = (
        list(zip(rng.sample(range(1000), len(texts)), texts))
        + make_edge_case_rows()
        + [(None, generate_text(30, "copy"))]
    )

    actual = collect_sorted_rows(
        find_jaccard_groups(documents(spark, rows), width, float(threshold))
    )
    assert [row[:4] for row in actual] == sort_rows(
        brute_force_jaccard_groups(rows, width, Fraction(threshold))
    )
    assert all(
        is_kept == (doc_id == component)
        for doc_id, _, component, _, is_kept, _ in actual
    )
