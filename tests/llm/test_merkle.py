"""Test Merkle roots against text equality, and tree diffs against a direct comparison of paragraphs."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tripmill.llm.merkle import compare_trees, compute_fingerprints, merkle_tree


def test_roots_are_equal_iff_texts_are_equal(spark):
    rows = [
        *enumerate(["a\nb", "a\nb", "b\na", "a\nb\n", "a\n\nb", "ab", "a\r\nb"]),
        *make_edge_case_rows(),
    ]
    fingerprints = compute_fingerprints(documents(spark, rows)).collect()
    assert [row.doc_id for row in fingerprints] == [doc_id for doc_id, _ in rows]
    texts = [text or "" for _, text in rows]
    roots = [row.tree.root for row in fingerprints]
    assert len(set(zip(texts, roots))) == len(set(texts)) == len(set(roots))
    assert [
        sum(sum(section.lengths) for section in row.tree.sections)
        for row in fingerprints
    ] == list(map(len, texts))
    assert compute_fingerprints(documents(spark, [])).isEmpty()


def test_tree_diff_locates_edits(spark):
    rng = random.Random(0)
    lines = (generate_text(2400, "base") + "\n").splitlines(keepends=True)
    pairs = [
        ("".join(lines), "".join([*lines[:90], "néw 😀\n", *lines[90:]])),
        ("", ""),
        ("", "a"),
        ("a\na\n", "a\n"),
    ]
    for _ in range(20):
        edited_lines = [
            rng.choice([line] * 20 + ["", line * 2, "x" + line, "\n"]) for line in lines
        ]
        pairs.append(("".join(lines), "".join(edited_lines)))
    trees_df = spark.createDataFrame(pairs, "old string, new string").coalesce(1)
    trees_df = trees_df.select(
        merkle_tree("old").alias("old"), merkle_tree("new").alias("new")
    )
    null_tree = when(lit(False), col("new"))
    results = trees_df.select(
        "*", compare_trees("old", "new"), compare_trees("old", null_tree)
    ).collect()

    for texts, (_, _, diff, null_diff) in zip(pairs, results):
        old, new = (Counter(text.splitlines(keepends=True)) for text in texts)
        for text, spans, expected_lines in zip(texts, diff[1:], (old - new, new - old)):
            assert (
                Counter(
                    line
                    for start, end in spans
                    for line in text[start:end].splitlines(True)
                )
                == expected_lines
            )
        common_chars = len("".join((old & new).elements()))
        total_chars = len("".join(texts))
        assert (
            diff.likeness
            == pytest.approx(2 * common_chars / total_chars if total_chars else 1)
            and null_diff is None
        )

    old_tree, new_tree, insertion_diff, _ = results[0]
    start = len("".join(lines[:90]))
    assert (insertion_diff.removed, insertion_diff.added) == ([], [(start, start + 6)])
    assert (
        len(old_tree.sections) > 10
        and sum(section not in old_tree.sections for section in new_tree.sections) <= 2
    )


def compare_text_pairs(spark, pairs, old_detailed=True):
    texts_df = spark.createDataFrame(pairs, "old string, new string").coalesce(1)
    diff_col = compare_trees(
        merkle_tree("old", old_detailed), merkle_tree("new", detailed=True)
    )
    return [row[0] for row in texts_df.select(diff_col).collect()]


def count_chars_outside_spans(text, spans):
    return Counter(text) - Counter("".join(text[start:end] for start, end in spans))


def test_detailed_trees_locate_edit_within_paragraph(spark):
    rng = random.Random(0)
    lines = [
        generate_text(600, "line", line_words=10**6),
        "".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(3000)),
    ]
    pairs = [
        (f"title\n{line}", f"title\n{line[:1500]}😀{line[1500:]}") for line in lines
    ]
    for diff in compare_text_pairs(spark, pairs):
        ((start, end),) = diff.added
        assert start <= 1506 < end < start + 150 and diff.likeness > 0.95
    for (old, _), diff in zip(
        pairs, compare_text_pairs(spark, pairs, old_detailed=False)
    ):
        assert diff.removed == [(6, len(old))]


def test_detailed_diff_treats_only_shared_content_as_unchanged(spark):
    texts = [text or "" for _, text in make_edge_case_rows()] + [
        generate_text(num_words, num_words) for num_words in (2, 9, 30, 500)
    ]
    pairs = [
        (old, old[: 2 * len(old) // 3] + other[: len(old) // 3])
        for old in texts
        for other in texts[3:6]
    ]
    pairs += [(text, text) for text in texts] + [
        (generate_text(900, "one"), generate_text(900, "another"))
    ]
    detailed_diffs = compare_text_pairs(spark, pairs)
    for (old, new), detailed_diff, coarse_diff in zip(
        pairs, detailed_diffs, compare_text_pairs(spark, pairs, old_detailed=False)
    ):
        unchanged_chars = count_chars_outside_spans(old, detailed_diff.removed)
        assert (
            unchanged_chars == count_chars_outside_spans(new, detailed_diff.added)
            and detailed_diff.likeness >= coarse_diff.likeness
        )
        assert detailed_diff.likeness == pytest.approx(
            2 * unchanged_chars.total() / len(old + new) if old else 1
        )
    assert detailed_diffs[-1].likeness < 0.05


def test_detailed_flag_does_not_change_roots(spark):
    docs = documents(spark, make_edge_case_rows())
    coarse_roots, detailed_roots = (
        compute_fingerprints(docs, detailed).select("tree.root").collect()
        for detailed in (False, True)
    )
    assert coarse_roots == detailed_roots
