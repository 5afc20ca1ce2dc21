"""Tests for the suffix tree against a dictionary-based reference implementation and on holdout text."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    fetch_sql_rows,
    reference_tokenize,
)
from tripmill.filesystem import glob
from tripmill.llm import documents as blocks
from tripmill.llm import shards
from tripmill.llm.duckdb_sql import ADD_ONE_UNIGRAM_SCORES
from tripmill.llm.model_store import load_model, save_model
from tripmill.llm.queries import suffix_tree_scores
from tripmill.llm.suffix_tree import CANDIDATE_WEIGHTS, SuffixTree
from tripmill.workspace import get_shared_folder

END_TOKEN = " "


class ReferenceSuffixTree:
    def __init__(self, texts, max_depth):
        self.max_depth = max_depth
        self.followers = defaultdict(Counter)
        self.weights = {}
        for context, token in (event for text in texts for event in self.events(text)):
            for start in range(len(context) + 1):
                self.followers[context[start:]][token] += 1
        self.totals = {
            context: token_counts.total()
            for context, token_counts in self.followers.items()
        }
        for context in sorted(self.followers, key=len):
            if context and self.totals[context] >= 5:
                gain, weight = max(
                    (self.gain(context, weight), weight) for weight in CANDIDATE_WEIGHTS
                )
                if gain >= 3:
                    self.weights[context] = weight

    def events(self, text):
        tokens = [END_TOKEN, *reference_tokenize(text), END_TOKEN]
        return [
            (tuple(tokens[max(i - self.max_depth, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def gain(self, context, weight):
        return sum(
            count
            * math.log(
                self.chance(context, token, 1, weight)
                / self.chance(context[1:], token, 1)
            )
            for token, count in self.followers[context].items()
        )

    def chance(self, context, token, leave_out=0, weight=None):
        if not context:
            unigram_counts = self.followers[()]
            return (unigram_counts[token] + 1 - leave_out) / (
                self.totals[()] + len(unigram_counts) + 1 - leave_out
            )
        weight = weight or self.weights.get(context, 0)
        context_prob = weight and (self.followers[context][token] - leave_out) / (
            self.totals[context] - leave_out
        )
        return weight * context_prob + (1 - weight) * self.chance(
            context[1:], token, leave_out
        )

    def scores(self, text):
        events = self.events(text)
        return (
            len(events),
            sum(token in self.followers[()] for _, token in events),
            self.totals[()],
            sum(math.log10(self.chance((), token)) for _, token in events),
            sum(math.log10(self.chance(*event)) for event in events),
        )


def generate_context_dependent_text(seed):
    """Generate text in which the word after 'of the' depends on the word before that phrase."""
    rng = random.Random(seed)
    phrases = ["King of the hill", "end of the road", "top of the list", "the", "of"]
    return " ".join(
        rng.choice([*phrases, f"w{rng.randrange(300)}"])
        for _ in range(rng.randrange(40))
    )


def count_retained_contexts(tree):
    cells = (
        tree.counts.where(f"shard >= {tree.contexts.shards}")
        .toArrow()["body"]
        .combine_chunks()
    )
    return np.count_nonzero(tree.contexts.weights) + len(
        set(shards.unpack(cells, 4)[0][:, 0])
    )


@pytest.mark.parametrize("min_share", [1e-5, 0.002, 0.9])
def test_scores_match_reference_across_many_blocks_and_shards(
    spark, monkeypatch, min_share
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(shards, "SHARD_BYTES", 9000)
    train_rows = [
        (doc_id, generate_context_dependent_text(doc_id)) for doc_id in range(200)
    ] + [(None, None), (1, generate_context_dependent_text(1))]
    eval_rows = (
        train_rows[:30]
        + [
            (doc_id, generate_context_dependent_text(doc_id))
            for doc_id in range(500, 530)
        ]
        + make_edge_case_rows()
    )
    reference = ReferenceSuffixTree([text for _, text in train_rows], max_depth=4)
    assert (
        max(map(len, reference.weights)) >= 3
        and ("top", "of", "the") in reference.weights
    )

    tree = SuffixTree.fit(documents(spark, train_rows), min_share=min_share)
    assert (
        count_retained_contexts(tree)
        == len(reference.weights)
        < sum(total >= 5 for total in reference.totals.values()) / 2
    )
    actual = collect_sorted_rows(tree.score(documents(spark, eval_rows).repartition(3)))
    expected = sort_rows(
        (doc_id, *reference.scores(text)) for doc_id, text in eval_rows
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    np.testing.assert_allclose(
        [row[4:] for row in actual], [row[4:] for row in expected], rtol=1e-6
    )


def test_learns_rare_phrase_below_min_share(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(shards, "SHARD_BYTES", 9000)
    texts = [generate_context_dependent_text(seed) for seed in range(100)] + [
        "once in a blue moon"
    ] * 5
    save_model(
        spark,
        SuffixTree.fit(documents(spark, list(enumerate(texts))), min_share=0.01),
        f"{tmp_path}/tree",
    )
    actual = collect_sorted_rows(
        load_model(spark, f"{tmp_path}/tree").score(
            documents(spark, list(enumerate(texts * 3)))
        )
    )
    reference = ReferenceSuffixTree(texts, max_depth=4)
    assert ("blue",) in reference.weights
    np.testing.assert_allclose(
        [row[1:] for row in actual],
        [reference.scores(text) for text in texts * 3],
        rtol=1e-6,
    )


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).rglob("shuffle_*.data")
    }


def test_scratch_space_is_freed_between_passes(spark, monkeypatch):
    monkeypatch.setattr(shards, "SHARD_BYTES", 10_000)
    rng = random.Random(0)
    # The words are synthetic, and almost all of them are unique.
    texts = [" ".join(rng.randbytes(3).hex() for _ in range(200)) for _ in range(400)]
    train_texts = [text[:700] for text in texts[:8]] * 5
    scratch_glob = f"{get_shared_folder(spark)}/tripmill_*"
    files_before = list_shuffle_files(spark)
    folders_before = glob(spark, scratch_glob)
    scores = SuffixTree.fit(documents(spark, list(enumerate(train_texts)))).score(
        documents(spark, list(enumerate(texts)))
    )
    actual = sorted(scores.collect())
    reference = ReferenceSuffixTree(train_texts, max_depth=4)
    assert sum(
        file.stat().st_size for file in list_shuffle_files(spark) - files_before
    ) < sum(map(len, texts))
    assert glob(spark, scratch_glob) == folders_before
    np.testing.assert_allclose(
        [row[1:] for row in actual],
        [reference.scores(text) for text in texts],
        rtol=1e-6,
    )


def test_corpus_scan_count_is_bounded_with_many_shards(spark, monkeypatch):
    monkeypatch.setattr(shards, "SHARD_BYTES", 2000)
    texts = [generate_context_dependent_text(seed) for seed in range(100)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, list(enumerate(texts))).select("doc_id", "text")
    docs = docs.mapInArrow(count_rows, docs.schema)
    tree = SuffixTree.fit(docs, min_share=0.01)
    assert rows_read.value <= 3 * len(texts)
    rows_read.value = 0
    actual = sorted(tree.score(docs).collect())
    reference = ReferenceSuffixTree(texts, max_depth=4)
    assert rows_read.value <= 4 * len(texts)
    np.testing.assert_allclose(
        [row[1:] for row in actual],
        [reference.scores(text) for text in texts],
        rtol=1e-6,
    )


@pytest.mark.parametrize("max_depth", [1, 6])
def test_scores_match_reference_at_other_max_depths(spark, max_depth):
    # Each word after 'item' is unique, and the word after 'four' depends on the word five positions earlier.
    texts = [f"item {i}" for i in range(9)] + [
        "a one two three four b",
        "c one two three four d",
    ] * 9
    reference = ReferenceSuffixTree(texts, max_depth)
    assert (
        max(map(len, reference.weights)) == min(max_depth, 5)
        and ("item",) not in reference.weights
    )
    docs = documents(spark, list(enumerate(texts)))
    tree = SuffixTree.fit(docs, max_depth, min_share=0.9)
    assert count_retained_contexts(tree) == len(reference.weights)
    actual = collect_sorted_rows(tree.score(docs))
    np.testing.assert_allclose(
        [row[1:] for row in actual],
        [reference.scores(text) for text in texts],
        rtol=1e-6,
    )


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    tree = SuffixTree.fit(documents(spark, []))
    assert collect_sorted_rows(
        tree.score(documents(spark, [(1, "a b"), (2, None)]))
    ) == [(1, 3, 0, 0, 0, 0), (2, 1, 0, 0, 0, 0)]
    assert tree.score(documents(spark, [])).isEmpty()


def test_sample_scores_match_sql_and_beat_unigram_baseline_on_holdout(
    spark, small_data
):
    actual = suffix_tree_scores(spark, small_data).toArrow().sort_by("doc_id")
    expected = fetch_sql_rows(
        ADD_ONE_UNIGRAM_SCORES, small_data, folds=actual.select(["doc_id", "held_out"])
    )
    np.testing.assert_allclose(
        actual.drop_columns(["held_out", "score"]).to_pandas(), expected, rtol=1e-10
    )
    holdout = actual.filter(actual["held_out"]).to_pandas()
    assert holdout.score.sum() > holdout.base_score.sum()
