"""Tests for the corpus pipeline stages, each run on the output of the previous stage."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpora import documents, make_edge_case_rows, reference_tokenize
from tests.llm.test_language_id import generate_sentence
from tripmill.workspace import materialize


def test_each_stage_transforms_previous_stage_output(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_sentence(lang, 100, rng), lang, "xyz"[n % 3])
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    rows += [
        (100, "1234 !!", "aa", "x"),
        (101, rows[0][1] + "\n", None, "x"),
        (102, rows[1][1] + " ein", "bb", "y"),
    ]
    rows += [
        rows[2],
        (None, rows[3][1], "bb", None),
        (4, generate_sentence("aa", 5000, rng), "aa", None),
    ]
    docs = documents(spark, rows + [(200, None), (201, "")])
    outputs = {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, "unused"))
        outputs[name] = docs.collect()

    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }
    assert id_counts["language_id"] == Counter([*range(60), 101, 102, 2, None, 4])
    assert id_counts["exact_dedup"] == Counter([*range(1, 60), 101, 102, 4])
    assert id_counts["near_dedup"] == Counter([*range(1, 60), 101, 4])
    assert set(outputs["mixing"]) <= set(outputs["near_dedup"])
    word_counts = Counter(
        row.source for row in outputs["mixing"] for _ in reference_tokenize(row.text)
    )
    assert word_counts == {"x": 4200, "y": 1700, "z": 800, None: 5000}
    assert sum(row.n_tokens for row in outputs["packing"]) == word_counts.total() + len(
        outputs["mixing"]
    )


def test_dedup_stages_handle_edge_case_rows(spark):
    stages = dict(corpus_pipeline.STAGES)
    docs = documents(spark, make_edge_case_rows())
    id_counts = Counter(
        row.doc_id for row in stages["exact_dedup"](spark, docs, "unused").collect()
    )
    assert id_counts == Counter([*range(9002, 9007), 9020, 9020, None])
    assert Counter(stages["near_dedup"](spark, docs, "unused").collect()) == Counter(
        set(docs.collect())
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    batches = corpus_pipeline.run(spark, str(tmp_path))
    assert batches.isEmpty() and "batch_id" in batches.columns
