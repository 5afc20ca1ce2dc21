"""End-to-end tests for the CLI subcommands, chained so that each reads another's output."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import documents
from tests.llm.test_language_id import generate_sentence
from tripmill.llm.commands import main


@pytest.fixture
def run(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (n, generate_sentence(lang, 100, rng), lang, "xy"[n % 2])
        for n, lang in enumerate(["aa", "bb"] * 6)
    ]
    # The insult and the password are synthetic test data.
    rows += [
        (20, rows[0][1]),
        (21, rows[1][1] + " ein"),
        (22, "you stupid idiot, password = hunter2hunter"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/raw")

    def run_job(job, source, *options):
        assert (
            main(
                [
                    job,
                    "--input",
                    f"{tmp_path}/{source}",
                    "--output",
                    f"{tmp_path}/{job}",
                    *options,
                ]
            )
            == 0
        )
        return f"{tmp_path}/{job}"

    return run_job


def read_column_by_doc_id(path, column):
    return {row["doc_id"]: row[column] for row in pq.read_table(path).to_pylist()}


def test_deduplicates_mixes_and_packs_raw_documents(run):
    assert set(read_column_by_doc_id(run("drop-copies", "raw"), "text")) == {
        *range(12),
        21,
        22,
    }
    assert set(
        read_column_by_doc_id(run("drop-near-copies", "drop-copies"), "text")
    ) == {*range(12), 22}
    mixed = pq.read_table(run("mix", "drop-near-copies", "--weights", "x=3", "y=1"))
    assert Counter(mixed["source"].to_pylist()) == {"x": 9, "y": 3}
    packed = pq.read_table(run("pack", "mix", "--max-length", "64", "--budget", "256"))
    assert Counter(packed["n_tokens"].to_pylist()) == {64: 12, 37: 12}


def test_saved_language_model_scores_documents(run):
    languages = read_column_by_doc_id(
        run("score", "raw", "--model", run("fit-languages", "raw")), "lang"
    )
    assert (languages[20], languages[21]) == ("aa", "bb")


def test_fits_and_applies_toxicity_model(run, tmp_path):
    pq.write_table(
        pa.table({"doc_id": [*range(12), 22], "toxic": [0] * 12 + [1]}),
        tmp_path / "labels",
    )
    model_path = run("fit-toxicity", "raw", "--labels", f"{tmp_path}/labels")
    scores = read_column_by_doc_id(run("score", "raw", "--model", model_path), "score")
    assert scores.pop(22) > max(scores.values()) and len(scores) == 14


def test_fits_and_applies_fluency_model(run):
    scores = read_column_by_doc_id(
        run("score", "raw", "--model", run("fit-fluency", "raw", "--max-depth", "2")),
        "score",
    )
    assert len(scores) == 15 and scores[0] == scores[20] and scores[21] < scores[1] < 0


def test_scans_write_one_row_per_document_and_never_overwrite(run):
    assert [
        doc_id
        for doc_id, secrets in read_column_by_doc_id(
            run("find-secrets", "raw"), "secrets"
        ).items()
        if secrets
    ] == [22]
    trees = read_column_by_doc_id(run("fingerprint", "raw", "--detailed"), "tree")
    assert trees[0] == trees[20] != trees[21] and trees[0]["pieces"]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("fingerprint", "raw")


def test_corrupt_archive_is_recorded_in_manifest_and_fails_conversion(spark, tmp_path):
    # This file is deliberately corrupted for the test.
    (tmp_path / "bad.arc").write_bytes(b"not an archive\n")
    assert (
        main(
            [
                "convert-archives",
                "--input",
                f"{tmp_path}/bad.arc",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 1
    )
    assert pq.read_table(tmp_path / "out/manifest")["damage"][0].is_valid
