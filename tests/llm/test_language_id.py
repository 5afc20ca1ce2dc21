"""Test the CRF against brute-force enumeration, and the tagger on synthetic languages and holdout documents."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows
from tripmill.llm.chain_crf import ChainCrf, LabelledSequences
from tripmill.llm.language_id import LanguageTagger
from tripmill.llm.queries import document_languages

SYLLABLES = {
    "aa": "ka ki ku ta to na mi",
    "bb": "str ung ach ber sch ein",
    "cc": "да не ко ли пр ст",
}


def brute_force_path_probabilities(crf, scores):
    paths = list(product(range(len(crf.transitions)), repeat=len(scores)))
    path_scores = [
        scores[range(len(path)), path].sum()
        + crf.transitions[path[:-1], path[1:]].sum()
        for path in paths
    ]
    return dict(zip(paths, np.exp(path_scores) / np.exp(path_scores).sum()))


def test_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    crf = ChainCrf(np.zeros((3, 1)), rng.normal(size=(3, 3)))
    offsets = np.array([0, 2, 2, 7, 8, 12])
    scores = rng.normal(size=(12, 3))
    expected = np.zeros((12, 3))
    for start, end in pairwise(np.unique(offsets)):
        for path, probability in brute_force_path_probabilities(
            crf, scores[start:end]
        ).items():
            expected[range(start, end), path] += probability
    np.testing.assert_allclose(
        crf.marginals(scores, np.arange(12), offsets), expected, atol=1e-6
    )


def test_log_likelihood_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    crf = ChainCrf(rng.normal(size=(2, 3)), rng.normal(size=(2, 2)))
    batch = LabelledSequences(
        *map(
            np.array,
            ([0, 0, 1, 2, 3, 4], [0, 1, 2, 0, 1, 1], [0, 1, 1, 1, 0], [0, 3, 5]),
        )
    )

    def log_likelihood():
        scores = crf.scores(batch.owners, batch.features, 5)
        return sum(
            np.log(
                brute_force_path_probabilities(crf, scores[a:b])[
                    tuple(batch.labels[a:b])
                ]
            )
            for a, b in pairwise(batch.offsets)
        )

    for parameters, gradient in zip(
        (crf.weights, crf.transitions), crf.gradient(batch)[1:]
    ):
        for index in np.ndindex(parameters.shape):
            baseline = log_likelihood()
            parameters[index] += 1e-6
            np.testing.assert_allclose(
                (log_likelihood() - baseline) / 1e-6, gradient[index], atol=1e-4
            )


def generate_sentence(language, num_words, rng):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def test_code_switched_text_is_labelled_per_word(spark):
    rng = random.Random(0)
    train_rows = [
        (None, f"{generate_sentence(language, 40, rng)} ok", language)
        for language in [*SYLLABLES] * 20
    ]
    tagger = LanguageTagger.fit(
        documents(
            spark,
            train_rows
            + make_edge_case_rows()
            + [(1, "123", "digits"), (2, None, "aa")],
        )
    )
    assert tagger.languages == ["aa", "bb", "cc"]
    assert (tagger.crf.transitions.argmax(axis=1) == range(3)).all()

    # The word 'ok' occurs in every language, so it can only be labelled from its context.
    lengths = {"aa": 2, "bb": 7, "cc": 2}
    segments = {
        lang: f"{generate_sentence(lang, lengths[lang], rng)} ok {generate_sentence(lang, 2, rng)}"
        for lang in lengths
    }
    mixed_text = ", ".join(segments.values())
    long_text = (
        f"{generate_sentence('aa', 9000, rng)} {generate_sentence('cc', 21_000, rng)}"
    )
    rows = [(0, mixed_text), (1, long_text), (2, "42 + 😀"), *make_edge_case_rows()]
    predictions = tagger.predict(documents(spark, rows)).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    assert [
        (span.lang, mixed_text[span.start : span.end]) for span in predictions[0].spans
    ] == list(segments.items())
    assert [(row.lang, round(row.score, 1)) for row in predictions[:2]] == [
        ("bb", 0.5),
        ("cc", 0.7),
    ]
    for (_, text), row in zip(rows, predictions):
        assert (row[1:] == ("und", 0, [])) == (
            not any(map(str.isalpha, text or ""))
        ) and 0 <= row.score <= 1
    assert collect_sorted_rows(
        tagger.predict(documents(spark, [(1, None)])), "lang"
    ) == [("und",)]


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "some words")])
    assert collect_sorted_rows(
        LanguageTagger.fit(docs).predict(docs), "lang", "score"
    ) == [("und", 0)]


def test_holdout_accuracy_on_sample(spark, small_data):
    predictions = document_languages(spark, small_data).where("held_out").toPandas()
    labelled = predictions.merge(
        pq.read_table(f"{small_data}/documents.parquet").to_pandas()
    )
    assert (labelled.lang_pred == labelled.lang).mean() >= 0.97


def test_learns_language_dominated_by_duplicates(spark):
    rng = random.Random(0)
    unique_rows = [
        (doc_id, generate_sentence("aa", 60, rng), "aa") for doc_id in range(8)
    ]
    duplicated_rows = [
        (doc_id, generate_sentence("bb", 60, rng), "bb") for doc_id in (8, 9)
    ]
    tagger = LanguageTagger.fit(
        documents(spark, unique_rows + duplicated_rows * 3000), texts_per_language=4
    )
    assert [
        row.lang
        for row in tagger.predict(
            documents(spark, unique_rows + duplicated_rows)
        ).collect()
    ] == ["aa"] * 8 + ["bb"] * 2
