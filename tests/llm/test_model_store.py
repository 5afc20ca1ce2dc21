"""Tests that a saved and reloaded model gives the same results as the fitted model."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import documents, make_edge_case_rows
from tests.llm.test_language_id import generate_sentence
from tripmill.llm.language_id import LanguageTagger
from tripmill.llm.lexicon_trie import Term
from tripmill.llm.model_store import load_model, save_model
from tripmill.llm.suffix_tree import SuffixTree
from tripmill.llm.toxicity import ToxicityModel


def save_and_reload(spark, model, tmp_path):
    save_model(spark, model, f"{tmp_path}/model [1]")
    return load_model(spark, f"{tmp_path}/model [1]")


@pytest.mark.parametrize("languages", [["aa", "bb", "cc"], []], ids=["three", "none"])
def test_reloaded_tagger_gives_same_predictions(spark, tmp_path, languages):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_sentence(lang, 60, rng), lang)
        for doc_id, lang in enumerate(languages * 5)
    ]
    model = LanguageTagger.fit(documents(spark, rows))
    docs = documents(spark, rows + make_edge_case_rows())
    assert (
        save_and_reload(spark, model, tmp_path).predict(docs).collect()
        == model.predict(docs).collect()
    )


def test_reloaded_suffix_tree_gives_same_scores(spark, tmp_path):
    docs = documents(spark, [(1, "one two three four " * 200), *make_edge_case_rows()])
    model = SuffixTree.fit(docs)
    actual = save_and_reload(spark, model, tmp_path).score(docs).collect()
    assert Counter(actual) == Counter(model.score(docs).collect())
    assert any(row.score > row.base_score for row in actual)


def test_save_does_not_overwrite_existing_model(spark, tmp_path):
    model = ToxicityModel(
        (Term("grob", 0, True), Term("crétin", 1)),
        frozenset({"cretan"}),
        (-3, 2.5, 0.25),
    )
    assert save_and_reload(spark, model, tmp_path) == model
    with pytest.raises(FileExistsError):
        save_and_reload(spark, ToxicityModel(), tmp_path)
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
