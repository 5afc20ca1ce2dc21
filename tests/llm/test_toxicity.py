"""Tests for the trie against reference edit distances and for scores against labels. All abusive text is synthetic."""

import random

import pyarrow.parquet as pq

from tests.comparing import collect_sorted_rows
from tests.conftest import get_sample_dir
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows
from tripmill.llm.lexicon_trie import LexiconTrie, Term
from tripmill.llm.queries import TOXICITY_THRESHOLD, toxicity_scores
from tripmill.llm.toxicity import ToxicityModel, score_context_window
from tripmill.llm.words import tokenize_words


def prefix_edit_distances(term, word):
    row = list(range(len(word) + 1))
    for i, term_char in enumerate(term, 1):
        prev_row, row = row, [i]
        for j, word_char in enumerate(word):
            row.append(
                min(
                    prev_row[j] + (term_char != word_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def test_trie_matches_nearest_term_by_edit_distance():
    rng = random.Random(0)

    def random_word(*length_range):
        return "".join(rng.choices("abcé", k=rng.randint(*length_range)))

    terms = [
        Term(random_word(3, 8), rng.randrange(3), rng.random() < 0.1) for _ in range(25)
    ] + [Term("z" * 28, 3)]
    words = [random_word(1, 10) for _ in range(800)] + [
        "z" * length for length in range(22, 70)
    ]
    vocabulary = tokenize_words([" ".join(words)]).vocabulary
    for entry, actual in enumerate(zip(*LexiconTrie(terms).match(vocabulary))):
        rows = [
            prefix_edit_distances(term.text, vocabulary.word(entry)) for term in terms
        ]
        distances = [
            min(row) if term.stem else row[-1] for term, row in zip(terms, rows)
        ]
        candidates = [
            (edits, term_index)
            for term_index, edits in enumerate(distances)
            if edits <= terms[term_index].edits
        ]
        assert actual == min(candidates, default=(0, -1))[::-1]


def test_flags_misspelled_abuse_but_not_quotations(spark):
    abusive = [
        "You are a stupid idiot.",
        "what a st*pid m0ron you are",
        "Pathetik, worthles IDOT",
        '"Fine" is all this stupid clown can type, "fine" again',
    ]
    harmless = [
        'The sign read "stupid idiot" in red paint.',
        "A heckler called the referee a moron, the paper wrote.",
        "You are not stupid.",
        "Le mot « crétin » vient du Valais.",
        "A pleasant day for a walk.",
    ]
    rows = [
        *enumerate(abusive + harmless),
        *make_edge_case_rows(),
        (50, "word " * 50_000 + "you idiot"),
    ]
    actual = ToxicityModel().score(documents(spark, rows)).collect()
    assert sort_rows(row[:1] for row in actual) == sort_rows(row[:1] for row in rows)
    assert all(0 <= row.score <= 1 for row in actual)
    assert sorted(row.doc_id for row in actual if row.score >= TOXICITY_THRESHOLD) == [
        0,
        1,
        2,
        3,
    ]
    hits = {
        row.doc_id: [(hit.start, hit.end, hit.term, hit.edits) for hit in row.hits]
        for row in actual
    }
    assert hits[1] == [(7, 13, "stupid", 1), (14, 19, "moron", 1)]
    assert hits[50] == [(250_004, 250_009, "idiot", 0)]


def test_fit_learns_new_stems_and_harmless_lookalikes(spark):
    rng = random.Random(2)
    neutral_words = ["".join(rng.choices("aeioubdfg", k=5)) for _ in range(300)] + [
        "closer"
    ] * 15

    def generate_text(is_toxic):
        return " ".join(
            rng.choices(neutral_words, k=60)
            + [f"zork{rng.choice(neutral_words)}" for _ in range(3 * is_toxic)]
        )

    rows = [(doc_id, generate_text(doc_id % 5 == 0)) for doc_id in range(200)]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(150)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (9000, 0),
    ]
    docs = documents(spark, rows + make_edge_case_rows())
    labels = spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    model = ToxicityModel().fit(docs, labels)
    assert set(model.terms) - set(ToxicityModel().terms) <= {
        Term("zork", stem=True),
        Term("zor", stem=True),
    }
    assert "closer" in model.harmless
    assert collect_sorted_rows(
        model.score(docs).where(f"score >= {TOXICITY_THRESHOLD}"), "doc_id"
    ) == [(n,) for n in range(0, 200, 5)]


def test_long_learned_stem_matches_misspellings_but_not_lookalikes(spark):
    # The abusive stem and its misspellings are synthetic.
    rng = random.Random(2)
    lookalikes = ["workulate", "workulous", "forkulate"]
    neutral_words = ["".join(rng.choices("aeioubdfg", k=5)) for _ in range(300)]

    def generate_text(is_toxic):
        toxic_words = [
            f"zorkul{rng.choice(neutral_words)}" for _ in range(3 * is_toxic)
        ]
        return " ".join(rng.choices(neutral_words, k=60) + lookalikes + toxic_words)

    docs = documents(
        spark, [(doc_id, generate_text(doc_id % 5 == 0)) for doc_id in range(150)]
    )
    model = ToxicityModel().fit(
        docs, docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic"), max_terms=1
    )
    assert model.terms[-1] == Term("zorkul", 1, stem=True)
    words = [
        "zorkulade",
        "z0rkulade",
        "zrkulade",
        "zorrkulade",
        "z0rk*lade",
        *lookalikes,
    ]
    actual = (
        model.score(documents(spark, list(enumerate(words))))
        .orderBy("doc_id")
        .collect()
    )
    assert [[hit.edits for hit in row.hits] for row in actual] == [
        [0],
        [1],
        [1],
        [1],
        [],
        [],
        [],
        [],
    ]


def test_fit_without_labels_leaves_model_unchanged(spark):
    empty_df = documents(spark, [])
    assert (
        ToxicityModel().fit(empty_df, empty_df.selectExpr("doc_id", "0 AS toxic"))
        == ToxicityModel()
    )
    assert ToxicityModel().score(empty_df).isEmpty()


def test_holdout_accuracy_on_sample_data(spark):
    data_dir = get_sample_dir("sf0.1")
    scores = toxicity_scores(spark, data_dir).where("held_out").toPandas()
    labelled = scores.merge(pq.read_table(f"{data_dir}/labels.parquet").to_pandas())
    assert (labelled.predicted == labelled.toxic).mean() >= 0.98


def test_fit_deduplicates_labels(spark):
    # The abusive text is synthetic.
    rows = [
        (doc_id, "you stupid idiot" if doc_id % 2 else "a calm and kind remark")
        for doc_id in range(12)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(12)]
    baseline_model, model_with_duplicates = (
        ToxicityModel().fit(
            documents(spark, rows),
            spark.createDataFrame(label_rows, "doc_id long, toxic int"),
            per_class=6,
        )
        for label_rows in (labels, labels + [(1, 1)] * 5000)
    )
    assert model_with_duplicates == baseline_model != ToxicityModel()


def test_long_run_of_opening_quotes_is_scanned_in_one_pass():
    opening_quotes = "«" * 300_000
    assert score_context_window(opening_quotes + "\n", "idiot", "»") == 1
    assert (
        score_context_window(opening_quotes, "idiot", "»")
        == score_context_window("«", "idiot", "»")
        < 1
    )
