"""Score text toxicity by lexicon matching, tolerating obfuscated spellings and down-weighting quoted terms.

A `LexiconTrie` finds the terms. Each hit is weighted by its context window, and a logistic model converts the sum
and the density of those weights into a probability. Optional labels are used to extend the lexicon, allowlist
harmless words that fuzzy-match a term, and calibrate the model.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
)

from tripmill.llm.documents import map_texts, sample_per_label, select_texts
from tripmill.llm.lexicon_trie import MAX_TERM_LENGTH, LexiconTrie, Term
from tripmill.llm.words import tokenize_words
from tripmill.workspace import materialize

# Common insults in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch clown cretin disgusting dumb dumbass idiot idiots imbecile jerk loser losers moron morons
    pathetic scum scumbag stupid trash vermin worthless
    arschloch dummkopf trottel vollidiot abruti connard crétin imbécile cabrón estúpido gilipollas idiota imbécil
""".split()

# Context words indicating that a term is reported speech, negated or addressed to the reader.
REPORTING_WORDS = {
    "said",
    "says",
    "called",
    "calls",
    "calling",
    "wrote",
    "quoted",
    "word",
    "words",
    "term",
    "slur",
    "insult",
}
NEGATION_WORDS = {
    "not",
    "never",
    "no",
    "isn't",
    "aren't",
    "wasn't",
    "nicht",
    "kein",
    "pas",
}
SECOND_PERSON_WORDS = {
    "you",
    "your",
    "you're",
    "yourself",
    "dich",
    "dein",
    "toi",
    "vous",
    "eres",
}

# Multipliers applied to a hit's base weight of 1.
QUOTED = 0.15
REPORTED = 0.3
NEGATED = 0.3
ADDRESSED = 1.5
PER_EDIT = 0.8
WINDOW_WORDS = 6

# Coefficients of the unfitted model: intercept, summed hit weights, and hit density.
DEFAULT_COEFFICIENTS = (-4.0, 2.5, 0.8)
# Thresholds for learning a term: toxic-to-clean rate ratio, number of toxic texts, and G statistic.
MIN_RATE_RATIO = 10.0
MIN_TOXIC_TEXTS = 3
MIN_EVIDENCE = 25.0
STEM_LENGTHS = range(3, 11)
# Stems of at least this length allow one edit. Shorter ones would fuzzy-match the prefixes of too many ordinary words.
MIN_FUZZY_STEM_LENGTH = 6

_HIT_FIELDS = {
    "start": pa.int64(),
    "end": pa.int64(),
    "word": pa.string(),
    "term": pa.string(),
    "edits": pa.int32(),
}
ASSESSMENT_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "abuse": pa.float64(),
        "n_words": pa.int64(),
        "hits": pa.list_(pa.struct({**_HIT_FIELDS, "weight": pa.float64()})),
    }
)
_OBFUSCATION_CHARS = "0123456789*@$!"
_WINDOW_WORD_PATTERN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
# A match starts at the last opening quote and cannot span another one, which keeps the search linear-time.
_OPEN_QUOTE_PATTERN = re.compile(
    r"""(?:[“„«‘]|(?<![\w.,!?])["'](?=\S))(?:[^"'“„«‘”»’\n]|(?<=\w)['’](?=\w))*\Z"""
)
_CLOSING_QUOTE_PATTERN = re.compile(
    r"""(?:[^"'“”«»’\n]|['’](?=\w))*(?:»|(?<!\s)["'“”’](?!\w))"""
)


def build_fuzzy_terms(words: Sequence[str]) -> tuple[Term, ...]:
    """Build terms with a maximum edit distance of 1 for words of 5 to 8 letters, and 2 for longer words."""
    return tuple(
        Term(word.lower(), (len(word) >= 5) + (len(word) >= 9)) for word in words
    )


def score_context_window(before: str, word: str, after: str) -> float:
    """Return the context weight of a matched word, given the text of the `WINDOW_WORDS` words on either side."""
    words_before = _WINDOW_WORD_PATTERN.findall(before.lower())
    words_after = _WINDOW_WORD_PATTERN.findall(after.lower())
    score = (
        QUOTED
        if _OPEN_QUOTE_PATTERN.search(before + word)
        and _CLOSING_QUOTE_PATTERN.match(after)
        else 1.0
    )
    if not REPORTING_WORDS.isdisjoint(words_before + words_after):
        score *= REPORTED
    if not NEGATION_WORDS.isdisjoint(words_before[-3:]):
        score *= NEGATED
    return (
        ADDRESSED
        if score == 1 and not SECOND_PERSON_WORDS.isdisjoint(words_before + words_after)
        else score
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with a lexicon, a `harmless` allowlist and logistic `coefficients`. Fitting is optional."""

    terms: tuple[Term, ...] = build_fuzzy_terms(INSULTS)
    harmless: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = DEFAULT_COEFFICIENTS

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        per_class: int = 2000,
        max_terms: int = 500,
    ) -> ToxicityModel:
        """Fit to `labels` (`doc_id`, `toxic` 0 or 1), using the full texts of at most `per_class` ids per class.

        Null ids and other label values are ignored. A duplicate id counts once, as toxic if any of its labels is.
        Adds at most `max_terms` terms and allowlists all harmless fuzzy matches in the sample. Returns the model
        unchanged if either class is missing.
        """
        valid_labels = labels.filter(
            "doc_id IS NOT NULL AND toxic IN (0, 1)"
        ).selectExpr("doc_id", "int(toxic) AS label")
        class_counts = dict(
            valid_labels.groupBy("label").agg(count_distinct("doc_id")).collect()
        )
        sampled_labels = broadcast(
            sample_per_label(valid_labels, class_counts, per_class)
        )
        by_id = select_texts(docs).join(sampled_labels, "doc_id").groupBy("doc_id")
        examples = materialize(
            by_id.agg(F.max("text").alias("text"), F.max("label").alias("label"))
        )
        sample_counts = dict(examples.groupBy("label").count().collect())
        if len(sample_counts) < 2:
            return self
        model = replace(self, terms=self.terms + self._learn_terms(examples, max_terms))
        model = replace(
            model, harmless=model.harmless | model._learn_harmless(examples)
        )
        assessments = (
            model._assessed(examples).select("label", "abuse", "n_words").toArrow()
        )
        label, abuse, n_words = (column.to_numpy() for column in assessments.columns)
        sample_weights = np.array(
            [class_counts[0] / sample_counts[0], class_counts[1] / sample_counts[1]]
        )[label]
        fitted = _fit_logistic(
            _build_features(abuse, n_words),
            label,
            sample_weights / sample_weights.mean(),
            self.coefficients,
        )
        return replace(model, coefficients=tuple(fitted.round(6).tolist()))

    def assess(self, text: Column | str) -> Column:
        """Score the full text into an `ASSESSMENT_TYPE` struct: `score` is 0 to 1, and `hits` weights sum to `abuse`."""
        trie = LexiconTrie(self.terms)
        allowlist = self.harmless
        coefficients = np.array(self.coefficients)

        def assess_batch(batch: pa.Array) -> pa.Array:
            texts = batch.to_pylist()
            tokens = tokenize_words(texts, _OBFUSCATION_CHARS)
            term_ids, edits = trie.match(tokens.vocabulary)
            matched_words = {
                vocab_id: tokens.vocabulary.word(vocab_id)
                for vocab_id in np.flatnonzero(term_ids >= 0).tolist()
            }
            term_ids[
                [
                    vocab_id
                    for vocab_id, word in matched_words.items()
                    if word in allowlist
                ]
            ] = -1
            hit_positions = np.flatnonzero(term_ids[tokens.entries] >= 0)
            hits = [[] for _ in texts]
            abuse = np.zeros(len(texts))
            for pos, row in zip(
                hit_positions.tolist(),
                (np.searchsorted(tokens.offsets, hit_positions, "right") - 1).tolist(),
            ):
                text, vocab_id, start, end = (
                    texts[row],
                    tokens.entries[pos],
                    tokens.starts[pos],
                    tokens.ends[pos],
                )
                before = pos - WINDOW_WORDS - 1
                after = pos + WINDOW_WORDS + 1
                left = tokens.ends[before] if before >= tokens.offsets[row] else 0
                right = (
                    tokens.starts[after]
                    if after < tokens.offsets[row + 1]
                    else len(text)
                )
                weight = (
                    score_context_window(
                        text[left:start], text[start:end], text[end:right]
                    )
                    * PER_EDIT ** edits[vocab_id]
                )
                hits[row].append(
                    (
                        start,
                        end,
                        matched_words[vocab_id],
                        trie.terms[term_ids[vocab_id]].text,
                        edits[vocab_id],
                        weight,
                    )
                )
                abuse[row] += weight
            n_words = np.diff(tokens.offsets)
            scores = _sigmoid(_build_features(abuse, n_words) @ coefficients)
            return pa.array(zip(scores, abuse, n_words, hits), ASSESSMENT_TYPE)

        return map_texts(text, assess_batch, ASSESSMENT_TYPE)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and the fields of `assess` for every row, including duplicates and null ids.

        A null or empty text gets the same baseline score as any other text with no hits.
        """
        return docs.select("doc_id", self.assess("text").alias("found")).select(
            "doc_id", "found.*"
        )

    def _assessed(self, examples: DataFrame) -> DataFrame:
        return examples.withColumn("found", self.assess("text")).select(
            "doc_id", "label", "found.*"
        )

    def _learn_terms(self, examples: DataFrame, max_terms: int) -> tuple[Term, ...]:
        """Greedily select the words and stems that best predict the toxic examples.

        Each term matched in an example halves that example's weight for later terms. Otherwise every rare word in
        a toxic text with a few near-duplicates would become a term.
        """
        candidates, toxic_share = _find_candidate_terms(examples, 20 * max_terms)
        existing_matches = (
            self._assessed(examples)
            .filter("label = 1")
            .selectExpr("doc_id", "size(array_distinct(hits.term))")
        )
        doc_ids, match_counts = (
            column.to_numpy()
            for column in existing_matches.toArrow().sort_by("doc_id").columns
        )
        postings = candidates["uses"].combine_chunks()
        term_indices = postings.value_parent_indices().to_numpy()
        counts = postings.flatten().field("count").to_numpy()
        doc_indices = np.searchsorted(
            doc_ids, postings.flatten().field("doc_id").to_numpy()
        )
        clean_counts = candidates["clean"].to_numpy()
        doc_weights = 0.5**match_counts
        selected = []
        while len(selected) < min(max_terms, len(candidates)):
            g_scores = _g_statistic(
                np.bincount(term_indices, counts * doc_weights[doc_indices]),
                clean_counts,
                toxic_share,
            )
            g_scores[selected] = 0
            if g_scores.max() < MIN_EVIDENCE:
                break
            selected.append(int(g_scores.argmax()))
            doc_weights[doc_indices[term_indices == selected[-1]]] /= 2
        return tuple(
            _parse_learned_term(candidates["term"][index].as_py()) for index in selected
        )

    def _learn_harmless(self, examples: DataFrame) -> frozenset[str]:
        """Return the fuzzy-matched words whose rate in toxic examples is under three times their rate in clean ones."""
        toxic_share = examples.agg(avg("label")).first()[0]
        fuzzy_match = explode(
            expr("array_distinct(filter(hits, hit -> hit.edits > 0).word)")
        ).alias("word")
        by_word = self._assessed(examples).select("label", fuzzy_match).groupBy("word")
        word_counts = by_word.agg(
            count_if(expr("label = 0")).alias("clean"), F.sum("label").alias("toxic")
        )
        harmless = word_counts.filter(
            col("toxic") / toxic_share < 3 * col("clean") / (1 - toxic_share)
        )
        return frozenset(row.word for row in harmless.select("word").collect())


def _parse_learned_term(text: str) -> Term:
    """Parse a word, or a stem marked by a trailing '-', into a `Term`."""
    if text[-1] != "-":
        return build_fuzzy_terms([text])[0]
    return Term(text[:-1], int(len(text[:-1]) >= MIN_FUZZY_STEM_LENGTH), stem=True)


def _find_candidate_terms(
    examples: DataFrame, max_candidates: int
) -> tuple[pa.Table, float]:
    """Return the words and stems overrepresented in toxic examples, and the toxic share of all word occurrences.

    Stems have a trailing '-'. Each distinct word in a text counts as one occurrence. The `uses` column lists a
    term's occurrence count per toxic example, capped at three.
    """
    stem_exprs = [
        f"if(length(word) >= {length}, left(word, {length}) || '-', NULL)"
        for length in STEM_LENGTHS
    ]
    term_expr = f"explode(array(word, {', '.join(stem_exprs)})) AS term"
    words = array_distinct(regexp_extract_all(lower("text"), lit(r"[\pL\pM]+"), 0))
    doc_words = examples.select("doc_id", "label", explode(words).alias("word"))
    word_counts = materialize(
        doc_words.groupBy("word").agg(
            expr("sum(label) AS toxic"), expr("sum(1 - label) AS clean")
        )
    )
    toxic_total, clean_total = word_counts.selectExpr(
        "zeroifnull(sum(toxic)) + 1", "zeroifnull(sum(clean)) + 1"
    ).first()
    sort_order = [desc("toxic"), F.length("term").desc(), asc("term")]
    top_terms = (
        word_counts.selectExpr(term_expr, "toxic", "clean")
        .filter(F.length("term") <= MAX_TERM_LENGTH)
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            col("toxic")
            >= greatest(
                lit(MIN_TOXIC_TEXTS),
                MIN_RATE_RATIO * col("clean") * toxic_total / clean_total,
            )
        )
        .orderBy(*sort_order)
        .limit(max_candidates)
    )
    candidates = (
        doc_words.filter("label = 1")
        .selectExpr("doc_id", term_expr)
        .join(broadcast(top_terms), "term")
        .groupBy("term", "toxic", "clean", "doc_id")
        .agg(least(count("*"), lit(3)).alias("count"))
        .groupBy("term", "toxic", "clean")
        .agg(sort_array(collect_list(struct("doc_id", "count"))).alias("uses"))
        .filter(size("uses") >= MIN_TOXIC_TEXTS)
    )
    return candidates.orderBy(*sort_order).toArrow(), toxic_total / (
        toxic_total + clean_total
    )


def _g_statistic(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, toxic_share: float
) -> np.ndarray:
    """Compute each term's one-sided G statistic against the expected `toxic_share`; 0 if its share is lower."""
    total = toxic_counts + clean_counts
    cells = (
        (toxic_counts, total * toxic_share),
        (clean_counts, total * (1 - toxic_share)),
    )
    statistic = 2 * sum(
        observed * np.log(np.maximum(observed, 1e-9) / expected)
        for observed, expected in cells
    )
    return np.where(toxic_counts > total * toxic_share, statistic, 0)


def _build_features(abuse: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the features: intercept, log abuse, and log density per 100 words (smoothed for short texts)."""
    return np.column_stack(
        [np.ones(len(abuse)), np.log1p(abuse), np.log1p(100 * abuse / (n_words + 10))]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    prior: Sequence[float],
) -> np.ndarray:
    """Fit a weighted logistic regression by clipped Newton steps, with a unit normal prior centred on `prior`."""
    coefficients = np.array(prior)
    for _ in range(200):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - labels)) + coefficients - prior
        hessian = (features.T * weights * probs * (1 - probs)) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, 4 * np.linalg.norm(step))
    return coefficients
