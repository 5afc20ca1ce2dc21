"""Word-level language identification with a linear-chain CRF, including for code-switched text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, length

from tripmill.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from tripmill.llm.chain_crf import ChainCrf, LabelledSequences
from tripmill.llm.documents import (
    BLOCK_BYTES,
    map_texts,
    sample_per_label,
    sanitize_text,
)
from tripmill.llm.words import TokenizedTexts, Vocabulary, tokenize_words

UNDETERMINED_LANGUAGE = "und"

FEATURE_BITS = 18
LONGEST_NGRAM, LONGEST_AFFIX = 3, 4
# Maximum number of most frequent words kept in each language's lexicon.
LEXICON_SIZE = 300
# Sequences per training batch, monolingual runs per sequence, and mean words per run.
BATCH_SEQUENCES = 32
SEQUENCE_RUNS = 4
RUN_WORDS = 12

_SPANS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
)
LANGUAGE_RESULT_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "spans": _SPANS_TYPE}
)


@dataclass(frozen=True)
class LanguageTagger:
    """A trained tagger. `languages` is in CRF label order, and `lexicons` holds each language's word hashes."""

    languages: list[str]
    lexicons: list[np.ndarray]
    crf: ChainCrf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        texts_per_language: int = 500,
        chars_per_language: int = 1_000_000,
        batches_per_language: int = 60,
        max_languages: int = 500,
    ) -> LanguageTagger:
        """Train on a sample of the rows that have a non-null `lang` and at least one letter in `text`.

        For each language, up to `texts_per_language` distinct, untruncated texts are sampled by hash, stopping once
        `chars_per_language` is reached. Documents have a single label, so code-switched sequences are synthesized
        by concatenating runs of their words. With no usable rows, the tagger always predicts `UNDETERMINED_LANGUAGE`.
        """
        labelled_df = docs.select(
            col("lang").cast("string").alias("label"), sanitize_text().alias("text")
        )
        labelled_df = labelled_df.filter("label IS NOT NULL")
        label_counts = dict(
            labelled_df.groupBy("label")
            .agg(approx_count_distinct("text"))
            .take(max_languages + 1)
        )
        if len(label_counts) > max_languages:
            raise ValueError(f"there are more than {max_languages} languages")
        preceding_chars = F.sum(length("text")).over(
            Window.partitionBy("label").orderBy("place")
        ) - length("text")
        sample_df = sample_per_label(
            labelled_df, label_counts, texts_per_language
        ).withColumn("before", preceding_chars)
        texts_by_lang = {}
        for row in sorted(
            sample_df.filter(col("before") < chars_per_language).collect()
        ):
            texts_by_lang.setdefault(row.label, []).append(row.text)
        words_by_lang = {
            lang: words
            for lang, texts in texts_by_lang.items()
            if len((words := tokenize_words(texts)).entries)
        }
        lexicons = [_build_lexicon(words) for words in words_by_lang.values()]
        batches = _generate_mixed_language_batches(
            list(words_by_lang.values()),
            lexicons,
            batches_per_language * len(words_by_lang),
        )
        return cls(
            list(words_by_lang),
            lexicons,
            ChainCrf.train(batches, len(words_by_lang), 1 << FEATURE_BITS),
        )

    def identify(self, text: Column | str) -> Column:
        """Return a `LANGUAGE_RESULT_TYPE` column for the full text, based on per-word forward-backward marginals.

        `lang` is the language with the highest expected fraction of words, and `score` is that fraction. Ties are
        broken by code point order. `spans` are the runs of words with the same most likely language, as code point
        offsets. A text that is null or has no letters gets `UNDETERMINED_LANGUAGE`, a score of 0 and no spans.
        """
        lexicons = self.lexicons
        crf = self.crf
        num_languages = len(self.languages)
        label_names = pa.array([*self.languages, UNDETERMINED_LANGUAGE])

        def identify_block(block: pa.Array) -> pa.Array:
            if not num_languages:
                return pa.array(
                    [(UNDETERMINED_LANGUAGE, 0.0, [])] * len(block),
                    LANGUAGE_RESULT_TYPE,
                )
            words = tokenize_words(block.to_pylist())
            scores = sum(
                crf.scores(*group, len(words.vocabulary))
                for group in _extract_features(words.vocabulary, lexicons)
            )
            marginals = crf.marginals(scores, words.entries, words.offsets)
            row_indices = offsets_to_row_indices(words.offsets)
            lengths = np.diff(words.offsets)
            labels = marginals.argmax(axis=1)
            fractions = np.array(
                [np.bincount(row_indices, probs, len(block)) for probs in marginals.T]
            ) / np.maximum(lengths, 1)
            runs = run_offsets(row_indices, labels)
            columns = [
                words.starts[runs[:-1]],
                words.ends[runs[1:] - 1],
                label_names.take(labels[runs[:-1]]),
            ]
            spans = pa.StructArray.from_arrays(columns, fields=_SPANS_TYPE.value_type)
            columns = [
                label_names.take(
                    np.where(lengths > 0, fractions.argmax(axis=0), num_languages)
                ),
                np.minimum(fractions.max(axis=0), 1).round(6),
                pa.ListArray.from_arrays(np.searchsorted(runs, words.offsets), spans),
            ]
            return pa.StructArray.from_arrays(columns, fields=LANGUAGE_RESULT_TYPE)

        return map_texts(
            text,
            identify_block,
            LANGUAGE_RESULT_TYPE,
            BLOCK_BYTES // (1 + num_languages // 8),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and the fields of `identify` for every row, including duplicates and null ids."""
        return docs.select("doc_id", self.identify("text").alias("found")).select(
            "doc_id", "found.*"
        )


def _build_lexicon(words: TokenizedTexts) -> np.ndarray:
    counts = np.bincount(words.entries)
    top_word_ids = np.argsort(-counts, kind="stable")[:LEXICON_SIZE]
    return words.vocabulary.hashes[top_word_ids[counts[top_word_ids] > 1]]


def _extract_features(
    vocabulary: Vocabulary, lexicons: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield arrays of word ids and hashed features for character n-grams, prefixes, suffixes and lexicon matches."""

    def hash_features(values: np.ndarray, template: int) -> np.ndarray:
        return (mix64(values + template) >> 64 - FEATURE_BITS).view(np.int64)

    word_ids = offsets_to_row_indices(vocabulary.offsets)
    positions = np.arange(len(vocabulary.letters))
    is_word_start = positions == vocabulary.offsets[word_ids]
    remaining = vocabulary.offsets[word_ids + 1] - positions
    ngram_hashes = np.zeros(len(positions), np.uint64)
    for size in range(1, max(LONGEST_NGRAM, LONGEST_AFFIX) + 1):
        ngram_hashes = (
            ngram_hashes + np.roll(vocabulary.letters, 1 - size)
        ) * 0x9E3779B97F4A7C15
        masks = [
            (remaining >= size) & (size <= LONGEST_NGRAM),
            is_word_start & (remaining >= size),
            remaining == size,
        ]
        for template, matches in enumerate(map(np.flatnonzero, masks)):
            yield word_ids[matches], hash_features(ngram_hashes[matches], template)
    for label, lexicon in enumerate(lexicons):
        matches = np.flatnonzero(
            np.isin(vocabulary.hashes, lexicon, assume_unique=True)
        )
        yield matches, hash_features(np.zeros(len(matches), np.uint64), label)
        yield matches, hash_features(vocabulary.hashes[matches], label)


def _generate_mixed_language_batches(
    corpora: list[TokenizedTexts], lexicons: list[np.ndarray], num_batches: int
) -> Iterator[LabelledSequences]:
    """Yield batches of sequences built from runs of consecutive words, each run from a random language's sample."""
    rng, feature_tables = np.random.default_rng(0), []
    for words in corpora:
        word_ids, features = map(
            np.concatenate, zip(*_extract_features(words.vocabulary, lexicons))
        )
        feature_tables.append(
            (
                features[np.argsort(word_ids, kind="stable")].astype(np.int32),
                lengths_to_offsets(np.bincount(word_ids)),
            )
        )
    for _ in range(num_batches):
        lengths = rng.geometric(1 / RUN_WORDS, BATCH_SEQUENCES * SEQUENCE_RUNS)
        labels = np.repeat(rng.integers(len(corpora), size=len(lengths)), lengths)
        positions = concat_ranges(rng.integers(1 << 40, size=len(lengths)), lengths)
        word_ids, features = [], []
        for label in np.unique(labels):
            token_indices, (table, offsets) = (
                np.flatnonzero(labels == label),
                feature_tables[label],
            )
            entries = corpora[label].entries[
                positions[token_indices] % len(corpora[label].entries)
            ]
            counts = offsets[entries + 1] - offsets[entries]
            word_ids.append(np.repeat(token_indices, counts))
            features.append(table[concat_ranges(offsets[entries], counts)])
        yield LabelledSequences(
            np.concatenate(word_ids),
            np.concatenate(features),
            labels,
            lengths_to_offsets(lengths)[::SEQUENCE_RUNS],
        )
