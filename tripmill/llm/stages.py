"""Pipeline stages that turn raw documents into training batches.

Each stage takes `(spark, docs_df, data_dir)`, depends only on `docs_df`, and returns an empty result for empty input.
All stages except the last return input rows with all columns preserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill.llm.chunk_dedup import find_exact_duplicates
from tripmill.llm.documents import filter_by_decisions, word_count
from tripmill.llm.jaccard_join import find_jaccard_groups
from tripmill.llm.language_id import LanguageTagger
from tripmill.llm.length_buckets import pack_by_length
from tripmill.llm.mixing import mix_sources
from tripmill.llm.queries import rotating_weights

MIN_LANGUAGE_SHARE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents with at least half of their words in a single language that appears in the `lang` column.

    A row's own `lang` may be null or incorrect. Rows whose text is null or has no letters are dropped, and
    duplicate rows are preserved.
    """
    return docs_df.filter(
        LanguageTagger.fit(docs_df).identify("text")["score"] >= MIN_LANGUAGE_SHARE
    )


def drop_exact_duplicates(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest ID."""
    return filter_by_decisions(docs_df, find_exact_duplicates(docs_df))


def drop_near_duplicates(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each group linked by Jaccard similarity >= 0.8 on five-word shingles.

    Texts with no words never match and are kept, but rows with the same ID and text are still deduplicated.
    """
    return filter_by_decisions(
        docs_df, find_jaccard_groups(docs_df, shingle_words=5, threshold=0.8)
    )


def mix_to_weights(spark: SparkSession, docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Resample whole documents, each up to three times, so that per-source word counts follow `rotating_weights`.

    The output consists of randomly shuffled shards, one per partition. A null source is treated as its own source,
    and texts with no words are dropped.
    """
    return mix_sources(docs_df, word_count(), rotating_weights).documents()


def pack_into_batches(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> DataFrame:
    """Pack each row's words plus an end-of-document token into batches. See `pack_by_length` for the output schema."""
    return pack_by_length(docs_df, word_count() + 1)
