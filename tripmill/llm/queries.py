"""Queries that apply the operators to a dataset's `documents` table. Each takes `(spark, data_dir)`."""

from __future__ import annotations

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, size

from tripmill.llm.chunk_dedup import find_exact_duplicates
from tripmill.llm.documents import word_count
from tripmill.llm.jaccard_join import find_jaccard_groups
from tripmill.llm.language_id import LanguageTagger
from tripmill.llm.length_buckets import pack_by_length
from tripmill.llm.mixing import mix_sources
from tripmill.llm.suffix_tree import SuffixTree
from tripmill.llm.toxicity import ToxicityModel
from tripmill.sources.dataset import table_path

TOXICITY_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a dataset table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def held_out(num_folds: int) -> Column:
    """Flag about one in `num_folds` document IDs as held out from training. Null IDs are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def rotating_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through 5, 2, 1."""
    return list(islice(cycle((5, 2, 1)), len(sources)))


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training batches, counting one token per word plus an end-of-document token."""
    return pack_by_length(read_corpus_table(spark, data_dir), word_count() + 1)


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a suffix tree language model trained on 6/7 of them."""
    docs_df = read_corpus_table(spark, data_dir)
    scores_df = SuffixTree.fit(docs_df.filter(~held_out(7))).score(docs_df)
    return scores_df.select(
        "doc_id",
        held_out(7),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    groups_df = find_jaccard_groups(
        read_corpus_table(spark, data_dir), shingle_words=3, threshold=0.9
    )
    return groups_df.select("doc_id", "n_shingles", "component_id", "n_links")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity with a model trained on 3/4 of the `labels` table."""
    docs_df = read_corpus_table(spark, data_dir)
    labels_df = read_corpus_table(spark, data_dir, "labels")
    scores_df = (
        ToxicityModel().fit(docs_df, labels_df.filter(~held_out(4))).score(docs_df)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id",
        held_out(4),
        "score",
        predicted,
        size("hits").cast("bigint").alias("n_hits"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix with `rotating_weights`.

    `shards` is a comma-separated list of the shards that contain those words.
    """
    word_counts_df = read_corpus_table(spark, data_dir).select(
        "doc_id", "source", word_count().alias("words")
    )
    usage_df = mix_sources(word_counts_df, col("words"), rotating_weights).usage()
    shards = array_join(col("shards").cast("array<string>"), ",").alias("shards")
    return usage_df.select(
        "row.doc_id", "size", "source_size", "target", "taken", shards
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and flag the one to keep in each group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir)).drop("row_key")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents with a model trained on 3/4 of them."""
    docs_df = read_corpus_table(spark, data_dir)
    predictions_df = LanguageTagger.fit(docs_df.filter(~held_out(4))).predict(docs_df)
    num_spans = size("spans").cast("bigint").alias("n_spans")
    return predictions_df.select(
        "doc_id", held_out(4), col("lang").alias("lang_pred"), "score", num_spans
    )
