"""Pipeline that turns a dataset's raw `documents` table into training batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill.llm import stages
from tripmill.llm.queries import read_corpus_table
from tripmill.workspace import materialize

STAGES = [
    ("language_id", stages.keep_identified_languages),
    ("exact_dedup", stages.drop_exact_duplicates),
    ("near_dedup", stages.drop_near_duplicates),
    ("mixing", stages.mix_to_weights),
    ("packing", stages.pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the `STAGES` in order, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
