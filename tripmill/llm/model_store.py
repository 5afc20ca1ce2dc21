"""Persist fitted models as Parquet tables so they can be reused across runs and corpora.

Each model directory contains a table that identifies the model type. That table is written last and atomically, so
an interrupted save never leaves a loadable model. No pickles are stored, so loading cannot execute code from the
directory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tripmill.filesystem import escape_glob, exists
from tripmill.llm.chain_crf import ChainCrf
from tripmill.llm.language_id import FEATURE_BITS, LanguageTagger
from tripmill.llm.lexicon_trie import Term
from tripmill.llm.suffix_tree import (
    PER_ROW_PAGE_CHECK_OPTIONS,
    TrunkContexts,
    SuffixTree,
)
from tripmill.llm.toxicity import ToxicityModel
from tripmill.sinks.files import write_if_absent

Model = LanguageTagger | ToxicityModel | SuffixTree

_LANGUAGES_SCHEMA = "label int, language string, lexicon binary, weights binary, transitions array<double>"
_LEXICON_SCHEMA = "terms array<struct<text: string, edits: int, stem: boolean>>, harmless array<string>, coefficients array<double>"
_NODE_COLUMNS = ("parents", "depths", "totals", "weights")


def save_model(spark: SparkSession, model: Model, model_dir: str) -> None:
    """Write `model` to `model_dir`. Raise `FileExistsError` without modifying the directory if it already exists."""
    if exists(spark, model_dir):
        raise FileExistsError(f"{model_dir} exists already")
    if isinstance(model, LanguageTagger):
        columns = {
            "label": range(len(model.languages)),
            "language": model.languages,
            "lexicon": [lexicon.astype("<u8").tobytes() for lexicon in model.lexicons],
            "weights": [
                weights.astype("<f4").tobytes() for weights in model.crf.weights
            ],
            "transitions": pa.array(
                model.crf.transitions.tolist(), pa.list_(pa.float64())
            ),
        }
        write_if_absent(
            spark.createDataFrame(pa.table(columns), _LANGUAGES_SCHEMA),
            f"{model_dir}/languages",
        )
    elif isinstance(model, ToxicityModel):
        row = (
            [tuple(term) for term in model.terms],
            sorted(model.harmless),
            list(map(float, model.coefficients)),
        )
        write_if_absent(
            spark.createDataFrame([row], _LEXICON_SCHEMA), f"{model_dir}/lexicon"
        )
    else:
        model.counts.write.options(**PER_ROW_PAGE_CHECK_OPTIONS).parquet(
            f"{model_dir}/counts"
        )
        write_if_absent(
            spark.createDataFrame(_contexts_to_table(model.contexts)),
            f"{model_dir}/contexts",
        )


def load_model(spark: SparkSession, model_dir: str) -> Model:
    """Load a model written by `save_model`. Suffix tree counts are read lazily from `model_dir` at scoring time."""

    def read_table(name: str) -> pa.Table:
        return spark.read.parquet(escape_glob(f"{model_dir}/{name}")).toArrow()

    if exists(spark, f"{model_dir}/languages"):
        return _build_language_tagger(
            read_table("languages").sort_by("label").to_pydict()
        )
    if exists(spark, f"{model_dir}/lexicon"):
        (row,) = read_table("lexicon").to_pylist()
        terms = tuple(Term(**term) for term in row["terms"])
        return ToxicityModel(
            terms, frozenset(row["harmless"]), tuple(row["coefficients"])
        )
    if exists(spark, f"{model_dir}/contexts"):
        counts_df = spark.read.parquet(escape_glob(f"{model_dir}/counts"))
        return SuffixTree(
            _contexts_from_table(read_table("contexts").sort_by("node")), counts_df
        )
    raise FileNotFoundError(f"{model_dir} holds no complete model")


def _build_language_tagger(columns: dict[str, list]) -> LanguageTagger:
    num_languages = len(columns["language"])
    weights = np.frombuffer(b"".join(columns["weights"]), "<f4").reshape(
        num_languages, 1 << FEATURE_BITS
    )
    crf = ChainCrf(
        weights, np.reshape(columns["transitions"], (num_languages, num_languages))
    )
    return LanguageTagger(
        columns["language"],
        [np.frombuffer(lexicon, "<u8") for lexicon in columns["lexicon"]],
        crf,
    )


def _contexts_to_table(contexts: TrunkContexts) -> pa.Table:
    num_nodes = len(contexts.keys)
    return pa.table(
        {
            "node": np.arange(num_nodes),
            "keys": contexts.keys.view(np.int64),
            **{name: getattr(contexts, name) for name in _NODE_COLUMNS},
            "shards": np.full(num_nodes, contexts.shards),
            "max_depth": np.full(num_nodes, contexts.max_depth),
            "vocabulary_size": np.full(num_nodes, contexts.vocabulary_size),
        }
    )


def _contexts_from_table(nodes: pa.Table) -> TrunkContexts:
    return TrunkContexts(
        keys=nodes["keys"].to_numpy().view(np.uint64),
        **{name: nodes[name].to_numpy() for name in _NODE_COLUMNS},
        shards=nodes["shards"][0].as_py(),
        # A tree saved without `max_depth` has no branches below the trunk, so fall back to the last node's depth.
        max_depth=(
            nodes["max_depth"][0].as_py()
            if "max_depth" in nodes.column_names
            else nodes["depths"][-1].as_py()
        ),
        vocabulary_size=nodes["vocabulary_size"][0].as_py(),
    )
