"""Prepare a text corpus: one subcommand per step, each from Parquet to a new folder.

An output folder that exists already is an error, and is left as it is.
"""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tripmill.cli import build_parser, run_command
from tripmill.commands.declaring import Option, command
from tripmill.filesystem import exists
from tripmill.llm.arc_to_warc import convert_arc_files
from tripmill.llm.chunk_dedup import find_exact_duplicates
from tripmill.llm.documents import filter_by_decisions, word_count
from tripmill.llm.jaccard_join import find_jaccard_groups
from tripmill.llm.language_id import LanguageTagger
from tripmill.llm.length_buckets import pack_by_length, token_count
from tripmill.llm.merkle import compute_fingerprints
from tripmill.llm.mixing import mix_sources
from tripmill.llm.model_store import load_model, save_model
from tripmill.llm.secret_scan import scan_secrets
from tripmill.llm.suffix_tree import SuffixTree
from tripmill.llm.toxicity import ToxicityModel

INPUT_OPTION = Option("--input", "Parquet file or folder of documents", required=True)
OUTPUT_OPTION = Option("--output", "new folder for the result", required=True)


def source_weight(assignment: str) -> tuple[str, float]:
    """Parse a `SOURCE=WEIGHT` argument into its source and weight."""
    source, weight = assignment.rsplit("=", 1)
    return source, float(weight)


@command(
    Option("--input", "folder or pattern of ARC files", required=True), OUTPUT_OPTION
)
def convert_archives(spark: SparkSession, args: Namespace) -> bool:
    """Convert ARC files to OUTPUT/warc and list them in OUTPUT/manifest. Exit with status 1 if any is corrupt."""
    if exists(spark, args.output):
        raise FileExistsError(f"{args.output} exists already")
    manifest = convert_arc_files(spark, args.input, f"{args.output}/warc")
    manifest.write.parquet(f"{args.output}/manifest")
    return manifest.filter("damage IS NOT NULL").isEmpty()


@command(INPUT_OPTION, OUTPUT_OPTION)
def fit_languages(spark: SparkSession, args: Namespace) -> None:
    """Train a language identification model on the labels in the lang column, and save it."""
    save_model(spark, LanguageTagger.fit(spark.read.parquet(args.input)), args.output)


@command(
    INPUT_OPTION,
    Option("--labels", "Parquet with doc_id and toxic", required=True),
    OUTPUT_OPTION,
)
def fit_toxicity(spark: SparkSession, args: Namespace) -> None:
    """Learn abusive terms from labelled documents, and save the model."""
    model = ToxicityModel().fit(
        spark.read.parquet(args.input), spark.read.parquet(args.labels)
    )
    save_model(spark, model, args.output)


@command(
    INPUT_OPTION,
    OUTPUT_OPTION,
    Option("--max-depth", "most words in a context", type=int, default=4),
)
def fit_fluency(spark: SparkSession, args: Namespace) -> None:
    """Train a suffix tree language model on all texts, and save it."""
    save_model(
        spark,
        SuffixTree.fit(spark.read.parquet(args.input), args.max_depth),
        args.output,
    )


@command(
    Option("--model", "folder of a saved model", required=True),
    INPUT_OPTION,
    OUTPUT_OPTION,
)
def score(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved model of any kind to every document."""
    model = load_model(spark, args.model)
    docs = spark.read.parquet(args.input)
    (
        model.predict(docs) if isinstance(model, LanguageTagger) else model.score(docs)
    ).write.parquet(args.output)


@command(INPUT_OPTION, OUTPUT_OPTION)
def drop_copies(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate documents that are identical ignoring whitespace."""
    docs = spark.read.parquet(args.input)
    filter_by_decisions(docs, find_exact_duplicates(docs)).write.parquet(args.output)


@command(
    INPUT_OPTION,
    OUTPUT_OPTION,
    Option("--shingle-words", "words in a shingle", type=int, default=5),
    Option(
        "--threshold", "least Jaccard similarity of a link", type=float, default=0.8
    ),
)
def drop_near_copies(spark: SparkSession, args: Namespace) -> None:
    """Keep one document per cluster of near-duplicates, based on the Jaccard similarity of their shingles."""
    docs = spark.read.parquet(args.input)
    filter_by_decisions(
        docs, find_jaccard_groups(docs, args.shingle_words, args.threshold)
    ).write.parquet(args.output)


@command(
    INPUT_OPTION,
    OUTPUT_OPTION,
    Option("--detailed", "also locate edits within paragraphs", action="store_true"),
)
def fingerprint(spark: SparkSession, args: Namespace) -> None:
    """Compute and write each document's Merkle tree."""
    compute_fingerprints(spark.read.parquet(args.input), args.detailed).write.parquet(
        args.output
    )


@command(INPUT_OPTION, OUTPUT_OPTION)
def find_secrets(spark: SparkSession, args: Namespace) -> None:
    """Scan each document for secrets, and write their types and positions."""
    scan_secrets(spark.read.parquet(args.input)).write.parquet(args.output)


@command(
    INPUT_OPTION,
    OUTPUT_OPTION,
    Option(
        "--weights",
        "SOURCE=WEIGHT; other sources are left out",
        required=True,
        nargs="+",
        type=source_weight,
    ),
    Option(
        "--share",
        "size of the mix as a multiple of the corpus",
        type=float,
        default=1.0,
    ),
    Option("--max-epochs", "most times that a source is repeated", type=int, default=3),
    Option("--seed", "seed of the draw", type=int, default=0),
)
def mix(spark: SparkSession, args: Namespace) -> None:
    """Downsample or upsample whole documents so that each source's share of words matches its weight."""
    docs = spark.read.parquet(args.input)
    mixture = mix_sources(
        docs,
        word_count(),
        dict(args.weights),
        args.share,
        args.max_epochs,
        seed=args.seed,
    )
    mixture.documents().write.parquet(args.output)


@command(
    INPUT_OPTION,
    OUTPUT_OPTION,
    Option("--tokenizer", "tokenizer JSON file; without it, words are counted"),
    Option("--max-length", "most tokens in a sequence", type=int, default=2048),
    Option("--buckets", "most lengths to pad to", type=int, default=16),
    Option("--budget", "most tokens in a padded batch", type=int, default=65536),
)
def pack(spark: SparkSession, args: Namespace) -> None:
    """Assign each document's tokens, plus one end-of-sequence token, to batches."""
    n_tokens = token_count("text", args.tokenizer) if args.tokenizer else word_count()
    batches = pack_by_length(
        spark.read.parquet(args.input),
        n_tokens + 1,
        args.max_length,
        args.buckets,
        args.budget,
    )
    batches.write.parquet(args.output)


COMMANDS = (
    convert_archives,
    fit_languages,
    fit_toxicity,
    fit_fluency,
    score,
    drop_copies,
    drop_near_copies,
    fingerprint,
    find_secrets,
    mix,
    pack,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status."""
    return run_command(
        build_parser(COMMANDS, "python -m tripmill.llm", __doc__).parse_args(argv)
    )
