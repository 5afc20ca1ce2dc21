"""Exact deduplication with content-defined chunking, using only Spark SQL functions.

Each text is split at content-defined boundaries and each chunk is hashed to an ID. The text's recipe is the ordered
list of its chunk IDs. Distinct chunks are shuffled once to check for ID collisions. After that check, equal recipes
imply equal texts, so only recipes are grouped and joined.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    decode,
    encode,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    sha2,
    struct,
    substring,
    transform,
    unhex,
)

from tripmill.llm.documents import ASCII_WHITESPACE, row_key, select_texts
from tripmill.workspace import materialize

MIN_CHUNK_BYTES = 512
MAX_CHUNK_BYTES = 8192
# A chunk ends where an n-bit rolling hash of the last n bytes is zero. Highly regular text may have no such boundary
# within the chunk size limits, in which case chunking falls back to the next, smaller window.
WINDOW_BYTES = (10, 8, 6)
_DIGEST_BYTES = 32


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: replace(acc, lit(char)), ASCII_WHITESPACE, text)


def content_defined_chunks(text: Column) -> Column:
    """Split the text's UTF-8 bytes into an array of chunks. An edit changes only the chunks around it.

    Bit i of the rolling hash is a fixed random function of the i-th byte of its window. A zero hash is therefore a
    sequence of byte classes, which a single regular expression can match when the bytes are decoded as Latin-1.
    """
    patterns = [
        f".{{{MIN_CHUNK_BYTES - size},{MAX_CHUNK_BYTES - size}}}?{_chunk_boundary_pattern(size)}"
        for size in WINDOW_BYTES
    ]
    fallback = f".{{1,{MAX_CHUNK_BYTES}}}+"
    chunk_regex = "(?s)" + "|".join(
        [patterns[0], fallback + "(?!.)", *patterns[1:], fallback]
    )
    chunks = regexp_extract_all(
        decode(text.cast("binary"), "ISO-8859-1"), lit(chunk_regex), 0
    )
    return transform(chunks, lambda chunk: encode(chunk, "ISO-8859-1"))


def build_chunk_store(docs: DataFrame, id_bytes: int = 16) -> DataFrame:
    """Return the distinct (`chunk_id`, `chunk`) pairs across all texts, after removing whitespace."""
    chunks = select_texts(docs).select(
        explode(content_defined_chunks(remove_whitespace(col("text")))).alias("chunk")
    )
    return chunks.select(
        _chunk_id(col("chunk"), id_bytes).alias("chunk_id"), "chunk"
    ).distinct()


def find_collision_free_id_bytes(docs: DataFrame, id_bytes: int = 16) -> int:
    """Return the first ID width, doubling from `id_bytes`, at which the chunks of `docs` have no ID collisions."""
    while (
        build_chunk_store(docs, id_bytes)
        .groupBy("chunk_id")
        .count()
        .filter("count > 1")
        .count()
    ):
        if id_bytes >= _DIGEST_BYTES:
            raise RuntimeError("two different chunks have the same SHA-256 digest")
        id_bytes *= 2
    return id_bytes


def build_chunk_recipes(docs: DataFrame, id_bytes: int = 16) -> DataFrame:
    """Return each row's `doc_id`, `row_key`, `n_chars`, and the `recipe` and `text_sha256` of its normalized text."""
    normalized = select_texts(docs, row_key().alias("row_key")).select(
        "doc_id",
        "row_key",
        length("text").alias("n_chars"),
        remove_whitespace(col("text")).alias("bare"),
    )
    recipe = transform(
        content_defined_chunks(col("bare")), lambda chunk: _chunk_id(chunk, id_bytes)
    )
    return normalized.withColumns(
        {"recipe": recipe, "text_sha256": sha2("bare", 256)}
    ).drop("bare")


def find_exact_duplicates(docs: DataFrame, id_bytes: int = 16) -> DataFrame:
    """Group texts that are identical ignoring ASCII whitespace, returning one row per row of `docs`.

    Each group keeps the row with the most code points, breaking ties by smallest ID (nulls last). Exactly one row
    is kept even among identical rows. Null, empty and blank texts form one group, and long texts are not truncated.
    Returns `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256`, and `row_key` for `filter_by_decisions`.
    """
    recipes = build_chunk_recipes(docs, find_collision_free_id_bytes(docs, id_bytes))
    rows = materialize(recipes.withColumn("row_no", monotonically_increasing_id()))
    sort_key = struct(
        -col("n_chars"), col("doc_id").isNull(), "doc_id", "row_key", "row_no"
    )
    # Materialize the groups before joining them back, so that Spark can split a skewed join key.
    groups = materialize(
        rows.groupBy("recipe")
        .agg(F.min(sort_key).alias("best"), count("*").alias("group_size"))
        .selectExpr(
            "recipe", "best.doc_id AS keep_id", "best.row_no AS keep_no", "group_size"
        )
    )
    is_kept = (col("row_no") == col("keep_no")).alias("kept")
    return rows.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256", "row_key"
    )


def _chunk_boundary_pattern(window: int) -> str:
    """Build a regex class per window byte. Each matches one byte of every adjacent pair, so half of any alphabet."""

    def pick_byte(position: int, pair: int) -> int:
        return (
            2 * pair + hashlib.sha256(bytes([window, position, pair])).digest()[0] % 2
        )

    classes = (
        "".join(f"\\x{pick_byte(position, pair):02x}" for pair in range(128))
        for position in range(window)
    )
    return "".join(f"[{members}]" for members in classes)


def _chunk_id(chunk: Column, id_bytes: int) -> Column:
    return unhex(substring(sha2(chunk, 256), 1, 2 * id_bytes))
