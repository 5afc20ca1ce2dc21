"""Shared helpers for document tables: text sanitization, row keys, sampling and block-wise processing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    create_map,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tripmill.functions.names import quoted
from tripmill.operators.keyed import first_per_key

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

# Python workers process this much text at a time (or a single longer text), and need about 40x that in memory.
BLOCK_BYTES = 4 << 20


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def word_count(text: Column | str = "text") -> Column:
    """Count the words in the text, delimited by ASCII whitespace."""
    return regexp_count(sanitize_text(text), lit(f"[^{ASCII_WHITESPACE}]+")).cast(
        "bigint"
    )


def row_key() -> Column:
    """Return a short, non-null key that is shared by rows with the same `doc_id` and `text`."""
    return concat_ws(
        ":", col("doc_id").cast("bigint"), xxhash64(col("text").cast("string"))
    )


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `extra_cols` and a sanitized, non-null `text`."""
    return docs.select(
        col("doc_id").cast("bigint"), *extra_cols, sanitize_text().alias("text")
    )


def row_as_struct(rows: DataFrame) -> Column:
    """Pack all columns into a struct named `row`, to avoid name collisions with temporary columns."""
    return struct(*map(quoted, rows.columns)).alias("row")


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all its columns, for each `row_key` marked `kept` in `decisions`."""
    keyed = docs.select(row_key().alias("row_key"), row_as_struct(docs))
    deduped = first_per_key(
        keyed, ["row_key"], [to_json(col("row").dropFields("text"))]
    )
    return deduped.join(
        decisions.where("kept").select("row_key"), "row_key", "left_semi"
    ).select("row.*")


def sample_per_label(examples: DataFrame, totals: dict, size: int) -> DataFrame:
    """Sample up to `size` distinct rows per `label` by hash, numbering them from 1 in the `place` column.

    `totals` holds the approximate distinct row count per label, which lets the scan pre-filter to about twice the
    rows needed. Duplicates share a hash, so including them in the counts could leave a label with no rows.
    """
    unit_hash = xxhash64(*examples.columns) / 2.0**64 + 0.5
    fractions = create_map(
        *(
            lit(item)
            for label, total in totals.items()
            for item in (label, 2 * size / total)
        )
    )
    candidates = examples.where(
        unit_hash <= fractions[col("label")] if totals else lit(False)
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("label").orderBy(unit_hash))
    return candidates.withColumn("place", row_number).where(col("place") <= size)


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about `BLOCK_BYTES` of `text`, without splitting any individual text."""
    for batch in batches:
        for start, end in _iter_block_bounds(batch["text"], BLOCK_BYTES):
            yield batch[start:end]


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to blocks of whole texts in an Arrow UDF. It must return one value per text."""

    @arrow_udf(from_arrow_type(return_type))
    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        blocks = [
            func(texts[start:end])
            for start, end in _iter_block_bounds(texts, block_bytes)
        ]
        return pa.chunked_array(blocks, return_type).combine_chunks()

    return apply_in_blocks(sanitize_text(text))


def _iter_block_bounds(texts: pa.Array, block_bytes: int) -> Iterator[tuple[int, int]]:
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    total_bytes = lengths.sum()
    split_points = np.linspace(
        0, total_bytes, total_bytes // block_bytes + 1, endpoint=False
    )
    return pairwise(
        sorted({*np.searchsorted(lengths.cumsum(), split_points).tolist(), len(texts)})
    )
