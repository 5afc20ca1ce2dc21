"""Small synthetic corpora, and the edge-case rows that every operator must handle."""

import random
import re

import duckdb
import pyarrow as pa

# Added alongside the standard columns to catch collisions with column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "row_key",
    "row_no",
    "kept",
    "size",
    "score",
    "label",
    "found",
    "shard",
    "bucket",
    "total",
    "a.b",
]
DOCUMENT_COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}


def documents(spark, rows, num_partitions=2):
    """Build a DataFrame from (doc_id, text[, lang[, source]]) tuples, adding the `CONFLICTING_COLUMN_NAMES` columns."""
    columns = {
        name: [(*row, None, None)[i] for row in rows]
        for i, name in enumerate(DOCUMENT_COLUMNS)
    }
    table = pa.table(columns, pa.schema(DOCUMENT_COLUMNS))
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["other"] * len(rows), pa.string()))
    return spark.createDataFrame(table).coalesce(num_partitions)


def generate_text(num_words, seed, vocab_size=5000, line_words=12):
    rng = random.Random(seed)
    return "".join(
        f"w{rng.randrange(vocab_size)}"
        + ("\n" if i % line_words == line_words - 1 else " ")
        for i in range(num_words)
    ).strip()


def make_edge_case_rows(first_id=9000):
    """Return rows with null, empty, blank, very long and non-ASCII texts, plus null and duplicate IDs and rows."""
    texts = [
        None,
        "",
        " \t\r\n",
        "One",
        "ÉCOLE École 😀 日本語",
        "x" * 70_000,
        generate_text(30_000, "long"),
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_row = (first_id + 20, "The same row, given twice over")
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (first_id + 20, "Another text under that id"),
        (None, "No id"),
        (None, None),
    ]


def reference_tokenize(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def sort_rows(rows):
    """Return the rows as tuples, sorted in the same order as `collect_sorted_rows`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def fetch_sql_rows(sql, data_dir, **tables):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    for name, table in tables.items():
        connection.register(name, table)
    return sort_rows(connection.sql(sql).fetchall())
