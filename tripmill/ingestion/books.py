"""Load recorded responses from a key-based lookup API into a books table and its child tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    explode,
    expr,
    lit,
    posexplode,
    split,
    when,
)
from pyspark.sql.types import StructType

from tripmill.functions.json_values import (
    elements,
    get_variant_field,
    variant_to_map,
    parse_json_strict,
    cast_variant,
)
from tripmill.functions.names import table_name
from tripmill.operators.columns import create_empty_dataframe, union_all
from tripmill.operators.json_tables import SEPARATOR, infer_tables, normalize_records
from tripmill.operators.keyed import first_per_key
from tripmill.session import run_concurrently
from tripmill.sinks.tables import replace_table
from tripmill.sources.dataset import read_table
from tripmill.workspace import Workspace, checkpoint

BOOKS_TABLE = "books"

# JSON paths of a record's scalar fields (with their types) and of its array fields.
BOOK_FIELDS = {
    ("title",): "string",
    ("number_of_pages",): "bigint",
    ("publish_date",): "string",
    ("notes",): "string",
    ("cover", "small"): "string",
    ("cover", "large"): "string",
}
BOOK_LIST_PATHS = (
    ("authors",),
    ("publishers",),
    ("subjects",),
    ("identifiers", "isbn_13"),
)


def get_latest_records(responses: DataFrame) -> DataFrame:
    """Return one row per requested `bibkey`, with the `record` and `request_id` of its latest valid response.

    Both are null if no request for that key returned a JSON object for it.
    """
    requested_df = responses.withColumn("answers", _parse_response_body()).select(
        "request_id", "answers", explode(split("bibkeys", ",")).alias("bibkey")
    )
    lookup_df = requested_df.filter("bibkey != ''").select(
        "bibkey", "request_id", expr("answers[bibkey]").alias("record")
    )
    candidates_df = lookup_df.withColumn(
        "request_id", when(variant_to_map(col("record")).isNotNull(), col("request_id"))
    )
    latest_df = first_per_key(
        candidates_df, ["bibkey"], [desc_nulls_last("request_id")]
    )
    return latest_df.withColumn(
        "record", when(col("request_id").isNotNull(), col("record"))
    )


def flatten_book_records(records: DataFrame) -> DataFrame:
    """Flatten each record's scalar fields into columns. Missing or wrongly typed fields become null."""
    record = col("record")
    fields = [
        cast_variant(get_variant_field(record, *path), data_type).alias(
            SEPARATOR.join(path)
        )
        for path, data_type in BOOK_FIELDS.items()
    ]
    return records.select("bibkey", "request_id", *fields)


def explode_child_rows(records: DataFrame, path: tuple[str, ...]) -> DataFrame:
    """Explode the array at `path` into rows, with `name` and `url` for objects and `text_value` for strings."""
    exploded = posexplode(elements(get_variant_field(col("record"), *path))).alias(
        "list_index", "element"
    )
    element = col("element")
    return records.select("bibkey", exploded).select(
        "bibkey",
        "list_index",
        *(
            cast_variant(get_variant_field(element, name), "string").alias(name)
            for name in ("name", "url")
        ),
        cast_variant(element, "string").alias("text_value"),
    )


def replace_child_tables(responses: DataFrame, namespace: str) -> dict[str, DataFrame]:
    """Overwrite one child table per array field of the latest records, and return the tables by name."""
    records = checkpoint(get_latest_records(responses).filter("request_id IS NOT NULL"))
    child_tables = {
        SEPARATOR.join((BOOKS_TABLE, *path)): explode_child_rows(records, path)
        for path in BOOK_LIST_PATHS
    }
    return _replace_tables(responses.sparkSession, child_tables, namespace)


def replace_inferred_tables(
    responses: DataFrame, namespace: str
) -> dict[str, DataFrame]:
    """Write the latest records to tables with inferred schemas, so that new API fields are not lost."""
    tables = normalize_records(
        get_latest_records(responses), "record", BOOKS_TABLE, key="bibkey"
    )
    return _replace_tables(responses.sparkSession, tables, namespace)


def load_book_records(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Overwrite the books table with one flattened row per `bibkey`."""
    records = get_latest_records(read_table(spark, data_dir, "book_responses"))
    return replace_table(
        flatten_book_records(records), Workspace(spark, namespace).table(BOOKS_TABLE)
    )


def book_child_rows(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Write the array fields of the book records to child tables, and return the union of their rows."""
    responses = read_table(spark, data_dir, "book_responses")
    child_tables = replace_child_tables(
        responses, Workspace(spark, namespace).namespace
    )
    return union_all(
        df.select(lit(name).alias("child_table"), "*")
        for name, df in child_tables.items()
    )


def infer_json_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the tables, columns and types needed to store every book record ever received."""
    records = read_table(spark, data_dir, "book_responses").select(
        explode(_parse_response_body()).alias("bibkey", "record")
    )
    return infer_tables(records, "record", BOOKS_TABLE)


def load_inferred_book_tables(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Load the book records using schema inference, and return each table's columns and row count."""
    responses = read_table(spark, data_dir, "book_responses")
    tables = replace_inferred_tables(responses, Workspace(spark, namespace).namespace)
    summary_df = create_empty_dataframe(
        spark, StructType.fromDDL("table_name string, columns string, row_count bigint")
    )
    for name, df in tables.items():
        summary_df = summary_df.union(
            df.agg(lit(name), lit(",".join(df.columns)), count("*"))
        )
    return summary_df


def _replace_tables(
    spark: SparkSession, tables: dict[str, DataFrame], namespace: str
) -> dict[str, DataFrame]:
    write_tasks = [
        partial(replace_table, df, f"{namespace}.{table_name(name)}")
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def _parse_response_body() -> Column:
    return parse_json_strict(col("body"), "map<string,variant>")
