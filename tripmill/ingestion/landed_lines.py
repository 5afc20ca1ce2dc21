"""Profile and cast raw CSV from a landing table that stores each line with its file name and header.

Columns are resolved from each line's own header, so a single query plan handles any number of layouts.
The landing format does not allow commas or quotes inside a field.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    lower,
    posexplode,
    replace,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tripmill.functions.casts import safe_cast
from tripmill.functions.inference import narrowest_type, text_evidence
from tripmill.functions.names import quoted, sql_text
from tripmill.ingestion.aliases import TRIP_ALIASES
from tripmill.operators.columns import with_computed_columns
from tripmill.sinks.tables import replace_table
from tripmill.sources.dataset import YELLOW_COLUMNS, read_table
from tripmill.workspace import Workspace, materialize


def canonicalize_lines(
    lines: DataFrame,
    aliases: Mapping[str, Sequence[str]] = TRIP_ALIASES,
    pass_through: Sequence[str] = (),
) -> DataFrame:
    """Return `line_id` and each canonical column as a string, read from the first of its aliases found in the header.

    A `pass_through` column keeps its original name, and is null in files where it was already used as an alias.
    """
    alias_indices = _resolve_alias_indices(aliases.values())
    pass_through_indices = _resolve_alias_indices([name] for name in pass_through)
    unused_indices = transform(
        pass_through_indices,
        lambda index: when(~array_contains(alias_indices, index), index),
    )
    return _select_fields(
        lines, [*aliases, *pass_through], concat(alias_indices, unused_indices)
    ).drop("file_name")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return the non-empty value count and the narrowest compatible type for each column of each file."""
    split_df = with_computed_columns(
        lines, fields=_split_data_line(), names=_split_csv_line(col("header_line"))
    )
    split_df = split_df.withColumn(
        "fields", when(size("fields") == size("names"), col("fields"))
    )
    cells_df = split_df.select(
        "file_name", "fields", posexplode("names").alias("index", "column_name")
    ).selectExpr(
        "file_name",
        "index + 1 AS column_no",
        "column_name",
        "nullif(get(fields, index), '') AS text",
    )
    return cells_df.groupBy("file_name", "column_no", "column_name").agg(
        narrowest_type(text_evidence(col("text"))).alias("inferred_type"),
        count("text").alias("filled_values"),
    )


def cast_lines(lines: DataFrame, columns: str, strict: bool = False) -> DataFrame:
    """Return `line_id`, `file_name`, the typed `columns`, and a `failures` array of fields that failed to cast.

    A failed cast produces null, or fails the job if `strict` is set. Whitespace is not trimmed.
    """
    schema = StructType.fromDDL(columns)
    raw_columns = {name: f"_{name}_text" for name in schema.names}
    raw_df = _select_fields(
        lines,
        list(raw_columns.values()),
        _resolve_alias_indices([name.lower()] for name in schema.names),
    )
    typed_df = raw_df.withColumns(
        {
            field.name: safe_cast(
                col(raw_columns[field.name]), StringType(), field.dataType, strict
            )
            for field in schema
        }
    )
    failures_sql = ", ".join(
        _cast_failure_sql(field, raw_columns[field.name]) for field in schema
    )
    return typed_df.selectExpr(
        "line_id",
        "file_name",
        *schema.names,
        f"array_compact(array({failures_sql})) AS failures",
    )


def explode_cast_failures(typed_df: DataFrame) -> DataFrame:
    """Return one row per field that `cast_lines` failed to cast."""
    failures_df = typed_df.select("line_id", "file_name", inline("failures"))
    return failures_df.select(
        "line_id", "column_name", "file_name", "wanted_type", "raw_text"
    )


def normalize_column_aliases(
    spark: SparkSession,
    data_dir: str,
    *,
    pass_through: Sequence[str] = ("airport_fee", "total_amounts"),
) -> DataFrame:
    """Map the landed lines from all sources to the 20 canonical columns, followed by the `pass_through` columns."""
    return canonicalize_lines(
        read_table(spark, data_dir, "trip_csv_lines"), pass_through=pass_through
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landed file's column types from all of its values, to detect schema drift before loading."""
    return infer_column_types(read_table(spark, data_dir, "trip_csv_lines"))


def safe_cast_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    namespace: str | None = None,
) -> DataFrame:
    """Write the landed yellow taxi lines with their declared types, and return the values that failed to cast."""
    lines = read_table(spark, data_dir, "trip_csv_lines").filter(
        col("file_name").startswith("yellow_")
    )
    typed_df = cast_lines(lines, YELLOW_COLUMNS, strict)
    return explode_cast_failures(
        replace_table(typed_df, Workspace(spark, namespace).table("typed_yellow_lines"))
    )


def _split_csv_line(line: Column) -> Column:
    return split(replace(line, lit('"')), ",")


def _split_data_line() -> Column:
    return when(col("data_line") != "", _split_csv_line(col("data_line")))


def _select_fields(
    lines: DataFrame, columns: Sequence[str], places: Column
) -> DataFrame:
    """Select `line_id`, `file_name` and the raw `columns` from non-empty lines whose field count matches their header.

    `places` is an array expression over `names` (the lowercase header fields) that gives each column's index
    in the line. It is evaluated once per distinct header.
    """
    headers_df = (
        lines.select("header_line")
        .distinct()
        .withColumn("names", _split_csv_line(lower("header_line")))
    )
    layouts_df = headers_df.select(
        "header_line", size("names").alias("width"), places.alias("places")
    )
    split_df = with_computed_columns(
        lines.join(materialize(layouts_df), "header_line"), fields=_split_data_line()
    )
    selected_df = split_df.filter("size(fields) = width").selectExpr(
        "line_id",
        "file_name",
        "transform(places, place -> nullif(get(fields, place), '')) AS picked",
    )
    column_exprs = (
        f"picked[{index}] AS {quoted(name)}" for index, name in enumerate(columns)
    )
    return selected_df.selectExpr("line_id", "file_name", *column_exprs)


def _resolve_alias_indices(alias_lists: Iterable[Sequence[str]]) -> Column:
    """For each alias list, return the index in `names` of the first alias that is present, or -1 if none is."""
    arrays_sql = ", ".join(
        f"array({', '.join(map(sql_text, candidates))})" for candidates in alias_lists
    )
    first_match_sql = "aggregate(candidates, 0, (found, name) -> if(found > 0, found, int(array_position(names, name))))"
    return expr(
        f"transform(CAST(array({arrays_sql}) AS array<array<string>>), candidates -> {first_match_sql} - 1)"
    )


def _cast_failure_sql(field: StructField, text: str) -> str:
    name = sql_text(field.name.lower())
    target_type = sql_text(field.dataType.simpleString().removesuffix("_ntz"))
    details = f"struct({name} AS column_name, {target_type} AS wanted_type, {quoted(text)} AS raw_text)"
    return f"if({quoted(text)} IS NOT NULL AND {quoted(field.name)} IS NULL, {details}, NULL)"
