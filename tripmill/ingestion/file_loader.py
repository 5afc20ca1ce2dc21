"""Load CSV, gzip CSV and Parquet trip files that match glob patterns into one typed table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tripmill.filesystem import glob_visible_paths
from tripmill.functions.casts import parse_string
from tripmill.functions.names import quoted
from tripmill.operators.columns import (
    conform_to_schema,
    create_empty_dataframe,
    union_all,
)
from tripmill.session import persisted
from tripmill.sinks.database import DatabaseTable
from tripmill.sinks.tables import append_table
from tripmill.sources.csv_files import Header, group_by_header, scan_lines
from tripmill.sources.dataset import YELLOW_COLUMNS
from tripmill.sources.layouts import list_files
from tripmill.sources.parquet_files import scan_parquet_layouts

log = logging.getLogger(__name__)

# File extensions for each format, matched case-insensitively in this order.
SUFFIXES_BY_FORMAT = {
    "parquet": (".parquet", ".parquet.gzip", ".parquet.gz"),
    "csv": (".csv", ".csv.gz", ".gz"),
}

_REPEATED_HEADER_REASON = "repeated header"


def load_trip_files(
    spark: SparkSession,
    patterns: Sequence[str],
    target: str | DatabaseTable,
    quarantine_table: str,
    columns: str = YELLOW_COLUMNS,
) -> None:
    """Append each matching file to a catalog or database table, once per pattern it matches.

    The table is created if it does not exist. File columns are matched to the declared `columns` by name,
    ignoring case; missing columns are null and extra columns are ignored. A CSV line is written to
    `quarantine_table` instead, with its file name and rejection reason, if its field count differs from its
    header's, a field cannot be cast to its declared type, or it repeats the header. Only empty lines are skipped.
    """
    schema = StructType.fromDDL(columns)
    files_by_format = _list_files_by_format(spark, patterns)
    parquet_dfs = [
        conform_to_schema(df, schema)
        for df in scan_parquet_layouts(files_by_format["parquet"])
    ]
    csv_dfs = [
        _align_fields_to_schema(scan_lines(spark, header, files), header, schema)
        for header, files in group_by_header(files_by_format["csv"]).items()
    ]
    if not csv_dfs:
        _append_to_target(
            union_all(parquet_dfs or [create_empty_dataframe(spark, schema)]), target
        )
        return
    # Parsing is the expensive step, so persist the result and reuse it for both writes.
    with persisted(_cast_lines(union_all(csv_dfs), schema)) as lines:
        append_table(_get_rejected_lines(lines).hint("rebalance"), quarantine_table)
        _append_to_target(
            union_all(
                [*parquet_dfs, lines.filter("_refusal IS NULL").drop("_refusal")]
            ),
            target,
        )


def _list_files_by_format(
    spark: SparkSession, patterns: Sequence[str]
) -> dict[str, DataFrame]:
    matches = [glob_visible_paths(spark, pattern) for pattern in patterns]
    if not any(matches):
        raise FileNotFoundError(f"no file matches any of {list(patterns)}")
    for pattern, paths in zip(patterns, matches):
        if not paths:
            log.warning("no file matches %s", pattern)
    return {
        file_format: union_all(
            list_files(
                spark, [path for path in paths if _detect_format(path) == file_format]
            )
            for paths in matches
        )
        for file_format in SUFFIXES_BY_FORMAT
    }


def _detect_format(path: str) -> str:
    for file_format, suffixes in SUFFIXES_BY_FORMAT.items():
        if path.lower().endswith(suffixes):
            return file_format
    raise ValueError(f"cannot tell the format of {path} from its suffix")


def _align_fields_to_schema(
    lines: DataFrame, header: Header, schema: StructType
) -> DataFrame:
    """Replace `fields` with `texts`, an array in `schema` order, so that all CSV layouts can be unioned."""
    header_names = {name.lower() for name in header}
    field_exprs = (
        (
            f"fields.{quoted(name)}"
            if name.lower() in header_names
            else "CAST(NULL AS string)"
        )
        for name in schema.names
    )
    return lines.withColumn("texts", expr(f"array({', '.join(field_exprs)})")).drop(
        "fields"
    )


def _cast_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Cast lines to `schema` and add `_refusal`: a rejected line's file, text and reason, or null if it is valid."""
    typed_columns = {
        field.name: parse_string(expr(f"_source.texts[{index}]"), field.dataType)
        for index, field in enumerate(schema)
    }
    cast_errors = [
        when(
            expr(f"_source.texts[{index}] IS NOT NULL AND {quoted(name)} IS NULL"),
            f"wrong type in {name}",
        )
        for index, name in enumerate(schema.names)
    ]
    structure_error = when(col("_source.is_header"), _REPEATED_HEADER_REASON).when(
        ~col("_source.fits"), "wrong number of fields"
    )
    rejection = struct(
        "_source.file_name",
        "_source.line",
        col("_reason").alias("reason"),
        "_source.reads",
    )
    return (
        lines.select(struct("*").alias("_source"))
        .withColumns(typed_columns)
        .withColumn("_reason", coalesce(structure_error, *cast_errors))
        .select(
            *schema.names, when(col("_reason").isNotNull(), rejection).alias("_refusal")
        )
    )


def _get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines rejected by `_cast_lines`, excluding the one header line expected per read of a file."""
    rejected_df = lines.filter("_refusal IS NOT NULL").select("_refusal.*")
    headers_df = rejected_df.filter(
        col("reason") == _REPEATED_HEADER_REASON
    ).withColumn("place", monotonically_increasing_id())
    numbered_df = headers_df.withColumn(
        "place", row_number().over(Window.partitionBy("file_name").orderBy("place"))
    )
    repeated_headers_df = numbered_df.filter("place > reads").drop("place")
    return (
        rejected_df.filter(col("reason") != _REPEATED_HEADER_REASON)
        .union(repeated_headers_df)
        .drop("reads")
    )


def _append_to_target(df: DataFrame, target: str | DatabaseTable) -> None:
    if isinstance(target, DatabaseTable):
        target.append(df)
    else:
        append_table(df, target)
