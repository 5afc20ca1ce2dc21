"""Load the recorded responses of a paginated JSON trip API into a typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    lit,
    lower,
    max_by,
    parse_json,
    posexplode,
    regexp_replace,
    struct,
    to_json,
    try_parse_json,
    when,
)
from pyspark.sql.types import StructType

from tripmill.functions.casts import parse_time
from tripmill.functions.inference import timed_json_evidence
from tripmill.functions.json_values import elements, variant_to_map, cast_variant
from tripmill.functions.names import to_snake_case, table_name
from tripmill.operators.columns import conform_to_schema
from tripmill.operators.json_tables import (
    SEPARATOR,
    flatten_to_cells,
    build_tables_from_cells,
)
from tripmill.operators.keyed import semi_join, anti_join
from tripmill.sinks.tables import replace_table
from tripmill.sources.api import is_empty_page, is_valid_page
from tripmill.sources.dataset import read_table
from tripmill.workspace import Workspace, checkpoint, materialize

# API field names and types of a trip record.
TRIP_FIELDS = {
    "vendor_name": "string",
    "Trip_Pickup_DateTime": "timestamp",
    "Trip_Dropoff_DateTime": "timestamp",
    "Passenger_Count": "bigint",
    "Trip_Distance": "double",
    "Payment_Type": "string",
    "Fare_Amt": "double",
    "Tip_Amt": "double",
    "Total_Amt": "double",
}
TRIP_KEY_COLUMNS = ("feed_id", "page_no", "record_no")


def build_page_index(responses_df: DataFrame) -> DataFrame:
    """Return the `response_id` of the latest valid response for each feed and page, and whether it is `empty`."""
    body = col("body")
    return checkpoint(
        responses_df.filter((col("page_no") >= 1) & is_valid_page(body))
        .groupBy("feed_id", "page_no")
        .agg(
            F.max("response_id").alias("response_id"),
            max_by(is_empty_page(body), "response_id").alias("empty"),
        )
    )


def find_stop_pages(page_index_df: DataFrame) -> DataFrame:
    """Return `stop_page`, the first missing or empty page, for each feed in the output of `build_page_index`.

    The candidates are page 1 and each page after a non-empty one; the stop page is the lowest that has no records.
    This avoids sorting a feed's pages, so it scales to feeds of any length.
    """
    return (
        page_index_df.selectExpr(
            "feed_id",
            "stack(3, 1L, false, page_no, NOT empty, page_no + 1, false) AS (page, filled)",
        )
        .groupBy("feed_id", "page")
        .agg(bool_or("filled").alias("filled"))
        .filter("NOT filled")
        .groupBy("feed_id")
        .agg(F.min("page").alias("stop_page"))
    )


def api_trips(responses_df: DataFrame) -> DataFrame:
    """Return one row per trip with its feed, page, position in the page, and fields renamed to snake_case.

    Fields that are missing, null or of the wrong JSON type become null.
    """
    pages_df = _select_pages_to_load(responses_df)
    # Only JSON strings can parse as timestamps, so those fields do not need to preserve their JSON type.
    field_ddls = (
        f"{name}: {'string' if kind == 'timestamp' else 'variant'}"
        for name, kind in TRIP_FIELDS.items()
    )
    records = try_parse_json("body").try_cast(f"array<struct<{', '.join(field_ddls)}>>")
    return pages_df.select(
        "feed_id", "page_no", posexplode(records).alias("record_no", "record")
    ).select(
        "feed_id",
        "page_no",
        "record_no",
        *(_extract_field(name, kind) for name, kind in TRIP_FIELDS.items()),
    )


def replace_trip_tables(responses_df: DataFrame, table: str) -> None:
    """Overwrite `table` with the same trips as `api_trips`, inferring a typed column for every field in the data.

    Arrays become child tables. Trips with multiple values for one column are quarantined as JSON in `TABLE_set_aside`.
    """
    namespace, dot, root_table = table.rpartition(".")
    exploded_records = posexplode(elements(try_parse_json("body"))).alias(
        "record_no", "record"
    )
    record_or_empty = when(
        variant_to_map(col("record")).isNull(), parse_json(lit("{}"))
    ).otherwise(col("record"))
    exploded_df = _select_pages_to_load(responses_df).select(
        "feed_id", "page_no", exploded_records
    )
    records_df = exploded_df.select(
        struct(*TRIP_KEY_COLUMNS).alias("_trip"), record_or_empty.alias("record")
    )
    cells_df = flatten_to_cells(
        records_df, "record", root_table, "_trip", _snake_case_column
    )
    conflicting_keys_df = materialize(
        cells_df.filter("copy > 1").select("key").distinct()
    )
    quarantined_df = semi_join(records_df, conflicting_keys_df.toDF("_trip"), ["_trip"])
    replace_table(
        quarantined_df.select("_trip.*", to_json("record").alias("record")),
        f"{table}_set_aside",
    )
    inferred_tables = build_tables_from_cells(
        anti_join(cells_df, conflicting_keys_df, ["key"]),
        root_table,
        "_trip",
        TRIP_KEY_COLUMNS,
        timed_json_evidence,
    )
    output_tables = {
        table_name(name): df.select("_trip.*", "*").drop("_trip")
        for name, df in inferred_tables.items()
    }
    # Truncate child tables whose array no longer appears in any trip, so they do not retain stale rows.
    for child_table in responses_df.sparkSession.catalog.listTables(
        namespace or None, f"{root_table}{SEPARATOR}*"
    ):
        output_tables.setdefault(
            child_table.name,
            responses_df.sparkSession.table(namespace + dot + child_table.name).limit(
                0
            ),
        )
    for name, df in output_tables.items():
        replace_table(df, namespace + dot + name)


def read_api_trips(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Parse trips from a raw dataset's recorded responses, or read `TRIP_FIELDS` directly from `table` if given."""
    if table is None:
        return api_trips(read_table(spark, data_dir, "trip_api_pages"))
    column_ddls = (
        f"{to_snake_case(name)} {kind.replace('timestamp', 'timestamp_ntz')}"
        for name, kind in TRIP_FIELDS.items()
    )
    return conform_to_schema(
        spark.table(table), StructType.fromDDL(", ".join(column_ddls)), strict=False
    )


def load_api_trips(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Overwrite the `api_trips` table with each feed's trips up to its first missing or empty page."""
    return replace_table(
        read_api_trips(spark, data_dir), Workspace(spark, namespace).table("api_trips")
    )


def _select_pages_to_load(responses_df: DataFrame) -> DataFrame:
    page_index_df = build_page_index(responses_df)
    response_ids_df = (
        page_index_df.join(find_stop_pages(page_index_df), "feed_id")
        .filter("page_no < stop_page")
        .select("response_id")
    )
    return responses_df.join(materialize(response_ids_df), "response_id", "left_semi")


def _snake_case_column(name: Column) -> Column:
    return lower(regexp_replace(name, "(?<=[a-z0-9])(?=[A-Z])", "_"))


def _extract_field(name: str, kind: str) -> Column:
    value = col("record")[name]
    return (
        parse_time(value) if kind == "timestamp" else cast_variant(value, kind)
    ).alias(to_snake_case(name))
