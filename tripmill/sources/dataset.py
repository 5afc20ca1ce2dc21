"""Schemas and readers for the raw dataset, which has one `NAME.parquet` file or subdirectory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit


def _taxi_columns(prefix: str) -> str:
    return (
        f"vendorid bigint, {prefix}_pickup_datetime timestamp_ntz, {prefix}_dropoff_datetime timestamp_ntz, "
        "passenger_count bigint, trip_distance double, ratecodeid bigint, store_and_fwd_flag string, "
        "pulocationid bigint, dolocationid bigint, payment_type bigint, fare_amount double, extra double, "
        "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
        "total_amount double, congestion_surcharge double"
    )


# Source file schemas for each service. The raw tables add `file_month`, which identifies each row's source file.
YELLOW_COLUMNS = _taxi_columns("tpep")
GREEN_COLUMNS = f"{_taxi_columns('lpep')}, trip_type bigint, ehail_fee double"
FHV_COLUMNS = (
    "dispatching_base_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "pulocationid bigint, dolocationid bigint, sr_flag bigint, affiliated_base_number string"
)
MESSAGE_COLUMNS = "message_id bigint, appended_at timestamp_ntz, payload string"

SCHEMAS = {
    "yellow_tripdata": f"{YELLOW_COLUMNS}, file_month string",
    "green_tripdata": f"{GREEN_COLUMNS}, file_month string",
    "fhv_tripdata": f"{FHV_COLUMNS}, file_month string",
    "zone_lookup": "locationid bigint, borough string, zone string, service_zone string",
    "payment_lookup": "payment_type_id bigint, payment_type_name string",
    "trip_csv_lines": "line_id bigint, file_name string, header_line string, data_line string",
    "ride_messages": MESSAGE_COLUMNS,
    "green_messages": MESSAGE_COLUMNS,
    "trip_api_pages": "response_id bigint, feed_id bigint, page_no bigint, body string",
    "book_responses": "request_id bigint, bibkeys string, body string",
    "player_profiles": "player_id bigint, username string, name string, joined_at timestamp_ntz",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the raw dataset."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table with an explicit schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_taxi_tables(
    spark: SparkSession,
    data_dir: str,
    after: str | None = None,
    through: str | None = None,
) -> dict[str, DataFrame]:
    """Read the raw yellow and green taxi tables, keyed by the service names used in the warehouse.

    `after` (exclusive) and `through` (inclusive) filter on `file_month`, in 'YYYY-MM' format.
    """
    month_filter = lit(True)
    if after:
        month_filter &= col("file_month") > after
    if through:
        month_filter &= col("file_month") <= through
    return {
        service: read_table(spark, data_dir, f"{service.lower()}_tripdata").filter(
            month_filter
        )
        for service in ("Yellow", "Green")
    }


def read_raw_trips(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    """Read raw 'yellow', 'green' or 'fhv' trips, with timestamps named `pickup_datetime` and `dropoff_datetime`."""
    return normalize_datetime_columns(
        read_table(spark, data_dir, f"{service}_tripdata")
    )


def normalize_datetime_columns(raw_df: DataFrame) -> DataFrame:
    """Strip the service prefix from the pickup and dropoff timestamp column names."""
    datetime_columns = ("pickup_datetime", "dropoff_datetime")
    return raw_df.withColumnsRenamed(
        {
            f"{prefix}_{name}": name
            for prefix in ("tpep", "lpep")
            for name in datetime_columns
        }
    )
