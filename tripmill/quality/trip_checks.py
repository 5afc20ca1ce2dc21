"""Data quality checks on the trip tables. Each returns its violations; an empty result means the check passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from tripmill.operators.columns import union_all
from tripmill.plans.fact import with_default_payment
from tripmill.plans.staging import union_staged_trips
from tripmill.plans.trips import read_trips
from tripmill.quality.checks import non_negative, positive
from tripmill.quality.violations import (
    find_rule_violations,
    find_duplicate_keys,
    find_unaccepted_values,
    find_orphan_rows,
)
from tripmill.sources.dataset import (
    read_table,
    read_taxi_tables,
    normalize_datetime_columns,
)

# Raw columns that the warehouse requires to be non-null.
REQUIRED_COLUMNS = {
    "yellow_tripdata": (
        "vendorid",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "total_amount",
    ),
    "green_tripdata": (
        "vendorid",
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        "total_amount",
    ),
    "fhv_tripdata": ("dispatching_base_num", "pickup_datetime"),
}

ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4, 5)


def check_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each null value in a required column of the raw trip tables."""

    def find_nulls(table: str) -> DataFrame:
        rules = {column: col(column).isNull() for column in REQUIRED_COLUMNS[table]}
        violations = normalize_datetime_columns(
            find_rule_violations(
                read_table(spark, data_dir, table), rules, "column_name"
            )
        )
        detail_columns = (
            "column_name",
            "file_month",
            "pickup_datetime",
            "dropoff_datetime",
            "pulocationid",
        )
        return violations.select(lit(table).alias("table_name"), *detail_columns)

    return union_all(map(find_nulls, REQUIRED_COLUMNS))


def check_measure_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each measure value in the raw taxi tables that fails its sign check."""
    checks = [
        *map(non_negative, ("passenger_count", "trip_distance", "total_amount")),
        positive("fare_amount"),
    ]
    rules = {check.column: check.broken for check in checks}
    failed_column = col("column_name")
    detail_columns = [
        coalesce(
            *(when(failed_column == check.column, check.name) for check in checks)
        ).alias("check_name"),
        failed_column,
        coalesce(
            *(
                when(failed_column == column, col(column).cast("double"))
                for column in rules
            )
        ).alias("bad_value"),
    ]
    return union_all(
        normalize_datetime_columns(
            find_rule_violations(
                read_table(spark, data_dir, table), rules, "column_name"
            )
        ).select(
            lit(table).alias("table_name"),
            *detail_columns,
            "file_month",
            "pickup_datetime",
            "pulocationid",
        )
        for table in ("yellow_tripdata", "green_tripdata")
    )


def check_repeated_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip keys that occur more than once before deduplication."""
    staged_trips = union_staged_trips(read_taxi_tables(spark, data_dir))
    return find_duplicate_keys(
        staged_trips,
        ["service_type", "vendor_id", "pickup_datetime", "pickup_location_id"],
    )


def check_accepted_payment_types(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return the payment codes in the trip fact table that are not in the accepted list, with their trip counts."""
    trips = with_default_payment(
        read_trips(spark, data_dir, ["payment_type"], warehouse)
    )
    return find_unaccepted_values(
        trips, "payment_type", ACCEPTED_PAYMENT_TYPES
    ).withColumnRenamed("occurrences", "trips")


def check_zone_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup and drop-off location IDs in the raw tables that are missing from the zone lookup."""
    locations = union_all(
        read_table(spark, data_dir, table).select(
            lit(table).alias("table_name"), "pulocationid", "dolocationid"
        )
        for table in REQUIRED_COLUMNS
    )
    location_counts = (
        locations.unpivot(
            "table_name", ["pulocationid", "dolocationid"], "column_name", "location_id"
        )
        .groupBy("table_name", "column_name", "location_id")
        .agg(count("*").alias("orphan_rows"))
    )
    return find_orphan_rows(
        location_counts,
        "location_id",
        read_table(spark, data_dir, "zone_lookup"),
        "locationid",
    )
