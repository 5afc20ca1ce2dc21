"""Deduplicate raw taxi records so that the warehouse keeps one record per trip."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, desc_nulls_last

from tripmill.operators.keyed import first_per_key
from tripmill.operators.placement import gathered_by_month
from tripmill.plans.staging import stage_taxi_records, cast_to_warehouse_types
from tripmill.sinks.incremental import IncrementalTable
from tripmill.sources.dataset import read_taxi_tables

# Natural key of a trip: a meter cannot start two trips in the same second at the same location.
TRIP_KEY = ("pickup_datetime", "pickup_location_id", "vendor_id", "service_type")

# Non-key value columns, in source column order.
TRIP_VALUE_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "rate_code_id",
    "store_and_fwd_flag",
    "dropoff_location_id",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "trip_type",
    "ehail_fee",
    "file_month",
)


def tie_break_order(records: DataFrame) -> list[Column]:
    """Return a deterministic tie-break ordering that ranks a charge ahead of its refund."""
    available_columns = set(records.columns)
    return [
        desc_nulls_last(name)
        for name in TRIP_VALUE_COLUMNS
        if name in available_columns
    ]


def winning_records(records: DataFrame, *priority_order: Column) -> DataFrame:
    """Keep one record per trip, ranked by `priority_order`, then earliest drop-off, then value columns descending."""
    order_by = [*priority_order, asc("dropoff_datetime"), *tie_break_order(records)]
    return first_per_key(records, TRIP_KEY, order_by)


def deduplicate_trips(
    raw_dfs: Mapping[str, DataFrame],
    required_columns: Collection[str] = TRIP_VALUE_COLUMNS,
) -> DataFrame:
    """Return the given services' staged trips, deduplicated, with their key, drop-off time and `required_columns`.

    Tie-break columns after the last required one cannot affect the result, so they are pruned.
    Casts run after the shuffle: raw doubles are cheaper to compare than decimals, and two different
    distances may be equal as 32-bit floats. Filters on key columns are pushed down to the scans.
    """
    pruned_columns = TRIP_VALUE_COLUMNS[
        max(map(TRIP_VALUE_COLUMNS.index, required_columns)) + 1 :
    ]
    return cast_to_warehouse_types(
        winning_records(stage_taxi_records(raw_dfs).drop(*pruned_columns))
    )


def deduplicate_records_by_month(
    records: DataFrame, *priority_order: Column
) -> DataFrame:
    """Deduplicate with `winning_records` and distribute the result for a write partitioned by pickup month."""
    return gathered_by_month(
        winning_records(records, *priority_order), "pickup_datetime"
    )


def monthly_trip_table(spark: SparkSession, table_name: str) -> IncrementalTable:
    """Return a table partitioned by pickup month, for input already ordered by time or clustered by month."""
    return IncrementalTable(spark, table_name, "pickup_datetime", regroup=False)


def read_trips(
    spark: SparkSession,
    data_dir: str,
    required_columns: Collection[str] = TRIP_VALUE_COLUMNS,
    warehouse: str | None = None,
) -> DataFrame:
    """Read deduplicated trips from a raw dataset or, without a shuffle, from the `warehouse` namespace's fact table."""
    if warehouse is None:
        return deduplicate_trips(read_taxi_tables(spark, data_dir), required_columns)
    fact_df = spark.table(f"{warehouse}.fct_trips")
    return fact_df.select(
        *TRIP_KEY,
        "dropoff_datetime",
        *(name for name in fact_df.columns if name in required_columns),
    )
