"""Upsert trip deliveries into a keyed table, keeping the latest version of each trip so that corrections apply."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tripmill.plans.staging import stage_taxi_records, cast_to_warehouse_types
from tripmill.plans.trips import (
    TRIP_KEY,
    monthly_trip_table,
    deduplicate_records_by_month,
)
from tripmill.sources.dataset import read_taxi_tables
from tripmill.workspace import Workspace

DELIVERED_COLUMNS = (
    "service_type",
    "vendor_id",
    "pickup_datetime",
    "pickup_location_id",
    "dropoff_datetime",
    "dropoff_location_id",
    "passenger_count",
    "tip_amount",
    "total_amount",
    "file_month",
)


def merge_delivery(raw_tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Upsert one batch of raw taxi rows into table `name` and return the table.

    Unlike the incremental fact load, this accepts late-arriving trips, and a corrected trip overwrites the whole
    stored row. Duplicates within the batch resolve to the latest file. Only the affected months are rewritten.
    """
    latest_trips = deduplicate_records_by_month(
        stage_taxi_records(raw_tables, "file_month"), desc("file_month")
    )
    table = monthly_trip_table(latest_trips.sparkSession, name)
    table.merge(
        cast_to_warehouse_types(latest_trips.select(*DELIVERED_COLUMNS)), TRIP_KEY
    )
    return table.read()


def merge_trip_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_ends: Sequence[str] = ("2019-11", "2024-02"),
    namespace: str | None = None,
) -> DataFrame:
    """Upsert all monthly files into `delivered_trips`: one batch ending at each of `batch_ends`, then the rest."""
    name = Workspace(spark, namespace).table("delivered_trips")
    for after, through in pairwise((None, *batch_ends, None)):
        merge_delivery(read_taxi_tables(spark, data_dir, after, through), name)
    return monthly_trip_table(spark, name).read()
