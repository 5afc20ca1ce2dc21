"""Build the monthly revenue mart, with one row per pickup zone, month and service type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from tripmill.functions.measures import sum_money
from tripmill.functions.times import month_start
from tripmill.plans.dimensions import read_zones, with_pickup_zone
from tripmill.plans.staging import CHARGE_COLUMNS
from tripmill.plans.trips import read_trips
from tripmill.sinks.incremental import IncrementalTable
from tripmill.sinks.tables import replace_table
from tripmill.workspace import Workspace

MART_KEY = ("pickup_zone", "revenue_month", "service_type")
AVERAGED_COLUMNS = ("passenger_count", "trip_distance")

_REVENUE_COLUMNS = {
    charge: f"revenue_monthly_{charge}" for charge in CHARGE_COLUMNS
} | {"fare_amount": "revenue_monthly_fare"}


def aggregate_zone_revenue(
    trips_df: DataFrame,
    zones_df: DataFrame,
    charges: Sequence[str] = CHARGE_COLUMNS,
    averaged: Sequence[str] = AVERAGED_COLUMNS,
) -> DataFrame:
    """Compute exact sums of `charges`, the trip count and the means of the `averaged` columns per `MART_KEY`.

    `trips_df` is either deduplicated trips or the fact table. It is pre-aggregated by location, so the
    join to zone names handles only a few rows per location and month, even when locations are skewed.
    """
    location_totals_df = aggregate_by_location(
        trips_df, month_start("pickup_datetime"), charges, averaged
    )
    return rollup_zone_revenue(location_totals_df, zones_df, charges, averaged)


def aggregate_by_location(
    trips_df: DataFrame,
    pickup_date: Column,
    charges: Sequence[str] = CHARGE_COLUMNS,
    averaged: Sequence[str] = AVERAGED_COLUMNS,
) -> DataFrame:
    """Compute the mart's partial aggregates per location, service type and `pickup_date` (monthly grain or finer)."""
    return trips_df.groupBy(
        "pickup_location_id", pickup_date.alias("pickup_date"), "service_type"
    ).agg(
        count("*").alias("trips"),
        *(sum_money(charge).alias(charge) for charge in charges),
        *(F.sum(name).alias(name) for name in averaged),
        *(count(name).alias(f"{name}_values") for name in averaged),
    )


def rollup_zone_revenue(
    location_totals_df: DataFrame,
    zones_df: DataFrame,
    charges: Sequence[str] = CHARGE_COLUMNS,
    averaged: Sequence[str] = AVERAGED_COLUMNS,
) -> DataFrame:
    """Roll up the output of `aggregate_by_location` into monthly mart rows."""
    return (
        with_pickup_zone(
            location_totals_df.withColumn("revenue_month", month_start("pickup_date")),
            zones_df,
        )
        .groupBy(*MART_KEY)
        .agg(
            *(F.sum(charge).alias(_REVENUE_COLUMNS[charge]) for charge in charges),
            F.sum("trips").alias("total_monthly_trips"),
            *(
                try_divide(F.sum(name), F.sum(f"{name}_values")).alias(
                    f"avg_monthly_{name}"
                )
                for name in averaged
            ),
        )
    )


def refresh_mart_incrementally(
    fact_table: IncrementalTable, zones_df: DataFrame, name: str
) -> DataFrame:
    """Refresh and return the mart table `name`, assuming only newer trips were added to the fact table.

    The mart's latest month and all later months are recomputed; earlier months of the fact table are not read.
    """
    spark = fact_table.spark
    latest_month = (
        spark.table(name).agg(F.max("revenue_month")).first()[0]
        if spark.catalog.tableExists(name)
        else None
    )
    mart_df = aggregate_zone_revenue(
        fact_table.read_window(latest_month, None), zones_df
    )
    if latest_month is not None:
        mart_df = (
            spark.table(name)
            .filter(col("revenue_month") < latest_month)
            .unionByName(mart_df)
            .hint("rebalance")
        )
    return replace_table(mart_df, name)


def monthly_zone_revenue(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Build the monthly revenue mart directly from the raw taxi tables and replace its table."""
    mart_df = aggregate_zone_revenue(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )
    return replace_table(
        mart_df, Workspace(spark, namespace).table("fct_monthly_zone_revenue")
    )
