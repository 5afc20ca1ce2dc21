"""Pickup reports by zone. Trips are aggregated by location before the join to the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, count_if, desc, to_date

from tripmill.functions.measures import percent
from tripmill.functions.times import DatetimeLike, to_utc_datetime, month_start
from tripmill.operators.keyed import join_lookup
from tripmill.operators.ordering import rank_rows, rank_top_n
from tripmill.plans.dimensions import read_zones, with_pickup_zone
from tripmill.plans.staging import FHV_STAGING, stage_taxi_records
from tripmill.plans.trips import TRIP_KEY
from tripmill.sources.dataset import read_raw_trips, read_table, read_taxi_tables


def zone_activity_on_day(
    spark: SparkSession,
    data_dir: str,
    *,
    service: str = "green",
    day: DatetimeLike = "2025-11-18",
) -> DataFrame:
    """Rank pickup locations by raw trip count on `day`, with revenue and zone name."""
    trips = read_raw_trips(spark, data_dir, service).withColumn(
        "pickup_date", to_date("pickup_datetime")
    )
    activity = (
        trips.filter(col("pickup_date") == to_utc_datetime(day).date())
        .groupBy("pickup_date", "pulocationid")
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("total_amount"))
    )
    ranked_activity = rank_rows(
        activity, [desc("trips"), asc_nulls_last("pulocationid")]
    )
    zones = read_table(spark, data_dir, "zone_lookup")
    activity_with_zones = join_lookup(
        ranked_activity, "pulocationid", zones, "locationid", pickup_zone="zone"
    )
    columns = ("pickup_date", "pulocationid", "pickup_zone", "trips", "total_amount")
    return activity_with_zones.select(*columns, col("rank_no").cast("int"))


def pickup_counts_by_zone(
    spark: SparkSession, data_dir: str, *, service: str = "yellow"
) -> DataFrame:
    """Count raw pickups per location, with zone and borough names. Unmatched locations are kept with null names."""
    pickup_counts = _count_pickups_by_location(spark, data_dir, service)
    zones = read_table(spark, data_dir, "zone_lookup")
    counts_with_zones = join_lookup(
        pickup_counts,
        "pulocationid",
        zones,
        "locationid",
        zone="zone",
        borough="borough",
    )
    return counts_with_zones.select("pulocationid", "zone", "borough", "trip_count")


def least_frequent_zones(
    spark: SparkSession, data_dir: str, *, service: str = "yellow", count: int = 10
) -> DataFrame:
    """Return the zones in the lookup with the fewest raw pickups, excluding zones with none."""
    zones = read_table(spark, data_dir, "zone_lookup").withColumnRenamed(
        "locationid", "pulocationid"
    )
    zone_counts = zones.join(
        _count_pickups_by_location(spark, data_dir, service), "pulocationid"
    )
    return rank_top_n(zone_counts, [asc("trip_count"), asc("pulocationid")], count)


def service_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow, green and for-hire trips per pickup zone and month, with the for-hire percentage."""
    columns = ("pickup_location_id", "pickup_datetime", "service_type")
    # The count does not depend on which duplicate is kept, so only the key columns are read and shuffled.
    taxi_trips = (
        stage_taxi_records(read_taxi_tables(spark, data_dir))
        .select(*TRIP_KEY)
        .distinct()
        .select(*columns)
    )
    fhv_trips = FHV_STAGING.renamed(
        read_table(spark, data_dir, "fhv_tripdata"), "'fhv' AS service_type"
    )
    trips = taxi_trips.union(
        fhv_trips.filter("pickup_datetime IS NOT NULL").select(*columns)
    )
    service_filters = {
        f"{service.lower()}_trips": col("service_type") == service
        for service in ("Yellow", "Green", "fhv")
    }
    location_counts = trips.groupBy(
        "pickup_location_id", month_start("pickup_datetime").alias("trip_month")
    ).agg(
        *(
            count_if(predicate).alias(name)
            for name, predicate in service_filters.items()
        )
    )
    return (
        with_pickup_zone(location_counts, read_zones(spark, data_dir))
        .groupBy("pickup_zone", "trip_month")
        .agg(*(F.sum(name).alias(name) for name in service_filters))
        .withColumn(
            "fhv_percentage", percent(col("fhv_trips"), sum(map(col, service_filters)))
        )
    )


def _count_pickups_by_location(
    spark: SparkSession, data_dir: str, service: str
) -> DataFrame:
    return (
        read_raw_trips(spark, data_dir, service)
        .groupBy("pulocationid")
        .agg(F.count("*").alias("trip_count"))
    )
