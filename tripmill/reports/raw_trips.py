"""Trip-level reports on the raw tables. Rows are not deduplicated."""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count_if,
    desc,
    desc_nulls_last,
    to_date,
)

from tripmill.functions.times import (
    DatetimeLike,
    to_utc_datetime,
    in_calendar_period,
    seconds_between,
    timestamp_ntz_literal,
)
from tripmill.operators.keyed import join_lookup
from tripmill.operators.ordering import rank_rows_with_duplicates, rank_top_n
from tripmill.sources.dataset import read_raw_trips, read_table


def short_trip_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    service: str = "green",
    year: int = 2025,
    month: int = 11,
    miles: float = 1.0,
) -> DataFrame:
    """Count the trips of at most `miles` in the given month, and in that calendar month across all years."""
    trips = read_raw_trips(spark, data_dir, service)
    short_trips = trips.filter(
        (col("trip_distance") <= miles)
        & in_calendar_period("pickup_datetime", month=month)
    )
    return short_trips.agg(
        count_if(in_calendar_period("pickup_datetime", year, month)).alias(
            "trips_in_range"
        ),
        F.count("*").alias(f"trips_in_any_{calendar.month_name[month].lower()}"),
    )


def longest_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    service: str = "green",
    below_miles: float = 100.0,
    count: int = 50,
) -> DataFrame:
    """Return the longest trips under `below_miles` (the cutoff for meter errors), flagging those tied for first."""
    trips = read_raw_trips(spark, data_dir, service).filter(
        col("trip_distance") < below_miles
    )
    order_by = [
        desc("trip_distance"),
        asc_nulls_last("pickup_datetime"),
        asc_nulls_last("dropoff_datetime"),
    ]
    top_trips = rank_top_n(
        trips.select("pickup_datetime", "dropoff_datetime", "trip_distance"),
        order_by,
        count,
    )
    max_distance = F.first("trip_distance").over(Window.orderBy("rank_no"))
    return top_trips.withColumn("is_longest", col("trip_distance") == max_distance)


def longest_trip_by_day(
    spark: SparkSession, data_dir: str, *, service: str = "yellow", count: int = 10
) -> DataFrame:
    """Return the top `count` pickup dates by maximum trip duration in hours."""
    has_both_times = "pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL"
    trips = read_raw_trips(spark, data_dir, service).filter(has_both_times)
    duration_seconds = seconds_between(col("pickup_datetime"), col("dropoff_datetime"))
    daily_max_durations = trips.groupBy(
        to_date("pickup_datetime").alias("pickup_date")
    ).agg((F.max(duration_seconds) / 3600).alias("longest_hours"))
    return rank_top_n(
        daily_max_durations, [desc("longest_hours"), asc("pickup_date")], count
    )


def largest_tip_dropoffs(
    spark: SparkSession,
    data_dir: str,
    *,
    service: str = "green",
    location: int = 74,
    year: int = 2025,
    month: int = 11,
) -> DataFrame:
    """Return the drop-off zones of trips whose tip equals the largest tip from `location` in the given month.

    Trips from other locations or months with the same tip are included, with `in_scope` set to false.
    """
    trips = read_raw_trips(spark, data_dir, service)
    in_scope = (col("pulocationid") == location) & in_calendar_period(
        "pickup_datetime", year, month
    )
    max_tip = trips.filter(in_scope).agg(F.max("tip_amount")).scalar()
    zones = read_table(spark, data_dir, "zone_lookup")
    max_tip_trips = trips.filter(col("tip_amount") == max_tip)
    trips_with_zones = join_lookup(
        max_tip_trips, "dolocationid", zones, "locationid", dropoff_zone="zone"
    )
    columns = (
        "pickup_datetime",
        "pulocationid",
        "dolocationid",
        "dropoff_zone",
        "tip_amount",
    )
    return trips_with_zones.select(
        *columns, in_scope.eqNullSafe(True).alias("in_scope")
    )


def zone_trips_by_tip(
    spark: SparkSession,
    data_dir: str,
    *,
    service: str = "green",
    location: int = 74,
    year: int = 2025,
    month: int = 11,
) -> DataFrame:
    """Rank all trips from `location` in the given month by tip amount, descending."""
    trips = read_raw_trips(spark, data_dir, service)
    in_scope = (col("pulocationid") == location) & in_calendar_period(
        "pickup_datetime", year, month
    )
    detail_columns = (
        "pickup_datetime",
        "dropoff_datetime",
        "dolocationid",
        "total_amount",
    )
    order_by = [desc_nulls_last("tip_amount"), *map(asc_nulls_last, detail_columns)]
    return rank_rows_with_duplicates(
        trips.filter(in_scope).select("tip_amount", *detail_columns), order_by
    )


def trips_on_day(
    spark: SparkSession,
    data_dir: str,
    *,
    service: str = "yellow",
    day: DatetimeLike = "2025-11-15",
) -> DataFrame:
    """Register the temp view `{service}_trips`, with normalized datetime column names, and count its trips on `day`."""
    read_raw_trips(spark, data_dir, service).createOrReplaceTempView(f"{service}_trips")
    return spark.sql(
        f"SELECT :day AS pickup_date, count(*) AS trips FROM {service}_trips WHERE to_date(pickup_datetime) = :day",
        args={"day": to_utc_datetime(day).date()},
    )


def vendors_in_dropoff_range(
    spark: SparkSession,
    data_dir: str,
    *,
    service: str = "yellow",
    first: DatetimeLike = "2024-03-01",
    last: DatetimeLike = "2024-03-15",
) -> DataFrame:
    """Return the vendors with a drop-off between `first` and `last`, inclusive. Dates are treated as midnight."""
    in_range = col("dropoff_datetime").between(
        timestamp_ntz_literal(first), timestamp_ntz_literal(last)
    )
    return (
        read_raw_trips(spark, data_dir, service)
        .filter(in_range)
        .select("vendorid")
        .distinct()
    )


def first_trips_extract(
    spark: SparkSession, data_dir: str, *, count: int = 1000
) -> DataFrame:
    """Return `count` arbitrary yellow trips with the five ride message columns, for a preview or a test feed."""
    columns = (
        "pulocationid",
        "dolocationid",
        "trip_distance",
        "total_amount",
        "tpep_pickup_datetime",
    )
    return read_table(spark, data_dir, "yellow_tripdata").select(*columns).limit(count)
