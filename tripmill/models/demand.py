"""Hourly demand profiles and week-ahead demand forecasts per pickup location."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    percentile,
    pmod,
    to_date,
    try_divide,
)

from tripmill.functions.times import DatetimeLike, to_utc_datetime, in_window
from tripmill.operators.clustering import k_means
from tripmill.operators.columns import union_all
from tripmill.operators.keyed import semi_join
from tripmill.sources.dataset import read_raw_trips, read_table
from tripmill.workspace import checkpoint

MIN_PROFILE_TRIPS = 20

# Half-life of the exponential decay that weights historical days in the forecast.
HALF_LIFE_DAYS = 28
# Smoothing prior: at this many trips, a zone's weekday pattern has the same weight as the citywide pattern.
WEEKDAY_PRIOR_TRIPS = 100.0


def build_hourly_profiles(pickups: DataFrame) -> DataFrame:
    """Return `trips` and a `profile` of 24 hourly shares for each `pulocationid` with enough trips."""
    hourly_counts = (
        pickups.dropna()
        .groupBy("pulocationid", F.hour("pickup_datetime").alias("hour"))
        .count()
    )
    shares_sql = ", ".join(
        f"sum(if(hour = {hour}, count, 0)) / sum(count)" for hour in range(24)
    )
    return (
        hourly_counts.groupBy("pulocationid")
        .agg(
            F.sum("count").alias("trips"), expr(f"array({shares_sql})").alias("profile")
        )
        .filter(col("trips") >= MIN_PROFILE_TRIPS)
    )


def zone_demand_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 4
) -> DataFrame:
    """Cluster pickup locations by the hour-of-day distribution of their taxi pickups.

    Clusters are numbered from 1, ordered by their minimum location id.
    """
    pickups = union_all(
        read_raw_trips(spark, data_dir, service).select(
            "pulocationid", "pickup_datetime"
        )
        for service in ("yellow", "green")
    )
    profiles = checkpoint(build_hourly_profiles(pickups))
    assignments = k_means(profiles, "profile", clusters)
    min_location_ids = dict(
        assignments.groupBy("cluster").agg(F.min("pulocationid")).collect()
    )
    sorted_clusters = lit(sorted(min_location_ids, key=min_location_ids.get)).cast(
        "array<int>"
    )
    cluster_no = array_position(sorted_clusters, col("cluster")).cast("int")
    return assignments.select(
        "pulocationid", "trips", cluster_no.alias("cluster_no"), "centre_distance"
    )


def forecast_week(daily_counts: DataFrame, first_day: date) -> DataFrame:
    """Forecast seven days of pickups per `location_id`, starting on `first_day`, from historical `trips` per `day`.

    The forecast is the trend-adjusted citywide total for the weekday, times the location's share of
    the city, times the location's weekday factor. Locations without history are omitted.
    """
    history = daily_counts.filter(col("day") < first_day).withColumn(
        "offset", datediff("day", lit(first_day))
    )
    days = checkpoint(_exclude_outlier_days(history))
    weighted_counts = (
        history.join(days.select("offset", "weekday", "weight"), "offset")
        .groupBy("location_id")
        .agg(
            array(
                *(
                    expr(f"sum(if(weekday = {day}, weight * trips, 0))")
                    for day in range(7)
                )
            ).alias("by_weekday")
        )
        .selectExpr(
            "location_id",
            "aggregate(by_weekday, 0D, (total, trips) -> total + trips) AS all_week",
            "posexplode(by_weekday) AS (weekday, observed)",
        )
    )
    share = try_divide("all_week", "city_all_week")
    weekday_factor = (col("observed") + WEEKDAY_PRIOR_TRIPS) / (
        share * col("city_observed") + WEEKDAY_PRIOR_TRIPS
    )
    return weighted_counts.join(_forecast_city_totals(days), "weekday").select(
        "location_id",
        date_add(lit(first_day), "weekday").alias("forecast_date"),
        (col("city_forecast") * share * weekday_factor).alias("forecast_trips"),
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, *, first_day: DatetimeLike = "2025-11-24"
) -> DataFrame:
    """Forecast a week of daily yellow taxi pickups per zone, alongside actuals and a naive previous-week baseline."""
    start = to_utc_datetime(first_day).date()
    week = timedelta(days=7)
    zones = read_table(spark, data_dir, "zone_lookup").select(
        col("locationid").alias("location_id")
    )
    counts = (
        read_raw_trips(spark, data_dir, "yellow")
        .filter(in_window("pickup_datetime", None, start + week))
        .groupBy(
            col("pulocationid").alias("location_id"),
            to_date("pickup_datetime").alias("day"),
        )
        .agg(count("*").alias("trips"))
    )
    daily_counts = semi_join(
        checkpoint(counts), zones, ["location_id"], nulls_equal=False
    )
    result = zones.withColumn(
        "forecast_date", explode(lit([start + timedelta(days=day) for day in range(7)]))
    )
    for metric_df in (
        daily_counts.selectExpr(
            "location_id", "day AS forecast_date", "trips AS actual_trips"
        ),
        daily_counts.selectExpr(
            "location_id", "date_add(day, 7) AS forecast_date", "trips AS naive_trips"
        ),
        forecast_week(daily_counts, start),
    ):
        result = result.join(metric_df, ["location_id", "forecast_date"], "left")
    return result.fillna(0)


def _exclude_outlier_days(history: DataFrame) -> DataFrame:
    """Return the citywide `total` and a recency `weight` per day, excluding outliers such as events and outages.

    An outlier deviates from the rolling median for its weekday by more than random variation explains.
    A day with no trips is treated as missing data.
    """
    weekday_window = (
        Window.partitionBy("weekday").orderBy("offset").rangeBetween(-28, 28)
    )
    rolling_median = percentile("total", 0.5).over(weekday_window)
    return (
        history.groupBy("offset")
        .agg(F.sum("trips").alias("total"))
        .withColumn("weekday", pmod("offset", lit(7)))
        .withColumn("typical", rolling_median)
        .filter("abs(total - typical) <= 0.3 * typical + 4 * sqrt(typical)")
        .withColumn("weight", F.pow(lit(2.0), col("offset") / HALF_LIFE_DAYS))
    )


def _forecast_city_totals(days: DataFrame) -> DataFrame:
    """Return one row per weekday with its weighted mean, extrapolated by a growth rate shared across weekdays."""
    means = days.groupBy("weekday").agg(
        F.sum("weight").alias("weight"),
        expr("sum(weight * total)").alias("city_observed"),
        *(
            expr(f"try_divide(sum(weight * {term}), sum(weight))").alias(name)
            for name, term in {
                "t": "offset",
                "y": "total",
                "tt": "offset * offset",
                "ty": "offset * total",
            }.items()
        ),
    )
    growth_sql = "try_divide(sum(weight * (try_divide(ty, y) - t)) OVER (), sum(weight * (tt - t * t)) OVER () + 1)"
    return means.selectExpr(
        "weekday",
        "city_observed",
        "sum(city_observed) OVER () AS city_all_week",
        f"y * least(greatest(1 + zeroifnull({growth_sql}) * (weekday - t), 0.5), 2) AS city_forecast",
    )
