"""Top-N rankings and ride counts for the green taxi topic.

Each ranking computes its windows in batch mode, reusing the streaming jobs' aggregations. If `results`
names the streaming job's output table, that table is ranked instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, count_if, desc

from tripmill.operators.ordering import rank_top_n
from tripmill.sinks.incremental import PERIOD_COLUMN
from tripmill.sources.dataset import read_table
from tripmill.streaming.messages import GREEN_RIDE_FORMAT, filter_valid
from tripmill.streaming.outputs import read_appended
from tripmill.streaming.windows import five_minute_pickups, hourly_tips, pickup_sessions


def rank_by_trips(windows: DataFrame, count: int = 3) -> DataFrame:
    """Return the top `count` windows or sessions by trip count."""
    return rank_top_n(
        windows,
        [desc("num_trips"), asc("window_start"), asc_nulls_last("pulocationid")],
        count,
    )


def rank_by_tips(hours: DataFrame, count: int = 3) -> DataFrame:
    """Return the top `count` hours by total tips, rounded to cents so that summation order cannot affect ties."""
    rounded_tips = hours.filter(col("sum_tips").isNotNull()).withColumn(
        "sum_tips", F.round("sum_tips", 2)
    )
    return rank_top_n(rounded_tips, [desc("sum_tips"), asc("window_start")], count)


def busiest_pickup_windows(
    spark: SparkSession, data_dir: str, *, count: int = 3, results: str | None = None
) -> DataFrame:
    """Return the five-minute windows and locations with the most pickups."""
    return rank_by_trips(
        _read_or_compute_windows(spark, data_dir, five_minute_pickups, results), count
    )


def longest_pickup_sessions(
    spark: SparkSession, data_dir: str, *, count: int = 3, results: str | None = None
) -> DataFrame:
    """Return the pickup sessions with the most trips."""
    return rank_by_trips(
        _read_or_compute_windows(spark, data_dir, pickup_sessions, results), count
    )


def best_tip_hours(
    spark: SparkSession, data_dir: str, *, count: int = 3, results: str | None = None
) -> DataFrame:
    """Return the hours with the highest total tips."""
    return rank_by_tips(
        _read_or_compute_windows(spark, data_dir, hourly_tips, results), count
    )


def long_ride_count(
    spark: SparkSession, data_dir: str, *, miles: float = 5.0, table: str | None = None
) -> DataFrame:
    """Count the rides that pass strict validation, and how many of them are longer than `miles`.

    If `table` names the topic's sink table, read a single column from it instead of decoding the topic.
    """
    if table:
        rides = read_appended(spark, table)
    else:
        rides = filter_valid(
            GREEN_RIDE_FORMAT.decode(read_table(spark, data_dir, "green_messages"))
        )
    is_long = col("trip_distance") > miles
    return rides.agg(
        F.count("*").alias("accepted_rides"), count_if(is_long).alias("long_rides")
    )


def _read_or_compute_windows(
    spark: SparkSession,
    data_dir: str,
    aggregate_windows: Callable[[DataFrame], DataFrame],
    results: str | None,
) -> DataFrame:
    if results:
        return spark.table(results).drop(PERIOD_COLUMN)
    return aggregate_windows(
        filter_valid(
            GREEN_RIDE_FORMAT.decode_events(
                read_table(spark, data_dir, "green_messages")
            )
        )
    )
