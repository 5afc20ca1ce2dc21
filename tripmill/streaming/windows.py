"""Event-time window aggregations over decoded rides, shared by streaming and batch jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    pmod,
    timestamp_millis,
    window,
)

from tripmill.functions.times import from_epoch_millis
from tripmill.operators.sessions import assign_sessions, aggregate_sessions

WATERMARK_DELAY = timedelta(seconds=5)
SESSION_GAP = timedelta(minutes=5)
FIVE_MINUTES = timedelta(minutes=5)
HOUR = timedelta(hours=1)

LOCATION_KEYS = ("pulocationid",)


def to_millis(duration: timedelta) -> int:
    """Convert `duration` to whole milliseconds, the unit of event time."""
    return duration // timedelta(milliseconds=1)


def window_start_millis(window_duration: timedelta) -> Column:
    """Return the start of the tumbling window that contains `event_millis`, in epoch milliseconds."""
    return col("event_millis") - pmod("event_millis", lit(to_millis(window_duration)))


def aggregate_tumbling_windows(
    rides: DataFrame,
    window_duration: timedelta,
    keys: Sequence[str],
    **aggregations: Column,
) -> DataFrame:
    """Group rides by `keys` and tumbling window of `event_millis` (start inclusive, end exclusive).

    Returns the columns `window_start`, `keys` and `aggregations`. On a stream, a window closes once event
    time is `WATERMARK_DELAY` past its end: its state is evicted and late events for it are dropped.
    """
    # Spark's initial watermark is the Unix epoch, so pre-1970 events would be late even in the first batch.
    # Clamp their event time: their state expires with the first window of 1970, but they are still
    # aggregated under their actual window start.
    clamped_event_time = timestamp_millis(greatest("event_millis", lit(0)))
    watermarked_df = rides.withColumn("_clock", clamped_event_time).withWatermark(
        "_clock", f"{to_millis(WATERMARK_DELAY)} milliseconds"
    )
    state_window_cols = (
        [window("_clock", f"{to_millis(window_duration)} milliseconds")]
        if rides.isStreaming
        else []
    )
    aggregated_df = watermarked_df.groupBy(
        *state_window_cols, window_start_millis(window_duration).alias("_start"), *keys
    ).agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
    return aggregated_df.select(
        from_epoch_millis(col("_start")).alias("window_start"), *keys, *aggregations
    )


def hourly_location_revenue(rides: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue per hourly window and pickup location."""
    return aggregate_tumbling_windows(
        rides,
        HOUR,
        LOCATION_KEYS,
        num_trips=count("*"),
        total_revenue=F.sum("total_amount"),
    )


def five_minute_pickups(rides: DataFrame) -> DataFrame:
    """Count trips per five-minute window and pickup location."""
    return aggregate_tumbling_windows(
        rides, FIVE_MINUTES, LOCATION_KEYS, num_trips=count("*")
    )


def hourly_tips(rides: DataFrame) -> DataFrame:
    """Sum tips per hourly window across all locations. The sum is null if every tip in the window is null."""
    return aggregate_tumbling_windows(rides, HOUR, (), sum_tips=F.sum("tip_amount"))


def aggregate_pickup_slots(rides: DataFrame) -> DataFrame:
    """Aggregate pickups into per-location time slots for sessionization; see `operators.sessions`."""
    first_event, last_event = (
        from_epoch_millis(agg_func("event_millis")) for agg_func in (F.min, F.max)
    )
    slots_df = aggregate_tumbling_windows(
        rides,
        SESSION_GAP,
        LOCATION_KEYS,
        first_event=first_event,
        last_event=last_event,
        events=count("*"),
    )
    return slots_df.withColumnRenamed("window_start", "slot_start")


def sessions_from_slots(sessionized_slots_df: DataFrame) -> DataFrame:
    """Aggregate the output of `assign_sessions` into one row per session: start, end, location and trip count."""
    return aggregate_sessions(
        sessionized_slots_df, LOCATION_KEYS, SESSION_GAP
    ).withColumnRenamed("events", "num_trips")


def pickup_sessions(rides: DataFrame) -> DataFrame:
    """Sessionize pickups per location in batch mode. See `streaming.sessions` for the streaming equivalent."""
    return sessions_from_slots(
        assign_sessions(aggregate_pickup_slots(rides), LOCATION_KEYS, SESSION_GAP)
    )
