"""Batch audits that report invalid messages and out-of-order events in a topic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, count, count_if, lit

from tripmill.functions.times import from_epoch_millis
from tripmill.operators.columns import union_all
from tripmill.operators.ordering import with_preceding_max
from tripmill.sources.dataset import read_table
from tripmill.streaming.messages import (
    GREEN_RIDE_FORMAT,
    RIDE_FORMAT,
    filter_valid,
    filter_rejected,
)
from tripmill.streaming.windows import (
    HOUR,
    WATERMARK_DELAY,
    to_millis,
    window_start_millis,
)
from tripmill.workspace import checkpoint


def count_out_of_order_by_hour(
    events: DataFrame, watermark_delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Count, per event-time hour, the messages that are older than the maximum event time seen before them.

    `out_of_order` counts all such messages, and `beyond_tolerance` those late by more than `watermark_delay`.
    `would_drop` counts those arriving after their window closed, assuming the watermark advances on every message.
    """
    # Range partitioning samples its input first; checkpoint to avoid decoding the topic twice.
    arrivals_df = checkpoint(events.select("appended_at", "message_id", "event_millis"))
    event_time = col("event_millis")
    max_event_time = col("mark")
    window_start = window_start_millis(HOUR)
    running_max_df = with_preceding_max(
        arrivals_df, [asc("appended_at"), asc("message_id")], event_time, "mark"
    )
    hourly_counts_df = running_max_df.groupBy(window_start.alias("window_start")).agg(
        count("*").alias("messages"),
        count_if(event_time < max_event_time).alias("out_of_order"),
        count_if(event_time < max_event_time - to_millis(watermark_delay)).alias(
            "beyond_tolerance"
        ),
        count_if(
            max_event_time >= window_start + to_millis(HOUR + watermark_delay)
        ).alias("would_drop"),
    )
    return hourly_counts_df.withColumn(
        "window_start", from_epoch_millis(col("window_start"))
    )


def audit_late_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-order events on the ride topic, and the rides a five-second watermark delay would drop."""
    return count_out_of_order_by_hour(
        filter_valid(
            RIDE_FORMAT.decode_events(read_table(spark, data_dir, "ride_messages"))
        )
    )


def find_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages from both topics that fail format validation, with the rejection reason."""
    return union_all(
        filter_rejected(
            message_format.decode(read_table(spark, data_dir, topic))
        ).select(lit(topic).alias("topic"), "message_id", "reason")
        for topic, message_format in (
            ("ride_messages", RIDE_FORMAT),
            ("green_messages", GREEN_RIDE_FORMAT),
        )
    )
