"""Replay trip tables to topics, one JSON message per trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, zeroifnull

from tripmill.functions.measures import finite
from tripmill.functions.times import format_time, to_epoch_millis
from tripmill.session import run_concurrently
from tripmill.sinks.tables import append_table, replace_table
from tripmill.sources.dataset import read_table
from tripmill.streaming.messages import GREEN_RIDE_FORMAT, RIDE_FORMAT, MessageFormat
from tripmill.streaming.topics import FolderTopic, Topic
from tripmill.workspace import Workspace


def publish_rides(yellow: DataFrame, topic: Topic, quarantine_table: str) -> None:
    """Publish raw yellow trips in `RIDE_FORMAT`. Rows with a null pickup time or location are quarantined."""
    payload = RIDE_FORMAT.encode(
        PULocationID=col("pulocationid"),
        DOLocationID=col("dolocationid"),
        trip_distance=finite(col("trip_distance")),
        total_amount=finite(col("total_amount")),
        tpep_pickup_datetime=to_epoch_millis(col("tpep_pickup_datetime")),
    )
    _publish(
        yellow,
        ["tpep_pickup_datetime", "pulocationid", "dolocationid"],
        payload,
        topic,
        quarantine_table,
    )


def publish_green_rides(
    green: DataFrame, topic: Topic, quarantine_table: str, once_as: str | None = None
) -> None:
    """Publish raw green trips in `GREEN_RIDE_FORMAT`. Rows with a null timestamp or location are quarantined.

    `once_as` is an idempotency key for publishing to a `FolderTopic`, so an interrupted run can be retried without
    creating duplicates. When it is set, `quarantine_table` is overwritten instead of appended to.
    """
    timestamp_columns = ["lpep_pickup_datetime", "lpep_dropoff_datetime"]
    payload = GREEN_RIDE_FORMAT.encode(
        **{name: to_epoch_millis(col(name)) for name in timestamp_columns},
        **{f"string_{name}": format_time(col(name)) for name in timestamp_columns},
        PULocationID=col("pulocationid"),
        DOLocationID=col("dolocationid"),
        passenger_count=zeroifnull(finite(col("passenger_count"))),
        **{
            name: finite(col(name))
            for name in ("trip_distance", "tip_amount", "total_amount")
        },
    )
    _publish(
        green,
        [*timestamp_columns, "pulocationid", "dolocationid"],
        payload,
        topic,
        quarantine_table,
        once_as,
    )


def publish_ride_messages(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Replay the yellow trips to the workspace's `rides` topic and return its payloads and parsed fields."""
    workspace = Workspace(spark, namespace)
    topic = FolderTopic(spark, workspace.path("rides"))
    publish_rides(
        read_table(spark, data_dir, "yellow_tripdata"),
        topic,
        workspace.table("unpublished_yellow"),
    )
    return _read_published_messages(topic, RIDE_FORMAT)


def publish_green_messages(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Replay the green trips to the workspace's `green_rides` topic and return its payloads and parsed fields."""
    workspace = Workspace(spark, namespace)
    topic = FolderTopic(spark, workspace.path("green_rides"))
    publish_green_rides(
        read_table(spark, data_dir, "green_tripdata"),
        topic,
        workspace.table("unpublished_green"),
    )
    return _read_published_messages(topic, GREEN_RIDE_FORMAT)


def _publish(
    trips_df: DataFrame,
    required: list[str],
    payload: Column,
    topic: Topic,
    quarantine_table: str,
    once_as: str | None = None,
) -> None:
    has_required_fields = expr(" AND ".join(f"{name} IS NOT NULL" for name in required))
    payloads_df = trips_df.filter(has_required_fields).select(payload.alias("payload"))
    quarantined_df = trips_df.filter(~has_required_fields).hint("rebalance")
    if once_as is None:
        run_concurrently(
            trips_df.sparkSession,
            [
                lambda: topic.publish(payloads_df),
                lambda: append_table(quarantined_df, quarantine_table),
            ],
        )
    elif not topic.has_publication(once_as):
        replace_table(quarantined_df, quarantine_table)
        topic.publish(payloads_df, once_as)


def _read_published_messages(topic: Topic, message_format: MessageFormat) -> DataFrame:
    return message_format.with_fields(topic.read()).select(
        "payload", *map(str.lower, message_format.fields)
    )
