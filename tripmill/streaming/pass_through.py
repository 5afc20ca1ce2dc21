"""Stream rides from a topic to a table, one row per valid message."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tripmill.functions.times import from_epoch_millis
from tripmill.operators.columns import union_all
from tripmill.sinks.database import DatabaseTable
from tripmill.sources.dataset import read_table, normalize_datetime_columns
from tripmill.streaming.messages import GREEN_RIDE_FORMAT, RIDE_FORMAT, filter_valid
from tripmill.streaming.outputs import (
    make_append_handler,
    read_appended,
    build_writer_with_rejects,
)
from tripmill.streaming.publishing import publish_green_rides
from tripmill.streaming.running import (
    Destination,
    Outputs,
    RunConfig,
    StreamJob,
    consume_topic,
)
from tripmill.streaming.topics import FolderTopic, Topic, get_recorded_topic
from tripmill.workspace import Workspace


def ride_rows(decoded_df: DataFrame) -> DataFrame:
    """Convert valid `RIDE_FORMAT` messages to table rows, with the pickup time as a timestamp."""
    pickup_datetime = from_epoch_millis(col("tpep_pickup_datetime")).alias(
        "pickup_datetime"
    )
    return filter_valid(decoded_df).select(
        "pulocationid", "dolocationid", "trip_distance", "total_amount", pickup_datetime
    )


def green_ride_rows(decoded_df: DataFrame) -> DataFrame:
    """Convert valid `GREEN_RIDE_FORMAT` messages to table rows. The two `_date` columns are unvalidated strings."""
    return filter_valid(decoded_df).select(
        from_epoch_millis(col("lpep_pickup_datetime")).alias("pickup_datetime"),
        from_epoch_millis(col("lpep_dropoff_datetime")).alias("dropoff_datetime"),
        col("string_lpep_pickup_datetime").alias("pickup_date"),
        col("string_lpep_dropoff_datetime").alias("dropoff_date"),
        "pulocationid",
        "dolocationid",
        "passenger_count",
        "trip_distance",
        "tip_amount",
        "total_amount",
    )


def copy_rides(
    topic: Topic,
    target: str | DatabaseTable,
    rejects_table: str,
    run_config: RunConfig,
    exact_keys: bool = True,
) -> StreamJob:
    """Append valid `RIDE_FORMAT` messages, including late ones, to `target` and invalid ones to `rejects_table`."""
    return _stream_topic_to_table(
        topic,
        partial(RIDE_FORMAT.decode, exact_keys=exact_keys),
        ride_rows,
        target,
        rejects_table,
        run_config,
    )


def copy_green_rides(
    topic: Topic,
    target: str | DatabaseTable,
    rejects_table: str,
    run_config: RunConfig,
    exact_keys: bool = True,
) -> StreamJob:
    """Same as `copy_rides`, but for `GREEN_RIDE_FORMAT` messages."""
    return _stream_topic_to_table(
        topic,
        partial(GREEN_RIDE_FORMAT.decode, exact_keys=exact_keys),
        green_ride_rows,
        target,
        rejects_table,
        run_config,
    )


def stream_rides_to_table(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Consume the recorded ride topic from the beginning into the `rides` table, using strict decoding."""
    topic = get_recorded_topic(spark, data_dir, "ride_messages")
    destination = Destination.named(spark, namespace, "rides")
    copy_rides(
        topic, destination.table, destination.rejects_table, destination.run
    ).wait()
    return read_appended(spark, destination.table)


def stream_green_rides_to_table(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Consume the recorded green topic from the beginning into the `green_rides` table, using strict decoding."""
    topic = get_recorded_topic(spark, data_dir, "green_messages")
    destination = Destination.named(spark, namespace, "green_rides")
    copy_green_rides(
        topic, destination.table, destination.rejects_table, destination.run
    ).wait()
    return read_appended(spark, destination.table)


def replay_trips_to_ride_report(
    spark: SparkSession,
    data_dir: str,
    *,
    miles: float = 5.0,
    namespace: str | None = None,
) -> DataFrame:
    """Publish the green trips, stream them into a table, and reconcile its daily row counts with the source.

    Every source row is either quarantined or stored, even if the job is stopped and restarted.
    """
    workspace = Workspace(spark, namespace)
    green_df = read_table(spark, data_dir, "green_tripdata")
    topic = FolderTopic(spark, workspace.path("replayed_green_rides"))
    quarantine_table = workspace.table("unreplayed_trips")
    publish_green_rides(green_df, topic, quarantine_table, once_as="all_trips")
    destination = Destination.named(spark, workspace.namespace, "replayed_rides")
    copy_green_rides(
        topic, destination.table, destination.rejects_table, destination.run
    ).wait()
    stored_df = read_appended(spark, destination.table)

    dfs_by_label = {
        "source_rows": green_df,
        "set_aside_rows": spark.table(quarantine_table),
        "stored_rides": stored_df,
    }
    combined_df = union_all(
        normalize_datetime_columns(df).selectExpr(
            "date(pickup_datetime) AS pickup_date",
            f"'{label}' AS part",
            "trip_distance",
        )
        for label, df in dfs_by_label.items()
    )
    is_long_ride = (col("part") == "stored_rides") & (col("trip_distance") > miles)
    count_exprs = (
        count_if(col("part") == label).alias(label) for label in dfs_by_label
    )
    return combined_df.groupBy("pickup_date").agg(
        *count_exprs, count_if(is_long_ride).alias("long_rides")
    )


def _stream_topic_to_table(
    topic: Topic,
    decode: Callable[[DataFrame], DataFrame],
    transform: Callable[[DataFrame], DataFrame],
    target: str | DatabaseTable,
    rejects_table: str,
    run_config: RunConfig,
) -> StreamJob:
    def build_outputs(messages_df: DataFrame) -> Outputs:
        decoded_df = decode(messages_df)
        append_batch = make_append_handler(transform(decoded_df), target, run_config)
        writer = build_writer_with_rejects(
            decoded_df,
            lambda batch_df, batch_key: append_batch(transform(batch_df), batch_key),
            rejects_table,
            run_config,
        )
        return {"rides": writer}

    return consume_topic(topic, build_outputs, run_config)
