"""Streaming jobs that maintain tumbling-window aggregate tables from a topic."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tripmill.session import persisted
from tripmill.sinks.database import DatabaseTable
from tripmill.sinks.incremental import IncrementalTable
from tripmill.streaming import windows
from tripmill.streaming.closing import OpenWindowState
from tripmill.streaming.messages import (
    GREEN_RIDE_FORMAT,
    RIDE_FORMAT,
    MessageFormat,
    filter_valid,
    filter_rejected,
)
from tripmill.streaming.outputs import (
    BatchKey,
    make_append_handler,
    build_foreach_batch_writer,
    build_upsert_writer,
)
from tripmill.streaming.running import (
    Destination,
    Outputs,
    RunConfig,
    StreamJob,
    consume_topic,
)
from tripmill.streaming.topics import Topic, get_recorded_topic


def consume_events(
    topic: Topic,
    message_format: MessageFormat,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    rejects_table: str,
    run_config: RunConfig,
) -> StreamJob:
    """Pass messages with a valid event time to `build_writer` and append the rest to `rejects_table`.

    A stateful windowed query has a single sink, so rejected messages are written by a separate query.
    """

    def build_outputs(messages_df: DataFrame) -> Outputs:
        decoded_df = message_format.decode_events(messages_df, run_config.max_lead)
        rejects_writer = build_foreach_batch_writer(
            filter_rejected(decoded_df),
            make_append_handler(filter_rejected(decoded_df), rejects_table, run_config),
        )
        return {
            "results": build_writer(filter_valid(decoded_df)),
            "rejects": rejects_writer,
        }

    return consume_topic(topic, build_outputs, run_config, whole=True)


def get_results_table(spark: SparkSession, name: str) -> IncrementalTable:
    """Return a window results table partitioned by day, so a micro-batch rewrites only the partitions it changes."""
    return IncrementalTable(spark, name, "window_start", grain="day")


@dataclass(frozen=True)
class WindowJob:
    """A tumbling-window job, defined by its message format, aggregation, result key columns and window `length`."""

    message_format: MessageFormat
    windows_of: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    length: timedelta = windows.HOUR

    def upsert(
        self,
        topic: Topic,
        target: IncrementalTable | DatabaseTable,
        rejects_table: str,
        run_config: RunConfig,
    ) -> StreamJob:
        """Upsert the latest aggregates for every window into `target`, including windows that are still open."""

        def build_writer(rides: DataFrame) -> DataStreamWriter:
            return build_upsert_writer(self.windows_of(rides), target, self.keys)

        return consume_events(
            topic, self.message_format, build_writer, rejects_table, run_config
        )

    def emit_closed(
        self,
        topic: Topic,
        target: str | DatabaseTable,
        rejects_table: str,
        run_config: RunConfig,
    ) -> StreamJob:
        """Append each window to `target` once, when it closes, for consumers that cannot handle updates.

        Rides that arrive after their window closes are written to `rejects_table` as 'late'. The result depends
        only on message order, not on micro-batch boundaries.
        """
        window_state = OpenWindowState(
            f"{run_config.checkpoint}/open-windows",
            self.windows_of,
            self.keys,
            self.length,
        )

        def build_outputs(messages_df: DataFrame) -> Outputs:
            decoded_df = self.message_format.decode_events(
                messages_df, run_config.max_lead
            )
            append_results = make_append_handler(
                self.windows_of(filter_valid(decoded_df)), target, run_config
            )
            append_rejects = make_append_handler(
                filter_rejected(decoded_df), rejects_table, run_config
            )

            def process_batch(batch_df: DataFrame, batch_key: BatchKey) -> None:
                with persisted(batch_df):
                    closed_windows_df, classified_df = window_state.advance(
                        batch_df, batch_key.number
                    )
                    append_results(closed_windows_df, batch_key)
                    append_rejects(filter_rejected(classified_df), batch_key)

            return {"results": build_foreach_batch_writer(decoded_df, process_batch)}

        return consume_topic(topic, build_outputs, run_config, whole=True)


HOURLY_REVENUE = WindowJob(
    RIDE_FORMAT, windows.hourly_location_revenue, ("window_start", "pulocationid")
)
FIVE_MINUTE_PICKUPS = WindowJob(
    GREEN_RIDE_FORMAT,
    windows.five_minute_pickups,
    ("window_start", "pulocationid"),
    windows.FIVE_MINUTES,
)
HOURLY_TIPS = WindowJob(GREEN_RIDE_FORMAT, windows.hourly_tips, ("window_start",))


def stream_hourly_location_revenue(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Stream the recorded rides and aggregate trip count and revenue per hour and pickup location."""
    destination = Destination.named(spark, namespace, "hourly_location_revenue")
    return _upsert_backlog(
        HOURLY_REVENUE,
        get_recorded_topic(spark, data_dir, "ride_messages"),
        destination,
    )


def stream_five_minute_pickups(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Stream the recorded green rides and count pickups per five-minute window and location."""
    destination = Destination.named(spark, namespace, "five_minute_pickups")
    return _upsert_backlog(
        FIVE_MINUTE_PICKUPS,
        get_recorded_topic(spark, data_dir, "green_messages"),
        destination,
    )


def stream_hourly_tips(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Stream the recorded green rides and sum tips per hour."""
    destination = Destination.named(spark, namespace, "hourly_tips")
    return _upsert_backlog(
        HOURLY_TIPS, get_recorded_topic(spark, data_dir, "green_messages"), destination
    )


def _upsert_backlog(
    job: WindowJob, topic: Topic, destination: Destination
) -> DataFrame:
    results_table = get_results_table(topic.spark, destination.table)
    job.upsert(topic, results_table, destination.rejects_table, destination.run).wait()
    return results_table.read()
