"""Incrementally maintain a table of pickup sessions from the green topic.

Spark's built-in session window shuffles all of a location's rides to one task and emits a session only
once it closes, which never happens at a busy location. This job streams five-minute slot aggregates
instead and sessionizes them on write, so the table also includes sessions that are still open.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripmill.operators.keyed import anti_join
from tripmill.operators.sessions import assign_sessions
from tripmill.session import persisted
from tripmill.sinks.database import DatabaseTable
from tripmill.sinks.incremental import IncrementalTable
from tripmill.sources.dataset import read_table
from tripmill.streaming.messages import GREEN_RIDE_FORMAT
from tripmill.streaming.outputs import build_foreach_batch_writer
from tripmill.streaming.publishing import publish_green_rides
from tripmill.streaming.running import Destination, RunConfig, StreamJob
from tripmill.streaming.topics import FolderTopic, Topic, get_recorded_topic
from tripmill.streaming.window_jobs import consume_events
from tripmill.streaming.windows import (
    LOCATION_KEYS,
    SESSION_GAP,
    aggregate_pickup_slots,
    sessions_from_slots,
)
from tripmill.workspace import Workspace


@dataclass(frozen=True)
class SessionTables:
    """The sessions table, keyed by start, end and location, and the sessionized slots table it is derived from."""

    sessions: IncrementalTable | DatabaseTable
    slots: IncrementalTable

    @classmethod
    def named(cls, spark: SparkSession, name: str, grain: str = "day") -> SessionTables:
        """Return the catalog tables `name` and `name_slots`, partitioned by `grain`."""
        return cls(
            IncrementalTable(spark, name, "window_end", grain),
            IncrementalTable(spark, f"{name}_slots", "slot_start", grain),
        )

    def with_sessions_in(self, table: DatabaseTable) -> SessionTables:
        """Return a copy that uses the same slots table but stores sessions in a database table."""
        return SessionTables(replace(table, time_column="window_end"), self.slots)

    def take_in(self, updated_slots_df: DataFrame) -> None:
        """Store updated slots and upsert the affected sessions, removing the old key of any extended session.

        Sessionization resumes from the slot before the earliest update, so its cost does not grow with
        session length. Nothing before that update is rewritten, which makes retries idempotent.
        """
        with persisted(updated_slots_df):
            min_slot_start = updated_slots_df.agg(F.min("slot_start")).first()[0]
            if min_slot_start is None and self.sessions.exists():
                return
            lookback_start = min_slot_start and min_slot_start - SESSION_GAP
            slots_df = updated_slots_df
            if self.slots.exists():
                existing_slots_df = self.slots.read_window(min_slot_start, None).select(
                    *updated_slots_df.columns
                )
                slots_df = slots_df.unionByName(
                    anti_join(
                        existing_slots_df,
                        updated_slots_df,
                        ["slot_start", *LOCATION_KEYS],
                    )
                )
                slots_df = slots_df.unionByName(
                    self.slots.read_window(lookback_start, min_slot_start),
                    allowMissingColumns=True,
                )
            self.slots.replace_window(
                assign_sessions(slots_df, LOCATION_KEYS, SESSION_GAP),
                min_slot_start,
                None,
            )
        self.sessions.replace_window(
            sessions_from_slots(self.slots.read_window(lookback_start, None)),
            min_slot_start,
            None,
        )


def start_pickup_sessions_stream(
    topic: Topic, tables: SessionTables, rejects_table: str, run_config: RunConfig
) -> StreamJob:
    """Start a job that maintains per-location sessions of continuous pickups in `tables`."""

    def build_writer(rides_df: DataFrame) -> DataStreamWriter:
        return build_foreach_batch_writer(
            aggregate_pickup_slots(rides_df),
            lambda slots_df, _: tables.take_in(slots_df),
        ).outputMode("update")

    return consume_events(
        topic, GREEN_RIDE_FORMAT, build_writer, rejects_table, run_config
    )


def stream_pickup_sessions(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Stream the recorded green rides into pickup sessions."""
    destination = Destination.named(spark, namespace, "pickup_sessions")
    return _sessionize_backlog(
        get_recorded_topic(spark, data_dir, "green_messages"), destination, grain="day"
    )


def replay_trips_to_sessions(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Run the streaming pipeline end to end: publish years of green trips, consume the topic and sessionize them.

    Publishing is atomic. If the trips are already published, a rerun only resumes consuming.
    """
    workspace = Workspace(spark, namespace)
    topic = FolderTopic(spark, workspace.path("replayed_green_rides"))
    green_df = read_table(spark, data_dir, "green_tripdata")
    publish_green_rides(
        green_df, topic, workspace.table("unreplayed_trips"), once_as="all_trips"
    )
    destination = Destination.named(spark, workspace.namespace, "replayed_sessions")
    return _sessionize_backlog(topic, destination, grain="month")


def _sessionize_backlog(
    topic: Topic, destination: Destination, grain: str
) -> DataFrame:
    tables = SessionTables.named(topic.spark, destination.table, grain)
    start_pickup_sessions_stream(
        topic, tables, destination.rejects_table, destination.run
    ).wait()
    return tables.sessions.read()
