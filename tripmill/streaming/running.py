"""Start, resume and stop the queries of a streaming job."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripmill.filesystem import create_marker, escape_glob, exists, glob
from tripmill.session import SHUFFLE_PARTITIONS_KEY, overridden, get_shuffle_partitions
from tripmill.streaming.topics import FolderTopic, Topic
from tripmill.workspace import Workspace

log = logging.getLogger(__name__)

Outputs = Mapping[str, DataStreamWriter]


@dataclass(frozen=True)
class RunConfig:
    """Run configuration for a streaming job. Offsets and window state are stored under `checkpoint`.

    By default the job processes all available data and terminates. With `live` it keeps running, triggering and
    checkpointing a batch every `interval`. `start` is 'earliest' or 'latest' and applies only until offsets have
    been checkpointed. A windowed job processes a backlog as one batch, since its files are not ordered by event
    time. Other jobs split it into batches of at most `batch_bytes`, which does not affect the result.

    `state_partitions` is the number of state store partitions. It defaults to the session's shuffle partitions and
    is fixed at the job's first start. Every batch writes one file per partition, so a live job with little state
    should use few partitions.

    A single ride timestamped years ahead would advance the watermark and permanently close every window. If
    `max_lead` is set, a windowed job rejects rides whose event time exceeds their arrival time by more than that,
    before they can close any windows.
    """

    checkpoint: str
    live: bool = False
    start: str = "earliest"
    interval: str = "10 seconds"
    state_partitions: int | None = None
    batch_bytes: int = 64 << 30
    max_lead: timedelta | None = None

    def __post_init__(self) -> None:
        if self.start not in ("earliest", "latest"):
            raise ValueError(
                f"start must be 'earliest' or 'latest', not {self.start!r}"
            )

    def has_progress(self, spark: SparkSession) -> bool:
        """Return True if any of the job's queries has checkpointed offsets."""
        return bool(glob(spark, f"{escape_glob(self.checkpoint)}/*/offsets/[0-9]*"))


@dataclass(frozen=True)
class Destination:
    """A job's output table, plus the rejects table and checkpoint location derived from its name."""

    table: str
    rejects_table: str
    run: RunConfig

    @classmethod
    def named(
        cls, spark: SparkSession, namespace: str | None, name: str
    ) -> Destination:
        """Build the destination `name` in a `Workspace`. A job that reuses it resumes from its checkpoint."""
        workspace = Workspace(spark, namespace)
        return cls(
            workspace.table(name),
            workspace.table(f"{name}_rejected"),
            RunConfig(workspace.path(f"{name}_progress")),
        )


@dataclass
class StreamJob:
    """The running queries of one job. When used as a context manager, it stops them on exit.

    While waiting, it logs a warning for each batch that dropped late rides, since Spark drops them silently.
    """

    queries: list[StreamingQuery] = field(default_factory=list)
    _last_reported: dict[str, int] = field(default_factory=dict, init=False, repr=False)

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        with self:
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(5)
                ]
                self._report_late_rows()

    def catch_up(self) -> None:
        """Block until a live job has processed all available data."""
        for query in self.queries:
            query.processAllAvailable()
        self._report_late_rows()

    def stop(self) -> None:
        """Stop all queries. An interrupted batch is replayed on restart."""
        for query in self.queries:
            query.stop()

    def __enter__(self) -> StreamJob:
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()

    def _report_late_rows(self) -> None:
        for query in self.queries:
            for progress in query.recentProgress:
                dropped_count = sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                )
                if dropped_count and progress.batchId > self._last_reported.get(
                    query.id, -1
                ):
                    log.warning(
                        "batch %d dropped late rides for %d closed window(s)",
                        progress.batchId,
                        dropped_count,
                    )
                    self._last_reported[query.id] = progress.batchId


def start_queries(
    spark: SparkSession, outputs: Outputs, run_config: RunConfig
) -> StreamJob:
    """Start one query per output, each with a checkpoint directory named after the output."""
    trigger = (
        {"processingTime": run_config.interval}
        if run_config.live
        else {"availableNow": True}
    )
    num_partitions = run_config.state_partitions or get_shuffle_partitions(spark)
    job = StreamJob()
    try:
        # Each query copies the session config when it starts.
        with overridden(spark, {SHUFFLE_PARTITIONS_KEY: str(num_partitions)}):
            for name, writer in outputs.items():
                job.queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=f"{run_config.checkpoint}/{name}"
                    )
                )
    except Exception:
        job.stop()
        raise
    return job


def consume_topic(
    topic: Topic,
    build_outputs: Callable[[DataFrame], Outputs],
    run_config: RunConfig,
    whole: bool = False,
) -> StreamJob:
    """Subscribe to `topic` and start the writers that `build_outputs` creates from its messages.

    If `whole` is true, the backlog is processed as a single batch regardless of its size.
    """
    if isinstance(topic, FolderTopic):
        marker_path = f"{run_config.checkpoint}/_SUBSCRIBED"
        if not exists(topic.spark, marker_path):
            if run_config.start == "latest":
                start_queries(
                    topic.spark,
                    build_outputs(topic.skipped_backlog()),
                    replace(run_config, live=False),
                ).wait()
            create_marker(topic.spark, marker_path)
    messages_df = topic.subscribe(
        run_config.start, None if whole else run_config.batch_bytes
    )
    return start_queries(topic.spark, build_outputs(messages_df), run_config)
