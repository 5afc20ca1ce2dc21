"""Close tumbling windows by message arrival order, independently of micro-batch boundaries.

Spark advances its watermark only between batches, so which rows it drops as late depends on batch timing. Here a
window closes at the first message whose event time is at least `WATERMARK_DELAY` past the window end, and any
subsequent messages for that window are late.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when

from tripmill.filesystem import escape_glob, get_fs_and_path
from tripmill.functions.times import to_epoch_millis
from tripmill.sinks.files import write_if_absent
from tripmill.streaming.messages import filter_valid
from tripmill.streaming.windows import WATERMARK_DELAY, to_millis, window_start_millis
from tripmill.workspace import checkpoint


def flag_late_messages(
    decoded_df: DataFrame, window_duration: timedelta, previous_max_millis: int | None
) -> DataFrame:
    """Set `reason` to 'late' for valid messages that arrived after their window closed.

    `previous_max_millis` is the maximum event time seen before these messages. To avoid sorting all messages,
    only one row per window is sorted to find the first arrival that closes it.
    """
    arrival_order = struct("appended_at", "message_id")
    window_start = window_start_millis(window_duration).alias("_start")
    events_df = filter_valid(decoded_df)
    watermarks_df = events_df.withColumn(
        "event_millis", col("event_millis") - to_millis(WATERMARK_DELAY)
    )
    arrivals_df = watermarks_df.select(
        window_start, arrival_order.alias("first")
    ).unionByName(events_df.select(window_start), allowMissingColumns=True)
    later_windows = Window.orderBy(desc("_start")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    closed_at_df = arrivals_df.groupBy("_start").agg(F.min("first").alias("first"))
    closed_at_df = checkpoint(
        closed_at_df.select(
            "_start", F.min("first").over(later_windows).alias("_closed_at")
        )
    )
    is_already_closed = lit(previous_max_millis) >= col("_start") + to_millis(
        window_duration + WATERMARK_DELAY
    )
    reason = coalesce(
        "reason", when(is_already_closed | (arrival_order > col("_closed_at")), "late")
    )
    return (
        decoded_df.select("*", window_start)
        .join(closed_at_df, "_start", "left")
        .withColumn("reason", reason)
    )


@dataclass
class OpenWindowState:
    """Running sums for a job's open windows, saved to `folder` after each batch so the next one can be replayed."""

    folder: str
    windows_of: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    length: timedelta
    _saved_here: deque[str] = field(default_factory=deque, init=False, repr=False)

    def advance(
        self, decoded_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Update the state with a batch. Return the windows it closes and its messages with late ones flagged."""
        spark = decoded_df.sparkSession
        previous_state_df = (
            self.windows_of(filter_valid(decoded_df))
            .withColumn("mark", lit(None).cast("bigint"))
            .limit(0)
        )
        if batch_id:
            previous_state_df = spark.read.schema(previous_state_df.schema).parquet(
                escape_glob(f"{self.folder}/{batch_id - 1}")
            )
        event_times_df = previous_state_df.select("mark").unionByName(
            filter_valid(decoded_df).select("event_millis"), allowMissingColumns=True
        )
        previous_max_millis, current_max_millis = event_times_df.selectExpr(
            "max(mark)", "greatest(max(mark), max(event_millis))"
        ).first()

        flagged_df = flag_late_messages(decoded_df, self.length, previous_max_millis)
        partial_sums_df = self.windows_of(filter_valid(flagged_df)).unionByName(
            previous_state_df.drop("mark")
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in partial_sums_df.columns
            if name not in self.keys
        ]
        windows_df = checkpoint(
            partial_sums_df.groupBy(*self.keys)
            .agg(*sum_exprs)
            .withColumn("mark", lit(current_max_millis).cast("bigint"))
        )
        is_closed = col("mark") >= to_epoch_millis(col("window_start")) + to_millis(
            self.length + WATERMARK_DELAY
        )
        self._save(windows_df.filter(~is_closed), batch_id)
        return windows_df.filter(is_closed).drop("mark"), flagged_df

    def _save(self, open_windows_df: DataFrame, batch_id: int) -> None:
        """Write a state snapshot and delete this run's older ones, since recovery needs only the last two."""
        if write_if_absent(open_windows_df, f"{self.folder}/{batch_id}"):
            self._saved_here.append(f"{self.folder}/{batch_id}")
        if len(self._saved_here) > 2:
            filesystem, oldest_path = get_fs_and_path(
                open_windows_df.sparkSession, self._saved_here.popleft()
            )
            filesystem.delete(oldest_path, True)
