"""Gap-based sessionization that never collects all of a key's events in one task.

Time is bucketed into slots as long as the gap. All events in a slot belong to the same session, so each slot
is pre-aggregated to its first event, last event and count before any shuffle. Only these summaries are
sorted, and a key has at most one per time slot, regardless of how many events it has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, last, when


def assign_sessions(slots: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Assign each slot (`slot_start`, `first_event`, `last_event`, `events`) to a session.

    Adds `session_start` and `session_events`, the session's running event count through that slot. Inactivity
    longer than `gap` starts a new session; exactly `gap` does not. If a key's earliest slot already has these two
    values, sessionization resumes from them, so earlier slots need not be read.
    """
    if "session_start" not in slots.columns:
        slots = slots.withColumns(
            {"session_start": col("first_event"), "session_events": col("events")}
        )
    key_window = Window.partitionBy(*keys).orderBy("slot_start")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    event_count = coalesce("session_events", "events")
    within_gap = col("first_event") <= lag("last_event").over(
        key_window
    ) + _interval_literal(gap)
    flagged = slots.withColumns(
        {
            "_opens": ~within_gap.eqNullSafe(True),
            "_total": F.sum(event_count).over(running_window),
        }
    )

    def value_at_session_start(value: Column) -> Column:
        return last(when(col("_opens"), value), ignorenulls=True).over(running_window)

    session_columns = {
        "session_start": value_at_session_start(
            coalesce("session_start", "first_event")
        ),
        "session_events": col("_total")
        - value_at_session_start(col("_total") - event_count),
    }
    return flagged.withColumns(session_columns).drop("_opens", "_total")


def aggregate_sessions(
    sessionized_slots: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Return one row per session: `window_start` (first event), `window_end` (last event + `gap`), keys, `events`."""
    sessions = sessionized_slots.groupBy(
        *keys, col("session_start").alias("window_start")
    ).agg(
        (F.max("last_event") + _interval_literal(gap)).alias("window_end"),
        F.max("session_events").alias("events"),
    )
    return sessions.select("window_start", "window_end", *keys, "events")


def _interval_literal(duration: timedelta) -> Column:
    return expr(f"INTERVAL '{duration.total_seconds():f}' SECOND")
