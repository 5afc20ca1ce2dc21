"""Upserts, time-window overwrites and appends for time-partitioned Parquet tables.

Parquet tables have no MERGE or DELETE, and overwriting partitions in place deletes the old files
before the new ones are committed. Instead, affected partitions are written to a staging directory
and then swapped in with ALTER TABLE. Each swap is atomic, so a failed job leaves every partition
either fully old or fully new, and a rerun completes the change. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence, Set
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StructType

from tripmill.filesystem import escape_glob, glob
from tripmill.functions.names import quoted, sql_text
from tripmill.functions.times import DatetimeLike, to_utc_datetime, in_window
from tripmill.operators.columns import conform_to_schema
from tripmill.operators.keyed import semi_join, anti_join
from tripmill.sinks.tables import (
    add_new_columns,
    define_external_table,
    matches_table_definition,
    new_load_path,
    write_partitions,
)
from tripmill.workspace import materialize

PERIOD_COLUMN = "period"
UNDATED_PERIOD = -1
# Rows written to this partition are never published.
_WITHHELD_PERIOD = -2

# A period value concatenates these fields of its start time, down to the table's grain.
GRAINS = ("year", "month", "day", "hour")

_ONE_MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class PendingLoad:
    """A staged load: the unpublished `rows`, the excluded `withheld` rows, and a `publish` callback."""

    rows: DataFrame
    withheld: DataFrame
    publish: Callable[[], None]


@dataclass(frozen=True)
class IncrementalTable:
    """A catalog table partitioned by the year, month, day or hour of `time_column`.

    The partition column `period` is an integer such as 2024, 202403, 20240315 or 2024031508; rows
    with a null timestamp go to period -1. Choose the `grain` closest to the time span of a typical
    update, since affected partitions are rewritten in full. Disable `regroup` to skip the shuffle
    by period when the input is already clustered by time.

    Every write creates the table if it does not exist and adds any missing columns.
    """

    spark: SparkSession
    name: str
    time_column: str
    grain: str = "month"
    regroup: bool = True

    def exists(self) -> bool:
        """Return True if the table exists, even if it is empty."""
        return self.spark.catalog.tableExists(self.name)

    def periods(self) -> set[int]:
        """Return the table's partition values, using only catalog metadata."""
        if not self.exists():
            return set()
        return {
            _parse_period(row.partition)
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def periods_of(self, rows: DataFrame) -> set[int]:
        """Collect the distinct periods in `rows`. The result size is bounded by the time range, not the row count."""
        return {row[0] for row in rows.select(self._period()).distinct().collect()}

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given periods."""
        df = self.spark.table(self.name)
        return (
            df
            if periods is None
            else df.filter(col(PERIOD_COLUMN).isin(sorted(periods)))
        ).drop(PERIOD_COLUMN)

    def read_window(
        self, start: DatetimeLike | None, end: DatetimeLike | None
    ) -> DataFrame:
        """Read rows with `start <= time < end`, pruning partitions outside the window."""
        return self.read(self._overlapping(start, end)).filter(
            in_window(self.time_column, start, end)
        )

    def latest_time(self) -> datetime | None:
        """Return the maximum timestamp, or None if there is none. Scans only the latest partition."""
        dated_periods = self.periods() - {UNDATED_PERIOD}
        return (
            self.read([max(dated_periods)]).agg(F.max(self.time_column)).first()[0]
            if dated_periods
            else None
        )

    def replace(self, rows: DataFrame) -> None:
        """Fully refresh the table, replacing both its schema and its data with those of `rows`."""
        with_period_df = rows.withColumn(PERIOD_COLUMN, self._period())
        staging_path = new_load_path(self.spark, self.name)
        write_partitions(
            with_period_df, staging_path, PERIOD_COLUMN, regroup=self.regroup
        )
        self._adopt(staging_path, with_period_df.schema)

    def prepare(self, rows: DataFrame, withhold: str) -> PendingLoad:
        """Stage a full refresh for validation before publishing, excluding rows whose `withhold` column is true."""
        with_period_df = rows.withColumn(
            PERIOD_COLUMN,
            when(col(withhold), _WITHHELD_PERIOD).otherwise(self._period()),
        ).drop(withhold)
        staging_path = new_load_path(self.spark, self.name)
        write_partitions(
            with_period_df, staging_path, PERIOD_COLUMN, regroup=self.regroup
        )
        staged_df = self.spark.read.schema(with_period_df.schema).parquet(
            escape_glob(staging_path)
        )
        accepted_df, withheld_df = (
            staged_df.filter(f"{PERIOD_COLUMN} {op} {_WITHHELD_PERIOD}").drop(
                PERIOD_COLUMN
            )
            for op in ("!=", "=")
        )
        return PendingLoad(
            accepted_df,
            withheld_df,
            lambda: self._adopt(staging_path, with_period_df.schema),
        )

    def refill(self, rows: DataFrame) -> None:
        """Replace all rows while keeping the table's definition."""
        if self.exists():
            self._publish(self._stage(rows), rewritten=self.periods())
        else:
            self.replace(rows)

    def append(self, rows: DataFrame) -> None:
        """Append rows without reading or rewriting existing data. Not idempotent: a rerun inserts duplicates."""
        if not self.exists():
            self.replace(rows)
            return
        # Spark creates new partitions under the table location. Use a new one to avoid stale files from dropped partitions.
        self._alter(f"SET LOCATION {sql_text(new_load_path(self.spark, self.name))}")
        conformed_df = self._as_stored(rows)
        (
            conformed_df.hint("rebalance", PERIOD_COLUMN)
            if self.regroup
            else conformed_df
        ).write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def replace_periods(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows`, like a dynamic partition overwrite."""
        if self.exists():
            self._publish(self._stage(rows))
        else:
            self.replace(rows)

    def replace_window(
        self, rows: DataFrame, start: DatetimeLike | None, end: DatetimeLike | None
    ) -> None:
        """Overwrite the window `start <= time < end` with the input rows that fall within it.

        Existing rows are read only from boundary partitions that the window partially covers.
        """
        window_filter = in_window(self.time_column, start, end)
        if not self.exists():
            self.replace(rows.filter(window_filter))
            return
        staging_path = self._stage(rows.filter(window_filter))
        overlapping_periods = self._overlapping(start, end)
        bounds = [to_utc_datetime(bound) for bound in (start, end) if bound is not None]
        partial_periods = {
            self._period_at(ts)
            for ts in bounds
            if self._period_at(ts) == self._period_at(ts - _ONE_MICROSECOND)
        }
        if partial_periods & overlapping_periods:
            self._carry_over(
                self.read(partial_periods & overlapping_periods).filter(~window_filter),
                staging_path,
            )
        self._publish(staging_path, rewritten=overlapping_periods)

    def merge(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `rows` by `keys`. The input must be unique on `keys`.

        Key comparison is null-safe. If `keys` includes the time column, only the batch's partitions are read.
        """
        self._replace_keys(rows, keys, unique=True)

    def delete_insert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Delete existing rows whose key appears in `rows`, then insert all of `rows`.

        Duplicate keys are allowed on both sides. As in SQL, null keys never match.
        """
        self._replace_keys(rows, keys, unique=False)

    def merge_best(
        self, rows: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> set[int]:
        """Merge `rows` into the table, resolving conflicts with `deduplicate`, and return the batch's periods.

        `deduplicate` chooses among rows with the same timestamp, and may prefer an existing row to an incoming one.
        Existing rows whose timestamp is not in the batch are not passed to it.
        """
        if not self.exists():
            self.replace(deduplicate(rows))
            return self.periods()
        staging_path = self._stage(deduplicate(rows))
        incoming_periods = self._periods_in(staging_path)
        overlapping_periods = incoming_periods & self.periods()
        if overlapping_periods:
            incoming_df = self._read_staged(staging_path, overlapping_periods)
            existing_df = self.read(overlapping_periods)
            join_keys = [self.time_column]
            merged_path = self._stage(
                deduplicate(
                    incoming_df.unionByName(
                        semi_join(existing_df, incoming_df, join_keys)
                    )
                )
            )
            self._carry_over(
                anti_join(existing_df, incoming_df, join_keys), merged_path
            )
            self._publish(merged_path)
        self._add_periods(staging_path, incoming_periods - overlapping_periods)
        return incoming_periods

    def _replace_keys(self, rows: DataFrame, keys: Sequence[str], unique: bool) -> None:
        if not self.exists():
            self.replace(rows)
            return
        staging_path = self._stage(rows)
        incoming_periods = self._periods_in(staging_path)
        affected_periods = incoming_periods & self.periods()
        # A key that includes the time column determines its partition, so rows in new partitions cannot match existing rows.
        key_includes_time = self.time_column in keys
        candidate_periods = affected_periods if key_includes_time else incoming_periods
        if candidate_periods:
            incoming_keys_df = self._read_staged(
                staging_path, candidate_periods
            ).select(*keys)
            if not unique:
                incoming_keys_df = materialize(incoming_keys_df.distinct())
            if not key_includes_time:
                affected_periods |= self.periods_of(
                    semi_join(self.read(), incoming_keys_df, keys, nulls_equal=unique)
                )
            self._carry_over(
                anti_join(
                    self.read(affected_periods),
                    incoming_keys_df,
                    keys,
                    nulls_equal=unique,
                ),
                staging_path,
            )
        self._publish(staging_path, rewritten=affected_periods)

    def _stage(self, rows: DataFrame) -> str:
        """Write `rows` to an unpublished staging directory and return its path. The input is evaluated only here."""
        staging_path = new_load_path(self.spark, self.name)
        write_partitions(
            self._as_stored(rows), staging_path, PERIOD_COLUMN, regroup=self.regroup
        )
        return staging_path

    def _read_staged(self, staging_path: str, periods: Set[int]) -> DataFrame:
        paths = (
            escape_glob(_partition_path(staging_path, period)) for period in periods
        )
        return self.spark.read.schema(self.read().schema).parquet(*paths)

    def _carry_over(self, existing_df: DataFrame, staging_path: str) -> None:
        write_partitions(
            existing_df.withColumn(PERIOD_COLUMN, self._period()),
            staging_path,
            PERIOD_COLUMN,
            regroup=False,
        )

    def _adopt(self, staging_path: str, schema: StructType) -> None:
        if not matches_table_definition(self.spark, self.name, schema, PERIOD_COLUMN):
            define_external_table(
                self.spark, self.name, schema, staging_path, PERIOD_COLUMN
            )
        self._publish(staging_path, rewritten=self.periods())

    def _publish(self, staging_path: str, rewritten: Set[int] = frozenset()) -> None:
        """Point the table at the partitions in `staging_path` and drop any `rewritten` partitions that are now empty.

        Existing partitions are published before new ones, each group oldest first, so a load that resumes
        from `latest_time` never sees a later partition published ahead of an earlier one.
        """
        staged_periods = self._periods_in(staging_path)
        existing_periods = self.periods()
        for period in sorted(staged_periods & existing_periods):
            self._alter(
                f"{_partition_clause(period)} SET {_location_clause(staging_path, period)}"
            )
        self._add_periods(staging_path, staged_periods - existing_periods)
        if rewritten - staged_periods:
            self._alter(
                "DROP " + ", ".join(map(_partition_clause, rewritten - staged_periods))
            )

    def _add_periods(self, staging_path: str, periods: Set[int]) -> None:
        if periods:
            self._alter(
                "ADD "
                + " ".join(
                    f"{_partition_clause(period)} {_location_clause(staging_path, period)}"
                    for period in sorted(periods)
                )
            )

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        return conform_to_schema(
            rows, add_new_columns(self.spark, self.name, rows.schema)
        ).withColumn(PERIOD_COLUMN, self._period())

    def _place_values(self) -> dict[str, int]:
        """Return each datetime field's multiplier in the period value, e.g. year=100 and month=1 at monthly grain."""
        grain_index = GRAINS.index(self.grain)
        return {
            field: 100 ** (grain_index - i)
            for i, field in enumerate(GRAINS[: grain_index + 1])
        }

    def _period(self) -> Column:
        terms = (
            f"{field}({quoted(self.time_column)}) * {multiplier}L"
            for field, multiplier in self._place_values().items()
        )
        return expr(f"coalesce({' + '.join(terms)}, {UNDATED_PERIOD})")

    def _period_at(self, timestamp: datetime) -> int:
        return sum(
            getattr(timestamp, field) * multiplier
            for field, multiplier in self._place_values().items()
        )

    def _overlapping(
        self, start: DatetimeLike | None, end: DatetimeLike | None
    ) -> set[int]:
        return {
            period
            for period in self.periods() - {UNDATED_PERIOD}
            if (start is None or period >= self._period_at(to_utc_datetime(start)))
            and (
                end is None
                or period <= self._period_at(to_utc_datetime(end) - _ONE_MICROSECOND)
            )
        }

    def _periods_in(self, staging_path: str) -> set[int]:
        return set(
            map(
                _parse_period,
                glob(self.spark, f"{escape_glob(staging_path)}/{PERIOD_COLUMN}=*"),
            )
        ) - {_WITHHELD_PERIOD}


def _parse_period(partition: str) -> int:
    return int(partition.rpartition("=")[2])


def _partition_clause(period: int) -> str:
    return f"PARTITION ({PERIOD_COLUMN} = {period})"


def _partition_path(base_path: str, period: int) -> str:
    return f"{base_path}/{PERIOD_COLUMN}={period}"


def _location_clause(base_path: str, period: int) -> str:
    return f"LOCATION {sql_text(_partition_path(base_path, period))}"
