"""Operators that deduplicate or join rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to `order_by`. Null keys compare equal.

    Spark plans a window group limit before the shuffle, so each task emits at most one row per key,
    regardless of the number of duplicates. List the highest-cardinality key first to speed up sort comparisons.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], nulls_equal: bool = True
) -> DataFrame:
    """Return the rows whose join key has a match in `other`."""
    return _join_on_keys(rows, other, keys, nulls_equal, "left_semi")


def anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], nulls_equal: bool = True
) -> DataFrame:
    """Return the rows whose join key has no match in `other`."""
    return _join_on_keys(rows, other, keys, nulls_equal, "left_anti")


def join_lookup(
    rows: DataFrame, key: str, lookup: DataFrame, lookup_key: str, **lookup_columns: str
) -> DataFrame:
    """Left join lookup columns, given as `new_name="lookup column"`; they are null where `key` has no match.

    The broadcast hint is omitted on purpose. Spark broadcasts the lookup if it fits within
    `spark.sql.autoBroadcastJoinThreshold`, and otherwise shuffles it and splits skewed partitions.
    """
    projected_lookup = lookup.select(
        col(lookup_key).alias("_lookup_key"),
        *(col(source).alias(name) for name, source in lookup_columns.items()),
    )
    return rows.join(projected_lookup, col(key) == col("_lookup_key"), "left").drop(
        "_lookup_key"
    )


def _join_on_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], nulls_equal: bool, how: str
) -> DataFrame:
    other_keys = other.select(*(col(key).alias(f"_other_{key}") for key in keys))
    key_pairs = [(col(key), col(f"_other_{key}")) for key in keys]
    return rows.join(
        other_keys,
        [
            left.eqNullSafe(right) if nulls_equal else left == right
            for left, right in key_pairs
        ],
        how,
    )
