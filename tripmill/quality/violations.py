"""Find the rows or values that violate a data quality rule. An empty result means the rule holds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, lit, when


def find_rule_violations(
    df: DataFrame, rules: Mapping[str, Column], rule_column: str
) -> DataFrame:
    """Return one row per input row and violated rule, with the rule name in `rule_column`.

    Each rule is a predicate that is true on violation. All rules are evaluated in a single scan,
    with their disjunction pushed down as a filter.
    """
    any_violated = lit(False)
    for predicate in rules.values():
        any_violated |= predicate
    rule_names = array(*(when(predicate, name) for name, predicate in rules.items()))
    return (
        df.filter(any_violated)
        .withColumn(rule_column, explode(rule_names))
        .filter(col(rule_column).isNotNull())
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate combinations of `keys`, with their `occurrences`. Nulls compare as equal."""
    return (
        df.groupBy(*keys).agg(count("*").alias("occurrences")).filter("occurrences > 1")
    )


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Sequence
) -> DataFrame:
    """Return the distinct non-null values of `column` that are not in `accepted_values`, with their `occurrences`."""
    return (
        df.filter(~col(column).isin(list(accepted_values)))
        .groupBy(column)
        .agg(count("*").alias("occurrences"))
    )


def find_orphan_rows(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return the rows whose non-null `column` has no match in `parent_df`. Pre-aggregate if the key may be skewed."""
    parent_keys = parent_df.select(col(parent_column).alias("_parent"))
    return df.filter(col(column).isNotNull()).join(
        parent_keys, col(column) == col("_parent"), "left_anti"
    )
