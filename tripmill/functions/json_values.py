"""Strict JSON parsing.

Spark's parsers stop after the first value and ignore trailing content. The input is therefore wrapped
in an array that ends with a sentinel: any trailing content causes a syntax error or shifts the sentinel.
They also coerce numbers to strings, so values are parsed as variants, which preserve the JSON type.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    is_variant_null,
    lit,
    schema_of_variant,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

# Randomly generated per process, so that a producer cannot inject it to close the array early.
_END_SENTINEL = uuid.uuid4().hex

# Per-type regexes that match common JSON values and nothing that `cast_variant` would reject.
SIMPLE_VALUE_PATTERNS = {
    "int": r"-?+(?:[1-9][0-9]{0,8}+|0)",
    "bigint": r"-?+(?:[1-9][0-9]{0,14}+|0)",
    "double": r"-?+(?:[1-9][0-9]{0,14}+|0)(?:\.[0-9]{1,20}+)?+",
    "string": r'"[ -!#-\[\]-~]*+"',
}


def is_valid_json(text: Column) -> Column:
    """Return true if `text` is exactly one JSON value, otherwise false or null."""
    return evaluate_once(_parse_with_sentinel(text), _ends_with_sentinel)


def parse_json_strict(text: Column, sql_type: str = "variant") -> Column:
    """Parse `text` as a variant, or a map or array of variants. Return null unless it is exactly one such value."""

    def extract_value(wrapped: Column) -> Column:
        return when(
            _ends_with_sentinel(wrapped), try_variant_get(wrapped, "$[0]", sql_type)
        )

    return evaluate_once(_parse_with_sentinel(text), extract_value)


def matches_object_pattern(text: Column, value_patterns: Mapping[str, str]) -> Column:
    """Return true if `text` is an object with exactly these keys, in this order, whose values match their patterns.

    This is much cheaper than validating parsed values, but returns false for any other formatting, even valid JSON.
    """
    field_patterns = (
        f'"{re.escape(key)}": ?+(?:{pattern})'
        for key, pattern in value_patterns.items()
    )
    return text.isNotNull() & text.rlike(
        r"\A\{" + ", ?+".join(field_patterns) + r"\}\z"
    )


def variant_to_map(value: Column) -> Column:
    """Cast a JSON object to a map of variants, returning null for any other value."""
    return value.try_cast("map<string,variant>")


def elements(value: Column) -> Column:
    """Cast a JSON array to an array of variants, returning null for any other value."""
    return value.try_cast("array<variant>")


def get_variant_field(value: Column, *keys: str) -> Column:
    """Return the variant at a path of case-sensitive keys, or null if the path does not exist."""
    return try_variant_get(
        value, "$" + "".join(f'["{key}"]' for key in keys), "variant"
    )


def cast_variant(value: Column, sql_type: str) -> Column:
    """Cast a variant to `sql_type`, returning null if it is missing, null or of another JSON type.

    'int' and 'bigint' accept in-range integers, 'double' accepts any number and 'string' accepts only strings.
    """
    actual_type = schema_of_variant(value)
    if sql_type in ("int", "bigint"):
        type_matches = actual_type == "BIGINT"
    elif sql_type == "double":
        type_matches = substring_index(actual_type, "(", 1).isin(
            "BIGINT", "DECIMAL", "DOUBLE"
        )
    elif sql_type in ("string", "boolean"):
        type_matches = actual_type == sql_type.upper()
    else:
        raise ValueError(f"JSON has no values of type {sql_type}")
    return when(type_matches, value.try_cast(sql_type))


def is_json_non_null(value: Column) -> Column:
    """Return true unless the variant is missing or a JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it.

    Spark's subexpression elimination does not cover expressions inside a conditional branch.
    """
    return transform(array(value), func)[0]


def _parse_with_sentinel(text: Column) -> Column:
    return try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))


def _ends_with_sentinel(wrapped: Column) -> Column:
    no_extra_elements = try_variant_get(wrapped, "$[2]", "variant").isNull()
    return (
        try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL
    ) & no_extra_elements
