"""Type conversions between strings, numbers and timestamps.

Spark's string casts are lenient in ways that hide bad data: they trim whitespace and accept 'NaN', '1e5', '2d'
or a bare year. They also reject '1.0' as an integer, which is how many exports format a nullable
integer code. Strings are therefore validated against the patterns below before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    format_string,
    lit,
    raise_error,
    substring_index,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Accepted formats for string values in source data.
INTEGER_PATTERN = r"\A-?[0-9]+(\.0)?\z"
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

MONEY_TYPE = "decimal(18,3)"
MONEY_TOTAL_TYPE = "decimal(38,3)"


def parse_time(text: Column) -> Column:
    """Parse a 'yyyy-MM-dd HH:mm:ss' string as TIMESTAMP_NTZ, returning null if it is invalid."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_string(text: Column, target_type: DataType) -> Column:
    """Parse `text` as `target_type`, returning null if it is invalid."""
    if isinstance(target_type, IntegralType):
        return when(
            text.rlike(INTEGER_PATTERN),
            substring_index(text, ".", 1).try_cast(target_type),
        )
    if isinstance(target_type, FractionalType):
        return when(text.rlike(NUMBER_PATTERN), text.try_cast(target_type))
    if isinstance(target_type, TimestampNTZType):
        return parse_time(text)
    return text.try_cast(target_type)


def safe_cast(
    value: Column, source_type: DataType, target_type: DataType, strict: bool = False
) -> Column:
    """Cast to `target_type` while preserving the value: 2.0 converts to an integer, but 2.5 does not.

    A value that cannot be converted becomes null, or raises an error if `strict`.
    """
    if source_type == target_type:
        return value
    if isinstance(source_type, TimestampType):
        # A direct cast would apply the session time zone.
        since_epoch = unix_micros(value) * expr("INTERVAL '0.000001' SECOND")
        return safe_cast(
            expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch,
            TimestampNTZType(),
            target_type,
            strict,
        )
    if isinstance(source_type, StringType):
        converted = parse_string(value, target_type)
    elif isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        converted = when(value % 1 == 0, value.try_cast(target_type))
    elif isinstance(target_type, StringType):
        converted = cast_to_string(value, source_type)
    elif isinstance(source_type, NumericType) == isinstance(target_type, NumericType):
        converted = value.try_cast(target_type)
    else:
        converted = lit(None).cast(target_type)
    if not strict:
        return converted
    error_message = format_string(
        f"cannot convert '%s' to {target_type.simpleString()}", value.cast("string")
    )
    return coalesce(converted, when(value.isNotNull(), raise_error(error_message)))


def cast_to_string(value: Column, source_type: DataType) -> Column:
    """Cast to a string without scientific notation, so that `parse_string` can parse it back."""
    text = value.cast("string")
    if not isinstance(source_type, (DoubleType, FloatType)):
        return text
    full_precision_format = lit("0.0" + "#" * 330)
    return when(
        text.contains("E"), call_function("format_number", value, full_precision_format)
    ).otherwise(text)


def strict_cast_sql(column: str, source_type: DataType, target_type: str) -> str:
    """Build a SQL expression that casts `column` and, in ANSI mode, fails on values that do not fit `target_type`.

    Floats cast to an integer type are rounded to the nearest integer instead of truncated.
    """
    if isinstance(source_type, (DoubleType, FloatType)) and target_type in (
        "int",
        "bigint",
    ):
        return f"CAST(rint({column}) AS {target_type})"
    if isinstance(source_type, DoubleType) and target_type == MONEY_TYPE:
        return _money_cast_sql(column)
    if isinstance(source_type, DoubleType) and target_type == "float":
        # Even in ANSI mode, a double that is too large for a float overflows to infinity.
        raise_error_sql = (
            f"raise_error(concat('cannot convert ', {column}, ' to float'))"
        )
        return f"IF(abs(CAST({column} AS float)) = float('inf'), {raise_error_sql}, CAST({column} AS float))"
    return f"CAST({column} AS {target_type})"


def _money_cast_sql(amount: str) -> str:
    """Build a SQL expression that casts a double to `MONEY_TYPE` via an interval.

    Spark's direct cast round-trips through a string and silently turns NaN into null. Intervals are
    fixed-point, so casting via one is many times faster and rejects NaN.
    Only amounts too large for an interval to represent exactly are cast directly.
    """
    return (
        f"IF(abs({amount}) >= 1E9 AND abs({amount}) < double('inf'), CAST({amount} AS {MONEY_TYPE}), "
        f"CAST(INTERVAL '1' SECOND * {amount} AS {MONEY_TYPE}))"
    )
