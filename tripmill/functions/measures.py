"""Totals and ratios used by the marts and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide, when

from tripmill.functions.casts import MONEY_TOTAL_TYPE
from tripmill.functions.names import quoted


def sum_money(column: str) -> Column:
    """Return the exact sum of the non-null amounts in a `MONEY_TYPE` column, or null if there are none.

    Spark sums such decimals as arbitrary-precision objects, which is slow. Instead, each amount is split
    into whole millions (almost always zero) and a remainder in thousandths, and both are summed as integers.
    """
    amount = quoted(column)
    millions = f"bigint(double({amount}) / 1E6)"
    thousandths = f"if({millions} = 0, bigint(rint(double({amount}) * 1E3)), bigint(({amount} - {millions} * 1000000) * 1000))"
    return expr(f"sum({millions}) * 1000000BD + sum({thousandths}) * 0.001").cast(
        MONEY_TOTAL_TYPE
    )


def percent(
    numerator: Column, denominator: Column, places: int | None = None
) -> Column:
    """Return the ratio of two counts as a percentage, or null if `denominator` is 0.

    Rounding is half-up and uses decimals, because floating-point error can put a double just below the midpoint.
    """
    if places is None:
        return try_divide(numerator * 100.0, denominator)
    decimal_percent = try_divide(
        numerator.cast("decimal(19,0)") * 100, denominator.cast("decimal(19,0)")
    )
    return F.round(decimal_percent, places).cast("double")


def finite(value: Column) -> Column:
    """Cast `value` to a double, replacing NaN and infinite values with null."""
    double_value = value.cast("double")
    return when(F.abs(double_value) < float("inf"), double_value)
