"""Rename, cast and align columns across DataFrames with different schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tripmill.functions.casts import safe_cast
from tripmill.functions.names import quoted

_INTEGER_TYPES = (ByteType(), ShortType(), IntegerType(), LongType())
_TIME_TYPES = (DateType(), TimestampType(), TimestampNTZType())


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse them instead of recomputing them.

    Predicate pushdown through `withColumn` inlines the expression into the filter, once per reference.
    Spark does not inline the output of a generator.
    """
    record = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(record)))


def rename_aliases(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """For each canonical name, rename the first of its aliases found in `df` to that name, ignoring case.

    Other columns pass through; one that collides with an assigned canonical name gets the prefix 'source_'.
    """
    columns_by_lower = {name.lower(): name for name in reversed(df.columns)}
    renames = {}
    for canonical, candidates in aliases.items():
        matched = next(
            (
                columns_by_lower[alias]
                for alias in candidates
                if alias in columns_by_lower
            ),
            None,
        )
        if matched is not None:
            if canonical in columns_by_lower:
                renames[columns_by_lower[canonical]] = f"source_{canonical}"
            renames[matched] = canonical
    return df.toDF(*(renames.get(name, name) for name in df.columns))


def conform_to_schema(
    df: DataFrame, schema: StructType, strict: bool = True
) -> DataFrame:
    """Select and cast the columns of `df` to match `schema`, resolving names case-insensitively.

    Missing columns are filled with nulls and extra columns are dropped. A value that cannot be cast
    fails the job, or becomes null if `strict` is False.
    """
    if df.schema == schema:
        return df
    source_fields = {field.name.lower(): field for field in df.schema}

    def conform_column(target: StructField) -> Column | str:
        source = source_fields.get(target.name.lower())
        if source is None:
            return lit(None).cast(target.dataType).alias(target.name)
        if (source.name, source.dataType) == (target.name, target.dataType):
            return quoted(source.name)
        return safe_cast(
            col(quoted(source.name)), source.dataType, target.dataType, strict
        ).alias(target.name)

    return df.select(*map(conform_column, schema))


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the columns of `schema`."""
    return conform_to_schema(spark.range(0).drop("id"), schema)


def wider_type(left: DataType, right: DataType) -> DataType:
    """Return a common type for the values of both inputs, falling back to string."""
    dtypes = (left, right)
    if left == right or isinstance(right, NullType):
        return left
    if isinstance(left, NullType):
        return right
    if all(dtype in _INTEGER_TYPES for dtype in dtypes):
        return max(dtypes, key=_INTEGER_TYPES.index)
    if all(isinstance(dtype, (DecimalType, IntegralType)) for dtype in dtypes):
        decimals = [
            dtype if isinstance(dtype, DecimalType) else DecimalType(19, 0)
            for dtype in dtypes
        ]
        scale = max(dtype.scale for dtype in decimals)
        precision = max(dtype.precision - dtype.scale for dtype in decimals) + scale
        return DecimalType(precision, scale) if precision <= 38 else DoubleType()
    if all(isinstance(dtype, NumericType) for dtype in dtypes):
        return DoubleType()
    if all(dtype in _TIME_TYPES for dtype in dtypes):
        return TimestampNTZType()
    return StringType()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_schema_drift(
    dfs: Sequence[DataFrame], default_type: DataType = StringType()
) -> DataFrame:
    """Union DataFrames whose columns differ in presence, order, case or type.

    Each column keeps the casing of its first occurrence, is widened to a common type and is null where missing.
    A column that is `NullType` wherever it appears is cast to `default_type`.
    """
    fields: dict[str, StructField] = {}
    for field in (field for df in dfs for field in df.schema):
        existing = fields.get(field.name.lower(), field)
        fields[field.name.lower()] = StructField(
            existing.name, wider_type(existing.dataType, field.dataType)
        )
    schema = StructType()
    for field in fields.values():
        schema.add(
            field.name, default_type if field.dataType == NullType() else field.dataType
        )
    return union_all(conform_to_schema(df, schema) for df in dfs)
