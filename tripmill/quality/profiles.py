"""Profile every column of every monthly file to detect data drift between files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructField, TimestampNTZType

from tripmill.functions.names import quoted
from tripmill.operators.columns import union_all
from tripmill.reports.estimates import MERGE_GROUPS, HLL_LG_CONFIG_K
from tripmill.sources.dataset import read_table


def profile_columns(rows: DataFrame, group_col: str) -> DataFrame:
    """Profile each other column per `group_col`: row, null and distinct counts, numeric and time ranges, numeric mean.

    All columns are profiled in a single scan. Only `distinct_values` is approximate, from a HyperLogLog sketch.
    """
    partial_stats_df = (
        rows.withColumn("_merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy(group_col, "_merge_group")
        .agg(
            array(
                *(
                    _column_stats(field)
                    for field in rows.schema
                    if field.name != group_col
                )
            ).alias("summaries")
        )
        .select(group_col, inline("summaries"))
    )
    return partial_stats_df.groupBy(group_col, "column_name").agg(
        F.sum("row_count").alias("row_count"),
        expr("sum(row_count - filled) AS null_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_values"),
        F.min("min_number").alias("min_number"),
        F.max("max_number").alias("max_number"),
        try_divide(F.sum("total"), F.sum("filled")).alias("mean_number"),
        F.min("min_time").alias("min_time"),
        F.max("max_time").alias("max_time"),
    )


def profile_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every monthly trip file: nulls, distinct values, range and mean."""
    return union_all(
        profile_columns(read_table(spark, data_dir, name), "file_month").select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("yellow_tripdata", "green_tripdata", "fhv_tripdata")
    )


def _column_stats(field: StructField) -> Column:
    value = col(quoted(field.name))
    numeric_value = (
        value if isinstance(field.dataType, NumericType) else lit(None)
    ).cast("double")
    timestamp_value = (
        value
        if isinstance(field.dataType, TimestampNTZType)
        else lit(None).cast("timestamp_ntz")
    )
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("row_count"),
        count(value).alias("filled"),
        hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_LG_CONFIG_K).alias(
            "sketch"
        ),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        F.sum(numeric_value).alias("total"),
        F.min(timestamp_value).alias("min_time"),
        F.max(timestamp_value).alias("max_time"),
    )
