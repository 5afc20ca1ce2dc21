"""Approximate distinct counts and quantiles from mergeable sketches, using one scan and a bounded shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tripmill.functions.times import seconds_between
from tripmill.operators.columns import union_all
from tripmill.operators.keyed import join_lookup
from tripmill.sources.dataset import read_raw_trips, read_table

# 2**15 HyperLogLog registers give a standard error of 0.6 percent.
HLL_LG_CONFIG_K = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Each file's per-task sketches are pre-aggregated into this many groups, so no single task has to merge them all.
MERGE_GROUPS = 128

ALL_FILES_LABEL = "all"


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct routes and pickups per monthly file, and across all files of each service."""
    services = ("yellow", "green", "fhv")
    partial_sketches = union_all(
        read_raw_trips(spark, data_dir, service)
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy(
            lit(f"{service}_tripdata").alias("table_name"), "file_month", "merge_group"
        )
        .agg(
            count("*").alias("row_count"),
            _build_pair_sketch("pulocationid", "dolocationid").alias("routes"),
            _build_pair_sketch("pickup_datetime", "pulocationid").alias("pickups"),
        )
        for service in services
    )
    # Add placeholders so that a service with no files still gets an 'all' row.
    table_names = explode(lit([f"{service}_tripdata" for service in services])).alias(
        "table_name"
    )
    placeholder_totals = spark.range(1, numPartitions=1).select(
        table_names, lit(ALL_FILES_LABEL).alias("file_month")
    )
    estimates = {
        name: hll_sketch_estimate(hll_union_agg(name)) for name in ("routes", "pickups")
    }
    return (
        partial_sketches.withColumn(
            "file_month", explode(array("file_month", lit(ALL_FILES_LABEL)))
        )
        .unionByName(placeholder_totals, allowMissingColumns=True)
        .groupBy("table_name", "file_month")
        .agg(
            zeroifnull(F.sum("row_count")).alias("row_count"),
            *(estimate.alias(f"approx_{name}") for name, estimate in estimates.items()),
        )
    )


def approx_trip_quantiles(
    spark: SparkSession, data_dir: str, *, service: str = "yellow"
) -> DataFrame:
    """Estimate the median and tail percentiles of total amount, distance and duration per pickup borough."""
    measures = ("total_amount", "trip_distance", "duration_seconds")
    duration_seconds = seconds_between(
        col("pickup_datetime"), col("dropoff_datetime")
    ).cast("double")
    trips = read_raw_trips(spark, data_dir, service).withColumn(
        "duration_seconds", duration_seconds
    )
    summaries = (
        struct(
            lit(name).alias("measure_name"),
            count(name).alias("value_count"),
            percentile_approx(name, list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        for name in measures
    )
    return (
        join_lookup(
            trips,
            "pulocationid",
            read_table(spark, data_dir, "zone_lookup"),
            "locationid",
            borough="borough",
        )
        .groupBy("borough")
        .agg(array(*summaries).alias("summaries"))
        .select("borough", inline("summaries"))
        .filter("value_count > 0")
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def _build_pair_sketch(first_col: str, second_col: str) -> Column:
    pair_hash = when(
        col(first_col).isNotNull() & col(second_col).isNotNull(),
        xxhash64(first_col, second_col),
    )
    return hll_sketch_agg(pair_hash, HLL_LG_CONFIG_K)
