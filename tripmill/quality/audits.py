"""Audits that reconcile the source files with the outputs of the warehouse and date-window pipelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, to_date, zeroifnull

from tripmill.functions.casts import MONEY_TOTAL_TYPE
from tripmill.functions.times import month_start
from tripmill.ingestion.aliases import TRIP_ALIASES
from tripmill.operators.columns import rename_aliases, union_all
from tripmill.plans.interval import RECORD_KEY, USABLE_RECORD
from tripmill.plans.staging import (
    TAXI_STAGING,
    stage_taxi_records,
    cast_to_warehouse_types,
)
from tripmill.plans.trips import TRIP_KEY, deduplicate_trips, winning_records
from tripmill.sources.dataset import read_taxi_tables, normalize_datetime_columns
from tripmill.workspace import materialize


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each monthly taxi file that are incomplete, duplicates, or kept in the fact table.

    `late_rows` and `early_rows` count pickups before and after the file's month, respectively.
    """
    raw_dfs = read_taxi_tables(spark, data_dir)
    pickup_month = month_start("pickup_datetime")
    file_month = col("file_month").try_cast("date")
    raw_counts_df = union_all(
        normalize_datetime_columns(
            raw_df.withColumn("complete", expr(TAXI_STAGING[service].is_complete))
        )
        .groupBy(lit(service).alias("service_type"), "file_month")
        .agg(
            count("*").alias("raw_rows"),
            count_if(~col("complete")).alias("incomplete_rows"),
            count_if(pickup_month < file_month).alias("late_rows"),
            count_if(pickup_month > file_month).alias("early_rows"),
        )
        for service, raw_df in raw_dfs.items()
    )
    deduplicated_counts_df = (
        winning_records(stage_taxi_records(raw_dfs, "file_month"))
        .groupBy("service_type", "file_month")
        .count()
    )
    kept_rows = zeroifnull("count")
    return raw_counts_df.join(
        deduplicated_counts_df, ["service_type", "file_month"], "left"
    ).select(
        "service_type",
        "file_month",
        "raw_rows",
        "incomplete_rows",
        (col("raw_rows") - col("incomplete_rows") - kept_rows).alias("duplicate_rows"),
        kept_rows.alias("kept_rows"),
        "late_rows",
        "early_rows",
    )


def reconcile_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts and revenue under the warehouse and date-window rules, and their differences."""
    raw_dfs = read_taxi_tables(spark, data_dir)
    # The date-window job's deduplication key includes the total amount, so which duplicate it keeps is irrelevant here.
    records_df = union_all(
        rename_aliases(raw_df, TRIP_ALIASES).select(*RECORD_KEY)
        for raw_df in raw_dfs.values()
    )
    valid_df = cast_to_warehouse_types(records_df.filter(USABLE_RECORD).distinct())
    trips_by_pipeline = {"warehouse": deduplicate_trips(raw_dfs), "interval": valid_df}
    warehouse_df, interval_df = (
        trips_df.groupBy(to_date("pickup_datetime").alias("pickup_date")).agg(
            count("*").alias(f"{pipeline}_trips"),
            F.sum("total_amount").alias(f"{pipeline}_revenue"),
        )
        for pipeline, trips_df in trips_by_pipeline.items()
    )
    daily_totals_df = warehouse_df.join(interval_df, "pickup_date", "full").fillna(0)
    return daily_totals_df.select(
        "pickup_date",
        "warehouse_trips",
        "interval_trips",
        (col("warehouse_trips") - col("interval_trips")).alias("trip_gap"),
        col("warehouse_revenue").cast(MONEY_TOTAL_TYPE),
        col("interval_revenue").cast(MONEY_TOTAL_TYPE),
        (col("warehouse_revenue") - col("interval_revenue"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("revenue_gap"),
    )


def incremental_fact_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips the fact table would miss if it were refreshed incrementally after every monthly file.

    Per `file_month`, return the high watermark on arrival (`mark`), the `new_trips` first seen in that file, and the
    `missed_trips` among them at or before the watermark. One earlier future-dated pickup can cause all to be missed.
    """
    records_df = stage_taxi_records(read_taxi_tables(spark, data_dir), "file_month")
    # An unpartitioned window is safe here because it holds only one row per file month.
    prior_months_window = Window.orderBy("file_month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks_df = records_df.groupBy("file_month").agg(
        F.max(F.max("pickup_datetime")).over(prior_months_window).alias("mark")
    )
    return (
        records_df.groupBy(*TRIP_KEY)
        .agg(F.min("file_month").alias("file_month"))
        .join(materialize(watermarks_df), "file_month")
        .groupBy("file_month", "mark")
        .agg(
            count("*").alias("new_trips"),
            expr("count_if(pickup_datetime <= mark)").alias("missed_trips"),
        )
    )
