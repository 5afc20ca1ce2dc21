"""Storage layouts for raw yellow trips: external, materialized and partitioned tables, and evenly sized files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    to_date,
    zeroifnull,
)

from tripmill.functions.times import (
    DatetimeLike,
    to_utc_datetime,
    timestamp_ntz_literal,
)
from tripmill.operators.columns import union_all
from tripmill.sinks.files import write_balanced_files
from tripmill.sinks.tables import register_files, replace_table
from tripmill.sources.dataset import read_table
from tripmill.workspace import Workspace


def register_and_materialize(
    spark: SparkSession, path_pattern: str, external_table: str, materialized_table: str
) -> DataFrame:
    """Register matching trip files as `external_table`, copy it to `materialized_table`, and summarize both.

    The two returned rows have equal metrics if the copy is correct.
    """
    replace_table(
        register_files(spark, external_table, path_pattern), materialized_table
    )
    return union_all(
        spark.table(table_name).agg(
            lit(table_kind).alias("table_kind"),
            count("*").alias("row_count"),
            count("pulocationid").alias("pickup_location_values"),
            count_distinct("pulocationid").alias("distinct_pickup_locations"),
            count_if(col("fare_amount") == 0).alias("zero_fare_trips"),
        )
        for table_kind, table_name in (
            ("external", external_table),
            ("stored", materialized_table),
        )
    )


def store_by_dropoff_date(yellow: DataFrame, name: str) -> DataFrame:
    """Replace table `name` with the trips, partitioned by `dropoff_date` and clustered by vendor."""
    trips_df = yellow.withColumn("dropoff_date", to_date("tpep_dropoff_datetime"))
    return replace_table(
        trips_df, name, partition_by="dropoff_date", cluster_by=["vendorid"]
    )


def read_dropoff_range(
    spark: SparkSession, name: str, start: DatetimeLike, end: DatetimeLike
) -> DataFrame:
    """Read trips dropped off between `start` and `end`, inclusive, from a table written by `store_by_dropoff_date`.

    Partition pruning requires a filter on the partition column itself, so `dropoff_date` is filtered as well.
    """
    partition_filter = col("dropoff_date").between(
        to_utc_datetime(start).date(), to_utc_datetime(end).date()
    )
    timestamp_filter = col("tpep_dropoff_datetime").between(
        timestamp_ntz_literal(start), timestamp_ntz_literal(end)
    )
    return spark.table(name).filter(partition_filter & timestamp_filter)


def partitioned_trip_table(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = 2024,
    namespace: str | None = None,
) -> DataFrame:
    """Write one year's yellow files to a partitioned, clustered table and summarize it by drop-off date and vendor."""
    trips_df = read_table(spark, data_dir, "yellow_tripdata").filter(
        col("file_month").startswith(f"{year}-")
    )
    partitioned_df = store_by_dropoff_date(
        trips_df, Workspace(spark, namespace).table("yellow_trips_by_date")
    )
    return partitioned_df.groupBy("dropoff_date", "vendorid").agg(
        count("*").alias("trips"),
        F.min("tpep_dropoff_datetime").alias("first_dropoff"),
        F.max("tpep_dropoff_datetime").alias("last_dropoff"),
        F.sum("total_amount").alias("total_amount"),
    )


def repartition_trip_files(
    spark: SparkSession,
    data_dir: str,
    *,
    files: int = 4,
    folder: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Overwrite `folder` (default: a workspace path) with yellow trips in evenly sized files and return file stats."""
    trips_df = read_table(spark, data_dir, "yellow_tripdata")
    folder = folder or Workspace(spark, namespace).path("yellow_trips")
    write_balanced_files(trips_df, folder, files)
    file_stats_df = (
        spark.read.schema(trips_df.schema)
        .parquet(folder)
        .groupBy("_metadata.file_path", "_metadata.file_size")
        .agg(count("*").alias("rows"), F.sum("total_amount").alias("total_amount"))
    )
    return file_stats_df.agg(
        count("*").alias("file_count"),
        zeroifnull(F.sum("rows")).alias("row_count"),
        F.sum("total_amount").alias("total_amount"),
        F.max("rows").alias("largest_file_rows"),
        avg("file_size").alias("avg_file_bytes"),
    )
