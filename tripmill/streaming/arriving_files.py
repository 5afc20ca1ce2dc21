"""Incrementally update the monthly revenue mart as raw trip files arrive.

Late-arriving rows are merged and duplicates across files are removed, so the mart matches a full rebuild
regardless of arrival order. Each micro-batch rewrites only the pickup-day partitions it has rows for, and monthly
totals are rolled up from stored aggregates by day and location.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from tripmill.plans.mart import aggregate_by_location, rollup_zone_revenue
from tripmill.plans.staging import stage_taxi_records, cast_to_warehouse_types
from tripmill.plans.trips import winning_records
from tripmill.sinks.incremental import IncrementalTable
from tripmill.sources.dataset import SCHEMAS
from tripmill.streaming.outputs import BatchKey, build_foreach_batch_writer
from tripmill.streaming.running import RunConfig, StreamJob, start_queries
from tripmill.streaming.topics import file_stream_options


def get_mart_table(spark: SparkSession, name: str) -> IncrementalTable:
    """Return the streaming mart table, partitioned by month so each micro-batch overwrites only affected months."""
    return IncrementalTable(spark, name, "revenue_month")


def start_mart_stream(
    source_dirs: Mapping[str, str],
    zones_df: DataFrame,
    trips_table_name: str,
    mart_table_name: str,
    run_config: RunConfig,
) -> StreamJob:
    """Stream Parquet files from one directory per service ('Yellow', 'Green') and maintain three tables.

    `trips_table_name` stores the deduplicated trips, keeping raw types so later records can be compared
    exactly. `<trips_table_name>_by_day` stores their daily aggregates, and `mart_table_name` stores the mart.
    """
    spark = zones_df.sparkSession
    trips_table = IncrementalTable(
        spark, trips_table_name, "pickup_datetime", grain="day"
    )
    daily_table = IncrementalTable(spark, f"{trips_table_name}_by_day", "pickup_date")
    mart_table = get_mart_table(spark, mart_table_name)

    def process_batch(batch_df: DataFrame, _: BatchKey) -> None:
        affected_days = trips_table.merge_best(batch_df, winning_records)
        daily_totals_df = aggregate_by_location(
            cast_to_warehouse_types(trips_table.read(affected_days)),
            to_date("pickup_datetime"),
        )
        daily_table.merge(
            daily_totals_df, ["pickup_date", "pickup_location_id", "service_type"]
        )
        mart_table.replace_periods(
            rollup_zone_revenue(
                daily_table.read({day // 100 for day in affected_days}), zones_df
            )
        )

    options = file_stream_options(run_config.batch_bytes)
    source_streams = {
        service: spark.readStream.load(
            source_dir, "parquet", SCHEMAS[f"{service.lower()}_tripdata"], **options
        )
        for service, source_dir in source_dirs.items()
    }
    return start_queries(
        spark,
        {
            "mart": build_foreach_batch_writer(
                stage_taxi_records(source_streams), process_batch
            )
        },
        run_config,
    )
