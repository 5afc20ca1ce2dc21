"""Subcommands for the warehouse, the date-window pipeline, table maintenance and exports."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tripmill.commands.declaring import (
    DATA_OPTION,
    FOLDER_OPTION,
    JDBC_BATCH_OPTION,
    NAMESPACE_OPTION,
    SERVICES_OPTION,
    TABLE_OPTION,
    TAXI_SERVICE_OPTION,
    Option,
    command,
    get_database_table,
)
from tripmill.plans import database_export
from tripmill.plans.interval import DateWindow, IntervalPipeline
from tripmill.plans.warehouse import build_from_dataset, check_warehouse
from tripmill.sinks.compaction import TARGET_FILE_BYTES, compact_table
from tripmill.sinks.tables import list_unreferenced_folders
from tripmill.sources.csv_files import read_csv_lookup
from tripmill.sources.dataset import SCHEMAS, read_table
from tripmill.sources.monthly_files import MonthlyFiles

PIPELINE_OPTIONS = (
    FOLDER_OPTION,
    SERVICES_OPTION,
    NAMESPACE_OPTION,
    Option("--payments", "CSV file of the payment lookup", required=True),
)


@command(
    DATA_OPTION,
    NAMESPACE_OPTION,
    Option(
        "--raw-namespace",
        "take the raw trip tables from here, and only the lookups from --data",
    ),
    Option(
        "--incremental", "merge only newer trips into the fact", action="store_true"
    ),
    Option(
        "--skip-intermediates", "do not store the two int_ models", action="store_true"
    ),
)
def build_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Build the star-schema warehouse."""
    store_intermediates = not args.skip_intermediates
    build_from_dataset(
        spark,
        args.data,
        args.namespace,
        args.incremental,
        store_intermediates,
        args.raw_namespace,
    )


@command(NAMESPACE_OPTION)
def test_warehouse(spark: SparkSession, args: Namespace) -> bool:
    """Run the warehouse's data tests."""
    return check_warehouse(spark, args.namespace).logged().passed


@command(
    *PIPELINE_OPTIONS,
    Option("--start", "first day", required=True),
    Option("--end", "day after the last", required=True),
    Option(
        "--full-refresh",
        "rebuild the tables from this window alone",
        action="store_true",
    ),
)
def run_window(spark: SparkSession, args: Namespace) -> bool:
    """Run the pipeline for one date window, from monthly file ingestion to the daily report."""
    return (
        _build_pipeline(spark, args)
        .run(DateWindow.of(args.start, args.end), args.full_refresh)
        .passed
    )


@command(
    *PIPELINE_OPTIONS,
    Option("--dates", "bounds of successive windows", required=True, nargs="+"),
)
def backfill(spark: SparkSession, args: Namespace) -> bool:
    """Backfill the windows between consecutive dates, skipping completed ones."""
    reports = _build_pipeline(spark, args).backfill(DateWindow.between(args.dates))
    return all(report.passed for report in reports.values())


@command(
    DATA_OPTION,
    TAXI_SERVICE_OPTION,
    TABLE_OPTION,
    Option("--jdbc-url", "the database to write to", required=True),
    JDBC_BATCH_OPTION,
)
def export_trips(spark: SparkSession, args: Namespace) -> None:
    """Append a service's raw trips to a database table, then read it back and show the latest months."""
    trips_df = read_table(spark, args.data, f"{args.service}_tripdata")
    database_export.export_trips([trips_df], get_database_table(spark, args)).sort(
        "file_month", ascending=False
    ).show()


@command(
    Option("table", "a partitioned table"),
    Option("--target-bytes", "file size", type=int, default=TARGET_FILE_BYTES),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in a table's partitions and show the partitions that changed."""
    compact_table(spark, args.table, args.target_bytes).filter(
        "files_after < files_before"
    ).show()


@command(Option("table", "a table that jobs replace or merge into"))
def list_superseded(spark: SparkSession, args: Namespace) -> None:
    """Print a table's unreferenced folders from earlier loads so a retention job can expire them."""
    for folder in list_unreferenced_folders(spark, args.table):
        print(folder)


def _build_pipeline(spark: SparkSession, args: Namespace) -> IntervalPipeline:
    payments_df = read_csv_lookup(spark, args.payments, SCHEMAS["payment_lookup"])
    return IntervalPipeline(
        MonthlyFiles(spark, args.folder), args.services, payments_df, args.namespace
    )


COMMANDS = (
    build_warehouse,
    test_warehouse,
    run_window,
    backfill,
    export_trips,
    compact,
    list_superseded,
)
