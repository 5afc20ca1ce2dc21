"""Subcommands that load data from files and APIs into tables."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tripmill.commands.declaring import (
    FOLDER_OPTION,
    JDBC_BATCH_OPTION,
    JDBC_URL_OPTION,
    NAMESPACE_OPTION,
    SERVICES_OPTION,
    TABLE_OPTION,
    Option,
    command,
    get_database_table,
)
from tripmill.ingestion.api_trips import replace_trip_tables
from tripmill.ingestion.books import replace_inferred_tables
from tripmill.ingestion.csv_conversion import MonthlyCsv
from tripmill.ingestion.file_loader import load_trip_files
from tripmill.ingestion.monthly import ingest_months
from tripmill.plans.dimensions import load_zone_dimension
from tripmill.plans.for_hire import load_for_hire_trips
from tripmill.plans.table_layouts import register_and_materialize
from tripmill.sinks.tables import replace_table
from tripmill.sources.api import fetch_by_keys, fetch_pages
from tripmill.sources.dataset import FHV_COLUMNS, GREEN_COLUMNS, YELLOW_COLUMNS
from tripmill.sources.monthly_files import MonthlyFiles

COLUMNS_BY_SERVICE = {
    "yellow": YELLOW_COLUMNS,
    "green": GREEN_COLUMNS,
    "fhv": FHV_COLUMNS,
}

SERVICE_OPTION = Option(
    "--service", "trip service", required=True, choices=COLUMNS_BY_SERVICE
)
CONNECTIONS_OPTION = Option(
    "--connections", "requests under way at once", type=int, default=16
)


@command(
    Option("patterns", "file name patterns", nargs="+"),
    SERVICE_OPTION,
    TABLE_OPTION,
    JDBC_URL_OPTION,
    JDBC_BATCH_OPTION,
)
def load_files(spark: SparkSession, args: Namespace) -> None:
    """Append CSV, gzip CSV and Parquet trip files to one typed table."""
    target = get_database_table(spark, args) or args.table
    load_trip_files(
        spark,
        args.patterns,
        target,
        f"{args.table}_set_aside",
        COLUMNS_BY_SERVICE[args.service],
    )


@command(
    SERVICE_OPTION,
    FOLDER_OPTION,
    Option("--parquet-folder", "folder for the converted months", required=True),
    NAMESPACE_OPTION,
)
def convert_csv(spark: SparkSession, args: Namespace) -> bool | None:
    """Convert a service's new monthly gzip CSV files to Parquet and rebuild its raw table."""
    if args.service == "fhv":
        return load_for_hire_trips(
            spark, args.folder, args.parquet_folder, args.namespace
        ).passed
    monthly_csv = MonthlyCsv(spark, args.service, args.folder, args.parquet_folder)
    monthly_csv.convert()
    monthly_csv.replace_raw_table(f"{args.namespace}.{args.service}_tripdata")
    return None


@command(
    FOLDER_OPTION,
    SERVICES_OPTION,
    TABLE_OPTION,
    Option("--start", "a date in the first month"),
    Option("--end", "one in the last"),
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Append monthly Parquet files to a raw table. Defaults to the previous month."""
    ingest_months(
        MonthlyFiles(spark, args.folder),
        args.table,
        args.services,
        args.start,
        args.end,
    )


@command(Option("pattern", "wildcard for Parquet trip files"), TABLE_OPTION)
def register_files(spark: SparkSession, args: Namespace) -> None:
    """Register trip files as TABLE_external, materialize them as TABLE, and show statistics for both."""
    register_and_materialize(
        spark, args.pattern, f"{args.table}_external", args.table
    ).show()


@command(Option("csv", "CSV file of the zone lookup"), TABLE_OPTION)
def load_zones(spark: SparkSession, args: Namespace) -> bool:
    """Overwrite the zone dimension from a CSV file and validate its key."""
    return load_zone_dimension(spark, args.csv, args.table).passed


@command(
    Option("urls", "one URL per feed", nargs="+"), TABLE_OPTION, CONNECTIONS_OPTION
)
def load_api(spark: SparkSession, args: Namespace) -> None:
    """Fetch paginated trip API feeds and overwrite a table with their trips, unless a feed is missing a page."""
    feeds_df = spark.createDataFrame(
        list(enumerate(args.urls, 1)), "feed_id bigint, url string"
    )
    responses_df = replace_table(
        fetch_pages(feeds_df, connections=args.connections), f"{args.table}_responses"
    )
    replace_trip_tables(responses_df, args.table)


@command(
    Option("url", "lookup URL"),
    Option("--keys", "file of identifiers", required=True),
    NAMESPACE_OPTION,
    CONNECTIONS_OPTION,
)
def load_books(spark: SparkSession, args: Namespace) -> None:
    """Fetch records by identifier from a lookup API and overwrite the tables inferred from them."""
    responses_df = fetch_by_keys(
        spark.read.text(args.keys), args.url, connections=args.connections
    )
    replace_inferred_tables(
        replace_table(responses_df, f"{args.namespace}.book_responses"), args.namespace
    )


COMMANDS = (
    load_files,
    convert_csv,
    ingest,
    register_files,
    load_zones,
    load_api,
    load_books,
)
