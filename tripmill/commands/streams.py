"""Subcommands that publish to topics and stream from them into tables."""

from __future__ import annotations

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import SparkSession

from tripmill.commands.declaring import (
    DATA_OPTION,
    JDBC_BATCH_OPTION,
    JDBC_URL_OPTION,
    TABLE_OPTION,
    TAXI_SERVICE_OPTION,
    Option,
    command,
    get_database_table,
)
from tripmill.plans.dimensions import read_zones
from tripmill.sources.dataset import read_table
from tripmill.streaming.arriving_files import start_mart_stream
from tripmill.streaming.borough_revenue import start_borough_revenue_stream
from tripmill.streaming.pass_through import copy_green_rides, copy_rides
from tripmill.streaming.publishing import publish_green_rides, publish_rides
from tripmill.streaming.running import RunConfig
from tripmill.streaming.sessions import SessionTables, start_pickup_sessions_stream
from tripmill.streaming.topics import FolderTopic, KafkaTopic, Topic
from tripmill.streaming.window_jobs import (
    FIVE_MINUTE_PICKUPS,
    HOURLY_REVENUE,
    HOURLY_TIPS,
    get_results_table,
)

PUBLISHERS = {"yellow": publish_rides, "green": publish_green_rides}
COPY_JOBS = {"yellow": copy_rides, "green": copy_green_rides}
WINDOW_JOBS = {
    "hourly-revenue": HOURLY_REVENUE,
    "five-minute-pickups": FIVE_MINUTE_PICKUPS,
    "hourly-tips": HOURLY_TIPS,
}

TOPIC_OPTIONS = (
    Option("--topic", "topic folder, or topic name with --kafka", required=True),
    Option("--kafka", "bootstrap servers"),
)
RUN_OPTIONS = (
    Option("--checkpoint", "folder for saved progress", required=True),
    Option(
        "--live", "keep running instead of ending with the backlog", action="store_true"
    ),
    Option(
        "--batch-bytes",
        "most input per batch of a job without window state",
        type=int,
        default=RunConfig.batch_bytes,
    ),
)
STATE_PARTITIONS_OPTION = Option(
    "--state-partitions",
    "partitions of the window state, by default the session's",
    type=int,
)
START_OPTION = Option(
    "--start",
    "position of a first run",
    choices=("earliest", "latest"),
    default="earliest",
)
CONSUMER_OPTIONS = (
    *TOPIC_OPTIONS,
    TABLE_OPTION,
    *RUN_OPTIONS,
    START_OPTION,
    STATE_PARTITIONS_OPTION,
)
MAX_LEAD_OPTION = Option(
    "--max-lead-hours",
    "set aside rides whose time lies further than this after their arrival",
    type=float,
)


@command(
    DATA_OPTION,
    TAXI_SERVICE_OPTION,
    *TOPIC_OPTIONS,
    Option("--set-aside", "table for rows that cannot be encoded", required=True),
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Replay a service's raw trips to a topic."""
    trips_df = read_table(spark, args.data, f"{args.service}_tripdata")
    PUBLISHERS[args.service](trips_df, _build_topic(spark, args), args.set_aside)


@command(
    TAXI_SERVICE_OPTION,
    *CONSUMER_OPTIONS,
    JDBC_URL_OPTION,
    JDBC_BATCH_OPTION,
    Option("--lenient", "accept missing and extra keys", action="store_true"),
)
def stream_rides(spark: SparkSession, args: Namespace) -> None:
    """Append a topic's rides to a table."""
    copy_job = COPY_JOBS[args.service]
    target = get_database_table(spark, args) or args.table
    copy_job(
        _build_topic(spark, args),
        target,
        _rejects_table_name(args),
        _build_run_config(args),
        exact_keys=not args.lenient,
    ).wait()


@command(
    Option("windows", "what to compute", choices=WINDOW_JOBS),
    *CONSUMER_OPTIONS,
    MAX_LEAD_OPTION,
    JDBC_URL_OPTION,
    JDBC_BATCH_OPTION,
    Option(
        "--closed-only", "append each window once, when it closes", action="store_true"
    ),
)
def stream_windows(spark: SparkSession, args: Namespace) -> None:
    """Stream tumbling-window aggregates from a topic into a table."""
    job = WINDOW_JOBS[args.windows]
    db_table = get_database_table(spark, args)
    if args.closed_only:
        start_stream = job.emit_closed
        target = db_table or args.table
    else:
        start_stream = job.upsert
        target = db_table or get_results_table(spark, args.table)
    start_stream(
        _build_topic(spark, args),
        target,
        _rejects_table_name(args),
        _build_run_config(args, args.max_lead_hours),
    ).wait()


@command(*CONSUMER_OPTIONS, MAX_LEAD_OPTION, JDBC_URL_OPTION, JDBC_BATCH_OPTION)
def stream_sessions(spark: SparkSession, args: Namespace) -> None:
    """Stream pickup sessions from the green taxi topic into a table."""
    tables = SessionTables.named(spark, args.table)
    db_table = get_database_table(spark, args)
    if db_table:
        tables = tables.with_sessions_in(db_table)
    start_pickup_sessions_stream(
        _build_topic(spark, args),
        tables,
        _rejects_table_name(args),
        _build_run_config(args, args.max_lead_hours),
    ).wait()


@command(DATA_OPTION, *CONSUMER_OPTIONS, JDBC_URL_OPTION, JDBC_BATCH_OPTION)
def stream_boroughs(spark: SparkSession, args: Namespace) -> None:
    """Stream hourly revenue per borough from the ride topic into a table, deduplicating resent messages."""
    target = get_database_table(spark, args) or get_results_table(spark, args.table)
    zones_df = read_table(spark, args.data, "zone_lookup")
    seen_table = f"{args.table}_seen"
    start_borough_revenue_stream(
        _build_topic(spark, args),
        zones_df,
        target,
        seen_table,
        _rejects_table_name(args),
        _build_run_config(args),
    ).wait()


@command(
    DATA_OPTION,
    TABLE_OPTION,
    *RUN_OPTIONS,
    Option("--yellow-folder", "folder in which yellow files arrive", required=True),
    Option("--green-folder", "folder in which green files arrive", required=True),
)
def stream_mart(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the monthly revenue mart as trip files arrive."""
    folders = {"Yellow": args.yellow_folder, "Green": args.green_folder}
    run_config = RunConfig(args.checkpoint, args.live, batch_bytes=args.batch_bytes)
    start_mart_stream(
        folders,
        read_zones(spark, args.data),
        f"{args.table}_trips",
        args.table,
        run_config,
    ).wait()


def _build_topic(spark: SparkSession, args: Namespace) -> Topic:
    return (
        KafkaTopic(spark, args.kafka, args.topic)
        if args.kafka
        else FolderTopic(spark, args.topic)
    )


def _rejects_table_name(args: Namespace) -> str:
    return f"{args.table}_rejected"


def _build_run_config(
    args: Namespace, max_lead_hours: float | None = None
) -> RunConfig:
    max_lead = None if max_lead_hours is None else timedelta(hours=max_lead_hours)
    sizing_options = {
        "state_partitions": args.state_partitions,
        "batch_bytes": args.batch_bytes,
    }
    return RunConfig(
        args.checkpoint, args.live, args.start, max_lead=max_lead, **sizing_options
    )


COMMANDS = (
    publish,
    stream_rides,
    stream_windows,
    stream_sessions,
    stream_boroughs,
    stream_mart,
)
