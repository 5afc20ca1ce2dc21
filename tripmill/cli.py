"""Command-line interface with one subcommand per job, intended to be run by a scheduler.

Tables are registered in the Hive catalog so they persist across runs. A subcommand that runs data
quality checks exits with status 1 if any check fails, but still writes its tables.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from tripmill.commands import batch, dataset_jobs, loading, streams
from tripmill.commands.declaring import Command
from tripmill.session import build_session

COMMANDS = (
    *loading.COMMANDS,
    *batch.COMMANDS,
    *streams.COMMANDS,
    *dataset_jobs.COMMANDS,
)


def build_parser(
    commands: Sequence[Command] = COMMANDS,
    program: str = "tripmill",
    description: str = __doc__,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand for each entry in `commands`."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for command in commands:
        subparser = subparsers.add_parser(
            command.name,
            help=command.summary,
            description=command.summary,
            epilog=command.details,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=command.job)
        for option in command.options:
            subparser.add_argument(option.flag, **option.settings)
    return parser


def run_command(
    args: argparse.Namespace, spark_conf: Mapping[str, str] | None = None
) -> int:
    """Run a parsed subcommand in the active session, or a new one built with `spark_conf`, and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(settings=spark_conf)
    return 1 if args.job(spark, args) is False else 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status."""
    return run_command(
        build_parser().parse_args(argv), {"spark.sql.catalogImplementation": "hive"}
    )
