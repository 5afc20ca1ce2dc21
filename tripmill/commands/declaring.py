"""Helpers for declaring CLI subcommands, and their shared options."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tripmill.sinks.database import BATCH_ROWS, Database, DatabaseTable

# A handler returns whether its checks passed, or None if it reports no checks.
CommandHandler = Callable[[SparkSession, Namespace], bool | None]


class Option:
    """The arguments of one `ArgumentParser.add_argument` call."""

    def __init__(self, flag: str, help_text: str, **settings) -> None:
        self.flag = flag
        self.settings = {"help": help_text, **settings}


@dataclass(frozen=True)
class Command:
    """A CLI subcommand with its name, help text, options and handler."""

    name: str
    summary: str
    details: str | None
    options: Sequence[Option]
    job: CommandHandler


def command(
    *options: Option, details: str | None = None
) -> Callable[[CommandHandler], Command]:
    """Turn the decorated function into a subcommand of the same name, using its docstring and `details` as help text."""
    return lambda handler: Command(
        handler.__name__.replace("_", "-"), handler.__doc__, details, options, handler
    )


DATA_OPTION = Option("--data", "folder of the raw dataset", required=True)
FOLDER_OPTION = Option("--folder", "folder of the monthly files", required=True)
TABLE_OPTION = Option("--table", "table to write", required=True)
NAMESPACE_OPTION = Option("--namespace", "namespace of the tables", required=True)
SERVICES_OPTION = Option("--services", "trip services", required=True, nargs="+")
TAXI_SERVICE_OPTION = Option(
    "--service", "taxi service", required=True, choices=("yellow", "green")
)
JDBC_URL_OPTION = Option(
    "--jdbc-url", "write the table to this database instead of the catalog"
)
JDBC_BATCH_OPTION = Option(
    "--batch-rows", "rows per insert into a database", type=int, default=BATCH_ROWS
)


def get_database_table(spark: SparkSession, args: Namespace) -> DatabaseTable | None:
    """Return the target table in the `--jdbc-url` database, or None if no URL was given.

    Credentials are read from the Spark config to keep them off the command line.
    """
    if not args.jdbc_url:
        return None
    jdbc_conf = {
        key: spark.conf.get(f"spark.tripmill.jdbc.{key}", None)
        for key in ("user", "password")
    }
    credentials = {key: value for key, value in jdbc_conf.items() if value}
    return DatabaseTable(
        Database(spark, args.jdbc_url, credentials), args.table, args.batch_rows
    )
