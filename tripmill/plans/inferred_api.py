"""Load the paged trip API without a declared schema, and run its reports on the stored table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from tripmill.functions.names import quoted
from tripmill.ingestion.api_trips import TRIP_KEY_COLUMNS, replace_trip_tables
from tripmill.reports.api_feeds import (
    api_payment_shares,
    api_trip_summary,
    api_trips_by_day,
)
from tripmill.session import run_concurrently
from tripmill.sinks.tables import replace_table
from tripmill.sources.dataset import read_table
from tripmill.workspace import Workspace

_VALUE_COLUMNS = {
    "number_value": "double",
    "time_value": "timestamp_ntz",
    "text_value": "string",
}
_VALUE_COLUMN_BY_TYPE = {
    "bigint": "number_value",
    "double": "number_value",
    "timestamp_ntz": "time_value",
}


def load_inferred_api_trips(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Load the API's trips with every field that they have, store the three reports, and list the stored values."""
    workspace = Workspace(spark, namespace)
    table = workspace.table("inferred_api_trips")
    replace_trip_tables(read_table(spark, data_dir, "trip_api_pages"), table)

    def store(report) -> None:
        replace_table(
            report(spark, data_dir, table=table), workspace.table(report.__name__)
        )

    run_concurrently(
        spark,
        [
            partial(store, report)
            for report in (api_trip_summary, api_payment_shares, api_trips_by_day)
        ],
    )
    return unpivot_non_null_fields(spark.table(table))


def unpivot_non_null_fields(trips: DataFrame) -> DataFrame:
    """One row per trip and field that has a value, with the column's name and type and the value by its kind."""
    renamed = {f"{name}_": name for name in TRIP_KEY_COLUMNS}

    def cell(name: str, kind: str, value: Column) -> Column:
        own = {_VALUE_COLUMN_BY_TYPE.get(kind, "text_value"): value}
        return struct(
            lit(renamed.get(name, name)).alias("column_name"),
            lit(kind.removesuffix("_ntz")).alias("column_type"),
            *(
                own.get(column, lit(None)).cast(sql_type).alias(column)
                for column, sql_type in _VALUE_COLUMNS.items()
            ),
        )

    cells = [
        cell(name, kind, col(quoted(name)))
        for name, kind in trips.drop(*TRIP_KEY_COLUMNS).dtypes
    ]
    listed = trips.select(
        *TRIP_KEY_COLUMNS, inline(array(*cells or [cell("", "string", lit(None))]))
    )
    return listed.dropna("all", subset=list(_VALUE_COLUMNS))
