"""Count profiles per player name: a minimal pipeline with one output table and its data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tripmill.quality.checks import (
    CheckReport,
    not_null,
    positive,
    query_returns,
    run_checks,
    unique,
)
from tripmill.sinks.tables import replace_table
from tripmill.sources.dataset import read_table
from tripmill.workspace import Workspace


def build_player_stats(profiles_df: DataFrame, table: str) -> CheckReport:
    """Replace `table` with the number of profiles per exact name and return the report of its five checks."""
    stats_df = replace_table(
        profiles_df.groupBy("name").agg(count("*").alias("player_count")), table
    )
    checks = [
        not_null("name"),
        unique("name"),
        not_null("player_count"),
        positive("player_count"),
        query_returns("more_than_one_row", "SELECT count(*) > 1 FROM {table}", True),
    ]
    return run_checks(table, stats_df, checks).logged()


def player_stats(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Write, check and return the number of player profiles per name."""
    table = Workspace(spark, namespace).table("player_stats")
    build_player_stats(read_table(spark, data_dir, "player_profiles"), table)
    return spark.table(table)


def player_stats_checks(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Build the `player_stats` table and return the failure count and status of each check."""
    table = Workspace(spark, namespace).table("player_stats")
    return build_player_stats(
        read_table(spark, data_dir, "player_profiles"), table
    ).results.drop("table_name")
