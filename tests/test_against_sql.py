"""Tests that every deterministic job matches its DuckDB reference query on the sample datasets."""

import pytest

from tests.comparing import assert_matches_sql
from tripmill.reports import green_topic
from tripmill.reports import duckdb_sql as reports_sql
from tripmill.streaming import sessions


def test_ranking_from_stored_stream_results_matches_sql(spark, small_data, namespace):
    sessions.stream_pickup_sessions(spark, small_data, namespace=namespace)
    ranking = green_topic.longest_pickup_sessions(
        spark, small_data, results=f"{namespace}.pickup_sessions"
    )
    assert_matches_sql(ranking, reports_sql.LONGEST_PICKUP_SESSIONS, small_data)
