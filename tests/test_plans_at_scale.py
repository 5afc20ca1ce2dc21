"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_matches_sql, get_physical_plan
from tripmill import workspace
from tripmill.functions.times import timestamp_ntz_literal
from tripmill.plans.dimensions import read_zones
from tripmill.plans.duckdb_sql import TRIP_FACT
from tripmill.plans.fact import read_fact, trip_fact_build
from tripmill.plans.mart import aggregate_zone_revenue
from tripmill.plans.trips import read_trips
from tripmill.reports import green_topic, raw_trips, revenue, zones


def get_plan_operators(df):
    """Return the physical plan's operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def get_scan_details(df, label):
    return re.findall(rf"^{label}: (.*)$", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize("partitions", ["8", "5000"])
def test_fact_plan_deduplicates_early_and_joins_late_at_any_partition_count(
    spark, small_data, configure, partitions
):
    configure("spark.sql.shuffle.partitions", partitions)
    operators = get_plan_operators(read_fact(spark, small_data))
    assert (
        operators.count("Exchange") == 2
        and "Exchange" not in operators[operators.index("BroadcastHashJoin") :]
    )
    assert "WindowGroupLimit" in operators[: operators.index("Exchange")]
    assert operators.count("BroadcastHashJoin") == 3


def test_fact_build_writes_one_file_per_small_month_partition(
    spark, small_data, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    fact_df = trip_fact_build(spark, small_data)
    assert_matches_sql(fact_df, TRIP_FACT, small_data)
    partition_dirs = [file.rpartition("/")[0] for file in fact_df.inputFiles()]
    assert len(partition_dirs) == len(set(partition_dirs))


def test_lookups_above_broadcast_threshold_use_shuffle_join_with_same_result(
    spark, small_data, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    assert "BroadcastHashJoin" not in get_plan_operators(read_fact(spark, small_data))
    assert_matches_sql(trip_fact_build(spark, small_data), TRIP_FACT, small_data)


def test_mart_aggregates_by_location_before_join(spark, small_data):
    operators = get_plan_operators(
        aggregate_zone_revenue(
            read_trips(spark, small_data), read_zones(spark, small_data)
        )
    )
    assert operators.index("HashAggregate") < operators.index("BroadcastHashJoin")


@pytest.mark.parametrize("partitions", ["8", "5000"])
def test_fact_watermark_filter_is_pushed_down_to_both_raw_scans(
    spark, small_data, configure, partitions
):
    configure("spark.sql.shuffle.partitions", partitions)
    incremental_df = read_fact(spark, small_data).filter(
        col("pickup_datetime") > timestamp_ntz_literal("2025-01-01")
    )
    pushed_filters = " ".join(get_scan_details(incremental_df, "PushedFilters"))
    assert (
        "GreaterThan(tpep_pickup_datetime" in pushed_filters
        and "GreaterThan(lpep_pickup_datetime" in pushed_filters
    )


@pytest.mark.parametrize(
    "report",
    [
        revenue.top_revenue_zone_months,
        revenue.total_monthly_trips,
        raw_trips.trips_on_day,
    ],
    ids=lambda report: report.__name__,
)
def test_calendar_filters_are_pushed_down_as_range_predicates(
    spark, small_data, report
):
    assert re.search(
        r"LessThan\(.pep_pickup_datetime",
        get_scan_details(report(spark, small_data), "PushedFilters")[0],
    )


def test_count_reports_prune_unused_columns(spark, small_data):
    assert (
        get_scan_details(zones.pickup_counts_by_zone(spark, small_data), "ReadSchema")[
            0
        ]
        == "struct<pulocationid:bigint>"
    )
    (read_schema,) = get_scan_details(
        revenue.total_monthly_trips(spark, small_data), "ReadSchema"
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "vendorid",
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        "pulocationid",
    ]


def test_report_prunes_other_services_and_irrelevant_tiebreaker_columns(
    spark, small_data
):
    trips_schema, _ = get_scan_details(
        revenue.top_revenue_zone_months(spark, small_data), "ReadSchema"
    )
    assert (
        "lpep_pickup_datetime" in trips_schema
        and "congestion_surcharge" not in trips_schema
    )


def test_top_n_report_avoids_global_sort(spark, small_data):
    operators = get_plan_operators(raw_trips.longest_trips(spark, small_data))
    assert "TakeOrderedAndProject" in operators and "Exchange" not in operators


def test_valid_messages_are_parsed_once_without_python_udfs(spark, small_data):
    plan = get_physical_plan(green_topic.best_tip_hours(spark, small_data))
    assert plan.count("StructField(tip_amount") == 1
    assert "Python" not in plan


def test_scratch_paths_are_under_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.create_scratch_folder(spark).startswith(checkpoint_dir)
    assert checkpoint_dir in workspace.Workspace(spark).path("any")
    assert all(
        checkpoint_dir in file
        for file in workspace.materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, key, default=None: default
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(spark)
