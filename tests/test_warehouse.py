"""Tests for the warehouse's business rules, using synthetic trips."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests.builders import (
    PAYMENT_TYPE_ROWS,
    ZONE_ROWS,
    at,
    make_raw_df,
    make_taxi_dfs,
    trip,
    write_dataset,
    write_parquet,
)
from tests.comparing import collect_sorted_rows, run_duckdb_sql, collect_sorted_values
from tripmill.plans import table_layouts, warehouse
from tripmill.plans.deliveries import merge_delivery
from tripmill.plans.dimensions import build_vendor_dimension, build_zone_dimension
from tripmill.plans.fact import build_fact_from_raw, merge_newer_trips, replace_fact
from tripmill.plans.mart import aggregate_zone_revenue
from tripmill.plans.staging import union_staged_trips
from tripmill.plans.trips import deduplicate_trips
from tripmill.quality.schema_contract import SchemaContractError
from tripmill.sources.dataset import YELLOW_COLUMNS


@pytest.fixture
def zones(spark):
    return build_zone_dimension(make_raw_df(spark, "zone_lookup", ZONE_ROWS))


@pytest.fixture
def fact_of(spark, zones):
    payments_df = make_raw_df(spark, "payment_lookup", PAYMENT_TYPE_ROWS)
    return lambda *yellow_rows: build_fact_from_raw(
        make_taxi_dfs(spark, yellow_rows), zones, payments_df
    )


def test_staging_drops_rows_with_null_vendor_or_timestamps(spark):
    rows = [
        trip(trip_type=2),
        trip(vendorid=None),
        trip(pickup=None),
        trip(dropoff=None),
    ]
    staged_df = union_staged_trips(make_taxi_dfs(spark, rows, rows))
    assert collect_sorted_rows(staged_df, "service_type", "trip_type", "ehail_fee") == [
        ("Green", 2, None),
        ("Yellow", 1, 0),
    ]


def test_staging_fails_on_cast_overflow(spark):
    with pytest.raises(PySparkException, match="CAST_OVERFLOW"):
        union_staged_trips(
            make_taxi_dfs(spark, [trip(passenger_count=2**40)])
        ).collect()
    with pytest.raises(PySparkException, match="cannot convert 1.0E39 to float"):
        union_staged_trips(make_taxi_dfs(spark, [trip(trip_distance=1e39)])).collect()


@pytest.mark.parametrize(
    ("winner", "loser"),
    [
        (trip(dropoff="2024-01-10 10:10"), trip(passenger_count=9)),
        (trip(fare_amount=8.0), trip(fare_amount=-8.0)),
        (trip(passenger_count=-1), trip(passenger_count=None, trip_distance=9.0)),
        (trip(trip_distance=1000000.02), trip(trip_distance=1000000.01, ratecodeid=5)),
        (
            trip(pulocationid=None, congestion_surcharge=2.5),
            trip(pulocationid=None, trip_type=2),
        ),
    ],
    ids=[
        "earlier drop-off",
        "charge over refund",
        "null lowest",
        "equal as floats",
        "null location",
    ],
)
def test_deduplication_keeps_highest_ranked_record(spark, winner, loser):
    trips_df = deduplicate_trips(
        make_taxi_dfs(spark, green=[loser, {**winner, "ehail_fee": -1.0}, loser])
    )
    assert collect_sorted_values(trips_df, "ehail_fee") == [-1]


def test_fact_surrogate_keys_and_lookup_columns(fact_of):
    fact_df = fact_of(
        trip(pulocationid=None, payment_type=None),
        trip(dolocationid=99, payment_type=7),
    )
    hash_inputs = (
        "1-2024-01-10 10:00:00-_dbt_utils_surrogate_key_null_-Yellow",
        "1-2024-01-10 10:00:00-1-Yellow",
    )
    first_id, second_id = (
        hashlib.md5(text.encode()).hexdigest() for text in hash_inputs
    )
    assert collect_sorted_rows(
        fact_df,
        "payment_type",
        "payment_type_description",
        "pickup_zone",
        "dropoff_zone",
        "trip_id",
    ) == [
        (0, "flex_fare", None, "Market", first_id),
        (7, "Unknown", "Harbour", None, second_id),
    ]


def test_mart_groups_by_zone_name_with_weighted_averages(spark, zones):
    rows = [
        trip(passenger_count=1, total_amount=0.1),
        trip(vendorid=2, passenger_count=1, total_amount=0.2),
        trip(pulocationid=2, passenger_count=4, total_amount=None),
        *(
            trip(pulocationid=location_id, total_amount=None)
            for location_id in (4, 99, None)
        ),
    ]
    mart_df = aggregate_zone_revenue(
        deduplicate_trips(make_taxi_dfs(spark, green=rows)), zones
    )
    columns = (
        "pickup_zone",
        "revenue_monthly_total_amount",
        "total_monthly_trips",
        "avg_monthly_passenger_count",
    )
    assert collect_sorted_rows(mart_df, *columns) == [
        ("Harbour", Decimal("0.3"), 3, 2.0),
        ("Unknown Zone", None, 3, None),
    ]


def test_vendor_dimension_maps_ids_to_names(spark):
    staged_df = union_staged_trips(
        make_taxi_dfs(spark, [trip(vendorid=vendor_id) for vendor_id in (4, 4, 6)])
    )
    assert collect_sorted_rows(build_vendor_dimension(staged_df)) == [
        (4, "Unknown Vendor"),
        (6, None),
    ]


@pytest.mark.parametrize("write", [replace_fact, merge_newer_trips])
def test_fact_write_rejects_schema_contract_violations(
    spark, namespace, fact_of, write
):
    fact_df = fact_of(trip())
    write(fact_df.select(*reversed(fact_df.columns)), f"{namespace}.fact")
    invalid_df = (
        fact_of(trip("2025-01-01"))
        .drop("tip_amount")
        .withColumns({"fee": lit(1), "extra": lit(0.5)})
    )
    with pytest.raises(SchemaContractError) as exc_info:
        write(invalid_df, f"{namespace}.fact")
    assert exc_info.value.breaches == [
        ("tip_amount", "missing"),
        ("extra", "wrong_type"),
        ("fee", "unexpected"),
    ]
    assert collect_sorted_values(
        spark.table(f"{namespace}.fact"), "pickup_datetime"
    ) == [at("2024-01-10 10:00")]


def test_incremental_fact_loads_only_trips_after_high_water_mark(namespace, fact_of):
    table_name = f"{namespace}.fact"
    assert merge_newer_trips(fact_of(), table_name).isEmpty()
    merge_newer_trips(fact_of(trip("2024-01-10")), table_name)
    source_rows = [
        trip("2024-01-10"),
        trip("2024-01-10", vendorid=2),
        trip("2024-01-09"),
        trip("2024-01-11"),
    ]
    for _ in range(2):
        stored_df = merge_newer_trips(fact_of(*source_rows), table_name)
        assert collect_sorted_values(stored_df, "pickup_datetime") == [
            at("2024-01-10"),
            at("2024-01-11"),
        ]


@pytest.mark.parametrize("step", range(2))
def test_failed_refresh_does_not_advance_high_water_mark_past_unwritten_trips(
    namespace, fact_of, stop_at_alteration, step
):
    table_name = f"{namespace}.fact"
    days = ["2024-01-10", "2024-01-20", "2024-02-10", "2024-03-10"]
    merge_newer_trips(fact_of(trip(days[0])), table_name)
    with pytest.raises(stop_at_alteration(step)):
        merge_newer_trips(fact_of(*map(trip, days)), table_name)
    assert collect_sorted_values(
        merge_newer_trips(fact_of(*map(trip, days)), table_name), "pickup_datetime"
    ) == list(map(at, days))


def test_later_delivery_overwrites_entire_trip_record(spark, namespace):
    table_name = f"{namespace}.delivered"
    merge_delivery(
        make_taxi_dfs(
            spark, [trip(pulocationid=None, tip_amount=3.0), trip(tip_amount=1.0)]
        ),
        table_name,
    )
    corrections = [
        trip(
            pulocationid=None,
            dropoff="2024-01-10 10:05",
            tip_amount=9.0,
            file_month="2024-02",
        ),
        trip(pulocationid=None, file_month="2024-03"),
    ]
    for _ in range(2):
        stored_df = merge_delivery(make_taxi_dfs(spark, corrections), table_name)
        actual = collect_sorted_rows(
            stored_df, "pickup_location_id", "tip_amount", "file_month"
        )
        assert actual == [(None, None, "2024-03"), (1, 1, "2024-01")]


def test_incremental_build_updates_mart_without_reading_old_partitions(
    spark, namespace, tmp_path
):
    initial_rows = [trip("2023-12-10"), trip("2024-01-10")]
    new_rows = [trip("2023-12-11"), trip("2024-01-20"), trip("2024-02-01")]
    warehouse.build_from_dataset(
        spark,
        write_dataset(tmp_path / "first", yellow_tripdata=initial_rows),
        namespace,
    )
    december_files = list(tmp_path.rglob("period=202312/*.parquet"))
    for file in december_files:
        file.write_text("unreadable, so that touching this month fails")
    data_dir = write_dataset(
        tmp_path / "later", yellow_tripdata=initial_rows + new_rows
    )
    warehouse.build_from_dataset(
        spark, data_dir, namespace, incremental=True, store_intermediates=False
    )
    monthly_counts = collect_sorted_rows(
        spark.table(f"{namespace}.fct_monthly_zone_revenue"),
        "revenue_month",
        "total_monthly_trips",
    )
    assert december_files and monthly_counts == [
        (date(2023, 12, 1), 1),
        (date(2024, 1, 1), 2),
        (date(2024, 2, 1), 1),
    ]


def test_external_and_materialized_tables_match(spark, namespace, tmp_path):
    rows = [trip(fare_amount=0.0), trip(), trip(pulocationid=None)]
    for month in ("2023-12", "2024-01", "2024-02"):
        write_parquet(tmp_path / f"yellow_{month}.parquet", YELLOW_COLUMNS, rows)
    stats_df = table_layouts.register_and_materialize(
        spark, f"{tmp_path}/yellow_2024-*", f"{namespace}.a", f"{namespace}.b"
    )
    assert collect_sorted_rows(stats_df) == [
        ("external", 6, 4, 1, 2),
        ("stored", 6, 4, 1, 2),
    ]


def test_read_dropoff_range_prunes_partitions(spark, namespace, tmp_path):
    dropoffs = [
        "2024-03-01 00:00",
        "2024-03-15 00:00",
        "2024-03-15 00:01",
        "2024-04-01 00:00",
        None,
    ]
    rows = [
        trip(dropoff=dropoff, vendorid=vendor_id)
        for dropoff in dropoffs
        for vendor_id in (2, 1, 2)
    ]
    stored_df = table_layouts.store_by_dropoff_date(
        make_raw_df(spark, "yellow_tripdata", rows), f"{namespace}.trips"
    )
    assert stored_df.count() == 15
    assert [
        row.vendorid
        for row in stored_df.filter(col("dropoff_date") == date(2024, 3, 1)).collect()
    ] == [1, 2, 2]
    for file in tmp_path.rglob("dropoff_date=2024-04-01/*.parquet"):
        file.write_text("unreadable, so that touching this date fails")
    assert (
        table_layouts.read_dropoff_range(
            spark, f"{namespace}.trips", "2024-03-01", "2024-03-15"
        ).count()
        == 6
    )


def test_repartitioned_files_are_balanced_and_complete(spark, built_or_sample):
    (stats,) = table_layouts.repartition_trip_files(spark, built_or_sample).collect()
    totals_sql = "SELECT count(*) AS n, sum(total_amount) AS total FROM yellow_tripdata"
    (expected,) = run_duckdb_sql(totals_sql, built_or_sample).to_pylist()
    assert (stats.file_count, stats.row_count) == (4, expected["n"])
    assert stats.total_amount == pytest.approx(expected["total"])
    assert stats.largest_file_rows <= 0.26 * stats.row_count
