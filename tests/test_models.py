"""Test models and estimates against brute-force results, documented error bounds, or holdout accuracy."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from tests.builders import make_df, make_raw_df, trip, write_dataset
from tests.comparing import collect_sorted_rows, run_duckdb_sql
from tripmill.models import demand, durations, fares, networks
from tripmill.plans.duckdb_sql import TAXI_TRIPS
from tripmill.reports import estimates, raw_trips
from tripmill.sources.dataset import normalize_datetime_columns


def fetch_sql_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_duckdb_sql(sql, data_dir).to_pylist()]


def test_extract_is_multiset_subset_of_source_table(spark, built_or_sample):
    extract_df = raw_trips.first_trips_extract(spark, built_or_sample)
    source_counts = Counter(
        fetch_sql_rows(
            f"SELECT {', '.join(extract_df.columns)} FROM yellow_tripdata",
            built_or_sample,
        )
    )
    extract_counts = Counter(collect_sorted_rows(extract_df))
    assert extract_counts.total() == 1000 and extract_counts <= source_counts


def test_approx_distinct_counts_are_within_five_percent(spark, built_or_sample):
    exact_sql = f"""
    WITH {TAXI_TRIPS}, services AS (FROM taxi UNION ALL BY NAME SELECT 'fhv' AS service_type, * FROM fhv_tripdata)
    SELECT lower(service_type) || '_tripdata', coalesce(file_month, 'all'), count(*),
           count(DISTINCT pulocationid || '>' || dolocationid), count(DISTINCT pickup_datetime || '@' || pulocationid)
    FROM services GROUP BY service_type, ROLLUP (file_month) ORDER BY 1, 2
    """
    approx_rows = collect_sorted_rows(
        estimates.approx_distinct_trips(spark, built_or_sample)
    )
    for approx_row, exact_row in zip(
        approx_rows, fetch_sql_rows(exact_sql, built_or_sample), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=3)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, built_or_sample):
    exact_sql = """
    SELECT borough, name, list(value ORDER BY value) FROM (
        UNPIVOT (SELECT borough, total_amount, trip_distance,
                        epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime) AS duration_seconds
                 FROM yellow_tripdata LEFT JOIN zone_lookup ON pulocationid = locationid)
        ON total_amount, trip_distance, duration_seconds
    ) GROUP BY 1, 2
    """
    values_by_group = {
        (borough, name): values
        for borough, name, values in fetch_sql_rows(exact_sql, built_or_sample)
    }
    approx_rows = estimates.approx_trip_quantiles(spark, built_or_sample).collect()
    assert len(approx_rows) == len(values_by_group)
    for row in approx_rows:
        values = values_by_group[row.borough, row.measure_name]
        assert row.value_count == len(values)
        for name, quantile in estimates.QUANTILES.items():
            ranks = [rank for rank, value in enumerate(values, 1) if value == row[name]]
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.005 * len(values) + 1
            )


def test_zone_scores_satisfy_pagerank_equation(spark, built_or_sample):
    rows = collect_sorted_rows(networks.zone_flow_rank(spark, built_or_sample))
    zone_index = {row[0]: index for index, row in enumerate(rows)}
    assert [(zone,) for zone in zone_index] == fetch_sql_rows(
        "SELECT locationid FROM zone_lookup ORDER BY 1", built_or_sample
    )
    flows = np.zeros((len(zone_index), len(zone_index)))
    for pickup_zone, dropoff_zone in fetch_sql_rows(
        f"WITH {TAXI_TRIPS} SELECT pulocationid, dolocationid FROM taxi",
        built_or_sample,
    ):
        if pickup_zone in zone_index and dropoff_zone in zone_index:
            flows[zone_index[pickup_zone], zone_index[dropoff_zone]] += 1
    _, trips_out, trips_in, scores = map(np.array, zip(*rows))
    assert (trips_out == flows.sum(axis=1)).all() and (
        trips_in == flows.sum(axis=0)
    ).all()
    flows[trips_out == 0] = 1
    incoming_scores = scores @ (flows / flows.sum(axis=1, keepdims=True))
    np.testing.assert_allclose(
        scores, 0.15 / len(zone_index) + 0.85 * incoming_scores, atol=1e-11
    )


def test_base_numbers_are_normalized_before_grouping(spark, tmp_path):
    base_pairs = [
        (" b2 ", "B3"),
        ("B3", "b1"),
        ("B2", None),
        ("", "B9"),
        ("B7", "b7"),
        (None, "  "),
    ]
    trips = [
        trip(dispatching_base_num=dispatching, affiliated_base_number=affiliated)
        for dispatching, affiliated in base_pairs
    ]
    assert collect_sorted_rows(
        networks.fhv_base_groups(spark, write_dataset(tmp_path, fhv_tripdata=trips))
    ) == [
        ("B1", "B1", 3, 0, 3),
        ("B2", "B1", 3, 2, 3),
        ("B3", "B1", 3, 1, 3),
        ("B7", "B7", 1, 1, 1),
        ("B9", "B9", 1, 0, 0),
    ]


def test_fit_tariffs_recovers_coefficients_or_returns_null_when_collinear(spark):
    samples = {
        "constant miles": [(0.1, 1.0 + n) for n in range(40)],
        "exact": [(0.3 * n, 1.0 + n % 7) for n in range(40)],
        "fixed speed": [(0.1 * n, 1 + 0.3 * n) for n in range(40)],
    }
    rows = [
        (name, miles, minutes, 3 + 2 * miles + 0.5 * minutes)
        for name in samples
        for miles, minutes in samples[name]
    ]
    trips_df = make_df(
        spark,
        "tariff string, trip_distance double, minutes double, fare_amount double",
        rows,
    )
    constant_miles_fit, exact_fit, fixed_speed_fit = (
        row[2:] for row in collect_sorted_rows(fares.fit_tariffs(trips_df, "tariff"))
    )
    assert exact_fit == pytest.approx((3, 2, 0.5, 0), abs=1e-6)
    assert constant_miles_fit == fixed_speed_fit == (None,) * 4


def test_duration_model_outperforms_mean_baseline_on_holdout(spark, any_sample):
    baseline_sql = """
    SELECT avg(length) FILTER (tpep_pickup_datetime < '2025-11-01'),
           count(*) FILTER (tpep_pickup_datetime >= '2025-11-01')
    FROM (SELECT *, (epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 60 AS length FROM yellow_tripdata)
    WHERE trip_distance > 0 AND trip_distance < 100 AND length BETWEEN 1 AND 180
    """
    ((train_mean, holdout_count),) = fetch_sql_rows(baseline_sql, any_sample)
    rows = collect_sorted_rows(
        durations.trip_duration_model(spark, any_sample),
        "actual_minutes",
        "predicted_minutes",
    )
    actual, predicted = np.array(rows).T
    assert len(rows) == holdout_count and (predicted > 0).all()
    assert np.abs(actual - predicted).mean() <= 0.5 * np.abs(actual - train_mean).mean()


@pytest.mark.parametrize("training_rows", [0, 1])
def test_durations_are_predicted_for_unseen_hours_and_null_locations(
    spark, training_rows
):
    def make_plausible_trips_df(rows):
        return durations.filter_plausible_trips(
            normalize_datetime_columns(make_raw_df(spark, "yellow_tripdata", rows))
        )

    model = durations.DurationModel.fit(
        make_plausible_trips_df([trip(trip_distance=2.0)] * training_rows)
    )
    unseen_trip = trip(
        "2025-01-04 03:00", "2025-01-04 03:30", trip_distance=50.0, pulocationid=None
    )
    first, second = model.predict(
        make_plausible_trips_df([unseen_trip, unseen_trip])
    ).collect()
    assert first == second and 0 < first.predicted_minutes < math.inf


def test_demand_clusters_converge_and_reduce_variance(spark, any_sample):
    counts_by_location = {}
    pickups_sql = (
        f"WITH {TAXI_TRIPS} SELECT pulocationid, hour(pickup_datetime) FROM taxi"
    )
    for location, hour in fetch_sql_rows(pickups_sql, any_sample):
        if location is not None and hour is not None:
            counts_by_location.setdefault(location, np.zeros(24))[hour] += 1
    locations, trip_counts, clusters, distances = map(
        np.array,
        zip(*collect_sorted_rows(demand.zone_demand_clusters(spark, any_sample))),
    )
    assert dict(zip(locations, trip_counts)) == {
        key: hourly_counts.sum()
        for key, hourly_counts in counts_by_location.items()
        if hourly_counts.sum() >= 20
    }
    assert list(dict.fromkeys(clusters)) == [1, 2, 3, 4]
    profiles = (
        np.array([counts_by_location[location] for location in locations])
        / trip_counts[:, None]
    )
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in (1, 2, 3, 4)]
    )
    np.testing.assert_allclose(
        distances, np.linalg.norm(profiles - centroids[clusters - 1], axis=1), atol=1e-8
    )
    np.testing.assert_allclose(
        distances,
        np.linalg.norm(profiles[:, None] - centroids, axis=2).min(axis=1),
        atol=1e-8,
    )
    assert (distances**2).sum() <= 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_forecast_outperforms_seasonal_naive_baseline(spark, any_sample):
    pickup_dates_sql = (
        "SELECT pulocationid, tpep_pickup_datetime::DATE FROM yellow_tripdata"
    )
    daily_counts = Counter(fetch_sql_rows(pickup_dates_sql, any_sample))
    rows = collect_sorted_rows(demand.zone_demand_forecast(spark, any_sample))
    days = [date(2025, 11, day) for day in range(24, 31)]
    assert [row[:4] for row in rows] == [
        (
            zone,
            day,
            daily_counts[zone, day],
            daily_counts[zone, day - timedelta(days=7)],
        )
        for (zone,) in fetch_sql_rows(
            "SELECT locationid FROM zone_lookup ORDER BY 1", any_sample
        )
        for day in days
    ]
    actual, naive, forecast = np.array([row[2:] for row in rows]).T
    assert (forecast >= 0).all()
    assert ((forecast - actual) ** 2).sum() <= 0.9 * ((naive - actual) ** 2).sum()


def test_forecast_captures_seasonality_and_trend_and_ignores_outliers_and_future_data(
    spark,
):
    start = date(2025, 11, 24)

    def baseline_trips(location, offset):
        return (5000 + 10 * offset) * (2 if offset % 7 == location else 1)

    history = [
        (
            location,
            start + timedelta(days=offset),
            baseline_trips(location, offset) * (3 if offset in (-6, 2) else 1),
        )
        for location in (1, 5)
        for offset in range(-84, 7)
    ]
    forecast = collect_sorted_rows(
        demand.forecast_week(
            make_df(spark, "location_id bigint, day date, trips bigint", history), start
        )
    )
    expected = [
        baseline_trips(location, offset) for location in (1, 5) for offset in range(7)
    ]
    assert [trips for *_, trips in forecast] == pytest.approx(expected, rel=0.02)
