"""Tests for streaming jobs with failures, restarts and late data. All messages, even malformed ones, are synthetic."""

import itertools
import json
import os
import random
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamWriter

from tests.builders import (
    ZONE_ROWS,
    at,
    make_df,
    make_green_ride_payload,
    make_raw_df,
    ride,
    make_taxi_dfs,
    trip,
    write_dataset,
    write_parquet,
)
from tests.comparing import (
    assert_matches_sql,
    collect_sorted_rows,
    collect_sorted_values,
)
from tripmill.cli import main
from tripmill.plans.dimensions import build_zone_dimension
from tripmill.plans.mart import aggregate_zone_revenue
from tripmill.plans.trips import deduplicate_trips
from tripmill.reports.green_topic import long_ride_count
from tripmill.session import SHUFFLE_PARTITIONS_KEY
from tripmill.sources.dataset import MESSAGE_COLUMNS, SCHEMAS
from tripmill.streaming import duckdb_sql, publishing
from tripmill.streaming.arriving_files import start_mart_stream, get_mart_table
from tripmill.streaming.audits import count_out_of_order_by_hour
from tripmill.streaming.borough_revenue import start_borough_revenue_stream
from tripmill.streaming.messages import RIDE_FORMAT, filter_valid
from tripmill.streaming.outputs import build_foreach_batch_writer, read_appended
from tripmill.streaming.pass_through import copy_green_rides, copy_rides
from tripmill.streaming.running import RunConfig, start_queries
from tripmill.streaming.sessions import (
    SessionTables,
    start_pickup_sessions_stream,
    replay_trips_to_sessions,
)
from tripmill.streaming.topics import FolderTopic, kafka_records_to_messages
from tripmill.streaming.window_jobs import HOURLY_REVENUE, get_results_table

DAY = "2025-11-01"
OLD_EPOCH_SECONDS = 1_000_000_000


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def arrive(tmp_path):
    counter = itertools.count()
    (tmp_path / "topic").mkdir()

    def add_file(*payloads):
        write_parquet(
            tmp_path / "incoming",
            MESSAGE_COLUMNS,
            [(next(counter), at(DAY), text) for text in payloads],
        )
        (tmp_path / "incoming").rename(tmp_path / "topic" / f"{next(counter)}.parquet")

    return add_file


@pytest.fixture
def run(tmp_path):
    return RunConfig(str(tmp_path / "progress"))


@pytest.fixture
def rejects(namespace):
    return f"{namespace}.rejects"


def delete_checkpoint_commits(tmp_path, batch):
    """Delete a batch's commit files to simulate a crash after the write but before the checkpoint commit."""
    for commit_file in list(tmp_path.glob(f"progress/*/commits/*{batch}*")):
        commit_file.unlink()


def collect_hourly_counts(df):
    return [
        (start.hour, num_trips)
        for start, num_trips in collect_sorted_rows(df, "window_start", "num_trips")
    ]


@pytest.mark.parametrize(
    ("publish", "sql"),
    [
        (publishing.publish_ride_messages, duckdb_sql.PUBLISHED_RIDE_VALUES),
        (publishing.publish_green_messages, duckdb_sql.PUBLISHED_GREEN_VALUES),
    ],
    ids=["rides", "green rides"],
)
def test_published_messages_match_source_trips(spark, built_or_sample, publish, sql):
    messages_df = publish(spark, built_or_sample)
    assert_matches_sql(messages_df.drop("payload"), sql, built_or_sample)
    for message in messages_df.toArrow().to_pylist():
        assert {
            key.lower(): value
            for key, value in json.loads(message.pop("payload")).items()
        } == message


def test_publish_rejects_invalid_rows_and_copy_keeps_both_timestamps(
    spark, namespace, topic, rejects, run
):
    rows = [
        trip(trip_distance=float("nan")),
        trip(dolocationid=None),
        trip(dropoff=None),
    ]
    publishing.publish_green_rides(
        make_raw_df(spark, "green_tripdata", rows), topic, f"{namespace}.aside"
    )
    assert spark.table(f"{namespace}.aside").count() == 2
    copy_green_rides(topic, f"{namespace}.rides", rejects, run).wait()
    columns = (
        "pickup_datetime",
        "dropoff_datetime",
        "dropoff_date",
        "passenger_count",
        "trip_distance",
    )
    assert collect_sorted_rows(spark.table(f"{namespace}.rides"), *columns) == [
        (at("2024-01-10 10:00"), at("2024-01-10 10:20"), "2024-01-10 10:20:00", 0, None)
    ]
    assert collect_sorted_rows(
        long_ride_count(spark, "absent", table=f"{namespace}.rides")
    ) == [(1, 0)]


def test_retrying_interrupted_publish_does_not_double_count(
    spark, namespace, tmp_path, monkeypatch
):
    data_dir = write_dataset(tmp_path / "data", green_tripdata=[trip(), trip()])
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer, path):
        original_write(writer, path)
        if "replayed_green_rides" in path:
            raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(DataFrameWriter, "parquet", write_then_fail)
        replay_trips_to_sessions(spark, data_dir, namespace=namespace)
    assert collect_sorted_values(
        replay_trips_to_sessions(spark, data_dir, namespace=namespace), "num_trips"
    ) == [2]


def test_kafka_message_ids_are_unique_across_partitions(spark):
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    records_df = make_df(
        spark,
        schema,
        [(partition, 5, at(f"{DAY} 10:00"), "é".encode()) for partition in (0, 1)],
    )
    assert collect_sorted_rows(kafka_records_to_messages(records_df)) == [
        (5, at(f"{DAY} 10:00"), "é"),
        (2**48 + 5, at(f"{DAY} 10:00"), "é"),
    ]


def test_copy_is_exactly_once_across_restarts(
    spark, namespace, tmp_path, topic, arrive, rejects, run
):
    arrive(ride(DAY, 1), ride(DAY, 1), "ping")
    copy_rides(topic, f"{namespace}.rides", rejects, run).wait()
    delete_checkpoint_commits(tmp_path, batch=0)
    arrive(ride("2009-01-01 00:00:00.123", 2))
    for _ in range(2):
        copy_rides(topic, f"{namespace}.rides", rejects, run).wait()
    rides = collect_sorted_rows(
        spark.table(f"{namespace}.rides"), "pulocationid", "pickup_datetime"
    )
    assert rides == [(1, at(DAY)), (1, at(DAY)), (2, at("2009-01-01 00:00:00.123"))]
    assert collect_sorted_rows(spark.table(rejects), "payload", "reason") == [
        ("ping", "not_object")
    ]


def test_single_query_copies_backlog_in_bounded_batches(
    spark, namespace, tmp_path, topic, arrive, rejects, run
):
    for location_id in (1, 2, 3):
        arrive(ride(DAY, location_id), "ping")
    copy_rides(topic, f"{namespace}.rides", rejects, replace(run, batch_bytes=1)).wait()
    assert collect_sorted_values(spark.table(f"{namespace}.rides"), "pulocationid") == [
        1,
        2,
        3,
    ]
    assert (
        spark.table(rejects).count()
        == len(list(tmp_path.glob("progress/*/commits/[0-9]*")))
        == 3
    )


def test_non_empty_table_rejects_new_checkpoint(
    namespace, tmp_path, topic, arrive, rejects, run
):
    arrive(ride(DAY))
    copy_rides(topic, f"{namespace}.rides", rejects, run).wait()
    with pytest.raises(ValueError, match="another checkpoint"):
        copy_rides(
            topic,
            f"{namespace}.rides",
            rejects,
            RunConfig(str(tmp_path / "other_progress")),
        )


@pytest.mark.parametrize("has_backlog", [True, False])
def test_start_latest_skips_reading_backlog_on_first_run_only(
    spark, namespace, tmp_path, topic, arrive, rejects, has_backlog
):
    if has_backlog:
        (tmp_path / "topic" / "old.parquet").write_text(
            "unreadable, so that opening it fails"
        )
    run = RunConfig(str(tmp_path / "progress"), start="latest")
    for location_id in (1, 2, 3):
        copy_rides(topic, f"{namespace}.rides", rejects, run).wait()
        arrive(ride(DAY, location_id))
    assert collect_sorted_values(spark.table(f"{namespace}.rides"), "pulocationid") == [
        1,
        2,
    ]


def test_window_job_can_start_from_latest_offset(
    spark, namespace, tmp_path, topic, arrive, rejects
):
    results_table = get_results_table(spark, f"{namespace}.results")
    run = RunConfig(str(tmp_path / "progress"), start="latest")
    for pickup in ("23:00", "10:00"):
        arrive(ride(f"{DAY} {pickup}"))
        HOURLY_REVENUE.upsert(topic, results_table, rejects, run).wait()
    assert collect_hourly_counts(results_table.read()) == [(10, 1)]


def test_state_partitions_do_not_override_foreach_batch_shuffle_partitions(
    spark, tmp_path, topic, arrive, run, configure
):
    configure(SHUFFLE_PARTITIONS_KEY, "500")
    arrive(ride(DAY))
    observed = []
    run = replace(run, state_partitions=3)

    def record_batch(batch, _):
        observed.append(
            (batch.count(), batch.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
        )

    revenue_df = HOURLY_REVENUE.windows_of(
        filter_valid(RIDE_FORMAT.decode_events(topic.subscribe()))
    )
    start_queries(
        spark,
        {
            "results": build_foreach_batch_writer(revenue_df, record_batch).outputMode(
                "update"
            )
        },
        run,
    ).wait()
    assert observed[0] == (1, "500") and spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "500"
    assert (
        len(list(tmp_path.glob("progress/results/state/0/[0-9]*")))
        == run.state_partitions
    )


def test_backlog_drops_no_rows_regardless_of_event_time(
    spark, namespace, topic, arrive, rejects, run
):
    for pickup in (
        "2071-05-09 16:00",
        f"{DAY} 10:30",
        "1969-12-31 22:10",
        "1970-01-01 00:00",
    ):
        arrive(ride(pickup, location=None, total=None))
    results_table = get_results_table(spark, f"{namespace}.results")
    HOURLY_REVENUE.upsert(topic, results_table, rejects, run).wait()
    window_starts = (
        "1969-12-31 22:00",
        "1970-01-01 00:00",
        f"{DAY} 10:00",
        "2071-05-09 16:00",
    )
    assert collect_sorted_rows(results_table.read()) == [
        (at(start), None, 1, None) for start in window_starts
    ]


@pytest.mark.parametrize(
    ("latest", "trips_at_ten"), [("11:00:04.999", 2), ("11:00:05", 1)]
)
def test_watermark_closes_hourly_window_five_seconds_after_end(
    spark, namespace, topic, arrive, rejects, run, caplog, latest, trips_at_ten
):
    results_table = get_results_table(spark, f"{namespace}.results")
    for pickups in (("10:30", latest), ("10:59", "11:30")):
        arrive(*(ride(f"{DAY} {pickup}") for pickup in pickups))
        HOURLY_REVENUE.upsert(topic, results_table, rejects, run).wait()
    assert collect_hourly_counts(results_table.read()) == [(10, trips_at_ten), (11, 2)]
    assert (
        caplog.text.count("dropped late rides for 1 closed window") == 2 - trips_at_ten
    )


def test_retrying_failed_batch_write_does_not_double_count(
    spark, namespace, topic, arrive, rejects, run, stop_at_alteration
):
    results_table = get_results_table(spark, f"{namespace}.results")
    arrive(ride(f"{DAY} 23:10"))
    HOURLY_REVENUE.upsert(topic, results_table, rejects, run).wait()
    arrive(ride(f"{DAY} 23:20"), ride("2025-11-02 00:00:01"))
    stop_at_alteration(1)
    with pytest.raises(StreamingQueryException):
        HOURLY_REVENUE.upsert(topic, results_table, rejects, run).wait()
    HOURLY_REVENUE.upsert(topic, results_table, rejects, run).wait()
    assert collect_hourly_counts(results_table.read()) == [(23, 2), (0, 1)]


def test_live_job_appends_each_closed_window_once(
    spark, namespace, tmp_path, topic, arrive, rejects
):
    table_name = f"{namespace}.closed"
    run = RunConfig(str(tmp_path / "progress"), live=True, interval="50 milliseconds")
    steps = [
        (["10:30", "11:00:04"], []),
        (["10:59:59", "11:00:05"], [(10, 2)]),
        (["10:45", "12:30"], [(10, 2), (11, 2)]),
    ]
    with HOURLY_REVENUE.emit_closed(topic, table_name, rejects, run) as job:
        for pickups, expected in steps:
            arrive(*(ride(f"{DAY} {pickup}") for pickup in pickups))
            job.catch_up()
            assert collect_hourly_counts(read_appended(spark, table_name)) == expected
    assert not spark.streams.active


@pytest.mark.parametrize("cuts", [(), (2, 4)])
def test_late_event_detection_is_independent_of_batch_boundaries(
    spark, namespace, topic, arrive, rejects, run, cuts
):
    pickups = [
        "10:59:59",
        "11:00:04",
        "10:59:58",
        "11:00:05",
        "10:59:57",
        "11:30",
        "08:00",
        "12:00:05",
        "11:59",
    ]
    for start, end in itertools.pairwise((0, *cuts, None)):
        arrive(*(ride(f"{DAY} {pickup}") for pickup in pickups[start:end]))
        HOURLY_REVENUE.emit_closed(topic, f"{namespace}.closed", rejects, run).wait()
    assert collect_hourly_counts(spark.table(f"{namespace}.closed")) == [
        (10, 2),
        (11, 3),
    ]
    expected_rejects = [
        (ride(f"{DAY} {pickup}"), "late") for pickup in ("08:00", "10:59:57", "11:59")
    ]
    assert (
        collect_sorted_rows(spark.table(rejects), "payload", "reason")
        == expected_rejects
    )


@pytest.mark.parametrize("closed_only", [False, True], ids=["upserted", "closed only"])
def test_far_future_event_does_not_advance_watermark(
    spark, namespace, topic, arrive, rejects, run, closed_only
):
    run = replace(run, max_lead=timedelta(days=1))
    table_name = f"{namespace}.revenue"
    for pickups in ([f"{DAY} 10:00", "2071-01-01"], [f"{DAY} 10:30", "2025-11-02"]):
        arrive(*map(ride, pickups))
        if closed_only:
            HOURLY_REVENUE.emit_closed(topic, table_name, rejects, run).wait()
        else:
            HOURLY_REVENUE.upsert(
                topic, get_results_table(spark, table_name), rejects, run
            ).wait()
    assert collect_hourly_counts(spark.table(table_name)) == (
        [(10, 2)] if closed_only else [(10, 2), (0, 1)]
    )
    assert collect_sorted_rows(spark.table(rejects), "payload", "reason") == [
        (ride("2071-01-01"), "future")
    ]


def test_max_lead_boundary_is_inclusive(spark):
    payloads = [ride(f"{DAY} 01:00:00"), ride(f"{DAY} 01:00:00.001"), "ping"]
    messages = [
        (message_id, at(DAY), payload) for message_id, payload in enumerate(payloads)
    ] + [(3, None, ride("2071-01-01"))]
    decoded_df = RIDE_FORMAT.decode_events(
        make_df(spark, MESSAGE_COLUMNS, messages), timedelta(hours=1)
    )
    assert collect_sorted_rows(decoded_df, "message_id", "reason") == [
        (0, None),
        (1, "future"),
        (2, "not_object"),
        (3, None),
    ]


def test_stream_sessions_command_rejects_future_ride(
    spark, namespace, topic, arrive, run
):
    arrive(
        make_green_ride_payload(f"{DAY} 10:00:00"),
        make_green_ride_payload("2071-01-01 00:00:00"),
    )
    cli_args = [
        "--topic",
        topic.path,
        "--table",
        f"{namespace}.sessions",
        "--checkpoint",
        run.checkpoint,
    ]
    assert main(["stream-sessions", *cli_args, "--max-lead-hours", "24"]) == 0
    assert collect_sorted_values(spark.table(f"{namespace}.sessions"), "num_trips") == [
        1
    ]
    assert collect_sorted_values(
        spark.table(f"{namespace}.sessions_rejected"), "reason"
    ) == ["future"]


def test_live_job_trigger_interval_defaults_to_ten_seconds(
    namespace, tmp_path, topic, rejects, monkeypatch
):
    trigger_calls = []
    original_trigger = DataStreamWriter.trigger

    def record_trigger(writer, **kwargs):
        trigger_calls.append(kwargs)
        return original_trigger(writer, **kwargs)

    monkeypatch.setattr(DataStreamWriter, "trigger", record_trigger)
    HOURLY_REVENUE.emit_closed(
        topic,
        f"{namespace}.closed",
        rejects,
        RunConfig(str(tmp_path / "progress"), live=True),
    ).stop()
    assert trigger_calls == [{"processingTime": "10 seconds"}]


def brute_force_sessions(pickups):
    gap, sessions = timedelta(minutes=5), []
    for location_id, pickup_time in sorted(
        pickups, key=lambda pickup: (pickup[0] or 0, pickup[1])
    ):
        if (
            sessions
            and sessions[-1][2] == location_id
            and pickup_time <= sessions[-1][1]
        ):
            sessions[-1] = (
                sessions[-1][0],
                pickup_time + gap,
                location_id,
                sessions[-1][3] + 1,
            )
        else:
            sessions.append((pickup_time, pickup_time + gap, location_id, 1))
    return set(sessions)


def test_sessions_extend_across_runs_days_and_failures(
    spark, namespace, topic, arrive, rejects, run, stop_at_alteration
):
    rng, event_time, pickups = random.Random(5), at(f"{DAY} 22:30"), []
    for _ in range(120):
        event_time += timedelta(seconds=rng.choice([0, 1, 60, 150, 150]))
        pickups += [
            (7, event_time),
            (
                rng.choice([1, 2, None]),
                event_time - timedelta(seconds=rng.randrange(5)),
            ),
        ]
    tables = SessionTables.named(spark, f"{namespace}.sessions")
    for offset in range(0, len(pickups), 60):
        arrive(
            *(
                make_green_ride_payload(str(pickup_time), location_id)
                for location_id, pickup_time in pickups[offset : offset + 60]
            )
        )
        if offset == 120:
            stop_at_alteration(1)
            with pytest.raises(StreamingQueryException):
                start_pickup_sessions_stream(topic, tables, rejects, run).wait()
        start_pickup_sessions_stream(topic, tables, rejects, run).wait()
        actual = collect_sorted_rows(tables.sessions.read())
        expected = brute_force_sessions(pickups[: offset + 60])
        assert set(actual) == expected and len(actual) == len(expected)


def test_resent_payload_is_deduplicated_regardless_of_lateness(
    spark, namespace, tmp_path, topic, arrive, rejects, run, stop_at_alteration
):
    results_table = get_results_table(spark, f"{namespace}.results")
    lookup_df = make_raw_df(spark, "zone_lookup", ZONE_ROWS)

    def run_stream():
        start_borough_revenue_stream(
            topic, lookup_df, results_table, f"{namespace}.seen", rejects, run
        ).wait()

    payload = ride(f"{DAY} 10:00")
    arrive(payload, payload, payload + " ", ride(f"{DAY} 20:00", location=99))
    stop_at_alteration(0)
    with pytest.raises(StreamingQueryException):
        run_stream()
    run_stream()
    delete_checkpoint_commits(tmp_path, batch=0)
    run_stream()
    arrive(payload, ride(f"{DAY} 10:30", location=2))
    run_stream()
    assert collect_sorted_rows(results_table.read()) == [
        (at(f"{DAY} 10:00"), "North", 3, 30.0),
        (at(f"{DAY} 20:00"), None, 1, 10.0),
    ]


@pytest.mark.parametrize("order", [1, -1], ids=["in order", "reversed"])
def test_streamed_mart_matches_full_build(spark, namespace, tmp_path, run, order):
    rows_per_file = [
        [trip(total_amount=30.0), trip("2023-12-01"), trip(vendorid=None)],
        [
            trip(dropoff="2024-01-10 10:05", total_amount=12.0, file_month="2024-02"),
            trip("2024-02-02"),
        ],
    ]
    zones_df = build_zone_dimension(make_raw_df(spark, "zone_lookup", ZONE_ROWS))
    folders = {"Yellow": str(tmp_path / "yellow")}
    for file_index, rows in enumerate(rows_per_file[::order]):
        write_parquet(
            tmp_path / "yellow" / f"{file_index}.parquet",
            SCHEMAS["yellow_tripdata"],
            rows,
        )
        if file_index:
            os.utime(
                tmp_path / "yellow" / f"{file_index}.parquet",
                (OLD_EPOCH_SECONDS, OLD_EPOCH_SECONDS),
            )
        start_mart_stream(
            folders, zones_df, f"{namespace}.trips", f"{namespace}.mart", run
        ).wait()
    expected_df = aggregate_zone_revenue(
        deduplicate_trips(make_taxi_dfs(spark, rows_per_file[0] + rows_per_file[1])),
        zones_df,
    )
    assert collect_sorted_rows(
        get_mart_table(spark, f"{namespace}.mart").read()
    ) == collect_sorted_rows(expected_df)


def test_late_row_rewrites_only_its_daily_partition(spark, namespace, tmp_path, run):
    zones_df = build_zone_dimension(make_raw_df(spark, "zone_lookup", ZONE_ROWS))
    files_per_run = []
    for file_index, days in enumerate([("09", "10", "11"), ("10 12:00",)]):
        rows = [trip(f"2024-01-{day}") for day in days]
        write_parquet(
            tmp_path / "yellow" / f"{file_index}.parquet",
            SCHEMAS["yellow_tripdata"],
            rows,
        )
        start_mart_stream(
            {"Yellow": f"{tmp_path}/yellow"},
            zones_df,
            f"{namespace}.t",
            f"{namespace}.mart",
            run,
        ).wait()
        files_per_run.append(set(read_appended(spark, f"{namespace}.t").inputFiles()))
    assert len(files_per_run[0] & files_per_run[1]) == 2 and all(
        "20240110" in file for file in files_per_run[0] ^ files_per_run[1]
    )
    assert collect_sorted_values(
        spark.table(f"{namespace}.mart"), "total_monthly_trips"
    ) == [4]


def test_out_of_order_counts_at_exact_boundaries(spark):
    pickups = [
        "10:59:59",
        "11:00:04",
        "10:59:59",
        "10:59:58",
        "11:00:05",
        "10:59:59",
        "11:00:05",
    ]
    messages = [
        (message_id, at(DAY), ride(f"{DAY} {pickup}"))
        for message_id, pickup in enumerate(pickups)
    ]
    audit_df = count_out_of_order_by_hour(
        filter_valid(
            RIDE_FORMAT.decode_events(make_raw_df(spark, "ride_messages", messages))
        )
    )
    assert collect_sorted_rows(audit_df) == [
        (at(f"{DAY} 10:00"), 4, 3, 2, 1),
        (at(f"{DAY} 11:00"), 3, 0, 0, 0),
    ]
