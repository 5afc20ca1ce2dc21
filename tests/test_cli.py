"""Tests that run each job type through the CLI. All input files and API pages are synthetic."""

import json
import shlex

import pytest

from tests.builders import trip, write_dataset, write_lines, write_parquet
from tests.comparing import collect_sorted_values
from tripmill import cli
from tripmill.sources import api
from tripmill.sources.dataset import SCHEMAS, YELLOW_COLUMNS


@pytest.fixture
def tripmill(spark, namespace, tmp_path):
    dataset_dir = write_dataset(
        tmp_path / "data",
        yellow_tripdata=[trip()],
        green_tripdata=[trip(pulocationid=99)],
    )
    return lambda command: cli.main(
        shlex.split(command.format(data=dataset_dir, ns=namespace, tmp=tmp_path))
    )


@pytest.fixture
def count(spark, namespace):
    return lambda table: spark.table(f"{namespace}.{table}").count()


def test_failed_warehouse_tests_set_exit_status(tripmill, count):
    assert tripmill("build-warehouse --data {data} --namespace {ns}") == 0
    assert count("fct_trips") == 2
    assert tripmill("test-warehouse --namespace {ns}") == 1


@pytest.mark.parametrize(
    ("command", "status"),
    [
        ("report check_missing_values --data {data}", 0),
        ("report check_zone_references --data {data}", 1),
        ("run player_stats_checks --data {data} --namespace {ns}", 1),
    ],
)
def test_checks_run_by_name_set_exit_status(tripmill, command, status):
    assert tripmill(command) == status


def test_file_jobs(tripmill, count, tmp_path):
    write_lines(
        tmp_path / "csv" / "green_tripdata_2024-01.csv.gz",
        "VendorID,total_amount",
        "1,9.5",
        "2,3",
    )
    tripmill("load-files {tmp}/csv/*.gz --service green --table {ns}.loaded")
    tripmill(
        "convert-csv --service green --folder {tmp}/csv --parquet-folder {tmp}/parquet --namespace {ns}"
    )
    tripmill(
        "ingest --folder {tmp}/parquet --services green --start 2024-01-01 --table {ns}.raw"
    )
    assert [count(table) for table in ("loaded", "green_tripdata", "raw")] == [2, 2, 2]
    tripmill(
        "ingest --folder {tmp}/parquet --services green --start 2024-01-01 --table {ns}.raw"
    )
    assert tripmill("compact {ns}.raw") == 0 and count("raw") == 4


def test_lookup_layout_and_export_jobs(tripmill, count, tmp_path, capsys):
    write_lines(
        tmp_path / "zones.csv",
        "LocationID,Borough,Zone,service_zone",
        "1,a,b,c",
        "1,d,e,f",
    )
    assert tripmill("load-zones {tmp}/zones.csv --table {ns}.zones") == 1
    tripmill("register-files {data}/yellow_*.parquet --table {ns}.stored")
    assert [count(table) for table in ("zones", "stored_external", "stored")] == [
        2,
        1,
        1,
    ]
    tripmill(
        "export-trips --data {data} --service green --table t --jdbc-url 'jdbc:derby:memory:{ns};create=true'"
    )
    assert "2024-01-10 10:00:00" in capsys.readouterr().out
    tripmill("load-zones {tmp}/zones.csv --table {ns}.zones")
    tripmill("list-superseded {ns}.zones")
    assert capsys.readouterr().out.count("/zones/load-") == 1


def test_window_jobs(tripmill, count, tmp_path):
    write_parquet(
        tmp_path / "files" / "yellow_tripdata_2024-01.parquet",
        YELLOW_COLUMNS,
        [trip(), trip("2024-01-11")],
    )
    write_lines(
        tmp_path / "payments.csv", "payment_type_id,payment_type_name", "1,card"
    )
    common_args = "--folder {tmp}/files --services yellow --payments {tmp}/payments.csv --namespace {ns}"
    assert (
        tripmill(f"run-window {common_args} --start 2024-01-10 --end 2024-01-11") == 0
    )
    assert (
        tripmill(f"backfill {common_args} --dates 2024-01-10 2024-01-11 2024-01-12")
        == 0
    )
    assert (count("trips_report"), count("finished_windows")) == (2, 2)


def test_api_jobs(tripmill, count, tmp_path, monkeypatch):
    def fake_fetch(url):
        if "bibkeys" in url:
            return json.dumps({"K": {"title": "t", "Other Names": ["a", "b"]}})
        return json.dumps([{"Tip_Amt": 1}] if url.endswith("page=1") else [])

    monkeypatch.setattr(api, "http_fetcher", lambda: fake_fetch)
    write_lines(tmp_path / "keys.txt", "K")
    tripmill(
        "load-api https://a.invalid/ https://b.invalid/ --table {ns}.trips --connections 2"
    )
    tripmill(
        "load-books https://books.invalid/ --keys {tmp}/keys.txt --namespace {ns} --connections 2"
    )
    assert [count(table) for table in ("trips", "books", "books__other_x20_names")] == [
        2,
        1,
        2,
    ]

    monkeypatch.setattr(
        api,
        "http_fetcher",
        lambda: lambda url: "busy" if url.endswith("page=2") else fake_fetch(url),
    )
    with pytest.raises(api.IncompleteFeedError, match="page 2: busy"):
        tripmill("load-api https://a.invalid/ --table {ns}.trips --connections 2")
    assert count("trips") == 2


def test_streaming_jobs(tripmill, count, tmp_path):
    for service in ("yellow", "green"):
        tripmill(
            f"publish --data {{data}} --service {service} --topic {{tmp}}/{service} --set-aside {{ns}}.{service}"
        )
        write_parquet(
            tmp_path / f"{service}_files" / "0.parquet",
            SCHEMAS[f"{service}_tripdata"],
            [trip()],
        )
    expected_counts = {
        "stream-rides --service green --topic {tmp}/green": 1,
        "stream-windows hourly-tips --topic {tmp}/green": 1,
        "stream-windows hourly-revenue --closed-only --topic {tmp}/yellow": 0,
        "stream-sessions --topic {tmp}/green": 1,
        "stream-boroughs --data {data} --topic {tmp}/yellow": 1,
        "stream-mart --data {data} --yellow-folder {tmp}/yellow_files --green-folder {tmp}/green_files": 2,
    }
    for i, (command, expected_count) in enumerate(expected_counts.items()):
        tripmill(f"{command} --table {{ns}}.out{i} --checkpoint {{tmp}}/progress{i}")
        assert count(f"out{i}") == expected_count, command


def test_report_accepts_settings_and_writes_to_table(spark, namespace, tripmill):
    tripmill(
        "report trips_on_day --data {data} --set service=green day=2024-01-10 --table {ns}.answer"
    )
    assert collect_sorted_values(spark.table(f"{namespace}.answer"), "trips") == [1]
    with pytest.raises(SystemExit, match="no setting 'colour'"):
        tripmill("report trips_on_day --data {data} --set colour=green")


def test_job_runs_by_name_in_given_namespace(spark, namespace, tripmill):
    command = "run interval_daily_report --data {data} --namespace {ns} --set services=green,fhv full_refresh="
    assert tripmill(command + "true") == 0
    assert collect_sorted_values(
        spark.table(f"{namespace}.trips_report"), "service_type"
    ) == ["green"]
    with pytest.raises(SystemExit, match="neither true nor false"):
        tripmill(command + "perhaps")
