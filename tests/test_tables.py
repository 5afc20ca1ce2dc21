"""Tests for catalog tables, incremental writes and database tables, including recovery from partial failures."""

import uuid
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc, lit

from tests.builders import at, make_df, write_parquet
from tests.comparing import (
    get_physical_plan,
    collect_sorted_rows,
    collect_sorted_values,
)
from tripmill.filesystem import glob
from tripmill.operators.keyed import first_per_key
from tripmill.sinks import files, tables
from tripmill.sinks.compaction import compact_table
from tripmill.sinks.files import write_balanced_files
from tripmill.sinks.incremental import UNDATED_PERIOD, IncrementalTable
from tripmill.workspace import get_shared_folder

COLUMNS = "moment timestamp_ntz, k int, v string"


@pytest.fixture
def name(namespace):
    return f"{namespace}.target"


@pytest.fixture
def timed(spark):
    return lambda *rows: make_df(
        spark, COLUMNS, [(at(timestamp), key, value) for timestamp, key, value in rows]
    )


@pytest.fixture
def table(spark, name, timed):
    incremental_table = IncrementalTable(spark, name, "moment")
    incremental_table.replace(
        timed(
            ("2024-01-10 08:00", 1, "jan"),
            ("2024-02-10 08:00", None, "feb morning"),
            ("2024-02-10 12:00", 2, "feb noon"),
            ("2024-03-10 08:00", 3, "mar"),
            (None, 4, "undated"),
        )
    )
    return incremental_table


def test_replace_table_can_read_from_target(spark, name):
    tables.replace_table(spark.range(3), name)
    assert collect_sorted_values(
        tables.replace_table(spark.table(name).selectExpr("id * 2 AS twice"), name),
        "twice",
    ) == [0, 2, 4]


def test_failed_replace_preserves_existing_rows(spark, name):
    tables.replace_table(spark.range(3), name)
    with pytest.raises(PySparkException):
        tables.replace_table(spark.range(3).selectExpr("1 / id AS inverse"), name)
    assert collect_sorted_values(spark.table(name), "id") == [0, 1, 2]


def test_replace_with_same_schema_does_not_drop_table(spark, name, table, timed):
    unpartitioned_name = f"{name}_plain"
    tables.replace_table(spark.range(3), unpartitioned_name)
    for target in (name, unpartitioned_name):
        spark.sql(f"ALTER TABLE {target} SET TBLPROPERTIES (steward = 'finance')")
    assert collect_sorted_values(
        tables.replace_table(spark.range(1), unpartitioned_name), "id"
    ) == [0]
    table.replace(
        timed(("2024-02-01", 1, "kept period"), ("2025-01-01", 1, "new period"))
    )
    assert collect_sorted_values(table.read(), "v") == ["kept period", "new period"]
    for target in (name, unpartitioned_name):
        assert (
            spark.sql(f"SHOW TBLPROPERTIES {target} (steward)").first().value
            == "finance"
        )


def test_replace_does_not_delete_managed_table_files(spark, name):
    spark.range(3).write.saveAsTable(name)
    with pytest.raises(ValueError, match="managed table"):
        tables.replace_table(spark.range(1).toDF("other"), name)
    assert collect_sorted_values(spark.table(name), "id") == [0, 1, 2]


def test_replace_creates_missing_namespace(spark):
    assert (
        tables.create_empty_like(
            spark.range(3), f"new_{uuid.uuid4().hex}.target"
        ).collect()
        == []
    )


def test_append_adds_new_columns_and_keeps_existing_ones(spark, name):
    tables.append_table(make_df(spark, "a int, b string", [(1, "x")]), name)
    stored_df = tables.append_table(
        make_df(spark, "c double, A bigint", [(0.5, 2)]), name
    )
    assert stored_df.dtypes == [("a", "int"), ("b", "string"), ("c", "double")]
    assert collect_sorted_rows(stored_df) == [(1, "x", None), (2, None, 0.5)]


def test_truncate_and_insert_preserves_schema(spark, name):
    tables.replace_table(
        make_df(spark, "a int, amount decimal(18,3)", [(1, Decimal(1))]), name
    )
    stored_df = tables.truncate_and_insert(
        make_df(spark, "amount double, a bigint", [(2.25, 7)]), name
    )
    assert stored_df.dtypes == [("a", "int"), ("amount", "decimal(18,3)")]
    with pytest.raises(PySparkException):
        tables.truncate_and_insert(make_df(spark, "a bigint", [(2**40,)]), name)
    assert collect_sorted_rows(spark.table(name)) == [(7, Decimal("2.25"))]


def test_truncate_and_insert_replaces_all_partitions(spark, name):
    initial_df = make_df(
        spark, "v int, p string", [(1, "kept"), (2, "gone"), (3, None)]
    )
    tables.replace_table(initial_df, name, partition_by="p")
    expected = [(4, "kept"), (5, "new/ a=b"), (6, None)]
    stored_df = tables.truncate_and_insert(
        make_df(spark, "v bigint, p string", expected).select("p", "v"), name
    )
    assert collect_sorted_rows(
        stored_df
    ) == expected and tables.matches_table_definition(
        spark, name, initial_df.schema, "p"
    )
    assert tables.truncate_and_insert(initial_df.limit(0), name).isEmpty()


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(spark, name):
    rows = [(1, None), (1, "crowded"), (2, "single")]
    tables.replace_table(
        make_df(spark, "v int, p string", rows), name, partition_by="p"
    )
    files_before = set(
        tables.append_table(
            make_df(spark, "v int, p string", rows[:2]), name
        ).inputFiles()
    )
    columns = ("p", "files_before", "files_after")
    assert collect_sorted_rows(compact_table(spark, name), *columns) == [
        (None, 2, 1),
        ("crowded", 2, 1),
        ("single", 1, 1),
    ]
    assert collect_sorted_values(compact_table(spark, name), "files_before") == [
        1,
        1,
        1,
    ]
    assert collect_sorted_rows(spark.table(name)) == [
        rows[0],
        rows[0],
        rows[1],
        *rows[1:],
    ]
    (unchanged_file,) = files_before & set(spark.table(name).inputFiles())
    assert (
        "p=single" in unchanged_file
        and len(tables.list_unreferenced_folders(spark, name)) == 2
    )


def test_register_files_matches_glob_without_copying(spark, name, tmp_path):
    for year in (2023, 2024):
        write_parquet(tmp_path / f"trips_{year}-01.parquet", "year int", [(year,)])
    external_df = tables.register_files(spark, name, f"{tmp_path}/trips_2024-*.parquet")
    assert collect_sorted_values(external_df, "year") == [2024]
    assert external_df.inputFiles() == [(tmp_path / "trips_2024-01.parquet").as_uri()]


def test_balanced_write_overwrites_previous_output(spark, tmp_path):
    folder = tmp_path / "out"
    write_balanced_files(spark.range(100), str(folder), files=7)
    write_balanced_files(spark.range(4000).select(lit("same")), str(folder), files=4)
    assert len(list(folder.glob("*.parquet"))) == 4
    assert (
        collect_sorted_values(
            spark.read.parquet(str(folder)).groupBy("_metadata.file_path").count(),
            "count",
        )
        == [1000] * 4
    )


def test_balanced_write_avoids_shuffle_for_few_files(spark, tmp_path, monkeypatch):
    plans = []
    original_overwrite = files.overwrite_parquet

    def record_plan(df, folder):
        plans.append(get_physical_plan(df))
        original_overwrite(df, folder)

    monkeypatch.setattr(files, "overwrite_parquet", record_plan)
    scratch_pattern = f"{get_shared_folder(spark)}/tripmill_*"
    scratch_before = glob(spark, scratch_pattern)
    skewed_df = (
        spark.range(0, 3990, 1, 1)
        .union(spark.range(0, 10, 1, 10))
        .selectExpr("nullif(id % 7, 0) AS `a.b`")
    )
    write_balanced_files(skewed_df, f"{tmp_path}/out")
    written_df = spark.read.parquet(f"{tmp_path}/out")
    row_counts = collect_sorted_values(
        written_df.groupBy("_metadata.file_path").count(), "count"
    )
    assert len(row_counts) == 4 and max(row_counts) - min(row_counts) <= 2
    assert Counter(written_df.collect()) == Counter(
        skewed_df.collect()
    ) and written_df.columns == ["a.b"]
    assert len(plans) == 1 and "Exchange" not in plans[0]
    assert glob(spark, scratch_pattern) == scratch_before


@pytest.mark.parametrize(
    ("count", "wanted", "filled"), [(0, 4, 0), (2, 4, 2), (100, 1, 1), (100, 20, 20)]
)
def test_balanced_write_handles_any_row_and_file_count(
    spark, tmp_path, count, wanted, filled
):
    write_balanced_files(spark.range(0, count, 1, 1), f"{tmp_path}/out", wanted)
    written_df = spark.read.parquet(f"{tmp_path}/out")
    assert collect_sorted_values(written_df, "id") == list(range(count))
    assert written_df.select("_metadata.file_path").distinct().count() == filled


@pytest.mark.parametrize("target", ["data", "data/zones.parquet", "data/all trips"])
def test_overwrite_rejects_target_with_unrelated_or_input_files(
    spark, tmp_path, target
):
    write_parquet(tmp_path / "data" / "zones.parquet", "id int", [(1,)])
    write_parquet(tmp_path / "data" / "all trips" / "part-0.parquet", "id int", [(2,)])
    with pytest.raises(FileExistsError):
        write_balanced_files(
            spark.read.parquet(f"{tmp_path}/data/all trips"), f"{tmp_path}/{target}"
        )
    assert len(list(tmp_path.rglob("*.parquet"))) == 2


def test_merge_upserts_by_key_without_rewriting_other_partitions(table, timed):
    files_before = set(table.read().inputFiles())
    table.merge(
        timed(("2024-02-10 08:00", None, None), ("2024-05-01", 5, "may")),
        ["moment", "k"],
    )
    assert collect_sorted_values(table.read(), "v") == [
        None,
        "feb noon",
        "jan",
        "mar",
        "may",
        "undated",
    ]
    assert all(
        "period=202402" in file
        for file in files_before - set(table.read().inputFiles())
    )


def test_merge_moves_updated_row_across_partitions(table, timed):
    table.merge(timed(("2024-03-20", 1, "moved")), ["k"])
    assert collect_sorted_rows(table.read().filter("k = 1"), "v") == [("moved",)]
    assert table.periods() == {UNDATED_PERIOD, 202402, 202403}


def test_merge_adds_new_columns(table, timed):
    table.merge(
        timed(("2024-02-11", 9, "new")).withColumn("fee", lit(1.5)), ["moment", "k"]
    )
    assert collect_sorted_values(table.read(), "fee") == [None] * 5 + [1.5]


@pytest.mark.parametrize("step", range(4))
def test_merge_can_be_retried_after_failure_at_any_step(
    table, timed, stop_at_alteration, step
):
    batch_df = timed(
        ("2024-02-10 12:00", 2, "fixed"),
        ("2024-03-11", 6, "late"),
        ("2024-04-01", 1, "moved"),
    )
    with pytest.raises(stop_at_alteration(step)):
        table.merge(batch_df, ["k"])
    assert {"feb morning", "mar", "undated"} <= set(
        collect_sorted_values(table.read(), "v")
    )
    table.merge(batch_df, ["k"])
    assert collect_sorted_values(table.read(), "v") == [
        "feb morning",
        "fixed",
        "late",
        "mar",
        "moved",
        "undated",
    ]


@pytest.mark.parametrize("step", range(3))
def test_merge_best_can_be_retried_after_failure(
    table, timed, stop_at_alteration, step
):
    def keep_max_value(df):
        return first_per_key(df, ["moment"], [desc("v")])

    batch_df = timed(
        ("2024-01-10 08:00", 1, "a"),
        ("2024-03-10 08:00", 3, "z"),
        *[("2024-04-01", 5, "new")] * 2,
    )
    with pytest.raises(stop_at_alteration(step)):
        table.merge_best(batch_df, keep_max_value)
    assert table.merge_best(batch_df, keep_max_value) == {202401, 202403, 202404}
    assert collect_sorted_values(table.read(), "v") == [
        "feb morning",
        "feb noon",
        "jan",
        "new",
        "undated",
        "z",
    ]


def test_replace_window_respects_intraday_bounds(table, timed):
    batch_df = timed(
        ("2024-02-20", 7, "new"), ("2024-03-10 08:00", 8, "at the end, so outside")
    )
    for _ in range(2):
        table.replace_window(batch_df, "2024-02-10 12:00", "2024-03-10 08:00")
        assert collect_sorted_values(table.read(), "v") == [
            "feb morning",
            "jan",
            "mar",
            "new",
            "undated",
        ]


@pytest.mark.parametrize("step", range(2))
def test_replace_window_with_empty_batch_can_be_retried_after_failure(
    table, timed, stop_at_alteration, step
):
    with pytest.raises(stop_at_alteration(step)):
        table.replace_window(timed(), "2024-01-01", "2024-02-10 12:00")
    table.replace_window(timed(), "2024-01-01", "2024-02-10 12:00")
    assert collect_sorted_values(table.read(), "v") == ["feb noon", "mar", "undated"]


def test_append_does_not_restore_rows_of_dropped_partition(table, timed):
    table.replace_window(timed(), "2024-01-01", "2024-02-01")
    table.append(timed(("2024-01-20", 9, "again"), ("2024-03-20", 9, "more")))
    assert collect_sorted_values(
        table.read_window("2024-01-01", "2024-02-01"), "v"
    ) == ["again"]
    assert collect_sorted_values(table.read_window("2024-03-01", None), "v") == [
        "mar",
        "more",
    ]


def test_delete_insert_allows_duplicate_keys_and_does_not_match_null_keys(table, timed):
    table.delete_insert(
        timed(
            ("2024-01-10 08:00", 1, "a"), ("2024-01-10 08:00", 1, "b"), (None, 4, "c")
        ),
        ["moment"],
    )
    assert collect_sorted_values(table.read(), "v") == [
        "a",
        "b",
        "c",
        "feb morning",
        "feb noon",
        "mar",
        "undated",
    ]


def test_latest_time_for_populated_empty_and_missing_tables(spark, table, timed):
    assert table.latest_time() == at("2024-03-10 08:00")
    table.replace(timed())
    assert table.latest_time() is None
    assert (
        IncrementalTable(spark, f"{table.name}_absent", "moment").latest_time() is None
    )


@pytest.mark.parametrize(
    ("grain", "period"), [("year", 2024), ("day", 20240310), ("hour", 2024031002)]
)
def test_partitions_by_configured_grain(spark, name, timed, grain, period):
    table = IncrementalTable(spark, name, "moment", grain)
    table.append(timed(("2024-03-10 02:30", 1, "x")))
    assert table.periods() == {period}
    assert table.read_window("2024-03-10 02:30", "2024-03-10 02:31").count() == 1


def test_list_unreferenced_folders_returns_only_superseded_folders(spark, table, timed):
    assert tables.list_unreferenced_folders(spark, table.name) == []
    table.replace_periods(timed(("2024-02-01", 1, "new")))
    (folder,) = tables.list_unreferenced_folders(spark, table.name)
    assert folder.endswith("/period=202402")
    assert not any(
        folder.partition("/load-")[2] in file for file in table.read().inputFiles()
    )
    tables.replace_table(spark.range(1), table.name)
    assert len(tables.list_unreferenced_folders(spark, table.name)) == 2
