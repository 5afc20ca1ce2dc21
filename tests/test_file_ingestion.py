"""Tests for file ingestion, using synthetic files that include deliberately malformed lines."""

import pytest
from pyspark.errors import PySparkException

from tests.builders import at, make_raw_df, write_lines, write_parquet
from tests.comparing import collect_sorted_rows, collect_sorted_values
from tripmill.ingestion import landed_lines
from tripmill.ingestion.file_loader import load_trip_files
from tripmill.plans.dimensions import load_zone_dimension


@pytest.fixture
def load(spark, namespace, tmp_path):
    def load_files(*patterns):
        paths = [f"{tmp_path}/{pattern}" for pattern in patterns]
        load_trip_files(
            spark,
            paths,
            f"{namespace}.trips",
            f"{namespace}.aside",
            "id bigint, fare double, flag string",
        )
        return spark.table(f"{namespace}.trips")

    return load_files


def test_columns_are_matched_by_name_in_every_format(load, tmp_path):
    write_lines(tmp_path / "t a[1].csv", "\ufeffID,Fare,unlisted", '1.0,"2.5",x', "")
    write_lines(tmp_path / "t_b.CSV.GZ", "flag,id\r", '"a,""b",2\r', '"",3\r')
    write_lines(tmp_path / "t_header_only.csv", "id")
    write_lines(tmp_path / "t_nothing.csv.gz")
    write_parquet(tmp_path / "t_c.parquet", "FARE float, id int", [(0.5, 4)])
    assert collect_sorted_rows(load("t[ _]*")) == [
        (1, 2.5, None),
        (2, None, 'a,"b'),
        (3, None, None),
        (4, 0.5, None),
    ]


def test_malformed_lines_are_quarantined_with_file_name(
    spark, namespace, load, tmp_path
):
    write_lines(
        tmp_path / "a.csv",
        "id,fare,note",
        "1,2,#ERR",
        "2,3",
        "3,4,x,y",
        "4.5,5,x",
        "#ERR,6,x",
    )
    assert collect_sorted_values(load("a.csv"), "id") == [1]
    quarantine_df = spark.table(f"{namespace}.aside")
    assert collect_sorted_rows(quarantine_df, "line", "reason") == [
        ("#ERR,6,x", "wrong type in id"),
        ("2,3", "wrong number of fields"),
        ("3,4,x,y", "wrong number of fields"),
        ("4.5,5,x", "wrong type in id"),
    ]
    assert all(
        name.endswith("/a.csv")
        for name in collect_sorted_values(quarantine_df, "file_name")
    )


def test_whitespace_lines_and_repeated_headers_are_quarantined_on_every_read(
    spark, namespace, load, tmp_path
):
    write_lines(tmp_path / "a.csv", "id,fare", "1,2", "  ", "", "id,fare", "3,4")
    write_lines(tmp_path / "b.csv", "id,fare", "5,6")
    assert collect_sorted_values(load("*.csv", "a.csv"), "id") == [1, 1, 3, 3, 5]
    expected = [("  ", "wrong number of fields")] * 2 + [
        ("id,fare", "repeated header")
    ] * 2
    assert (
        collect_sorted_rows(spark.table(f"{namespace}.aside"), "line", "reason")
        == expected
    )


def test_file_is_appended_once_per_matching_pattern_per_run(load, tmp_path):
    write_lines(tmp_path / "a.csv", "id", "1")
    write_parquet(tmp_path / "a.parquet", "id bigint", [(2,)])
    assert collect_sorted_values(
        load("a.*", "*.csv", "*.parquet", "absent_*.csv"), "id"
    ) == [1, 1, 2, 2]
    assert collect_sorted_values(load("a.csv"), "id") == [1, 1, 1, 2, 2]


def test_unknown_extension_or_no_match_fails_before_writing(
    spark, namespace, load, tmp_path
):
    write_lines(tmp_path / "a.csv", "id", "1")
    write_lines(tmp_path / "a.csv.bak", "id", "1")
    with pytest.raises(ValueError, match="a.csv.bak"):
        load("a.*")
    with pytest.raises(FileNotFoundError):
        load("absent_*.csv", "absent.parquet")
    assert not spark.catalog.tableExists(f"{namespace}.trips")


EXPECTED_CONVERTED_ROWS = [
    ("2020-01", 1, at("2020-01-05 10:00"), 20000000.5, None),
    ("2020-01", 2, None, None, 1.75),
    ("2020-02", None, None, None, None),
    ("2020-02", 3, None, 7.0, None),
]


def test_timezone_aware_parquet_timestamps_load_as_utc(spark, namespace, tmp_path):
    write_parquet(
        tmp_path / "a.parquet",
        "moment timestamp",
        [(at("2024-01-10 10:00:00.000001+00:00"),)],
    )
    load_trip_files(
        spark,
        [f"{tmp_path}/a.parquet"],
        f"{namespace}.t",
        f"{namespace}.aside",
        "moment timestamp_ntz",
    )
    assert collect_sorted_values(spark.table(f"{namespace}.t"), "moment") == [
        at("2024-01-10 10:00:00.000001")
    ]


def test_zone_dimension_from_csv_reports_duplicate_key(spark, namespace, tmp_path):
    lines = [
        '"LocationID","Zone","Borough","service_zone"',
        '1,"Høj, ""Old""",N/A,""',
        "1,, x ,y",
    ]
    write_lines(tmp_path / "zones.csv", *lines)
    report = load_zone_dimension(
        spark, f"{tmp_path}/zones.csv", f"{namespace}.dim_zones"
    )
    assert collect_sorted_rows(spark.table(f"{namespace}.dim_zones")) == [
        (1, " x ", None, "y"),
        (1, "N/A", 'Høj, "Old"', ""),
    ]
    assert collect_sorted_rows(report.results, "check_name", "passed") == [
        ("not_null", True),
        ("unique", False),
    ]


@pytest.fixture
def lines(spark):
    rows = [
        (1, "a.csv", "Total_Amounts,VendorID", '"9.5",1.0'),
        (2, "a.csv", "Total_Amounts,VendorID", ",2.5"),
        (3, "a.csv", "Total_Amounts,VendorID", "too,many,fields"),
        (4, "b.csv", "Total_Amounts,Total_Amount", "1, 2"),
        (5, "c.csv", "only", None),
        (6, "d.csv", "only", ""),
    ]
    return make_raw_df(spark, "trip_csv_lines", rows)


def test_alias_mapped_to_canonical_column_is_not_passed_through(lines):
    canonical_df = landed_lines.canonicalize_lines(
        lines, pass_through=["total_amounts"]
    )
    assert collect_sorted_rows(
        canonical_df, "line_id", "vendor_id", "total_amount", "total_amounts"
    ) == [
        (1, "1.0", "9.5", None),
        (2, "2.5", None, None),
        (4, None, " 2", "1"),
    ]


def test_type_inference_includes_files_without_data(lines):
    assert collect_sorted_rows(landed_lines.infer_column_types(lines)) == [
        ("a.csv", 1, "Total_Amounts", "double", 1),
        ("a.csv", 2, "VendorID", "double", 2),
        ("b.csv", 1, "Total_Amounts", "bigint", 1),
        ("b.csv", 2, "Total_Amount", "string", 1),
        ("c.csv", 1, "only", "string", 0),
        ("d.csv", 1, "only", "string", 0),
    ]


def test_cast_lines_reports_failures_or_raises_in_strict_mode(lines):
    schema_ddl = "vendorid bigint, total_amount double"
    typed_df = landed_lines.cast_lines(lines, schema_ddl)
    assert collect_sorted_rows(typed_df, "line_id", "vendorid", "total_amount") == [
        (1, 1, None),
        (2, None, None),
        (4, None, None),
    ]
    assert collect_sorted_rows(landed_lines.explode_cast_failures(typed_df)) == [
        (2, "vendorid", "a.csv", "bigint", "2.5"),
        (4, "total_amount", "b.csv", "double", " 2"),
    ]
    with pytest.raises(PySparkException, match="cannot convert"):
        landed_lines.cast_lines(lines, schema_ddl, strict=True).collect()
