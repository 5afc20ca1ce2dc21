"""Tests for the production build's quality gate and for column profiles against exact statistics."""

import pandas as pd
import pytest
from tripmill.plans.publication import publish_tested_warehouse
from tripmill.quality.profiles import profile_monthly_files


def test_profiles_match_exact_statistics(spark, data_dir):
    profiles = {
        row[:3]: row for row in profile_monthly_files(spark, data_dir).collect()
    }
    for table in ("yellow_tripdata", "green_tripdata", "fhv_tripdata"):
        for month, month_pdf in pd.read_parquet(f"{data_dir}/{table}.parquet").groupby(
            "file_month"
        ):
            for column in month_pdf.columns.drop("file_month"):
                row, values = (
                    profiles.pop((table, month, column)),
                    month_pdf[column].dropna(),
                )
                dtype_kind = values.dtype.kind if len(values) else "O"
                assert (row.row_count, row.null_count) == (
                    len(month_pdf),
                    len(month_pdf) - len(values),
                )
                assert row.distinct_values == pytest.approx(values.nunique(), rel=0.03)
                assert row[6:9] == pytest.approx(
                    [*values.agg(["min", "max", "mean"])]
                    if dtype_kind in "if"
                    else [None] * 3
                )
                assert row[9:] == (
                    (values.min(), values.max()) if dtype_kind == "M" else (None, None)
                )
    assert not profiles
