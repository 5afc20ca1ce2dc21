"""Helpers for comparing Spark results with DuckDB and inspecting Spark query plans."""

import os

import duckdb
import numpy as np
import pyarrow as pa

from tripmill.sources.dataset import SCHEMAS, table_path


def run_duckdb_sql(sql, data_dir):
    """Run DuckDB SQL with the tables of a raw dataset registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        if os.path.exists(path := table_path(data_dir, name)):
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
    return pa.table(connection.sql(sql))


def assert_matches_sql(df, sql, data_dir):
    """Assert that column names, order, types and rows match, ignoring row order and rounding error in doubles."""
    actual = df.toArrow()
    expected = run_duckdb_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_float64(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], field.name


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_values(df, column):
    return [value for (value,) in collect_sorted_rows(df, column)]


def get_physical_plan(df):
    """Return the physical plan as untruncated text."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
