"""Order-insensitive comparison of query results, with a tolerance for floating-point sums."""

import math

import duckdb

from marketlake.queries.snapshot import TABLES


def run_sql(sql, snapshot_dir):
    """Run a DuckDB query against a snapshot and return its column names and rows."""
    connection = duckdb.connect()
    for table_name in TABLES:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{snapshot_dir}/{table_name}.parquet'"
        )
    result = connection.sql(sql)
    return result.columns, result.fetchall()


def rows_of(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _row_sort_key(row):
    exact_values = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    rounded_floats = [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]
    return [value is None for value in row], exact_values, rounded_floats


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right
