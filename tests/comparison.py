"""Helpers for comparing query results regardless of row order."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cambista import schemas
from cambista.catalog import get_reference_sql
from cambista.sources.tables import table_path

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-14


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in schemas.TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def run_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(get_reference_sql(name)).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan, as `explain` would print it."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_input_table(data_dir: str, name: str) -> pa.Table:
    """Read an input table with PyArrow, bypassing Spark."""
    return pq.read_table(table_path(data_dir, name))


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a small result in deterministic order, optionally selecting only `columns`."""
    table = to_arrow_table(result)
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(zip(*values), key=_sort_key)


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match as multisets, with a float tolerance and NaN equal to NaN."""
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not _values_equal(actual_row, expected_row)
    ]
    assert not mismatches[:3], f"{len(actual)} rows against {len(expected)} expected"
    assert len(actual) == len(expected)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the schemas and rows match, comparing rows as in `assert_rows_equal`."""
    actual, expected = to_arrow_table(actual), to_arrow_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    actual, expected = _flatten_and_sort(actual), _flatten_and_sort(expected)
    for name in actual.column_names:
        mismatch_indices = np.flatnonzero(
            ~_compare_elementwise(actual[name], expected[name])
        )[:3]
        actual_rows, expected_rows = (
            table.take(mismatch_indices).to_pylist() for table in (actual, expected)
        )
        assert not actual_rows, f"{name} differs: {actual_rows} against {expected_rows}"


def _flatten_and_sort(table: pa.Table) -> pa.Table:
    while any(pa.types.is_struct(field.type) for field in table.schema):
        table = table.flatten()
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _compare_elementwise(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    nulls_match = pc.equal(left.is_null(), right.is_null()).to_numpy()
    if pa.types.is_floating(left.type):
        tolerances = RELATIVE_TOLERANCE, ABSOLUTE_TOLERANCE
        return nulls_match & np.isclose(
            left.to_numpy(), right.to_numpy(), *tolerances, True
        )
    return nulls_match & pc.equal(left, right).fill_null(True).to_numpy()


def _values_equal(left, right) -> bool:
    if left == right:
        return True
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return _values_equal(tuple(left.values()), tuple(right.values()))
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return False


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding errors don't reorder rows."""
    exact_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        (position, math.isnan(value), 0 if math.isnan(value) else value)
        for position, value in enumerate(row)
        if isinstance(value, float)
    ]
    return exact_keys, float_keys
