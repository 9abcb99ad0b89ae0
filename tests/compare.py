"""Helpers for running reference SQL in DuckDB and comparing Spark results against it."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from airtally.sources.archive import TABLE_SCHEMAS
from airtally.sql import with_shared_relations


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(query).to_arrow_table()


def expected_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a query that uses the shared SQL relations and return its sorted rows."""
    return collect_sorted_rows(run_sql(with_shared_relations(query), data_dir))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps as naive UTC datetimes."""
    table = _to_normalized_arrow(result)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_results_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual_table = _to_normalized_arrow(actual)
    assert actual_table.schema == _to_normalized_arrow(expected).schema
    actual_sorted = collect_sorted_rows(actual_table)
    expected_sorted = collect_sorted_rows(expected)
    assert len(actual_sorted) == len(expected_sorted)
    for actual_row, expected_row in zip(actual_sorted, expected_sorted):
        assert actual_row == expected_row or actual_row == approx_row(expected_row)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def approx_row(row: tuple) -> tuple:
    """Wrap the row's floats in ``pytest.approx`` to tolerate rounding errors."""
    return tuple(
        pytest.approx(value, rel=1e-9, abs=0) if isinstance(value, float) else value
        for value in row
    )


def _to_normalized_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))
