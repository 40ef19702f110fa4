"""Helpers for comparing Spark results with DuckDB SQL results over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlake.sources.tables import TABLE_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{source}')"
                )
        return connection.sql(statement).to_arrow_table()


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us", "UTC")
    return pa.string() if pa.types.is_large_string(data_type) else data_type


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    # Sort by float columns last so that rounding differences cannot misalign rows.
    column_order = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(columns[i].type)
    )

    def sort_key(row: tuple) -> list:
        values = (row[i] for i in column_order)
        return [(0,) if v is None else (2,) if v != v else (1, v) for v in values]

    return sorted(zip(*[column.to_pylist() for column in columns]), key=sort_key)


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (a != a and b != b)
    return a == b


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type(t) for t in actual.schema.types] == [
        _normalize_type(t) for t in expected.schema.types
    ]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row!r:.500} != {expected_row!r:.500}"
    assert actual.num_rows == expected.num_rows


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that a DataFrame matches the result of a DuckDB SQL statement."""
    assert_same_table(result_df.toArrow(), run_sql(statement, data_dir))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
