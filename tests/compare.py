"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

from __future__ import annotations

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order, JSON formatting and float rounding."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_cols = [
        f.name
        for f in table.schema
        if f.type != pa.float64() and f.name != "raw_payload"
    ]
    table = table.sort_by([(name, "ascending") for name in sort_cols])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-8)
    if found != wanted and all(
        isinstance(v, str) and v.startswith("{") for v in (found, wanted)
    ):
        return json.loads(found) == json.loads(wanted)
    return found == wanted


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()
