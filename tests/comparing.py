"""Helpers for comparing Spark results with DuckDB reference results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from curbline.queries import inputs
from curbline.queries.statements import load_statement

INPUTS = (
    inputs.MONTH,
    inputs.NEXT_MONTH,
    inputs.EARLIER_LOAD,
    inputs.FEED,
    inputs.BATCH_MANIFESTS,
    inputs.ZONES,
    inputs.CODES,
)


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input present in ``folder``."""
    connection = duckdb.connect()
    for name in INPUTS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def run_reference_query(name: str, folder: Path) -> pa.Table:
    return connect_duckdb(folder).sql(load_statement(name)).to_arrow_table()


def to_sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows in a deterministic order, with nulls and NaNs last."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.sort_by([(field.name, "ascending") for field in fields_floats_last])
    return list(zip(*(values.to_pylist() for values in table.columns)))


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values in ascending order, nulls last."""
    return [value for (value,) in to_sorted_rows(df.select(name))]


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_tables_equal(actual: pa.Table | DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and small floating-point errors."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual_table.num_rows == expected.num_rows
    for row, expected_row in zip(
        to_sorted_rows(actual_table), to_sorted_rows(expected)
    ):
        assert row == expected_row or all(map(_is_close, row, expected_row)), (
            row,
            expected_row,
        )


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    return a == b
