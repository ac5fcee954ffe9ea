"""Helpers for comparing Spark results with DuckDB queries over the same dataset."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match in any row order. Floats use a tolerance; null is not NaN."""
    left, right = (
        _sort_table(data if isinstance(data, pa.Table) else data.toArrow())
        for data in (actual, expected)
    )
    assert list(zip(left.column_names, left.schema.types)) == list(
        zip(right.column_names, right.schema.types)
    )
    assert left.num_rows == right.num_rows
    for name in left.column_names:
        if pa.types.is_floating(left[name].type):
            assert (
                left[name].is_null().equals(right[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                left[name].to_numpy(), right[name].to_numpy(), 1e-9, 1e-8, err_msg=name
            )
        else:
            assert left[name].equals(right[name]), f"values differ in {name}"


def _sort_table(table: pa.Table) -> pa.Table:
    columns = [_normalize_type(column) for column in table.columns]
    exact_columns = [
        column
        for column in columns
        if not (pa.types.is_floating(column.type) or pa.types.is_list(column.type))
    ]
    sort_keys = exact_columns + [
        column for column in columns if pa.types.is_floating(column.type)
    ]
    key_names = [str(index) for index in range(len(sort_keys))]
    sort_indices = pc.sort_indices(
        pa.table(sort_keys, key_names), [(name, "ascending") for name in key_names]
    )
    return pa.table(columns, table.column_names).take(sort_indices)


def _normalize_type(column: pa.ChunkedArray) -> pa.ChunkedArray:
    """Normalize type metadata that differs between Spark and DuckDB: time zone name and list element nullability."""
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us", "UTC"))
    return (
        column.cast(pa.list_(column.type.value_type))
        if pa.types.is_list(column.type)
        else column
    )
