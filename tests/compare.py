"""Compare Spark results with the SQL specifications, or with each other."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from walletlake.specs import build_spec_sql


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a statement in DuckDB, with the folder's Parquet files as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def run_spec(folder: str, spec_name: str) -> pa.Table:
    return run_sql(folder, build_spec_sql(spec_name))


def _normalize_types(table: pa.Table | DataFrame) -> pa.Table:
    """Normalize engine-specific schema details: time zones, nullability and list element names."""
    table = table.toArrow() if isinstance(table, DataFrame) else table

    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us")
        return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def records(table: pa.Table | DataFrame) -> list[dict]:
    """Return the rows as dictionaries, with timestamps as naive UTC datetimes."""
    return _normalize_types(table).to_pylist()


def values(table: pa.Table | DataFrame, *columns: str) -> list:
    """Return the selected columns as sorted tuples, or a single column as sorted values. Nulls sort last."""
    rows = _sorted_rows(_normalize_types(table.select(list(columns))))
    return rows if len(columns) > 1 else [value for (value,) in rows]


def values_by_key(
    table: pa.Table | DataFrame, key_column: str, value_column: str
) -> dict:
    pairs = values(table, key_column, value_column)
    assert len(dict(pairs)) == len(pairs), f"{key_column} is not unique"
    return dict(pairs)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    is_float = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)

    def sort_key(row: tuple) -> list:
        return [(row[i] is None, row[i]) for i in column_order]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
    return left == right


def assert_tables_equal(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that both tables have the same schema and rows, ignoring row order."""
    actual = _normalize_types(actual)
    expected = _normalize_types(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row}\nis not\n{expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
