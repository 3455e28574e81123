"""Helpers for comparing Spark results with their reference SQL and with each other."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from subledger.definitions import get_definition
from subledger.sources.schemas import RAW_SCHEMAS


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each raw table in `data_dir`."""
    connection = duckdb.connect()
    for table in RAW_SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(table)
    return connection


def run_reference_query(name: str, data_dir: Path | str) -> pa.Table:
    """Run the SQL definition of `name` in DuckDB and return the result."""
    with connect(data_dir) as connection:
        return connection.sql(get_definition(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, _format_diff(actual, expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), _format_diff(
                actual, expected
            )
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-12, err_msg=name)
        else:
            assert left.equals(right), _format_diff(actual, expected)


def format_rows(df: DataFrame, *columns: str) -> list[str]:
    """Format rows as sorted, space-separated strings to compare with hand-written expectations."""
    return sorted(
        " ".join(map(str, row)) for row in df.select(*columns or "*").collect()
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_rows(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.take(
        pc.sort_indices(table, [(field.name, "ascending") for field in sort_fields])
    )


def _format_diff(actual: pa.Table, expected: pa.Table) -> str:
    left = duckdb.from_arrow(actual)
    right = duckdb.from_arrow(expected)
    return (
        f"{actual.num_rows} rows, expected {expected.num_rows}\n"
        f"unexpected: {left.except_(right).order('ALL').limit(4).fetchall()}\n"
        f"missing: {right.except_(left).order('ALL').limit(4).fetchall()}"
    )
