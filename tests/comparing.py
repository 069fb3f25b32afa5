"""Helpers for comparing DataFrames with each other and with DuckDB query results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastegrid.sources.schemas import TABLE_SCHEMAS

TOLERANCE = 1e-9


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_rows(result, run_sql(data_dir, sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the schemas and rows match, ignoring row order and comparing floats within a tolerance."""
    actual = _canonicalize_table(actual)
    expected = _canonicalize_table(expected)
    assert actual.schema == expected.schema
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for name in actual.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} has nulls in other rows"
        if _is_floating_type(actual_col.type):
            np.testing.assert_allclose(
                _to_flat_array(actual_col),
                _to_flat_array(expected_col),
                TOLERANCE,
                TOLERANCE,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), f"{name} differs"


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _canonicalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = table.cast(
        pa.schema([(field.name, _normalize_type(field.type)) for field in table.schema])
    )
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in sorted(scalar_fields, key=lambda f: _is_floating_type(f.type))
        ]
    )


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type


def _is_floating_type(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(
        data_type.value_type if pa.types.is_list(data_type) else data_type
    )


def _to_flat_array(values: pa.Array) -> np.ndarray:
    return (values.flatten() if pa.types.is_list(values.type) else values).to_numpy(
        zero_copy_only=False
    )
