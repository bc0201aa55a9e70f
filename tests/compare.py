"""Helpers to compare a job's result with its reference SQL query, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cytoloom.definitions import get_job_sql
from cytoloom.schema import TABLE_SCHEMAS


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, job_name: str, data_dir) -> None:
    assert_same_rows(result_df.toArrow(), run_sql(data_dir, get_job_sql(job_name)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing a float tolerance."""
    actual = _canonicalise(actual)
    expected = _canonicalise(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for field in expected.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-10, err_msg=field.name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def _canonicalise(table: pa.Table) -> pa.Table:
    """Normalise column types, then sort by non-float scalar columns followed by rounded floats."""
    columns, exact_keys, float_keys = {}, [], []
    for name, column in zip(table.schema.names, table.columns):
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us", "UTC"))
        if pa.types.is_list(column.type):
            column = column.cast(pa.list_(column.type.value_type))
        elif pa.types.is_floating(column.type):
            float_keys.append(
                pa.array(column.to_numpy().round(8), mask=column.is_null().to_numpy())
            )
        else:
            exact_keys.append(column)
        columns[name] = column
    sort_keys = pa.table({str(i): key for i, key in enumerate(exact_keys + float_keys)})
    indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.schema.names]
    )
    return pa.table(columns).take(indices)
