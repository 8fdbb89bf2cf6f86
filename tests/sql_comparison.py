"""Helpers for comparing Spark results against reference DuckDB queries."""

import re
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
    "array<double>": "DOUBLE[]",
}


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    return _connect(data_dir, sql).sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` matches the query's column names, types and rows, ignoring row order."""
    connection = _connect(data_dir, sql)
    expected_schema = [
        column[:2] for column in connection.sql(f"DESCRIBE {sql}").fetchall()
    ]
    assert [
        (name, _DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes
    ] == expected_schema

    actual = _sort_table(df.toArrow())
    expected = _sort_table(pa.table(connection.sql(sql)))
    assert actual.num_rows == expected.num_rows
    for name, dtype in df.dtypes:
        actual_col = actual[name]
        expected_col = expected[name]
        if dtype == "double":
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _connect(data_dir: str, sql: str):
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), [str], int
    )
    for path in Path(data_dir).glob("*.parquet"):
        if re.search(rf"\b{path.stem}\b", sql):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the non-nested columns, floats last, so rounding differences cannot misalign rows."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
