"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, TimestampNTZType

from formguide.sources import StoredTable
from formguide.sources.schemas import COLUMNS, declared_schema


def data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls and parsing ISO strings in timestamp columns."""

    def coerce_value(field, value):
        is_timestamp_string = (
            isinstance(value, str) and field.dataType == TimestampNTZType()
        )
        return datetime.fromisoformat(value) if is_timestamp_string else value

    records = [
        {field.name: coerce_value(field, value) for field, value in zip(schema, row)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a DDL string or the name of a declared table."""
    struct = (
        declared_schema(schema) if schema in COLUMNS else StructType.fromDDL(schema)
    )
    return spark.createDataFrame(arrow_table(rows, struct), struct)


def tables(spark: SparkSession, **rows: Iterable[tuple]) -> dict[str, DataFrame]:
    return {name: make_df(spark, table_rows, name) for name, table_rows in rows.items()}


def run_sql(sql: str, source: str | Mapping[str, DataFrame]) -> pa.Table:
    """Run DuckDB SQL against a directory of Parquet tables or a mapping of DataFrames."""
    with duckdb.connect() as conn:
        if isinstance(source, Mapping):
            for name, df in source.items():
                conn.register(name, df.toArrow())
        else:
            for name in COLUMNS:
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{source}/{name}.parquet'"
                )
        return pa.table(conn.sql(sql))


def rows_of(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return all rows as tuples, sorted so that small floating-point differences do not affect the order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value + 1e-7 * math.pi:.5f}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right and type(left) is type(right)

    actual = rows_of(actual)
    expected = rows_of(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    actual: DataFrame, sql: str, source: str | Mapping[str, DataFrame]
) -> None:
    expected = run_sql(sql, source)
    assert (
        actual.columns == expected.column_names
    ), f"got {actual.columns}, expected {expected.column_names}"
    assert_same_rows(actual, expected)


@contextmanager
def crash_before_writing(table: str):
    """Simulate an interrupted job by failing every write to the named stored table."""
    original_write = StoredTable._write

    def failing_write(self, *args):
        if self.path.endswith(f"/{table}"):
            raise OSError("stopped for the test")
        original_write(self, *args)

    with patch.object(StoredTable, "_write", failing_write), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
