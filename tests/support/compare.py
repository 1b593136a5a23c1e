"""Helpers for comparing results and running reference SQL in DuckDB."""

import math
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support.odd_tables import SCHEMAS


def make_df(spark, columns, rows):
    """Create a DataFrame from tuples and a whitespace-separated string of column names."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return from_arrow(spark, pa.Table.from_pylist(records))


def from_arrow(spark, table):
    """Convert an Arrow table to a DataFrame, using TIMESTAMP_NTZ to match the warehouse tables."""
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def collect_rows(df):
    """Collect a DataFrame's rows as tuples."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def read_stored_rows(tables_dir, table_name):
    """Read a Parquet table's rows as dictionaries without using Spark."""
    return pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pylist()


def assert_same_rows(df, expected):
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual = sorted(collect_rows(df), key=_exact_values)
    expected = sorted(map(tuple, expected), key=_exact_values)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but expected {len(expected)}"


def assert_matches_sql(df, sql, tables_dir):
    """Assert that the DataFrame's columns and rows match DuckDB's result for the query."""
    with connect_duckdb(tables_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == list(expected.columns)
        assert_same_rows(df, expected.fetchall())


def connect_duckdb(tables_dir):
    """Open an in-memory DuckDB connection with the directory's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'")
    return connection


@contextmanager
def spark_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _exact_values(row):
    return [repr(value) for value in row if not isinstance(value, float)]


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
