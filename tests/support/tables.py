"""Helpers for writing test tables and comparing results as multisets of rows."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termloom.model import FAMILIES, column_type
from termloom.sources.tables import (
    CHANGE_COLUMNS,
    FILE_COLUMNS,
    LINE_COLUMNS,
    REQUEST_COLUMNS,
    SEARCH_COLUMNS,
)
from termloom.sql import get_job_statement, with_views

TABLE_COLUMNS = {
    **{family.name: family.stored_columns for family in FAMILIES},
    "delta_rows": CHANGE_COLUMNS,
    "extract_requests": REQUEST_COLUMNS,
    "search_log": SEARCH_COLUMNS,
    "release_files": FILE_COLUMNS,
    "release_lines": LINE_COLUMNS,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def add_part(data_dir, table, rows):
    """Append rows, given as dictionaries, to a table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [(c, _ARROW_TYPES[column_type(c)]) for c in TABLE_COLUMNS[table]]
    )
    filename = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / filename)


def write_data_folder(data_dir, tables):
    """Write all tables of a data folder, creating empty tables for any not provided."""
    for table in TABLE_COLUMNS:
        add_part(data_dir, table, tables.get(table, []))
    return str(data_dir)


def corrupt_files(files):
    """Deliberately corrupt a test's own files so that any job reading them fails."""
    files = list(files)
    assert files
    for file in files:
        file.write_bytes(b"damaged for the test")


def create_dataframe(spark, schema, rows):
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value.timestamp() if isinstance(value, datetime) else value


def row_multiset(rows):
    """Return the rows of a DataFrame or list as a multiset of tuples."""
    return Counter(
        map(_normalize_value, rows if isinstance(rows, list) else rows.collect())
    )


def column_values(df, column):
    """Collect a column's values in the order Spark returns them."""
    return [row[column] for row in df.select(column).collect()]


def _run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for table in TABLE_COLUMNS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(table)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def query_duckdb(data_dir, statement):
    """Run a statement in DuckDB with the shared views available and return its rows."""
    return _run_sql(data_dir, with_views(statement))[1]


def assert_same_rows(actual, expected):
    """Assert that two results are equal as multisets, within a floating-point tolerance."""
    actual = row_multiset(actual)
    expected = row_multiset(expected)

    def non_float_sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    unexpected = sorted((actual - expected).elements(), key=non_float_sort_key)
    missing = sorted((expected - actual).elements(), key=non_float_sort_key)
    assert unexpected == [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in missing
    ]


def assert_matches_sql(result_df, job, data_dir):
    """Assert that a job's result matches the output of its SQL statement in DuckDB."""
    columns, expected = _run_sql(data_dir, get_job_statement(job))
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
