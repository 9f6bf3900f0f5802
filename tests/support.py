"""Test helpers for comparing Spark and DuckDB results over the same Parquet files and collecting executor metrics."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@contextmanager
def configured(spark, conf):
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def work_done(spark):
    """Yield a dict of read, write and shuffle metrics for the block's tasks. Values are valid only after the block exits."""
    registry = (
        spark._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
        .metricRegistry()
    )
    metric_names = (
        "recordsRead",
        "recordsWritten",
        "shuffleRecordsWritten",
        "shuffleBytesWritten",
    )
    metrics = {name: -registry.counter(name).getCount() for name in metric_names}
    yield metrics
    for name in metric_names:
        metrics[name] += registry.counter(name).getCount()


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "**/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(
    result: pa.Table, connection: duckdb.DuckDBPyConnection, statement: str
) -> None:
    """Assert that `result` has the same columns, types and rows as the SQL statement's output, ignoring row order."""
    expected = connection.sql(statement).to_arrow_table()
    assert _describe_columns(result) == _describe_columns(
        expected
    ), f"{_describe_columns(result)} != {_describe_columns(expected)}"
    actual_rows = _rows(result)
    expected_rows = _rows(expected)
    unexpected = sorted(actual_rows - expected_rows, key=str)
    missing = sorted(expected_rows - actual_rows, key=str)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected: {unexpected[:2]}; {len(missing)} missing: {missing[:2]}"


def _describe_columns(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _rows(table: pa.Table) -> Counter:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return Counter(zip(*(column.to_pylist() for column in columns)))
