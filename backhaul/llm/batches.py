"""Running NumPy and Arrow code over a DataFrame in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BATCH_BYTES = 2**20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchFunction = Callable[[pa.RecordBatch], Mapping[str, object]]
PartitionFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[Mapping[str, object]]]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to BATCH_BYTES, unless it has a limit of its own.

    Working on a text takes many times its size, and Spark's default batch holds 10,000 documents.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, MAX_BATCH_BYTES)


def map_batches(rows: DataFrame, function: BatchFunction, schema: str) -> DataFrame:
    """Apply a function from a batch of rows to the columns of `schema`."""
    return _map_in_arrow(rows, function, schema, iter)


def map_groups(
    rows: DataFrame,
    key: str,
    function: BatchFunction,
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Like `map_batches`, but a batch holds whole groups of an integer key, each sorted by `order`.

    The caller bounds the groups. Many small ones share a call, which `applyInArrow` would make one by one.
    """
    grouped = rows.repartition(key).sortWithinPartitions(key, *order)
    return _map_in_arrow(
        grouped, function, schema, lambda batches: _rebatch_by_group(batches, key)
    )


def map_partitions(
    rows: DataFrame, function: PartitionFunction, schema: str
) -> DataFrame:
    """Apply a generator to all batches of a task, for work that spans them. Columns that it leaves out are null."""
    limit_arrow_batch_size(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batch for batch in batches if batch.num_rows):
            length = len(next(iter(columns.values())))
            missing = {
                field.name: pa.nulls(length, field.type)
                for field in arrow_schema
                if field.name not in columns
            }
            yield pa.RecordBatch.from_pydict({**columns, **missing}, arrow_schema)

    run.__name__ = getattr(function, "func", function).__name__
    return rows.mapInArrow(run, schema)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1], [True])))


def to_list_array(parts: Sequence[np.ndarray]) -> pa.ListArray:
    """One Arrow list per array."""
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, parts)]), np.concatenate(parts)
    )


def _map_in_arrow(
    rows: DataFrame,
    function: BatchFunction,
    schema: str,
    recut: Callable[[Iterable], Iterator],
) -> DataFrame:
    limit_arrow_batch_size(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in recut(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(function(batch), arrow_schema)

    run.__name__ = getattr(function, "func", function).__name__
    return rows.mapInArrow(run, schema)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if last_start := find_run_boundaries(batch[key].to_numpy())[-2]:
            yield pa.concat_batches([*held, batch.slice(0, last_start)])
            held = []
        held.append(batch.slice(last_start))
    if held:
        yield pa.concat_batches(held)
