"""Skew-tolerant ranking, join and merge operators, for data where one key may hold a third of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from backhaul.operators.sieve import BloomFilter
from backhaul.runtime import materialize

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 * 2**20
_SPREAD_BYTES_PER_CORE = 2 * 2**20


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key in the given sort order.

    Spark applies this limit within each input partition before the shuffle, so a hot key sends only
    `n` rows per partition to its task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter(f"_rank <= {n:d}").drop("_rank")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join a possibly skewed DataFrame to a lookup table. Null join keys never match.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits skewed
    partitions of `df` across tasks. Splitting requires both sides to come directly from a shuffle, which
    is not the case for a table just grouped by the same keys. Packing the join keys into a single struct
    forces that shuffle.
    """
    key_struct = struct(*keys)
    join_key = when(
        expr(" AND ".join(f"{key} IS NOT NULL" for key in keys)), key_struct
    )
    lookup_df = lookup_df.withColumn("_key", key_struct).drop(*keys)
    return df.withColumn("_key", join_key).join(lookup_df, "_key", how).drop("_key")


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    rows_per_copy: int = 1000,
) -> DataFrame:
    """Run an inner `lookup_join` with salted keys, for wide lookup rows that match many narrow rows.

    The skew is in the join output, which AQE cannot detect. Rows are therefore counted per key first,
    and a hot key's lookup row is replicated once per `rows_per_copy` rows.
    """
    hot_keys = (
        df.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_copy).alias("_copies"))
        .filter("_copies > 1")
    )
    if hot_keys.isEmpty():
        return lookup_join(df, lookup_df, keys, "inner")
    hot_keys = with_join_hint(materialize(hot_keys))
    num_salts = coalesce("_copies", lit(1))
    salted = lookup_join(df, hot_keys, keys).withColumn(
        "_salt", pmod(xxhash64(id_column), num_salts)
    )
    replicated = lookup_join(lookup_df, hot_keys, keys).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return lookup_join(
        salted.drop("_copies"), replicated.drop("_copies"), [*keys, "_salt"], "inner"
    ).drop("_salt")


def prefilter_by_keys(
    df: DataFrame, wanted: DataFrame, key: Column | str, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose key may be in `wanted`, or with "left_anti", rows whose key is definitely absent.

    `wanted` may be expensive to compute, as it is not counted first. With very many keys the `BloomFilter`
    then yields more false positives, but never false negatives.
    """
    bloom_filter = BloomFilter.of(wanted, key)
    return bloom_filter.held_back(df) if how == "left_anti" else bloom_filter.passed(df)


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Check whether a materialized DataFrame is small enough to broadcast.

    A single task scans it and stops once the row limit is exceeded. Spark's own estimate uses file size,
    which is misleading here: a snapshot repeated across a million cases compresses to almost nothing.
    """
    row_sizes = (
        df.select(estimate_row_bytes(df).alias("size"))
        .coalesce(1)
        .limit(BROADCAST_ROWS + 1)
    )
    row_count, total_bytes = row_sizes.agg(count("*"), F.sum("size")).collect()[0]
    return row_count <= BROADCAST_ROWS and (total_bytes or 0) <= max_bytes


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    return expr(
        " + ".join(
            _size_estimate_sql(f"`{field.name}`", field.dataType) for field in df.schema
        )
    )


def with_join_hint(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast join if the materialized DataFrame is small enough, and a sort-merge join otherwise."""
    return broadcast(df) if fits_broadcast(df, max_bytes) else df.hint("merge")


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan that is too small to use all cores. Use before work that costs more than a shuffle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming:
        return df
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df.repartition(num_cores, key)
        if size_bytes < num_cores * _SPREAD_BYTES_PER_CORE
        else df
    )


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, no matter how many downstream filters reference it.

    Predicate pushdown inlines a projected column's expression into each filter, which would reparse a
    document for every predicate. Filters on a generator's output are not pushed down.
    """
    return df.withColumn(name, explode(array(value)))


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Assign zero-based row numbers in a total order without shuffling to a single partition.

    Rows are range-partitioned on the full sort key and numbered within each partition. Only one count
    per partition is collected to compute the offsets. The checkpoint fixes the sampled range boundaries.
    """
    partitioned = materialize(
        df.orderBy(*order).withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy("_range").agg(
        count("*").alias("size"), F.min("_id").alias("first_id")
    )
    offsets, rows_before = {}, 0
    for partition_id, row_count, first_id in sorted(partition_stats.collect()):
        offsets[partition_id] = rows_before - first_id
        rows_before += row_count
    offset_array = lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    return partitioned.withColumn(name, col("_id") + get(offset_array, "_range")).drop(
        "_range", "_id"
    )


def with_running_max(
    df: DataFrame, key: str, order: str, values: Mapping[str, Column]
) -> DataFrame:
    """Add the running maximum of each value per key, excluding the current row.

    To avoid sending a whole key to one task, rows are range-partitioned on key and order and scanned within
    each partition. Only one row per key and partition is carried over to later partitions. The checkpoint
    fixes the sampled range boundaries.
    """
    partitioned = df.withColumns(dict(values)).repartitionByRange(key, order)
    checkpointed = materialize(partitioned.withColumn("_range", spark_partition_id()))
    local_window = (
        Window.partitionBy(key, "_range")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    global_window = (
        Window.partitionBy(key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_max = checkpointed.groupBy(key, "_range").agg(
        *[F.max(name).alias(name) for name in values]
    )
    prior_max = partition_max.select(
        key,
        "_range",
        *[F.max(name).over(global_window).alias(f"_{name}") for name in values],
    )
    running_max = {
        name: greatest(F.max(name).over(local_window), f"_{name}") for name in values
    }
    return (
        checkpointed.join(prior_max, [key, "_range"])
        .withColumns(running_max)
        .select(*df.columns, *values)
    )


def take_first_rows(
    df: DataFrame, order: Sequence[Column | str], limit: int | None
) -> DataFrame:
    """Return the first `limit` rows in the given order, or all rows unsorted if `limit` is None."""
    return df if limit is None else df.orderBy(*order).limit(limit)


def take_numbered_rows(
    df: DataFrame, order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows in order with a one-based queue_no. The window runs over only those rows."""
    queue_no = row_number().over(Window.orderBy(*order)).cast("bigint")
    return take_first_rows(df, order, limit).withColumn("queue_no", queue_no)


def patch_rows(stored: DataFrame, patch: DataFrame, key: str) -> DataFrame:
    """Apply a patch as an update-only merge. The patch must have at most one row per key.

    Patch values overwrite stored values, even when null. Keys missing from `stored` are ignored.
    """
    update_columns = [name for name in patch.columns if name != key]
    updates = patch.select(key, struct(*update_columns).alias("_patch"))
    is_matched = col("_patch").isNotNull()
    merged_columns = {
        name: when(is_matched, col(f"_patch.{name}")).otherwise(col(name))
        for name in update_columns
    }
    return stored.join(updates, key, "left").withColumns(merged_columns).drop("_patch")


def replace_rows(stored: DataFrame, keys: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Drop the stored rows that match `keys` and append `new_rows`."""
    return stored.join(keys, keys.columns, "left_anti").unionByName(new_rows)


def _size_estimate_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(kind, StructType):
        return " + ".join(
            _size_estimate_sql(f"{value}.`{field.name}`", field.dataType)
            for field in kind
        )
    if isinstance(kind, ArrayType):
        return f"coalesce(aggregate({value}, 8L, (total, entry) -> total + {_size_estimate_sql('entry', kind.elementType)}), 8L)"
    return (
        f"coalesce(octet_length({value}), 0) + 8L"
        if isinstance(kind, StringType | BinaryType)
        else "8L"
    )
