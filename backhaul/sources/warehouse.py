"""A directory of plain partitioned Parquet tables through which jobs exchange data."""

from __future__ import annotations

import re
import secrets
from collections.abc import Collection, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from backhaul.operators.keys import KeySet
from backhaul.operators.relational import fits_broadcast, patch_rows, replace_rows
from backhaul.runtime import (
    java_paths_to_strings,
    resolve_hadoop_path,
    new_scratch_path,
    stage,
)
from backhaul.sources.tables import (
    ADOPTED,
    SINGLE_PARTITION,
    SINGLE_PARTITION_VALUE,
    Table,
)

# Placeholder partition name for a table that exists only in the base directory.
IN_BASE = "base"
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"
_HIDES_BASE = "hides_base"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A bucketed partition's name ends with the bucket ID and the bucket count at write time, e.g. 3of16.
_BUCKET_PATTERN = re.compile(r"\d+of(\d+)$")


@dataclass(frozen=True)
class Warehouse:
    """Read and write the tables under `root`. Supports only one writer at a time.

    Writes use Spark's dynamic partition overwrite to rewrite only the affected partitions. Old files
    are kept until every task has succeeded, so a failed job or a lost executor leaves the data intact.

    `base` is a read-only directory with the tables' initial state. Its append-only tables are read in
    place and unioned with the rows appended under `root`. Other tables are copied to `root` on first
    write, except that one `replace_by_key` batch may be kept as a pending delta until the next write.

    Each month of cases is split into `buckets` hash buckets, so a patch reads and writes only the buckets of
    its cases. Existing rows are never rebucketed, so the count can be increased as monthly volume grows.
    """

    spark: SparkSession
    root: str
    base: str | None = None
    buckets: int = 16

    def __post_init__(self) -> None:
        if self.base is not None and not self._exists(self.base):
            raise FileNotFoundError(f"the base folder {self.base} does not exist")

    @classmethod
    def trial(cls, spark: SparkSession, base: str | None = None) -> Warehouse:
        """Create a scratch warehouse in the checkpoint directory, to run jobs without modifying the base."""
        return cls(spark, new_scratch_path(spark, "warehouse"), base, buckets=1)

    def adopt(self, source_dir: str) -> list[Table]:
        """Import tables using this warehouse's partitioning and return them. Tables already in `root` are skipped."""
        missing = [
            table
            for table in ADOPTED
            if self._exists(table.path(source_dir)) and not self.holds(table)
        ]
        for table in missing:
            self.append(table, table.read(self.spark, source_dir))
        return missing

    def has(self, table: Table) -> bool:
        """Return whether the table exists under `root` or `base`."""
        return self.holds(table) or self._in_base(table)

    def holds(self, table: Table) -> bool:
        """Return whether the table exists under `root`."""
        path = table.path(self.root)
        if self._exists(f"{path}/{table.partitioning.column}=*"):
            return True
        fs, hadoop_path = resolve_hadoop_path(self.spark, path)
        if fs.isFile(hadoop_path) or self._exists(f"{path}/[^_.]*"):
            raise ValueError(
                f"{path} is not partitioned by {table.partitioning.column}; adopt it into a new folder"
            )
        return False

    def read(self, table: Table, partitions: Sequence | None = None) -> DataFrame:
        """Read a table or selected partitions. Return an empty DataFrame if the table does not exist.

        The result is bound to the current file listing, so read again after modifying the table.
        """
        df = self._stored(table)
        if partitions is not None:
            df = df.filter(col(table.partitioning.column).isin(list(partitions)))
        return df.selectExpr(*table.schema.names)

    def find(self, table: Table, keys: KeySet) -> DataFrame:
        """Look up rows by key, skipping buckets and files that cannot contain a match."""
        return self._find(table, keys).selectExpr(*table.schema.names)

    def versions(self, table: Table) -> dict[str, int]:
        """Map each partition name to a fingerprint that changes whenever its files do. Reads only file metadata."""
        if not self.has(table):
            return {}
        root_dir, partition = (
            (self.root, _partition_name(table))
            if self.holds(table)
            else (self.base, lit(IN_BASE))
        )
        reader = self.spark.read.format("binaryFile")
        files = reader.load(table.path(root_dir))
        if self._has_pending(table):
            files = files.unionByName(
                reader.load(_pending(table).path(self.root)), allowMissingColumns=True
            )
        return dict(
            files.groupBy(partition)
            .agg(bit_xor(xxhash64("path", "length", "modificationTime")))
            .collect()
        )

    def read_partitions(
        self, table: Table, names: Collection[str], output_col: str
    ) -> DataFrame:
        """Read partitions by the names `versions` returns, adding each row's partition name as `output_col`."""
        if self._only_in_base(table):
            return (
                self.read(table)
                .filter(lit(IN_BASE in names))
                .withColumn(output_col, lit(IN_BASE))
            )
        return (
            self._open(table, names)
            .withColumn(output_col, _partition_name(table))
            .select(*table.schema.names, output_col)
        )

    def latest_day(self, table: Table) -> date | None:
        """Return the date of the latest non-empty daily partition under `root`, if any. Earlier ones are not read."""
        for name in sorted(
            self._folders(table).keys() - {_NULL_PARTITION}, reverse=True
        ):
            if not self._open(table, [name]).isEmpty():
                return date.fromisoformat(name)
        return None

    def partitions_of(self, table: Table, df: DataFrame) -> list:
        """Return the distinct partition values of `df` under the table's partitioning."""
        values = (
            self._with_partition(table, df).select(table.partitioning.column).distinct()
        )
        return [value for (value,) in values.collect()]

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, filling missing schema columns with null."""
        if self._only_in_base(table):
            self._swap_in(
                table, self._stored(table).unionByName(self._conform(table, df))
            )
            return
        self._add(table, self._conform(table, df))

    def append_new(self, table: Table, df: DataFrame, key: str | list[str]) -> None:
        """Append only the rows whose key is not in the table yet, making replays idempotent.

        Looks up the incoming keys to avoid shuffling the table. `df` is evaluated more than once.
        """
        if not self.has(table):
            self.append(table, df)
            return
        existing = self.find(table, KeySet.of(df.select(key)))
        self.append(table, df.join(existing, key, "left_anti"))

    def rebuild(self, table: Table, df: DataFrame) -> int:
        """Overwrite a single-partition table and return the new row count.

        The old data stays readable until the new data is fully written.
        """
        if table.partitioning is not SINGLE_PARTITION:
            raise ValueError(
                f"{table.name} holds state; change it by partition or by key"
            )
        metrics = Observation()
        self._swap_in(
            table,
            self._conform(table, df).observe(metrics, count("*").alias("rows")),
            gather=False,
        )
        if not metrics.get["rows"]:
            self._clear(table, SINGLE_PARTITION_VALUE)
        return metrics.get["rows"]

    def rebuild_together(self, *writes: tuple[Table, DataFrame]) -> list[int]:
        """Rebuild related tables, rolling back on failure, and return their new row counts.

        Stage every DataFrame but the first, so that everything is computed before the first overwrite commits.
        If a later overwrite still fails, the earlier tables are restored. This requires backing up every table
        but the last, so pass the largest last.
        """
        row_counts = []
        with ExitStack() as rollback:
            for table, df in writes[:-1]:
                backup = (
                    stage(self.read(table)) if self.has(table) else self.read(table)
                )
                row_counts.append(self.rebuild(table, df))
                rollback.callback(self.rebuild, table, backup)
            row_counts.append(self.rebuild(*writes[-1]))
            rollback.pop_all()
        return row_counts

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`. An empty DataFrame leaves the data unchanged."""
        df = self._conform(table, df)
        if self._only_in_base(table) and table.partitioning is not SINGLE_PARTITION:
            df = replace_rows(
                self._stored(table), df.select(table.partitioning.column).distinct(), df
            )
        self._swap_in(table, df)

    def clear_partitions(self, table: Table, names: Collection[str]) -> None:
        """Truncate the named partitions."""
        for name in names and self._folders(table).keys() & names:
            self._clear(table, name)

    def replace_by_key(
        self, table: Table, keys: KeySet | DataFrame, df: DataFrame
    ) -> None:
        """Delete all rows matching the given distinct keys and insert `df`. Both inputs are evaluated more than once.

        In the common case where none of the keys exist, this is a plain append. The first batch for a base table
        avoids copying the table. The second copies it, so later batches can use bucket pruning and Bloom filters.
        """
        keys = keys if isinstance(keys, KeySet) else KeySet.of(keys)
        df = self._conform(table, df)
        if (
            keys.rows.columns == [table.lookup_key]
            and self._only_in_base(table)
            and not self._has_pending(table)
        ):
            matched_keys = stage(
                self._find(table, keys).select(table.lookup_key).distinct()
            )
            if fits_broadcast(matched_keys):
                tombstones = self._conform(table, matched_keys).withColumn(
                    _HIDES_BASE, lit(True)
                )
                self._add(
                    _pending(table),
                    df.withColumn(_HIDES_BASE, lit(False)).union(tombstones),
                    gather=False,
                )
                return
        if not self.holds(table):
            self._swap_in(table, keys.others(self._stored(table)).unionByName(df))
            if self._only_in_base(table):
                self._clear(table, _NULL_PARTITION)
            return
        affected_partitions = _collect_partition_names(table, self._find(table, keys))
        if not affected_partitions:
            self.append(table, df)
            return
        merged = keys.others(
            self._open(table, affected_partitions | _collect_partition_names(table, df))
        ).unionByName(df)
        empty_partitions = affected_partitions - _collect_partition_names(table, merged)
        self._swap_in(table, merged)
        self.clear_partitions(table, empty_partitions)

    def remove(self, table: Table, keys: KeySet | DataFrame) -> None:
        """Delete all rows matching the given distinct keys."""
        self.replace_by_key(table, keys, self._empty(table))

    def update(self, table: Table, key: str, *patches: DataFrame) -> None:
        """Apply update-only patches, in order, in one write. Patches are evaluated more than once, so stage them.

        A patch must not modify the column that the table's partitions are derived from. Small patches are
        broadcast and applied file by file, without a shuffle.
        """
        if not self._in_base(table) and all(
            set(patch.columns) <= {key, *table.correctable} for patch in patches
        ):
            table = replace(table, append_only=False)
        broadcastable = [fits_broadcast(patch) for patch in patches]
        in_root = self.holds(table)
        patches = [
            patch.to(StructType([table.schema[name] for name in patch.columns]))
            for patch in patches
        ]
        if in_root:
            keys = KeySet.of(
                reduce(DataFrame.union, [patch.select(key) for patch in patches])
            )
            affected_partitions = _collect_partition_names(
                table, self._find(table, keys)
            )
            if not affected_partitions:
                return
        df = self._open(table, affected_partitions) if in_root else self._stored(table)
        for patch, can_broadcast in zip(patches, broadcastable):
            df = patch_rows(
                df, patch.hint("broadcast" if can_broadcast else "merge"), key
            )
        self._swap_in(table, df, gather=not (in_root and all(broadcastable)))

    def _find(self, table: Table, keys: KeySet) -> DataFrame:
        """Look up rows by key, including the partition column. Unbucketed partitions may contain any key."""
        bucket_key = table.partitioning.bucket_key
        if bucket_key in keys.rows.columns and self.holds(table):
            bucket_matches = {
                name: _BUCKET_PATTERN.search(name) for name in self._folders(table)
            }
            bucket_counts = {
                int(match[1]) for match in bucket_matches.values() if match
            }
            # With several keys per bucket, pruning would skip almost no buckets.
            if keys.count < 4 * (max(bucket_counts, default=1) - 1):
                labels = keys.rows.select(
                    explode(
                        array(*[_bucket_label(bucket_key, n) for n in bucket_counts])
                    )
                )
                target_buckets = {label for (label,) in labels.collect()}
                names = [
                    name
                    for name, match in bucket_matches.items()
                    if not match or match[0] in target_buckets
                ]
                return keys.among(self._open(table, names))
        return keys.among(self._stored(table))

    def _folders(self, table: Table) -> dict[str, str]:
        """Map the name of each partition under `root` to its directory."""
        fs, pattern = resolve_hadoop_path(
            self.spark, f"{table.path(self.root)}/{table.partitioning.column}=*"
        )
        paths = self.spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            fs.globStatus(pattern)
        )
        return {
            unquote(path.rpartition("=")[2]): path
            for path in java_paths_to_strings(self.spark, paths)
        }

    def _open(self, table: Table, names: Collection[str]) -> DataFrame:
        """Read the named partitions, including the partition column, without listing files in other partitions."""
        paths = [path for name, path in self._folders(table).items() if name in names]
        empty_df = self._empty(table)
        reader = self.spark.read.schema(empty_df.schema).option(
            "basePath", table.path(self.root)
        )
        return reader.parquet(*paths) if paths else empty_df

    def _stored(self, table: Table) -> DataFrame:
        """Read the table's current rows from `root`, `base` and any pending delta, including the partition column."""
        root_df = table.scan(self.spark, self.root) if self.holds(table) else None
        if self._in_base(table) and (root_df is None or table.append_only):
            base_df = self._with_partition(table, table.read(self.spark, self.base))
            if self._has_pending(table):
                pending_df = _pending(table).scan(self.spark, self.root)
                key = table.lookup_key
                base_df = base_df.join(
                    broadcast(pending_df.filter(_HIDES_BASE).select(key)),
                    key,
                    "left_anti",
                )
                root_df = pending_df.filter(~col(_HIDES_BASE)).drop(_HIDES_BASE)
            return base_df if root_df is None else base_df.unionByName(root_df)
        return self._empty(table) if root_df is None else root_df

    def _conform(self, table: Table, df: DataFrame) -> DataFrame:
        """Conform `df` to the table's schema, matching fields by name at every level, and add the partition column."""
        return self._with_partition(table, df.to(table.schema))

    def _with_partition(self, table: Table, df: DataFrame) -> DataFrame:
        partitioning = table.partitioning
        if partitioning.derive is None:
            return df
        value = partitioning.derive()
        if partitioning.bucket_key:
            value = concat_ws(
                "_", value, _bucket_label(partitioning.bucket_key, self.buckets)
            )
        return df.withColumn(partitioning.column, value)

    def _empty(self, table: Table) -> DataFrame:
        return self._conform(table, self.spark.range(0).drop("id"))

    def _add(self, table: Table, df: DataFrame, gather: bool = True) -> None:
        # With the default attempt ID, the job commit would also publish files left behind by a killed append.
        writer = _build_writer(table, df, gather).option(
            _ATTEMPT_ID_KEY, secrets.randbits(31)
        )
        writer.mode("append").parquet(table.path(self.root))

    def _swap_in(self, table: Table, df: DataFrame, gather: bool = True) -> None:
        if table.append_only:
            raise ValueError(f"{table.name} is append-only")
        writer = (
            _build_writer(table, df, gather)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(table.path(self.root))

    def _clear(self, table: Table, partition_value: object) -> None:
        """Write an empty partition explicitly, since dynamic overwrite skips partitions with no rows."""
        partition_col = table.partitioning.column
        partition_path = f"{table.path(self.root)}/{partition_col}={partition_value}"
        self._empty(table).drop(partition_col).write.mode("overwrite").parquet(
            partition_path
        )

    def _in_base(self, table: Table) -> bool:
        return self.base is not None and self._exists(table.path(self.base))

    def _only_in_base(self, table: Table) -> bool:
        return not table.append_only and not self.holds(table) and self._in_base(table)

    def _has_pending(self, table: Table) -> bool:
        return self._only_in_base(table) and self.holds(_pending(table))

    def _exists(self, pattern: str) -> bool:
        fs, hadoop_path = resolve_hadoop_path(self.spark, pattern)
        return bool(fs.globStatus(hadoop_path))


def _pending(table: Table) -> Table:
    """Return the table for a base table's pending delta: one batch of rows and a tombstone per replaced key.

    The delta is merged in when the table is copied to the warehouse root and is never read again.
    """
    return replace(
        table, name=f"{table.name}_pending", ddl=f"{table.ddl}, {_HIDES_BASE} boolean"
    )


def _bucket_label(key: str, num_buckets: int) -> Column:
    return concat(
        pmod(xxhash64(key), lit(num_buckets)).cast("string"), lit(f"of{num_buckets}")
    )


def _partition_name(table: Table) -> Column:
    """Return a row's partition value as it appears in the directory name."""
    return coalesce(col(table.partitioning.column).cast("string"), lit(_NULL_PARTITION))


def _collect_partition_names(table: Table, df: DataFrame) -> set[str]:
    return {name for (name,) in df.select(_partition_name(table)).distinct().collect()}


def _build_writer(table: Table, df: DataFrame, gather: bool = True) -> DataFrameWriter:
    """Build a partitioned writer. `gather` adds a rebalance shuffle to avoid small files and split large partitions."""
    partition_col = table.partitioning.column
    key = table.lookup_key
    df = df.hint("rebalance", partition_col) if gather else df
    if key is None:
        return df.write.partitionBy(partition_col)
    # About five bytes per key, so a lookup of a thousand keys still skips nearly every row group. Adaptive sizing
    # shrinks each Bloom filter to fit its row group, and the row limit keeps the largest filter from saturating.
    bloom_options = {
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.block.row.count.limit": "200000",
    }
    for column in (key, *table.other_keys):
        bloom_options |= {
            f"parquet.bloom.filter.enabled#{column}": "true",
            f"parquet.bloom.filter.fpp#{column}": "0.000001",
            f"parquet.bloom.filter.candidates.number#{column}": "10",
        }
    return (
        df.sortWithinPartitions(partition_col, key)
        .write.partitionBy(partition_col)
        .options(**bloom_options)
    )
