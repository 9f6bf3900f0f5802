"""Partition-level change detection for incrementally refreshing derived tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql.functions import lit

from backhaul.sources.tables import SOURCE_VERSIONS, Table
from backhaul.sources.warehouse import IN_BASE, Warehouse


@contextmanager
def changed_partitions(
    warehouse: Warehouse, source: Table, derived: Table
) -> Iterator[list[str]]:
    """Yield the partitions of `source` that were added, modified or deleted since `derived` was last refreshed.

    Changes are detected from the files, regardless of the writer. The block must overwrite the data derived from
    these partitions. Versions are committed only after it succeeds, so an interrupted refresh is reprocessed.
    """
    version_rows = (
        warehouse.read(SOURCE_VERSIONS, [derived.name]).collect()
        if warehouse.has(SOURCE_VERSIONS)
        else []
    )
    current_versions = warehouse.versions(source)
    # A first attempt that committed no versions may have read the source while it was still in the warehouse's base.
    processed_versions = {
        row.source_partition: row.version for row in version_rows
    } or {IN_BASE: 0}
    changed = sorted(
        name
        for name in current_versions | processed_versions
        if current_versions.get(name) != processed_versions.get(name)
    )
    yield changed
    if changed and current_versions:
        versions_table = pa.table(
            {
                "source_partition": list(current_versions),
                "version": list(current_versions.values()),
            }
        )
        versions_df = warehouse.spark.createDataFrame(versions_table).withColumn(
            "derived_table", lit(derived.name)
        )
        warehouse.replace_partitions(SOURCE_VERSIONS, versions_df)
