"""Split a corpus into balanced shards without splitting groups, using minimax contiguous partitioning.

Groups are sorted by key. A binary search finds the minimum capacity at which a greedy pass fits them
into the shards, and the shard boundaries are chosen within that capacity.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass, field
from math import isqrt

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    expr,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from backhaul.llm.frames import create_literal_table
from backhaul.operators.relational import number_rows
from backhaul.runtime import stage, staging_scope


def assign_shards(
    df: DataFrame,
    group_key: Column,
    size: Column,
    num_shards: int,
    groups_per_cut: int = 128,
) -> DataFrame:
    """Add a zero-based `shard` and a consecutive zero-based `slot` within it, replacing any such columns.

    Minimizes the largest shard while keeping rows with the same `group_key` together and groups in key order.
    Null keys form a regular group that sorts first. A null or negative `size` counts as 0. Shards are empty
    only if there are too few groups. Duplicate rows each get a slot. Entire rows are sorted, so pass only the
    required columns; any column names are allowed. Empty input returns no rows. Rows are never split, so one
    very large row, such as a very long text, may determine the size of the largest shard.

    Each search iteration collects `groups_per_cut` groups per shard to the driver. This only affects performance.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    weight = greatest(size.cast("long"), lit(0))
    sortable_cols = [
        col("row")[name]
        for name, dtype in df.dtypes
        if not re.search("map<|variant", dtype)
    ]
    with staging_scope(df.sparkSession):
        packed_df = df.select(
            group_key.alias("group"), weight.alias("size"), struct("*").alias("row")
        )
        packed_df = stage(packed_df.withColumn("copy", monotonically_increasing_id()))
        ranked_df = number_rows(packed_df, ["group", *sortable_cols, "copy"], "rank")
        start_ranks = _find_shard_boundaries(ranked_df, num_shards, groups_per_cut)

    shard_starts = from_json(lit(json.dumps(start_ranks)), "array<long>")
    sharded_df = ranked_df.select(
        "row",
        "rank",
        _binary_search_floor(shard_starts, len(start_ranks), col("rank")).alias(
            "shard"
        ),
    )
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return sharded_df.select(
        *passthrough_cols,
        "shard",
        (col("rank") - get(shard_starts, "shard")).alias("slot"),
    )


def _find_shard_boundaries(
    ranked_df: DataFrame, num_shards: int, groups_per_cut: int
) -> list[int]:
    """Return the rank of the first row of each non-empty shard.

    There are too many groups to collect, so the search solves a relaxed problem that allows cuts anywhere
    outside the known groups, fetches the groups near the chosen cuts, and repeats. The relaxation can only
    lower the capacity, so once all cuts fall on real group boundaries they are optimal for the original problem.
    """
    row_count, total_size = ranked_df.agg(count("*"), F.sum("size")).first()
    if not total_size:
        return [0]
    ranges_df = stage(_compute_group_ranges(ranked_df, page_rows=isqrt(row_count)))
    layout = _GroupLayout(total_size, num_shards)
    layout.learn(
        ranges_df.orderBy(expr("start - end"), "start")
        .limit(num_shards * groups_per_cut)
        .collect()
    )
    while True:
        capacity = layout.least_capacity()
        cuts = layout.cuts(capacity)
        unverified_cuts = [cut for cut in cuts if cut not in layout.ranks]
        if not unverified_cuts:
            return [0, *(layout.ranks[cut] for cut in cuts)]
        layout.learn(
            _find_groups_near_cuts(ranges_df, unverified_cuts, capacity)
            .limit(len(unverified_cuts) * groups_per_cut)
            .collect()
        )


def _compute_group_ranges(ranked_df: DataFrame, page_rows: int) -> DataFrame:
    """Return each group's cumulative size range [start, end) and the rank of its first row.

    Uses a two-level prefix sum so that a task processes only about sqrt(n) of the n rows.
    """
    groups_df = (
        ranked_df.groupBy("group")
        .agg(F.min("rank").alias("rank"), F.sum("size").alias("size"))
        .filter("size > 0")
    )
    groups_df = groups_df.selectExpr("rank", "size", f"rank DIV {page_rows:d} AS page")
    pages_df = groups_df.groupBy("page").agg(F.sum("size").alias("size"))
    offsets_df = pages_df.select(
        "page",
        (F.sum("size").over(Window.orderBy("page")) - col("size")).alias("offset"),
    )
    end = col("offset") + F.sum("size").over(Window.partitionBy("page").orderBy("rank"))
    return groups_df.join(offsets_df, "page").select(
        (end - col("size")).alias("start"), end.alias("end"), "rank"
    )


def _find_groups_near_cuts(
    ranges_df: DataFrame, cuts: list[int], capacity: int
) -> DataFrame:
    """Return the groups near the cuts, those containing a cut first. Assumes no group exceeds `capacity`."""
    cells = [(cut // capacity + step, cut) for cut in cuts for step in (-1, 0, 1)]
    cuts_df = broadcast(
        create_literal_table(ranges_df.sparkSession, cells, "cell long, cut long")
    )
    nearby_df = ranges_df.withColumn("cell", expr(f"start DIV {capacity:d}")).join(
        cuts_df, "cell"
    )
    return nearby_df.orderBy(
        expr("greatest(start - cut, cut + 1 - end, 0)"), "start"
    ).select(*ranges_df.columns)


def _binary_search_floor(sorted_array: Column, length: int, value: Column) -> Column:
    """Binary search an ascending array for the index of the last element <= `value`."""
    steps = lit([1 << power for power in reversed(range(length.bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda index, step: when(
            get(sorted_array, index + step) <= value, index + step
        ).otherwise(index),
    )


@dataclass
class _GroupLayout:
    """The group ranges collected so far, as cumulative size offsets from 0 to `total`."""

    total: int
    shards: int
    extents: list[tuple[int, int]] = field(default_factory=list)
    ranks: dict[int, int] = field(default_factory=dict)

    def learn(self, groups: list[Row]) -> None:
        self.extents = sorted(
            {*self.extents, *((group.start, group.end) for group in groups)}
        )
        self.ranks |= {group.start: group.rank for group in groups}

    def least_capacity(self) -> int:
        return bisect_left(range(self.total + 1), True, key=self._fits)

    def cuts(self, capacity: int) -> list[int]:
        """Return the start offset of each shard after the first.

        Filling each shard to capacity would leave the last ones undersized. Instead, each cut is placed as
        close to an even split as possible while keeping this shard and all later ones within `capacity`.
        """
        earliest_starts = [self.total]
        for _ in range(self.shards - 1):
            earliest_starts.append(
                self._around(max(earliest_starts[-1] - capacity, 0))[1]
            )
        largest_groups = sorted(self.extents, key=lambda extent: extent[0] - extent[1])[
            : self.shards
        ]
        cuts = [0]
        for remaining_shards in range(self.shards, 1, -1):
            start = cuts[-1]
            target = start + self._even_share(start, remaining_shards, largest_groups)
            low = max(
                earliest_starts[remaining_shards - 1],
                self._around(min(start + 1, self.total))[1],
            )
            high = self._around(min(start + capacity, self.total))[0]
            before, after = self._around(target)
            cuts.append(
                min(
                    max(before if target - before <= after - target else after, low),
                    high,
                )
            )
        return [cut for cut in cuts[1:] if cut < self.total]

    def _fits(self, capacity: int) -> bool:
        """Return whether all groups fit when the shards are filled greedily up to `capacity`."""
        offset = 0
        for _ in range(self.shards):
            offset = self._around(min(offset + capacity, self.total))[0]
        return offset == self.total

    def _around(self, offset: int) -> tuple[int, int]:
        """Return the nearest valid cuts at or before and at or after `offset`."""
        index = bisect_right(self.extents, (offset, 0)) - 1
        return (
            self.extents[index]
            if index >= 0 and offset < self.extents[index][1]
            else (offset, offset)
        )

    def _even_share(
        self, offset: int, num_shards: int, largest_groups: list[tuple[int, int]]
    ) -> int:
        """Return the mean shard size from `offset` onward, excluding shards filled by one oversized group."""
        remaining_size = self.total - offset
        for start, end in largest_groups:
            if (end - start) * num_shards <= remaining_size:
                break
            if start >= offset:
                remaining_size = remaining_size - (end - start)
                num_shards = num_shards - 1
        return remaining_size // num_shards
