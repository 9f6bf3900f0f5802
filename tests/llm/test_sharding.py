from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from backhaul.llm.sharding import assign_shards
from tests.llm.corpora import to_multiset, make_df, with_conflicting_columns


def optimal_max_shard_size(sizes, num_shards):
    """Return the smallest possible maximum shard size, using dynamic programming over all contiguous partitions."""
    prefix_sums = np.array([0, *accumulate(sizes)])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best[: i + 1], prefix_sums[i] - prefix_sums[: i + 1]).min()
                for i in range(len(prefix_sums))
            ]
        )
    return best[-1]


def assign_and_check_shards(rows, num_shards, **options):
    """Assign (group, bytes) rows to shards, check the invariants, and return each shard's size."""
    input_df = with_conflicting_columns(make_df(rows, "group int, bytes long"))
    stale_slot_df = input_df.withColumn("slot", expr("map('old', 1)"))
    sharded_df = assign_shards(
        stale_slot_df, col("group"), col("bytes"), num_shards, **options
    )
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(input_df)
    shard_sizes = Counter()
    group_sizes = Counter()
    slots_by_shard = defaultdict(list)
    assignments = set()
    for row in sharded_df.orderBy("group", "slot").collect():
        shard_sizes[row.shard] += max(row.bytes or 0, 0)
        group_sizes[row.group] += max(row.bytes or 0, 0)
        slots_by_shard[row.shard].append(row.slot)
        assignments.add((row.group, row.shard))
    assert len(assignments) == len(group_sizes)
    assert (
        list(slots_by_shard) == list(range(len(slots_by_shard)))
        and len(slots_by_shard) <= num_shards
    )
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert max(shard_sizes.values(), default=0) == optimal_max_shard_size(
        group_sizes.values(), num_shards
    )
    return list(shard_sizes.values())


@pytest.mark.parametrize(("seed", "shards"), [(1, 7), (2, 16)])
def test_minimizes_max_shard_size_when_few_groups_are_collected(seed, shards):
    rng = Random(seed)
    rows = [(rng.randrange(600), int(rng.lognormvariate(5, 1))) for _ in range(900)]
    sizes = assign_and_check_shards(
        rows + [(None, 300), (None, 5), (3, None), (700, 0), (4, -8)],
        shards,
        groups_per_cut=4,
    )
    assert len(sizes) == shards and min(sizes) > 0.75 * max(sizes)


def test_isolates_skewed_group_and_balances_remaining_shards():
    rows = [(group, 10) for group in range(91) if group != 70] + [(70, 10)] * 45
    assert assign_and_check_shards(rows, 10) == [100] * 7 + [450] + [100] * 2


@pytest.mark.parametrize(
    ("rows", "shards", "expected"),
    [
        ([], 3, []),
        ([(1, None), (2, 0)], 3, [0]),
        ([(1, 5), (2, 1), (3, 2)], 5, [5, 1, 2]),
        ([(1, 5), (2, 1)], 1, [6]),
    ],
)
def test_few_groups(rows, shards, expected):
    assert assign_and_check_shards(rows, shards) == expected
