"""Exact Hamming-distance self-join of signatures using multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012. Each
signature is split into chunks. By the pigeonhole principle, two close signatures have at least one chunk with
only a few mismatches, so every combination of mismatch positions is enumerated as a bucket key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    ceil,
    col,
    expr,
    lit,
    max_by,
    posexplode,
    shiftleft,
    when,
    xxhash64,
    zip_with,
)

from backhaul.llm.batches import map_groups, find_run_boundaries
from backhaul.llm.frames import prefilter_by_key
from backhaul.operators.relational import lookup_join
from backhaul.runtime import stage

_PROBE_BITS = 12
_PAIR_BATCH_SIZE = 4096
# Tiling replicates a node once per block in its bucket. Above this many blocks, prefiltering the nodes is cheaper.
HOT_BUCKET_BLOCKS = 16


@dataclass(frozen=True)
class MultiIndex:
    """Signature layout: `chunks` longs, each holding `symbols` symbols of `bits` bits.

    Distance is the number of mismatched symbols. The index matches chunks with up to `errors` mismatches.
    """

    chunks: int = 24
    symbols: int = 5
    bits: int = 12
    errors: int = 1

    def __post_init__(self) -> None:
        if self.symbols * self.bits > 62 or not 0 <= self.errors < self.symbols:
            raise ValueError(
                "a chunk must fit into 62 bits and keep a symbol beside its errors"
            )
        if self.chunks * len(self.masks) > 2**_PROBE_BITS:
            raise ValueError(
                f"a signature may have at most {2**_PROBE_BITS} bucket keys"
            )

    @property
    def radius(self) -> int:
        """The largest distance that guarantees a chunk with at most `errors` mismatches."""
        return self.chunks * (self.errors + 1) - 1

    @property
    def masks(self) -> list[int]:
        """Masks of the bits that must match, one per combination of mismatch positions in a chunk."""
        symbol_masks = [
            (2**self.bits - 1) << (self.bits * position)
            for position in range(self.symbols)
        ]
        return [
            sum(subset)
            for subset in combinations(symbol_masks, self.symbols - self.errors)
        ]

    def pack(self, values: np.ndarray) -> np.ndarray:
        """Pack the low bits of `chunks * symbols` values into a signature."""
        symbols = (
            (values % 2**self.bits).astype(np.int64).reshape(self.chunks, self.symbols)
        )
        return symbols @ (1 << self.bits * np.arange(self.symbols))

    def distance(self, left: Column | str, right: Column | str) -> Column:
        """Return the Hamming distance between two signature columns."""
        high_mask, low_mask = self._carry_masks()

        def count_mismatches(a: Column, b: Column) -> Column:
            return bit_count(
                (a.bitwiseXOR(b).bitwiseAND(low_mask) + low_mask)
                .bitwiseOR(a.bitwiseXOR(b))
                .bitwiseAND(high_mask)
            )

        return aggregate(
            zip_with(left, right, count_mismatches),
            lit(0),
            lambda acc, count: acc + count,
        )

    def weigh(self, xors: np.ndarray) -> np.ndarray:
        """Return the Hamming distance for each row of XORed signatures."""
        high_mask, low_mask = self._carry_masks()
        return np.bitwise_count(
            (((xors & low_mask) + low_mask) | xors) & high_mask
        ).sum(axis=1)

    def first_probe(self, xors: np.ndarray) -> np.ndarray:
        """Return the index of the first shared bucket key for each row of XORed signatures."""
        matches = (xors[:, :, None] & np.array(self.masks)) == 0
        return matches.reshape(-1, self.chunks * len(self.masks)).argmax(axis=1)

    def _carry_masks(self) -> tuple[int, int]:
        """Return masks for each symbol's high bit and for its remaining low bits.

        Adding the low mask to a symbol's low bits carries into the high bit unless they are all zero.
        """
        lsb_mask = sum(1 << (self.bits * position) for position in range(self.symbols))
        high_mask = lsb_mask << (self.bits - 1)
        return high_mask, high_mask - lsb_mask


def find_shared_buckets(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    """Bucket (node, signature) rows and return (bucket, node, bucket_size) for buckets with multiple nodes.

    Any two nodes within the radius share at least one bucket. The low bits of a bucket key hold the probe id,
    which identifies the chunk and the mismatch positions.
    """
    chunks = signatures.select(
        "node", posexplode("signature").alias("chunk_no", "chunk")
    )
    probes = chunks.select("*", posexplode(lit(index.masks)).alias("mask_no", "mask"))
    hash_bits = shiftleft(xxhash64(col("chunk").bitwiseAND(col("mask"))), _PROBE_BITS)
    probe_id = col("chunk_no") * len(index.masks) + col("mask_no")
    entries = probes.select(hash_bits.bitwiseOR(probe_id).alias("bucket"), "node")
    shared_buckets = stage(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("bucket_size"))
        .filter("bucket_size > 1")
    )
    return prefilter_by_key(entries, shared_buckets, "bucket").join(
        shared_buckets, "bucket"
    )


def find_pairs_within_radius(
    members: DataFrame,
    nodes: DataFrame,
    index: MultiIndex,
    block_weight: int = 512,
    prefilter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return each pair of differently labelled nodes within the radius exactly once, as adjacency lists.

    `members` holds the shared buckets, and `nodes` has node, signature, label and weight. Nodes with the same
    label are already known to be in one group. An output row (tile, node, partners) pairs the node with each
    partner, and every partner has a row in the same tile. A tile's weight is at most about twice `block_weight`.

    The optional `prefilter` receives the nodes of all hot buckets and returns those whose pairs with each other
    may matter to the caller. The rest are removed from the hot buckets but remain in all other buckets.
    """
    buckets = _plan_mixed_buckets(members, nodes, block_weight)
    hot_buckets = buckets.filter(col("mixed") > HOT_BUCKET_BLOCKS).select("bucket")
    if prefilter and not hot_buckets.isEmpty():
        hot_members, other_members = (
            lookup_join(members, hot_buckets, ["bucket"], how)
            for how in ("left_semi", "left_anti")
        )
        candidate_nodes = prefilter(
            nodes.join(hot_members.select("node").distinct(), "node", "left_semi")
        )
        members = stage(
            other_members.unionByName(
                hot_members.join(candidate_nodes, "node", "left_semi")
            )
        )
        buckets = _plan_mixed_buckets(members, nodes, block_weight)
    tiles = _tiles(members, nodes, buckets)
    return map_groups(
        tiles,
        "tile",
        partial(_compare_signatures, index),
        "tile long, node long, partners array<long>",
        ["side"],
    )


def _plan_mixed_buckets(
    members: DataFrame, nodes: DataFrame, block_weight: int
) -> DataFrame:
    """Compute the number of `mixed` and `pure` blocks for each bucket with multiple labels.

    In an oversized bucket, the dominant label (`commonest`) goes into pure blocks, which are not compared with
    each other. This keeps the cost linear for a large group of near-duplicates with a few unrelated nodes.
    """
    label_weights = (
        members.join(nodes, "node")
        .groupBy("bucket", "label")
        .agg(F.sum("weight").alias("weight"))
    )
    bucket_stats = label_weights.groupBy("bucket").agg(
        F.sum("weight").alias("total"),
        F.max("weight").alias("most"),
        max_by("label", "weight").alias("commonest"),
    )
    is_oversized = col("total") > block_weight
    return stage(
        bucket_stats.filter("most < total").select(
            "bucket",
            when(is_oversized, col("commonest")).alias("commonest"),
            ceil((col("total") - col("most")) / block_weight).alias("mixed"),
            when(is_oversized, ceil(col("most") / block_weight))
            .otherwise(0)
            .alias("pure"),
        )
    )


def _tiles(members: DataFrame, nodes: DataFrame, buckets: DataFrame) -> DataFrame:
    """Hash-partition each bucket's members into blocks and create a tile for each pair of blocks to compare."""
    bucket_nodes = (
        prefilter_by_key(members, buckets, "bucket")
        .join(buckets, "bucket")
        .join(nodes, "node")
    )
    block_expr = "if(label <=> commonest, mixed + pmod(xxhash64(node), pure), pmod(xxhash64(node), mixed))"
    other_blocks_expr = (
        "explode(sequence(0, if(block < mixed, mixed + pure, mixed) - 1))"
    )
    return (
        bucket_nodes.withColumn("block", expr(block_expr))
        .withColumn("other", expr(other_blocks_expr))
        .selectExpr(
            "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile",
            "tinyint(sign(block - other)) AS side",
            f"smallint(bucket & {2**_PROBE_BITS - 1}) AS probe",
            "node",
            "label",
            "signature",
        )
    )


def _compare_signatures(index: MultiIndex, tiles: pa.RecordBatch) -> dict:
    """Find matching pairs in each tile. To avoid duplicates, emit a pair only for its first matching probe."""
    tile, side, probe, node, label = (
        tiles[name].to_numpy() for name in ("tile", "side", "probe", "node", "label")
    )
    signatures = tiles["signature"].flatten().to_numpy().reshape(-1, index.chunks)
    matches = [np.empty((2, 0), np.int64)]
    for pairs in _iter_tile_pairs(tile, side):
        pairs = pairs[:, label[pairs[0]] != label[pairs[1]]]
        xors = signatures[pairs[0]] ^ signatures[pairs[1]]
        within_radius = index.weigh(xors) <= index.radius
        pairs = pairs[:, within_radius]
        matches.append(
            pairs[:, index.first_probe(xors[within_radius]) == probe[pairs[0]]]
        )
    left, right = np.concatenate(matches, axis=1)
    row_indices = np.union1d(left, right)
    offsets = np.append(np.searchsorted(left, row_indices), len(left))
    return {
        "tile": tile[row_indices],
        "node": node[row_indices],
        "partners": pa.ListArray.from_arrays(offsets, node[right]),
    }


def _iter_tile_pairs(tile: np.ndarray, side: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of row index pairs within each tile: side -1 with side 1, or each side 0 row with later rows."""
    bounds = find_run_boundaries(tile)
    sizes = np.diff(bounds)
    stop = np.repeat(bounds[1:], sizes)
    right_block_start = stop - np.repeat(
        np.add.reduceat((side > 0).astype(np.int64), bounds[:-1]), sizes
    )
    start = np.select(
        [side < 0, side == 0], [right_block_start, np.arange(len(tile)) + 1], stop
    )
    cumulative_pairs = np.cumsum(stop - start)
    for batch_start in range(0, cumulative_pairs[-1], _PAIR_BATCH_SIZE):
        pair_indices = np.arange(
            batch_start, min(batch_start + _PAIR_BATCH_SIZE, cumulative_pairs[-1])
        )
        left = np.searchsorted(cumulative_pairs, pair_indices, side="right")
        yield np.stack((left, stop[left] - (cumulative_pairs[left] - pair_indices)))
