"""Exact k-means on integer vectors, stored in Hilbert-ordered blocks with zone maps.

The Hilbert curve preserves locality, so each block has a small min/max bounding box, and only centroids
near that box can be nearest to any of its vectors. The pruning test follows Kanungo et al.,
"An efficient k-means clustering algorithm", 2002.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, forall, isnotnull, lit, sha2, size

from backhaul.llm.batches import to_list_array, map_batches, map_partitions
from backhaul.llm.hilbert import hilbert_keys
from backhaul.runtime import stage

_LONG_MAX = 2**63 - 1
# Approximate size of a Hilbert key in bits, split across the dimensions.
_CURVE_BITS = 192
# Fraction of a batch trimmed from each tail when computing grid bounds. Outliers are clipped to the edge cells.
_OUTLIER_FRACTION = 0.01


@dataclass(frozen=True)
class Clustering:
    """K-means result: centroids indexed by cluster id, and `assignments` (vec_id, cluster, squared distance)."""

    centroids: list[list[int]]
    assignments: DataFrame

    def inertias(self) -> list[int]:
        """Return the sum of squared distances for each cluster."""
        sums = dict(
            self.assignments.groupBy("cluster")
            .agg(F.sum(col("distance").cast("decimal(28)")))
            .collect()
        )
        return [int(sums.get(cluster, 0)) for cluster in range(len(self.centroids))]


@dataclass(frozen=True)
class ZoneMaps:
    """Hilbert-ordered vectors, one block per row: ids, bounding box (`low`, `high`) and flattened components.

    To reuse the index in later searches, write out `blocks` and construct a new instance from the saved data.
    """

    blocks: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame, block_rows: int = 256) -> ZoneMaps:
        """Build zone maps from materialized (vec_id, vector) rows with equal-length vectors.

        Duplicate vectors may span multiple blocks and tasks.
        """
        batch_bounds = map_batches(
            vectors.select("vector"),
            _compute_trimmed_bounds,
            "dimension int, low long, high long",
        )
        bounds = sorted(
            batch_bounds.groupBy("dimension").agg(F.min("low"), F.max("high")).collect()
        )
        low, high = (
            np.array([row[col_idx] for row in bounds], float) for col_idx in (1, 2)
        )
        schema = "key binary, place int, vec_id long, vector array<long>"
        sorted_df = map_batches(
            vectors, partial(_assign_hilbert_keys, low, high), schema
        ).orderBy("key", "vec_id", "place")
        schema = (
            "ids array<long>, low array<long>, high array<long>, components array<long>"
        )
        return cls(
            stage(
                map_batches(
                    sorted_df.select("vec_id", "vector"),
                    partial(_build_blocks, block_rows),
                    schema,
                )
            )
        )

    def assign(self, centroids: list[list[int]]) -> DataFrame:
        """Return (vec_id, cluster, squared distance) for each vector's nearest centroid. Ties go to the lowest id."""
        schema = "vec_id long, cluster int, distance long"
        return map_batches(
            self.blocks, partial(_assign_clusters, np.array(centroids)), schema
        )

    def recentre(self, centroids: list[list[int]]) -> list[list[int]]:
        """Recompute each centroid as the floored mean of its vectors. Tasks emit only partial sums and counts."""
        schema = "cluster int, dimension int, total decimal(38), members long"
        totals = map_partitions(
            self.blocks.drop("ids"),
            partial(_compute_partial_sums, np.array(centroids)),
            schema,
        )
        totals = totals.groupBy("cluster", "dimension").sum("total", "members")
        new_centroids = [list(centroid) for centroid in centroids]
        for cluster, dimension, total, count in totals.collect():
            new_centroids[cluster][dimension] = int(total) // count
        return new_centroids


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    clusters: int,
    rounds: int,
    seed: int = 0,
    block_rows: int = 256,
) -> Clustering:
    """Run Lloyd's algorithm on rows with an integer vec_id and an integer `vector`. Other columns are ignored.

    Centroids are initialized to the vectors with the smallest SHA-256 of "seed:vec_id", in hash order. Each
    iteration assigns every vector to its nearest centroid, breaking ties by lowest cluster id, and updates each
    centroid to the floored mean of its vectors. Empty clusters keep their centroid. A final pass reassigns
    all vectors.

    Vectors that are null, contain a null or don't have exactly `dimensions` components are dropped. Duplicate
    rows are each counted and returned. During initialization, null ids sort last and equal ids sort by vector.
    With fewer vectors than `clusters`, each becomes a centroid, so empty input yields no centroids and no rows.
    All arithmetic is exact; distances that overflow a long are capped at the maximum long value.
    """
    if min(dimensions, clusters, block_rows) < 1:
        raise ValueError("dimensions, clusters and block_rows must be positive")
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    valid_df = stage(
        typed_df.filter((size("vector") == dimensions) & forall("vector", isnotnull))
    )
    seeded_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    centroids = [
        row.vector
        for row in valid_df.orderBy(seeded_hash.asc_nulls_last(), "vector").take(
            clusters
        )
    ]
    zone_maps = ZoneMaps.build(valid_df, block_rows)
    for _ in range(rounds):
        centroids, prev_centroids = zone_maps.recentre(centroids), centroids
        if centroids == prev_centroids:
            break
    return Clustering(centroids, stage(zone_maps.assign(centroids)))


def find_candidate_centroids(
    centroids: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the indices of centroids that may be nearest to some point in a bounding box, including ties.

    The reference centroid has the smallest upper bound on its distance to the box. Another centroid is pruned
    if it is farther than the reference even at its most favourable corner. This also prunes every centroid
    whose lower bound exceeds the reference's upper bound.
    """
    reference = centroids[
        (np.maximum(centroids - low, high - centroids) ** 2).sum(axis=1).argmin()
    ]
    corners = np.where(centroids > reference, high, low)
    return np.flatnonzero(
        ((corners - centroids) ** 2).sum(axis=1)
        <= ((corners - reference) ** 2).sum(axis=1)
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _compute_trimmed_bounds(batch: pa.RecordBatch) -> dict:
    """Compute per-dimension grid bounds, excluding outliers.

    Otherwise an extreme outlier would collapse all other vectors into one cell and make the ordering useless.
    """
    low, high = np.quantile(
        _to_matrix(batch["vector"]),
        [_OUTLIER_FRACTION, 1 - _OUTLIER_FRACTION],
        axis=0,
        method="nearest",
    )
    return {"dimension": np.arange(len(low)), "low": low, "high": high}


def _assign_hilbert_keys(
    low: np.ndarray, high: np.ndarray, batch: pa.RecordBatch
) -> dict:
    """Add Hilbert keys. `place`, the row's index in its batch, salts the sort to spread duplicates across tasks."""
    bits = min(max(_CURVE_BITS // len(low), 1), 24)
    cells = (_to_matrix(batch["vector"]) - low) / (high - low + 1) * 2**bits
    keys = [key.tobytes() for key in hilbert_keys(cells.clip(0, 2**bits - 1), bits)]
    return {
        "key": keys,
        "place": np.arange(len(keys)),
        "vec_id": batch["vec_id"],
        "vector": batch["vector"],
    }


def _build_blocks(block_rows: int, batch: pa.RecordBatch) -> dict:
    vectors = _to_matrix(batch["vector"])
    starts = np.arange(0, batch.num_rows, block_rows)
    offsets = np.append(starts, batch.num_rows)
    return {
        "ids": pa.ListArray.from_arrays(offsets, batch["vec_id"]),
        "low": to_list_array(np.minimum.reduceat(vectors, starts)),
        "high": to_list_array(np.maximum.reduceat(vectors, starts)),
        "components": pa.ListArray.from_arrays(
            offsets * vectors.shape[1], vectors.ravel()
        ),
    }


def _find_nearest_centroids(
    centroids: np.ndarray, blocks: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (vectors, nearest centroid ids, squared distances) per block, using Python ints if int64 could overflow."""
    for low, high, components in zip(
        _to_matrix(blocks["low"]), _to_matrix(blocks["high"]), blocks["components"]
    ):
        max_abs = max(
            np.abs(values, dtype=float).max() for values in (low, high, centroids)
        )
        dtype = np.int64 if len(low) * (2 * max_abs) ** 2 < 2**62 else object
        vectors = (
            components.values.to_numpy().reshape(-1, len(low)).astype(dtype, copy=False)
        )
        candidate_ids = find_candidate_centroids(
            *(values.astype(dtype, copy=False) for values in (centroids, low, high))
        )
        candidates = centroids[candidate_ids].astype(dtype)
        distances = (
            (vectors * vectors).sum(axis=1)[:, None]
            - 2 * (vectors @ candidates.T)
            + (candidates * candidates).sum(axis=1)
        )
        yield vectors, candidate_ids[distances.argmin(axis=1)], distances.min(axis=1)


def _assign_clusters(centroids: np.ndarray, blocks: pa.RecordBatch) -> dict:
    _, clusters, distances = zip(*_find_nearest_centroids(centroids, blocks))
    return {
        "vec_id": blocks["ids"].flatten(),
        "cluster": np.concatenate(clusters),
        "distance": np.minimum(np.concatenate(distances), _LONG_MAX).astype(np.int64),
    }


def _compute_partial_sums(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    totals = np.zeros(centroids.shape, object)
    counts = np.zeros(len(centroids), np.int64)
    for blocks in batches:
        for vectors, assignments, _ in _find_nearest_centroids(centroids, blocks):
            for cluster, count in zip(*np.unique(assignments, return_counts=True)):
                totals[cluster] += (
                    vectors[assignments == cluster].sum(axis=0).astype(object)
                )
                counts[cluster] += count
    if counts.any():
        clusters, dimensions = np.nonzero(
            np.broadcast_to(counts[:, None], totals.shape)
        )
        sums = totals[clusters, dimensions].tolist()
        yield {
            "cluster": clusters,
            "dimension": dimensions,
            "total": sums,
            "members": counts[clusters],
        }
