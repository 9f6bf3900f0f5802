"""Exact top-k inner-product search with the threshold algorithm.

Based on Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware", 2001. Candidates are indexed
within their partitions as blocks with per-dimension sorted lists. Queries are broadcast in size-bounded waves.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from backhaul.llm.batches import map_partitions
from backhaul.operators.relational import BROADCAST_BYTES
from backhaul.runtime import stage

_INT64_INFO = np.iinfo(np.int64)
_SCORES_PER_BATCH = 2**21
_QUERIES_PER_BATCH = 512


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to floor(scale * x). Return null if the vector is null or has a null, NaN or infinity."""
    values = embedding.cast("array<double>")
    all_finite = forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return when(all_finite, transform(values, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block: int = 32768,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return up to `k` top candidates per query as (query_id, rank, vec_id, score), with ranks starting at 1.

    Both inputs need an integer vec_id and an integer array `vector`; other columns are ignored. Self-matches
    are excluded, and ties are broken by the smaller vec_id. Rows with a null id or vector are dropped.
    Missing and null components are treated as 0, and scores are clamped to the range of a long.
    Duplicate candidates get consecutive ranks. Queries are deduplicated by id, keeping the greatest vector.

    The result is empty if either input is. Block sizes are row counts and only affect performance. Each wave
    has about `query_block` queries, or fewer if needed to fit the broadcast limit. Candidates are not shuffled:
    each task maintains a running top-k per query across its blocks and emits only the final `k` rows.
    """
    not_null = "vec_id IS NOT NULL AND vector IS NOT NULL"
    columns = "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    queries = (
        queries.filter(not_null)
        .selectExpr(*columns)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    queries, sc = stage(queries), queries.sparkSession.sparkContext
    num_queries, num_components = queries.agg(count("*"), F.sum(size("vector"))).first()
    num_waves = max(
        1,
        ceil(num_queries / query_block),
        ceil(8 * (num_components or 0) / BROADCAST_BYTES),
    )
    candidates = candidates.filter(not_null).selectExpr(*columns)
    blocks = stage(
        map_partitions(
            candidates, partial(_index_blocks, candidate_block), "block binary"
        )
    )
    blocks = blocks.coalesce(sc.defaultParallelism)

    def search_wave(wave: int) -> DataFrame:
        queries_bc = sc.broadcast(
            queries.filter(pmod(xxhash64("vec_id"), lit(num_waves)) == wave).toArrow()
        )
        hits = map_partitions(
            blocks,
            partial(_search_blocks, queries_bc, k),
            "query_id long, vec_id long, score long",
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        ranked = stage(
            hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
                col("rank") <= k
            )
        )
        queries_bc.destroy()
        return ranked

    return reduce(DataFrame.union, map(search_wave, range(num_waves)))


def threshold_search(
    queries: np.ndarray,
    vectors: np.ndarray,
    k: int,
    lists: np.ndarray | None = None,
    floors: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top `k` row indices in `vectors`, their scores, and the number of rows scored.

    Each dimension's sorted list is scanned in descending order for a positive query component and ascending
    order otherwise, and every row encountered is fully scored. The values at the current depth give an upper
    bound for unseen rows. A query stops once its k-th score strictly exceeds that bound, since an equal score
    could still win the tie-break. All queries advance in lockstep and share the rows they encounter.
    A query with `k` results from other blocks also stops once its floor (the lowest of those scores) exceeds
    the bound. In that case, only results scoring at or above the floor are exact.
    """
    k = min(k, len(vectors))
    lists = np.argsort(vectors, axis=0, kind="stable") if lists is None else lists
    floors = np.full(len(queries), _INT64_INFO.min) if floors is None else floors
    dimensions = np.arange(vectors.shape[1])
    best_rows = np.zeros((len(queries), k), int)
    best_scores = np.zeros((len(queries), k), vectors.dtype)
    num_scored = np.zeros(len(queries), int)
    seen = np.zeros(len(vectors), bool)
    active = np.arange(len(queries))
    rows = best_rows[:, :0]
    scores = best_scores[:, :0]
    depth = 0
    while len(active):
        pending = queries[active]
        start = depth
        depth = min(max(2 * depth, k), len(vectors))
        highest = lists[::-1][start:depth, (pending > 0).any(0)]
        lowest = lists[start:depth, (pending <= 0).any(0)]
        new_rows = np.union1d(highest, lowest)
        new_rows = new_rows[~seen[new_rows]]
        seen[new_rows] = True
        for chunk in np.array_split(
            new_rows, 1 + len(new_rows) * len(pending) // _SCORES_PER_BATCH
        ):
            rows, scores = _merge_top_k(
                rows, scores, chunk, pending @ vectors[chunk].T, k
            )
        num_scored[active] += len(new_rows)

        top = vectors[lists[-depth], dimensions]
        bottom = vectors[lists[depth - 1], dimensions]
        upper_bounds = np.maximum(pending * top, pending * bottom).sum(axis=1)
        done = (
            (scores[:, -1] > upper_bounds)
            | (floors[active] > _clip_to_int64(upper_bounds))
            | seen.all()
        )
        best_rows[active[done]], best_scores[active[done]] = rows[done], scores[done]
        active = active[~done]
        rows = rows[~done]
        scores = scores[~done]
    return best_rows, best_scores, num_scored


def _merge_top_k(
    rows: np.ndarray,
    scores: np.ndarray,
    new_rows: np.ndarray,
    new_scores: np.ndarray,
    k: int,
) -> tuple:
    """Merge `new_rows`, which must be ascending, into each query's top `k`. Ties go to the lower row index."""
    new_rows = np.broadcast_to(new_rows, new_scores.shape)
    if new_rows.shape[1] > k:
        kth_score = np.partition(new_scores, -k, axis=1)[:, [-k]]
        above = new_scores > kth_score
        tied = new_scores == kth_score
        mask = above | (
            tied
            & (
                tied.cumsum(axis=1, dtype=np.int32)
                <= k - above.sum(axis=1, keepdims=True)
            )
        )
        new_rows = new_rows[mask].reshape(-1, k)
        new_scores = new_scores[mask].reshape(-1, k)
    rows = np.hstack((rows, new_rows))
    scores = np.hstack((scores, new_scores))
    order = np.lexsort((rows, -scores))[:, :k]
    return np.take_along_axis(rows, order, 1), np.take_along_axis(scores, order, 1)


def _index_blocks(block_rows: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield serialized blocks of sorted ids, vectors and sorted lists, downcasting the last two to save space."""

    def build_block(rows: pa.Table) -> dict:
        rows = rows.sort_by("vec_id")
        buffer = io.BytesIO()
        vectors = _to_padded_matrix(rows["vector"].combine_chunks())
        vectors = vectors.astype(np.min_scalar_type(min(vectors.min(), ~vectors.max())))
        lists = np.argsort(vectors, axis=0, kind="stable").astype(
            np.min_scalar_type(len(vectors))
        )
        np.savez(buffer, rows["vec_id"].to_numpy(), vectors, lists)
        return {"block": [buffer.getvalue()]}

    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        while rows.num_rows > block_rows:
            yield build_block(rows[:block_rows])
            rows = rows[block_rows:]
        pending = rows.to_batches()
    if pending:
        yield build_block(pa.Table.from_batches(pending))


def _search_blocks(
    wave: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    searches = [
        _TopKSearch(chunk, k)
        for chunk in wave.value.combine_chunks().to_batches(_QUERIES_PER_BATCH)
        if chunk.num_rows
    ]
    for block in (block for batch in batches for block in batch["block"]):
        ids, vectors, lists = np.load(io.BytesIO(block.as_py())).values()
        for search in searches:
            search.visit(ids, vectors, lists)
    yield from (search.answers() for search in searches)


class _TopKSearch:
    """Running top-k state for a batch of queries. `vacant` masks the result slots that are still empty."""

    def __init__(self, queries: pa.RecordBatch, k: int) -> None:
        self.k = k
        self.query_ids = queries["vec_id"].to_numpy()
        self.queries = _to_padded_matrix(queries["vector"])
        self.ids, self.scores = np.full((2, queries.num_rows, k), _INT64_INFO.min)
        self.vacant = np.ones(self.ids.shape, bool)

    def visit(self, ids: np.ndarray, vectors: np.ndarray, lists: np.ndarray) -> None:
        queries = self.queries[:, : vectors.shape[1]]
        queries = np.pad(queries, ((0, 0), (0, vectors.shape[1] - queries.shape[1])))
        # Use the fastest dtype that keeps every inner product exact.
        score_bound = max(
            np.square(matrix, dtype=np.float64).sum(axis=1).max()
            for matrix in (queries, vectors)
        )
        score_bound *= vectors.shape[1]
        dtype = (
            np.float64
            if score_bound < 2**52
            else np.int64 if score_bound < 2**62 else object
        )
        self_match_counts = np.searchsorted(
            ids, self.query_ids, "right"
        ) - np.searchsorted(ids, self.query_ids)
        floors = np.where(self.vacant[:, -1], _INT64_INFO.min, self.scores[:, -1])
        rows, scores, _ = threshold_search(
            queries.astype(dtype),
            vectors.astype(dtype),
            self.k + self_match_counts.max(),
            lists,
            floors,
        )

        hits = ids[rows], _clip_to_int64(scores), ids[rows] == self.query_ids[:, None]
        ids, scores, vacant = map(
            np.hstack, zip((self.ids, self.scores, self.vacant), hits)
        )
        top_k = np.lexsort((ids, ~scores, vacant))[:, : self.k]
        self.ids, self.scores, self.vacant = (
            np.take_along_axis(array, top_k, 1) for array in (ids, scores, vacant)
        )

    def answers(self) -> dict:
        filled = ~self.vacant
        query_ids = np.repeat(self.query_ids, filled.sum(axis=1))
        return {
            "query_id": query_ids,
            "vec_id": self.ids[filled],
            "score": self.scores[filled],
        }


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert variable-length vectors to a zero-padded matrix."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        vectors.flatten().fill_null(0).to_numpy()
    )
    return matrix


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
