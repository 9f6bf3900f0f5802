"""Count the document frequency of each id pair with an external merge of sorted, compressed runs.

Each task spills (pair, document) records for a few megabytes of text at a time, writing one run per radix
partition of the first id. A run's `frames` store its pairs and their document counts, and its `postings`
identify the documents. Merging reads only the frames, so a pair that occurs in every document costs one
entry per run, and the size of a merged run is bounded by the vocabularies regardless of corpus size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from backhaul.llm.batches import map_groups, map_partitions, find_run_boundaries
from backhaul.runtime import stage

# Each record packs the partition, both ids and the document's index within its spill into one long.
ID_BITS, DOCUMENT_BITS, MAX_RADIX_BITS = 20, 16, 7
_PAIR_MASK = 2 ** (2 * ID_BITS) - 1
_PAIRS_PER_FRAME = 4096

# (partition, frames, postings)
Run = tuple[int, list[bytes], bytes]


def pack_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    """Pack id pairs into int64 values that sort by the first id."""
    return a_ids.astype(np.int64) << ID_BITS | b_ids


def spill_runs(
    pairs: np.ndarray, doc_indices: np.ndarray, radix_bits: int
) -> Iterator[Run]:
    """Sort (pair, document) occurrences and yield one run per non-empty radix partition."""
    records = (
        _radix_digits(pairs, radix_bits) << 2 * ID_BITS | pairs
    ) << DOCUMENT_BITS | doc_indices
    records.sort()
    lower_bounds = np.arange(1, 2**radix_bits) << 2 * ID_BITS + DOCUMENT_BITS
    for partition, partition_records in enumerate(
        np.split(records, np.searchsorted(records, lower_bounds))
    ):
        if len(partition_records):
            yield partition, *_encode_run(*_count_sorted_values(partition_records))


class PairCounter:
    """Incremental pair counter for a single document. Memory grows only with the number of distinct pairs."""

    def __init__(self) -> None:
        self._pairs, self._repeats = np.empty((2, 0), np.int64)

    def add(self, occurrences: np.ndarray) -> None:
        """Add a non-empty batch of pair occurrences to the counts."""
        self._pairs, self._repeats = _sum_counts_by_pair(
            [(self._pairs, self._repeats), _count_sorted_values(np.sort(occurrences))]
        )

    def runs(self, radix_bits: int) -> Iterator[Run]:
        """Yield the runs that `spill_runs` would produce with all added occurrences in document 0."""
        partition_ids = _radix_digits(self._pairs, radix_bits)
        for partition in np.unique(partition_ids).tolist():
            mask = partition_ids == partition
            yield partition, *_encode_run(
                self._pairs[mask] << DOCUMENT_BITS, self._repeats[mask]
            )


def count_pairs(runs: DataFrame, num_spills: int, fan_in: int) -> DataFrame:
    """Merge (spill, partition, frames) runs, about `fan_in` at a time, into one run per partition."""
    merged = runs.selectExpr("spill AS run", "partition", "frames")
    while True:
        num_spills = max(1, ceil(num_spills / fan_in))
        grouped = merged.withColumn("run", _assign_merge_group(col("run"), num_spills))
        merged = map_groups(
            grouped,
            "run",
            _merge_groups,
            "run long, partition int, frames array<binary>",
        )
        if num_spills == 1:
            return stage(merged.drop("run"))


def explode_pair_counts(merged_runs: DataFrame) -> DataFrame:
    """Decode merged runs into (a_id, b_id, documents, is_best) rows, where is_best flags each a_id's highest count."""
    return map_partitions(
        merged_runs,
        _decode_pair_counts,
        "a_id int, b_id int, documents long, is_best boolean",
    )


def aggregate_by_document(
    runs: DataFrame, merged_runs: DataFrame, num_spills: int, fan_in: int
) -> DataFrame:
    """Per (spill, doc_no), count best-pair occurrences (n_best) and sum all occurrences' document counts (count_sum).

    Each run is streamed against its partition's merged run, which is replicated once per `fan_in` runs.
    """
    num_replicas = max(1, ceil(num_spills / fan_in))
    replicated = merged_runs.withColumn(
        "copy", explode(sequence(lit(0), lit(num_replicas - 1)))
    )
    replicated = replicated.select(
        _make_group_key(col("copy")).alias("group"), "frames"
    )
    salted = runs.select(
        _assign_merge_group(col("spill"), num_replicas).alias("group"),
        "frames",
        "spill",
        "postings",
    )
    sorted_runs = replicated.unionByName(salted, allowMissingColumns=True).repartition(
        "group"
    )
    sorted_runs = sorted_runs.sortWithinPartitions("group", asc_nulls_first("spill"))
    partial_sums = map_partitions(
        sorted_runs,
        _compute_partial_document_sums,
        "spill long, doc_no int, n_best long, count_sum long",
    )
    return partial_sums.groupBy("spill", "doc_no").agg(
        *(F.sum(name).alias(name) for name in ("n_best", "count_sum"))
    )


def merge_frames(
    runs: Iterable[Sequence[bytes]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """K-way merge runs into sorted chunks of (pairs, summed counts), keeping pairs with the same first id together.

    A heap orders frames by their smallest pair, so each run is decoded one frame at a time. Counts are
    final for all pairs that sort before the next frame's first id.
    """
    pending, num_unsorted = [], 0
    for frame in heapq.merge(
        *(map(_decode_frame, frames) for frames in runs), key=lambda frame: frame[0][0]
    ):
        if num_unsorted > 16 * _PAIRS_PER_FRAME:
            pairs, counts = _sum_counts_by_pair(pending)
            if num_complete := np.searchsorted(
                pairs, frame[0][0] >> ID_BITS << ID_BITS
            ):
                yield pairs[:num_complete], counts[:num_complete]
            pending = [(pairs[num_complete:], counts[num_complete:])]
            num_unsorted = 0
        pending.append(frame[:2])
        num_unsorted += len(frame[0])
    if pending:
        yield _sum_counts_by_pair(pending)


def _assign_merge_group(run_id: Column, num_groups: int) -> Column:
    return _make_group_key(pmod(xxhash64(run_id), lit(num_groups)))


def _make_group_key(salt: Column) -> Column:
    return salt.cast("long") * 2**MAX_RADIX_BITS + col("partition")


def _merge_groups(runs: pa.RecordBatch) -> dict:
    """Merge each group's runs and flag the highest-count pairs per first id. Flags are final after the last merge."""
    bounds = find_run_boundaries(runs["run"].to_numpy())
    merged = []
    for start, stop in pairwise(bounds):
        merged.append([])
        for pairs, counts in merge_frames(runs["frames"][start:stop].to_pylist()):
            a_id_bounds = find_run_boundaries(pairs >> ID_BITS)
            is_best = counts == np.repeat(
                np.maximum.reduceat(counts, a_id_bounds[:-1]), np.diff(a_id_bounds)
            )
            merged[-1].extend(_encode_frames(pairs, counts, is_best))
    return {
        "run": runs["run"].take(bounds[:-1]),
        "partition": runs["partition"].take(bounds[:-1]),
        "frames": merged,
    }


def _decode_pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for pairs, counts, is_best in map(
            _decode_frame, batch["frames"].flatten().to_pylist()
        ):
            yield {
                "a_id": pairs >> ID_BITS,
                "b_id": pairs % 2**ID_BITS,
                "documents": counts,
                "is_best": is_best > 0,
            }


def _compute_partial_document_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield per-document partial sums for each run. Each group must start with its merged run (null spill)."""
    for run in (run for batch in batches for run in batch.to_pylist()):
        columns = np.hstack([_decode_frame(frame) for frame in run["frames"]])
        if run["spill"] is None:
            all_pairs, total_counts, is_best = columns
            continue
        pairs, counts = columns
        deltas, frequencies = _decompress(run["postings"])
        doc_indices = np.cumsum(deltas) & (2**DOCUMENT_BITS - 1)
        pair_indices = np.searchsorted(all_pairs, pairs)
        n_best, count_sum = np.zeros((2, doc_indices.max() + 1), np.int64)
        np.add.at(
            n_best, doc_indices, np.repeat(is_best[pair_indices], counts) * frequencies
        )
        np.add.at(
            count_sum,
            doc_indices,
            np.repeat(total_counts[pair_indices], counts) * frequencies,
        )
        docs_in_run = np.flatnonzero(count_sum)
        spill = np.full(len(docs_in_run), run["spill"])
        yield {
            "spill": spill,
            "doc_no": docs_in_run,
            "n_best": n_best[docs_in_run],
            "count_sum": count_sum[docs_in_run],
        }


def _radix_digits(pairs: np.ndarray, radix_bits: int) -> np.ndarray:
    return pairs >> ID_BITS & (2**radix_bits - 1)


def _encode_run(
    records: np.ndarray, frequencies: np.ndarray
) -> tuple[list[bytes], bytes]:
    """Encode sorted, distinct records and their frequencies as frames and postings."""
    distinct_pairs, counts = _count_sorted_values(records >> DOCUMENT_BITS & _PAIR_MASK)
    deltas = np.diff(records, prepend=0) % 2**DOCUMENT_BITS
    return list(_encode_frames(distinct_pairs, counts)), _compress(deltas, frequencies)


def _count_sorted_values(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bounds = find_run_boundaries(sorted_values)
    return sorted_values[bounds[:-1]], np.diff(bounds)


def _sum_counts_by_pair(frames: list) -> tuple[np.ndarray, np.ndarray]:
    pairs, counts = np.hstack(frames)
    order = np.argsort(pairs, kind="stable")
    starts = find_run_boundaries(pairs[order])[:-1]
    return pairs[order[starts]], np.add.reduceat(counts[order], starts)


def _encode_frames(pairs: np.ndarray, *values: np.ndarray) -> Iterator[bytes]:
    for start in range(0, len(pairs), _PAIRS_PER_FRAME):
        frame_slice = slice(start, start + _PAIRS_PER_FRAME)
        yield _compress(
            np.diff(pairs[frame_slice], prepend=0),
            *(column[frame_slice] for column in values),
        )


def _decode_frame(frame: bytes) -> list[np.ndarray]:
    deltas, *values = _decompress(frame)
    return [np.cumsum(deltas), *values]


def _compress(*columns: np.ndarray) -> bytes:
    """Encode equal-length, non-negative integer columns as a header (column count, byte widths) and zstd byte planes."""
    widths = [int(column.max()).bit_length() + 7 >> 3 or 1 for column in columns]
    planes = [
        (column >> 8 * byte).astype(np.uint8)
        for column, width in zip(columns, widths)
        for byte in range(width)
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(sum(map(len, planes)))
    blocks = [
        compressor.compress(plane) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([len(columns), *widths]), *blocks, compressor.flush()])


def _decompress(payload: bytes) -> list[np.ndarray]:
    widths = payload[1 : 1 + payload[0]]
    planes = iter(
        np.frombuffer(
            zstandard.decompress(payload[1 + len(widths) :]), np.uint8
        ).reshape(sum(widths), -1)
    )
    return [
        sum(next(planes).astype(np.int64) << 8 * byte for byte in range(width))
        for width in widths
    ]
