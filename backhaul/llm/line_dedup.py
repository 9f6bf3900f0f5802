"""Line-level deduplication of boilerplate shared across documents, such as menus, footers and notices.

Lines are counted by hash. Repeated lines are stored in shards of flat arrays indexed by a minimal perfect
hash, and each document's lines are looked up in those shards.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from xxhash import xxh3_128_digest

from backhaul.llm.batches import (
    map_batches,
    map_groups,
    map_partitions,
    find_run_boundaries,
)
from backhaul.llm.frames import DOC_KEY_SCHEMA, left_join_sparse, doc_key, text_bytes
from backhaul.llm.perfect_hash import PerfectHash
from backhaul.operators.relational import BROADCAST_BYTES, lookup_join
from backhaul.runtime import stage

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_NULL_ID = -(2**63)
_CLEANED_SCHEMA = "doc_id long, n_lines long, n_dropped long, kept_text binary"


@dataclass(frozen=True)
class LineIndex:
    """Index of lines with at least `min_length` characters, stored as (shard, arrays) rows at about 15 bytes per line.

    To persist an index, write out its `shards` and reconstruct it from them.
    """

    shards: DataFrame
    shard_count: int
    min_length: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        min_length: int = 20,
        min_documents: int = 2,
        shard_lines: int = 2**16,
    ) -> LineIndex:
        """Index the distinct lines that appear in at least `min_documents` documents.

        Counts are partially aggregated before the shuffle, so even a line found in every document causes no skew.
        """
        line_counts = (
            _extract_distinct_lines(docs.select(doc_key(), text_bytes()), min_length)
            .groupBy("address", "fingerprint")
            .agg(count("*").alias("documents"), F.max("doc.doc_id").alias("keeper"))
        )
        line_counts = stage(line_counts.filter(col("documents") >= min_documents))
        shard_count = max(1, ceil(line_counts.count() / shard_lines))
        sharded = line_counts.withColumn("shard", pmod("address", lit(shard_count)))
        shards = stage(
            map_groups(sharded, "shard", _build_shards, "shard long, arrays binary")
        )
        return cls(shards, shard_count, min_length)

    def remove_from(
        self,
        docs: DataFrame,
        min_documents: int,
        broadcast_bytes: int = BROADCAST_BYTES,
        task_probes: int = 2**20,
    ) -> DataFrame:
        """Deduplicate indexed lines found in at least `min_documents` documents; see `remove_repeated_lines`.

        If the shards total at most `broadcast_bytes`, they are broadcast and no text is shuffled. Otherwise
        line hashes are shuffled to their shards, about `task_probes` per shard replica, and only the matches
        are joined back. Neither setting affects the result.
        """
        texts = docs.select(doc_key(), text_bytes())
        if (
            self.shards.agg(F.sum(length("arrays"))).first()[0] or 0
        ) <= broadcast_bytes:
            shards = docs.sparkSession.sparkContext.broadcast(
                dict(self.shards.collect())
            )
            probe = partial(
                _probe_and_drop,
                shards,
                self.shard_count,
                self.min_length,
                min_documents,
            )
            cleaned = map_partitions(texts, probe, _CLEANED_SCHEMA)
        else:
            with_matches = left_join_sparse(
                texts, self._probe_at_shards(texts, min_documents, task_probes), "doc"
            )
            cleaned = map_batches(
                with_matches,
                partial(_drop_listed_lines, self.min_length),
                _CLEANED_SCHEMA,
            )
        return cleaned.withColumn("kept_text", col("kept_text").cast("string"))

    def _probe_at_shards(
        self, texts: DataFrame, min_documents: int, task_probes: int
    ) -> DataFrame:
        """Return the line `fingerprints` to drop from each affected `doc`. Hot shards are replicated to limit skew."""
        routing_cols = {
            "shard": pmod("address", lit(self.shard_count)),
            "number": monotonically_increasing_id(),
        }
        probes = stage(
            _extract_distinct_lines(texts, self.min_length).withColumns(routing_cols)
        )
        replica_counts = stage(
            probes.groupBy("shard").agg(
                F.ceil(count("*") / task_probes).alias("copies")
            )
        )
        salted_probes = lookup_join(probes, replica_counts, ["shard"]).withColumn(
            "copy", pmod(xxhash64("number"), "copies")
        )
        replicas = self.shards.join(replica_counts, "shard").withColumn(
            "copy", expr("explode(sequence(0L, copies - 1))")
        )

        def probe_shard(probe_rows: pa.Table, shard_rows: pa.Table) -> pa.Table:
            drop_mask = np.zeros(probe_rows.num_rows, bool)
            if probe_rows.num_rows and shard_rows.num_rows:
                doc_ids = _get_doc_ids(probe_rows["doc"].combine_chunks())
                drop_mask = _Shard.load(shard_rows["arrays"][0].as_py()).drops(
                    _stack_hashes(probe_rows), doc_ids, min_documents
                )
            return probe_rows.select(["doc", "fingerprint"]).filter(drop_mask)

        salted_probes, replicas = (
            df.drop("copies", "number").groupBy("shard", "copy")
            for df in (salted_probes, replicas)
        )
        matches = salted_probes.cogroup(replicas).applyInArrow(
            probe_shard, f"doc {DOC_KEY_SCHEMA}, fingerprint long"
        )
        return stage(
            matches.groupBy("doc").agg(collect_set("fingerprint").alias("fingerprints"))
        )


def remove_repeated_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return doc_id, n_lines, n_dropped and `kept_text` (the remaining lines, newline-joined) for each input row.

    Text is split on line feeds, and lines are compared after trimming ASCII whitespace and lowercasing A-Z.
    A line of at least `min_length` characters found in at least `min_documents` documents is dropped from
    all of them except the one with the largest doc_id (the `keeper`), which retains every occurrence.

    Null or empty text counts as one empty line. Each text is processed whole in one task, regardless of length.
    Every row counts as a document, including duplicates, and all rows with the `keeper` ID retain the line. Null
    IDs sort first. Empty input returns no rows, and other columns are ignored. Lines are counted by 128-bit
    hash, and lookups have a false positive rate of 1 in 2 ** 64.
    """
    return LineIndex.build(docs, min_length, min(min_documents, 2)).remove_from(
        docs, min_documents
    )


@dataclass(frozen=True)
class _Shard:
    """Each line's fingerprint, document count and retaining doc_id, in arrays indexed by perfect hash slot."""

    perfect_hash: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def build(cls, lines: pa.RecordBatch) -> _Shard:
        hashes = _stack_hashes(lines)
        perfect_hash = PerfectHash.build(hashes)
        slot_order = np.argsort(perfect_hash.slots(hashes))
        counts = lines["documents"].to_numpy()
        keeper_ids = lines["keeper"].fill_null(_NULL_ID).to_numpy()
        return cls(
            perfect_hash,
            hashes[slot_order, 1],
            _downcast_integers(counts[slot_order]),
            _downcast_integers(keeper_ids[slot_order]),
        )

    @classmethod
    def load(cls, data: bytes) -> _Shard:
        words, level_bounds, *slot_arrays = np.load(io.BytesIO(data)).values()
        return cls(PerfectHash(words, level_bounds), *slot_arrays)

    def dump(self) -> bytes:
        buffer = io.BytesIO()
        perfect_hash = self.perfect_hash
        np.savez(
            buffer,
            perfect_hash.words,
            perfect_hash.level_bounds,
            self.fingerprints,
            self.counts,
            self.keepers,
        )
        return buffer.getvalue()

    def drops(
        self, hashes: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a boolean mask of lines to drop. The fingerprint check rules out lines that are not in the index."""
        slots = self.perfect_hash.slots(hashes)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == hashes[:, 1])
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & (self.keepers[slots] != doc_ids)
        )


class _LineBatch:
    """A batch's flattened lines, with the position, source row and hash of each line that meets `min_length`."""

    def __init__(self, batch: pa.RecordBatch, min_length: int) -> None:
        lines_per_doc = [text.split(b"\n") for text in batch["text"].to_pylist()]
        self.docs = batch["doc"]
        self.lines = list(chain.from_iterable(lines_per_doc))
        self.bounds = np.cumsum([0, *map(len, lines_per_doc)])
        keys = [line.strip().lower() for line in self.lines]
        length_mask = [
            len(key[: 4 * min_length].translate(None, _CONTINUATION_BYTES))
            >= min_length
            for key in keys
        ]
        self.places = np.flatnonzero(length_mask)
        self.rows = np.searchsorted(self.bounds, self.places, "right") - 1
        self.hashes = np.frombuffer(
            b"".join(map(xxh3_128_digest, compress(keys, length_mask))), "<u8"
        ).reshape(-1, 2)

    def without(self, drop_mask: np.ndarray) -> dict:
        """Rebuild the texts without the lines flagged in `drop_mask`, which has one entry per hashed line."""
        keep_mask = np.ones(len(self.lines), bool)
        keep_mask[self.places[drop_mask]] = False
        return {
            "doc_id": self.docs.field("doc_id"),
            "n_lines": np.diff(self.bounds),
            "n_dropped": np.bincount(self.rows[drop_mask], minlength=len(self.docs)),
            "kept_text": [
                b"\n".join(compress(self.lines[a:b], keep_mask[a:b]))
                for a, b in pairwise(self.bounds)
            ],
        }


def _extract_distinct_lines(texts: DataFrame, min_length: int) -> DataFrame:
    """Return each document's distinct line hashes, split into `address` (the shard key) and `fingerprint`."""
    return map_batches(
        texts,
        partial(_hash_lines, min_length),
        f"doc {DOC_KEY_SCHEMA}, address long, fingerprint long",
    )


def _hash_lines(min_length: int, batch: pa.RecordBatch) -> dict:
    lines = _LineBatch(batch, min_length)
    rows, addresses, fingerprints = np.unique(
        np.column_stack((lines.rows, lines.hashes.view(np.int64))), axis=0
    ).T
    return {
        "doc": lines.docs.take(rows),
        "address": addresses,
        "fingerprint": fingerprints,
    }


def _build_shards(lines: pa.RecordBatch) -> dict:
    bounds = find_run_boundaries(lines["shard"].to_numpy())
    serialized_shards = [
        _Shard.build(lines[start:stop]).dump() for start, stop in pairwise(bounds)
    ]
    return {"shard": lines["shard"].take(bounds[:-1]), "arrays": serialized_shards}


def _probe_and_drop(
    stored: Broadcast,
    shard_count: int,
    min_length: int,
    min_documents: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    shards = {shard_id: _Shard.load(data) for shard_id, data in stored.value.items()}
    for batch in batches:
        lines = _LineBatch(batch, min_length)
        shard_ids = lines.hashes.view(np.int64)[:, 0] % shard_count
        doc_ids = _get_doc_ids(lines.docs)[lines.rows]
        drop_mask = np.zeros(len(shard_ids), bool)
        for shard_id, shard in shards.items():
            in_shard = shard_ids == shard_id
            drop_mask[in_shard] = shard.drops(
                lines.hashes[in_shard], doc_ids[in_shard], min_documents
            )
        yield lines.without(drop_mask)


def _drop_listed_lines(min_length: int, batch: pa.RecordBatch) -> dict:
    lines = _LineBatch(batch, min_length)
    drop_sets = [
        set(fingerprints or ()) for fingerprints in batch["fingerprints"].to_pylist()
    ]
    row_fingerprints = zip(
        lines.rows.tolist(), lines.hashes.view(np.int64)[:, 1].tolist()
    )
    return lines.without(
        np.array(
            [fingerprint in drop_sets[row] for row, fingerprint in row_fingerprints],
            bool,
        )
    )


def _stack_hashes(lines: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.column_stack(
        (lines["address"].to_numpy(), lines["fingerprint"].to_numpy())
    ).view(np.uint64)


def _get_doc_ids(docs: pa.StructArray) -> np.ndarray:
    return docs.field("doc_id").fill_null(_NULL_ID).to_numpy()


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast the values to the smallest signed integer type that can hold them."""
    return values.astype(np.min_scalar_type(min(values.min(), ~values.max())))
