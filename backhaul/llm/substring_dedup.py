"""Deduplicate substrings using relative Lempel-Ziv parsing, with the corpus as its own reference.

Based on Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv compression of genomes", 2010. The reference is too
large for one task, so it is split into blocks and indexed by minimizers (Roberts et al., 2004):

- A window is an n-gram of `min_words` words. Its seed (minimizer) is the shorter n-gram inside it with the
  smallest fingerprint.
- A block is a sequence of consecutive windows with the same seed. Identical windows have identical seeds, so
  bucketing by seed co-locates all blocks that could share a window.
- Each block is factorized greedily against a suffix array of all blocks in its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    struct,
    when,
)

from backhaul.llm.batches import map_batches, map_groups, find_run_boundaries
from backhaul.llm.fingerprints import (
    fingerprint_ngrams,
    reduce_sliding_windows,
    fingerprint_words,
)
from backhaul.llm.frames import (
    left_join_sparse,
    doc_key,
    prefilter_by_key,
    staged_result,
    text_bytes,
)
from backhaul.operators.relational import lookup_join
from backhaul.runtime import stage

_POSITION_BITS = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class DedupConfig:
    """Deduplication settings. Factors of at least `min_words` words count as duplicates.

    The other fields only affect performance. Longer seeds produce more blocks but fewer coincidental seed
    matches. A skewed bucket, with more than `shelf_blocks` distinct blocks, is reindexed by full windows to
    distribute it across tasks.
    """

    min_words: int = 35
    seed_words: int = 12
    shelf_blocks: int = 512

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words <= self.min_words:
            raise ValueError("a seed must fit into a window")


def remove_repeated_passages(
    docs_df: DataFrame, parsing: DedupConfig = DedupConfig()
) -> DataFrame:
    """Remove repeated passages from each document.

    Returns one row per input row, with doc_id, n_words, n_removed, the removed `spans` and `kept_text`.

    A word is removed if it is part of a sequence of `min_words` words that also occurs at another position in
    any document, including its own. All occurrences are removed. Words are split on ASCII whitespace and
    compared exactly. Spans are sorted, disjoint ranges [start, end) of word positions, and whitespace after a
    retained word is preserved. Null text is treated as empty. Rows with null or duplicate ids are separate
    documents, so a duplicate row counts as a repeat. Even a very long text is read in full by one task.
    Empty input returns no rows. Other columns are ignored.
    """
    texts = docs_df.select(doc_key(), text_bytes())
    joined_df = left_join_sparse(
        texts, _collect_factor_spans(texts, parsing), "doc"
    ).select("doc.doc_id", "text", "starts", "ends")
    schema = "doc_id long, n_words long, n_removed long, spans array<struct<start: int, end: int>>, kept_text binary"
    return map_batches(joined_df, _remove_spans_batch, schema).withColumn(
        "kept_text", col("kept_text").cast("string")
    )


def factorize(texts: DataFrame, parsing: DedupConfig = DedupConfig()) -> DataFrame:
    """Find factors of at least `min_words` words in rows with a `doc` key and a binary `text`.

    A factor records that the `length` words from `start` in `doc` also occur at `source`, a struct of doc
    and start. Factors may overlap. Together they cover exactly the words of all repeated windows.
    """
    key_type = texts.schema["doc"].dataType.simpleString()
    schema = f"doc {key_type}, start int, length int, seed long, content long"
    blocks_df = stage(map_batches(texts, partial(_split_into_blocks, parsing), schema))
    blocks_df = prefilter_by_key(
        blocks_df,
        stage(blocks_df.groupBy("seed").count().filter("count > 1").select("seed")),
        "seed",
    )

    reference_df = stage(_build_reference_blocks(blocks_df))
    is_skewed = (col("shelf_size") > parsing.shelf_blocks) & lit(
        parsing.seed_words < parsing.min_words
    )
    block_factors_df = _factorize_buckets(
        _with_block_text(reference_df.filter(~is_skewed), texts), parsing
    )
    if not reference_df.filter(is_skewed).isEmpty():
        block_factors_df = block_factors_df.unionByName(
            _factorize_skewed_buckets(
                _with_block_text(reference_df.filter(is_skewed), texts), parsing
            )
        )

    location = _place(col("doc"), col("start") + col("offset"))
    canonical_location = _place(col("place.doc"), col("place.start") + col("offset"))
    source = when(col("source") == location, canonical_location).otherwise(
        col("source")
    )
    factors_df = blocks_df.drop("length").join(block_factors_df, ["seed", "content"])
    return factors_df.select(
        "doc", location.start.alias("start"), "length", source.alias("source")
    )


@staged_result
def _collect_factor_spans(texts: DataFrame, parsing: DedupConfig) -> DataFrame:
    span = struct("start", (col("start") + col("length")).alias("end"))
    spans_df = (
        factorize(texts, parsing).groupBy("doc").agg(collect_set(span).alias("spans"))
    )
    return spans_df.selectExpr("doc", "spans.start AS starts", "spans.end AS ends")


def _place(doc: Column, start: Column) -> Column:
    return struct(doc.alias("doc"), start.alias("start"))


def _build_reference_blocks(blocks_df: DataFrame) -> DataFrame:
    """Deduplicate blocks with a repeated seed. `place` locates the first occurrence and `twin` a duplicate, if any."""
    location = _place(col("doc"), col("start"))
    distinct_df = stage(
        blocks_df.groupBy("seed", "content", "length").agg(
            F.min(location).alias("place"),
            when(count("*") > 1, F.max(location)).alias("twin"),
        )
    )
    bucket_sizes_df = distinct_df.groupBy("seed").agg(count("*").alias("shelf_size"))
    return lookup_join(distinct_df, bucket_sizes_df, ["seed"], "inner").filter(
        "shelf_size > 1 OR twin IS NOT NULL"
    )


def _with_block_text(reference_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Add `text` to the reference blocks, fetching each document once for all its blocks."""
    block_struct = struct("place.start", "length", "seed", "content", "twin")
    doc_blocks_df = reference_df.groupBy(col("place.doc").alias("doc")).agg(
        collect_list(block_struct).alias("blocks")
    )
    joined_df = (
        prefilter_by_key(texts, reference_df.select("place.doc"), "doc")
        .dropDuplicates(["doc"])
        .join(doc_blocks_df, "doc")
    )
    location_type = reference_df.schema["place"].dataType.simpleString()
    return map_batches(
        joined_df,
        _slice_blocks,
        f"seed long, content long, place {location_type}, twin {location_type}, text binary",
    )


def _factorize_buckets(reference_df: DataFrame, parsing: DedupConfig) -> DataFrame:
    """Return one row per factor: its block's seed, content and place, plus its offset in the block, length and source."""
    location_type = reference_df.schema["place"].dataType.simpleString()
    schema = f"seed long, content long, place {location_type}, offset int, length int, block {location_type}, block_offset int"
    source = _place(col("block.doc"), col("block.start") + col("block_offset"))
    factors_df = map_groups(
        reference_df, "seed", partial(_factorize_blocks, parsing.min_words), schema
    )
    return factors_df.withColumn("source", source).drop("block", "block_offset")


def _factorize_skewed_buckets(
    reference_df: DataFrame, parsing: DedupConfig
) -> DataFrame:
    """Factorize like `_factorize_buckets`, but treat the blocks as a corpus whose seeds are full windows.

    Each bucket of that corpus contains a single block, regardless of how many documents share the window.
    """
    occurrences_df = reference_df.select(
        "*", explode(array_compact(array("place", "twin"))).alias("copy")
    )
    corpus_df = stage(
        occurrences_df.select(
            struct("seed", "content", "place", "copy").alias("doc"), "text"
        )
    )
    factors_df = factorize(
        corpus_df, replace(parsing, seed_words=parsing.min_words)
    ).filter("doc.copy = doc.place")
    source = _place(
        col("source.doc.copy.doc"), col("source.doc.copy.start") + col("source.start")
    )
    return factors_df.select(
        "doc.seed",
        "doc.content",
        "doc.place",
        col("start").alias("offset"),
        "length",
        source.alias("source"),
    )


def _split_into_blocks(parsing: DedupConfig, batch: pa.RecordBatch) -> dict:
    """Split a batch of texts into blocks in a single pass over all their words."""
    hashes_per_text = [fingerprint_words(text) for text in batch["text"].to_pylist()]
    text_starts = np.cumsum([0, *map(len, hashes_per_text)])
    word_hashes = np.concatenate(
        [*hashes_per_text, np.zeros(parsing.min_words, np.uint64)]
    )
    seeds = fingerprint_ngrams(word_hashes, parsing.seed_words)
    packed_seeds = (seeds & ~_POSITION_BITS) | np.arange(len(seeds), dtype=np.uint64)
    seed_positions = (
        reduce_sliding_windows(
            packed_seeds, parsing.min_words - parsing.seed_words + 1, np.minimum
        )
        & _POSITION_BITS
    ).astype(int)

    doc_indices = np.repeat(np.arange(len(hashes_per_text)), np.diff(text_starts))
    window_starts = np.flatnonzero(
        np.arange(len(doc_indices)) + parsing.min_words <= text_starts[doc_indices + 1]
    )
    boundaries = np.flatnonzero(np.diff(seed_positions[window_starts], prepend=-1))
    block_starts = window_starts[boundaries]
    window_hashes = fingerprint_ngrams(word_hashes, parsing.min_words)
    return {
        "doc": batch["doc"].take(doc_indices[block_starts]),
        "start": block_starts - text_starts[doc_indices[block_starts]],
        "length": np.diff(boundaries, append=len(window_starts))
        + parsing.min_words
        - 1,
        "seed": seeds[seed_positions[block_starts]].view(np.int64),
        "content": np.add.reduceat(window_hashes[window_starts], boundaries).view(
            np.int64
        ),
    }


def _slice_blocks(batch: pa.RecordBatch) -> dict:
    blocks = batch["blocks"].flatten()
    doc_indices = batch["blocks"].value_parent_indices()
    words = [text.split() for text in batch["text"].to_pylist()]
    ranges = zip(
        doc_indices.to_pylist(),
        blocks.field("start").to_pylist(),
        blocks.field("length").to_pylist(),
    )
    return {name: blocks.field(name) for name in ("seed", "content", "twin")} | {
        "place": pa.StructArray.from_arrays(
            [batch["doc"].take(doc_indices), blocks.field("start")], ["doc", "start"]
        ),
        "text": [
            b" ".join(words[doc_index][start : start + length])
            for doc_index, start, length in ranges
        ],
    }


def _factorize_blocks(min_words: int, shelves: pa.RecordBatch) -> dict:
    """Factorize each block in a batch of complete buckets. With `n` rows, index `n + i` is the duplicate of row `i`."""
    texts = shelves["text"].to_pylist()
    has_duplicate = shelves["twin"].is_valid().to_pylist()
    num_rows = shelves.num_rows
    factors = []
    for start, stop in pairwise(
        find_run_boundaries(shelves["seed"].to_numpy()).tolist()
    ):
        blocks = {row: texts[row].split() for row in range(start, stop)}
        duplicates = {
            num_rows + row: words for row, words in blocks.items() if has_duplicate[row]
        }
        suffix_array = _SuffixArray(blocks | duplicates, min_words)
        factors += [
            (row, *factor) for row in blocks for factor in suffix_array.factors(row)
        ]
    rows, offsets, lengths, sources, source_offsets = (
        np.array(factors, np.int32).reshape(-1, 5).T
    )
    return {name: shelves[name].take(rows) for name in ("seed", "content", "place")} | {
        "offset": offsets,
        "length": lengths,
        "block": pa.concat_arrays([shelves["place"], shelves["twin"]]).take(sources),
        "block_offset": source_offsets,
    }


class _SuffixArray:
    """Suffix array over a bucket's blocks, limited to suffixes long enough to start a factor."""

    def __init__(self, blocks: dict[int, list[bytes]], min_words: int) -> None:
        self.min_words = min_words
        self.suffixes = sorted(
            (words[offset:], block, offset)
            for block, words in blocks.items()
            for offset in range(len(words) - min_words + 1)
        )
        self.ranks = {suffix[1:]: rank for rank, suffix in enumerate(self.suffixes)}

    def factors(self, block: int) -> Iterator[tuple[int, int, int, int]]:
        """Yield the greedy parse of a block as (offset, length, source block, source offset).

        A repeat may cross the end of a factor, so parsing resumes at the first window that crosses it.
        """
        offset = 0
        while (block, offset) in self.ranks:
            match = self._longest_match(self.ranks[block, offset])
            if match:
                yield offset, *match
                offset += match[0] - self.min_words
            offset += 1

    def _longest_match(self, rank: int) -> tuple[int, int, int] | None:
        """Find a suffix's longest match, if any. The longest common prefix is always with an adjacent suffix."""
        words, matches = self.suffixes[rank][0], []
        for neighbor, block, offset in (
            self.suffixes[max(rank - 1, 0) : rank] + self.suffixes[rank + 1 : rank + 2]
        ):
            length = self.min_words
            max_length = min(len(words), len(neighbor))
            if words[:length] == neighbor[:length]:
                while length < max_length and words[length] == neighbor[length]:
                    length += 1
                matches.append((length, block, offset))
        return max(matches, default=None)


def _remove_spans_batch(batch: pa.RecordBatch) -> dict:
    rows = zip(*(batch[name].to_pylist() for name in ("text", "starts", "ends")))
    columns = zip(*(_remove_spans(*row) for row in rows))
    return {"doc_id": batch["doc_id"]} | dict(
        zip(("n_words", "n_removed", "spans", "kept_text"), columns)
    )


def _remove_spans(
    text: bytes, starts: list[int] | None, ends: list[int] | None
) -> tuple[int, int, list, bytes]:
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_space = (byte_values == ord(" ")) | (
        (byte_values >= ord("\t")) & (byte_values <= ord("\r"))
    )
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    spans: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts or (), ends or ())):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    boundaries = [
        0,
        *(word_starts[position] for span in spans for position in span),
        len(text),
    ]
    kept_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        len(word_starts) - 1,
        sum(end - start for start, end in spans),
        spans,
        kept_text,
    )
