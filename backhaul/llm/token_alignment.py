"""Align the tokens of two tokenizers by byte offset, for cross-tokenizer distillation or tokenizer transfer."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_validate_utf8

from backhaul.llm.batches import map_partitions
from backhaul.llm.pair_runs import (
    DOCUMENT_BITS,
    ID_BITS,
    MAX_RADIX_BITS,
    PairCounter,
    Run,
    count_pairs,
    aggregate_by_document,
    explode_pair_counts,
    pack_pairs,
    spill_runs,
)
from backhaul.llm.vocabularies import Vocabulary, find_word_breaks
from backhaul.runtime import stage

_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
# A single pass emits two row types with this schema: documents and the runs of their links.
_SPILL_SCHEMA = """spill long, doc_no int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string,
    partition int, frames array<binary>, postings binary"""
# Delimiter after a token id: within a group, after the group's A side, after its B side, and at the end of a word.
_DELIMITERS = (",", "|", ";", "")


@dataclass(frozen=True)
class SpillConfig:
    """Spill settings: the text a task aligns per batch, the number of spill partitions, and the merge fan-in.

    These do not affect results. A task needs about 50 times `text_bytes` of memory, in addition to its longest
    text and that text's groups.
    """

    text_bytes: int = 4 * 2**20
    radix_bits: int = 5
    fan_in: int = 64

    def __post_init__(self) -> None:
        if (
            self.text_bytes < 1
            or not 0 <= self.radix_bits <= MAX_RADIX_BITS
            or self.fan_in < 2
        ):
            raise ValueError(
                f"text_bytes must be positive, radix_bits 0 to {MAX_RADIX_BITS}, and fan_in at least 2"
            )


@dataclass(frozen=True)
class Alignment:
    """The aligned `documents` and linked token id `pairs` (a_id, b_id, the `documents` count and is_best)."""

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    docs_df: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    spilling: SpillConfig = SpillConfig(),
    keep_groups: Callable[[Column], Column] | None = None,
) -> Alignment:
    """Encode each full text, prefixed with a space, with both tokenizers and link tokens whose byte ranges overlap.

    Token boundaries shared by both tokenizers split a text into groups. The count of an id pair is the number
    of documents in which it is linked. A pair is best if it has the highest count for its A id, including ties.

    Each input row produces doc_id, the token counts n_a and n_b, n_groups, n_links, n_best (links of best pairs),
    count_sum (the sum of its links' counts) and `groups` (the ids serialized as "a1,a2|b1;a3|b2,b3").
    `groups` is four times the size of the text, so `keep_groups` can be used to reduce it before it is stored.

    Text that is null, empty, invalid UTF-8, or fails to round-trip through either tokenizer has no tokens, so
    its counts are zero and its groups are empty. Text larger than a spill is aligned in slices split at word
    breaks, with the same result. Every row counts as a document, even with a null or duplicate id. Empty input
    returns no rows. Other columns are ignored.
    """
    texts = docs_df.select(
        col("doc_id").cast("long"),
        try_validate_utf8("text").cast("binary").alias("text"),
    )
    # Send fresh copies containing only the files, since a loaded tokenizer loses its options when serialized.
    spilled_df = map_partitions(
        texts,
        partial(_align_and_spill, replace(a), replace(b), spilling),
        _SPILL_SCHEMA,
    )
    spilled_df = stage(
        spilled_df.withColumn("groups", keep_groups(col("groups")))
        if keep_groups
        else spilled_df
    )
    aligned_df = spilled_df.filter("doc_no IS NOT NULL")
    runs_df = spilled_df.filter("partition IS NOT NULL")

    num_spills = aligned_df.filter("doc_no = 0").count()
    pair_counts = count_pairs(runs_df, num_spills, spilling.fan_in)
    doc_totals_df = aggregate_by_document(
        runs_df, pair_counts, num_spills, spilling.fan_in
    )
    scored_df = aligned_df.join(doc_totals_df, ["spill", "doc_no"], "left").fillna(
        0, ["n_best", "count_sum"]
    )
    return Alignment(
        scored_df.select("doc_id", *_SIZE_COLUMNS, "n_best", "count_sum", "groups"),
        explode_pair_counts(pair_counts),
    )


def _align_and_spill(
    a: Vocabulary,
    b: Vocabulary,
    spilling: SpillConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    spill_ids = count(TaskContext.get().partitionId() << 32)
    for (doc_ids, texts), spill_id in zip(
        _iter_spill_batches(batches, spilling.text_bytes), spill_ids
    ):
        doc_nos = np.arange(len(doc_ids), dtype=np.int32)
        if (
            len(texts[0]) > spilling.text_bytes
            and a.keeps_words_apart
            and b.keeps_words_apart
        ):
            aligned, runs = _align_in_slices(a, b, texts[0], spilling)
        else:
            aligned, links = _align_texts(a, b, texts)
            runs = list(
                spill_runs(
                    links, np.repeat(doc_nos, aligned["n_links"]), spilling.radix_bits
                )
            )
        yield {
            "spill": [spill_id] * len(doc_ids),
            "doc_no": doc_nos,
            "doc_id": doc_ids,
            **aligned,
        }
        if runs:
            yield {
                "spill": [spill_id] * len(runs),
                **dict(zip(("partition", "frames", "postings"), zip(*runs))),
            }


def _align_texts(
    a: Vocabulary, b: Vocabulary, texts: list[bytes]
) -> tuple[dict, np.ndarray]:
    """Return each text's sizes and `groups`, and the links of all texts in order."""
    word_alignments, word_indices_per_text = _align_distinct_words(a, b, texts)
    word_indices = word_indices_per_text.values.to_numpy()
    offsets = word_indices_per_text.offsets.to_numpy()
    sizes = {
        name: np.diff(
            np.append(0, word_alignments[name][word_indices].cumsum())[offsets]
        )
        for name in _SIZE_COLUMNS
    }
    groups = pc.binary_join(
        pa.ListArray.from_arrays(offsets, word_alignments["groups"].take(word_indices)),
        ";",
    )
    return {"groups": groups, **sizes}, word_alignments["links"].take(
        word_indices
    ).flatten().to_numpy()


def _align_in_slices(
    a: Vocabulary, b: Vocabulary, text: bytes, spilling: SpillConfig
) -> tuple[dict, list[Run]]:
    """Return the sizes, `groups` and runs of one long text. If any slice has no tokens, the whole text has none."""
    sizes = np.zeros((len(_SIZE_COLUMNS), 1), np.int64)
    groups = bytearray()
    pair_counter = PairCounter()
    for text_slice in _split_text(text, spilling.text_bytes):
        aligned, links = _align_texts(a, b, [text_slice])
        if not len(links):
            return aligned, []
        sizes += [aligned[name] for name in _SIZE_COLUMNS]
        groups += b";"
        groups += aligned["groups"][0].as_buffer()
        pair_counter.add(links)
    groups_array = pa.StringArray.from_buffers(
        1, pa.py_buffer(np.array([1, len(groups)], np.int32)), pa.py_buffer(groups)
    )
    return {"groups": groups_array, **dict(zip(_SIZE_COLUMNS, sizes))}, list(
        pair_counter.runs(spilling.radix_bits)
    )


def _split_text(text: bytes, max_bytes: int) -> Iterator[bytes]:
    """Split text at word breaks into slices of at most `max_bytes`, unless a single word requires more."""
    start, lookahead = 0, max_bytes
    while start + lookahead < len(text):
        breaks = find_word_breaks(text[start : start + lookahead])
        if len(breaks):
            stop = start + int(breaks[-1])
            yield text[start:stop]
            start, lookahead = stop, max_bytes
        else:
            lookahead *= 2
    yield text[start:]


def _iter_spill_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[list, list[bytes]]]:
    """Yield each spill's ids and texts, prefixing non-empty texts with a space. An oversized text gets its own spill."""
    doc_ids, texts, buffered_bytes = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            prefixed_text = b" " + text if text else b""
            if doc_ids and (
                buffered_bytes + len(prefixed_text) > max_bytes
                or len(doc_ids) == 2**DOCUMENT_BITS
            ):
                yield doc_ids, texts
                doc_ids, texts, buffered_bytes = [], [], 0
            doc_ids.append(doc_id)
            texts.append(prefixed_text)
            buffered_bytes += len(prefixed_text)
    if doc_ids:
        yield doc_ids, texts


def _align_distinct_words(
    a: Vocabulary, b: Vocabulary, texts: list[bytes]
) -> tuple[dict, pa.ListArray]:
    """Return each distinct word's alignment and each text's word indices (empty if any word fails to round-trip).

    Tokens never span a word break, so each distinct word is encoded and aligned only once.
    """
    buffer = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(buffer) + 1, bool)
    is_boundary[find_word_breaks(buffer)] = a.keeps_words_apart and b.keeps_words_apart
    # Keep a trailing space with the last word, since a tokenizer that adds a prefix space can't encode it alone.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(buffer)],
    )
    words = words.dictionary_encode()
    word_indices = words.indices.to_numpy()
    first_word_positions = np.searchsorted(word_offsets, text_offsets)

    a_ids = a.encode_words(words.dictionary)
    b_ids = b.encode_words(words.dictionary)
    is_valid_word = pc.and_(a_ids.is_valid(), b_ids.is_valid()).to_numpy(
        zero_copy_only=False
    )
    is_valid_text = (
        np.diff(
            np.append(0, np.cumsum(~is_valid_word[word_indices]))[first_word_positions]
        )
        == 0
    )
    word_counts = np.diff(first_word_positions)
    remapped_indices = (np.cumsum(is_valid_word) - 1)[
        word_indices[np.repeat(is_valid_text, word_counts)]
    ]
    word_indices_per_text = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(word_counts * is_valid_text)), remapped_indices
    )
    return (
        _align_words(a, a_ids.filter(is_valid_word), b, b_ids.filter(is_valid_word)),
        word_indices_per_text,
    )


def _align_words(
    a: Vocabulary, a_words: pa.ListArray, b: Vocabulary, b_words: pa.ListArray
) -> dict:
    """Return each word's sizes, `links` and `groups`. Each span between consecutive token boundaries is one link."""
    vocab_size = max(len(a.tokens), len(b.tokens))
    if vocab_size > 2**ID_BITS:
        raise ValueError(f"a vocabulary may have at most {2**ID_BITS} ids")
    a_ids = a_words.flatten().to_numpy()
    b_ids = b_words.flatten().to_numpy()
    a_offsets = a_words.offsets.to_numpy()
    b_offsets = b_words.offsets.to_numpy()
    a_ends = a.token_ends(a_ids)
    b_ends = b.token_ends(b_ids)
    is_a_end, is_b_end = np.zeros((2, a_ends.max(initial=0) + 1), bool)
    is_a_end[a_ends], is_b_end[b_ends] = True, True
    word_offsets = np.append(0, a_ends)[a_offsets]
    link_ends = np.flatnonzero(is_a_end | is_b_end)
    links = pack_pairs(
        a_ids[_exclusive_cumsum(is_a_end[link_ends])],
        b_ids[_exclusive_cumsum(is_b_end[link_ends])],
    )
    link_offsets = np.searchsorted(link_ends, word_offsets, "right")

    a_ends_group = is_b_end[a_ends]
    b_ends_group = is_a_end[b_ends]
    b_delimiter_indices = 2 * b_ends_group
    b_delimiter_indices[b_offsets[1:] - 1] = 3
    is_b = np.zeros(len(a_ids) + len(b_ids), bool)
    is_b[
        np.arange(len(b_ids))
        + np.flatnonzero(a_ends_group)[_exclusive_cumsum(b_ends_group)]
        + 1
    ] = True
    lookup_indices = np.empty(len(is_b), np.int32)
    lookup_indices[~is_b], lookup_indices[is_b] = (
        a_ends_group * vocab_size + a_ids,
        b_delimiter_indices * vocab_size + b_ids,
    )
    id_strings = pa.array(np.arange(vocab_size)).cast(pa.string())
    serialized_ids = pa.concat_arrays(
        [
            pc.binary_join_element_wise(id_strings, delimiter, "")
            for delimiter in _DELIMITERS
        ]
    ).take(lookup_indices)
    return {
        "n_a": np.diff(a_offsets),
        "n_b": np.diff(b_offsets),
        "n_groups": np.diff(
            np.searchsorted(a_ends[a_ends_group], word_offsets, "right")
        ),
        "n_links": np.diff(link_offsets),
        "links": pa.ListArray.from_arrays(link_offsets, links),
        "groups": pc.binary_join(
            pa.ListArray.from_arrays(a_offsets + b_offsets, serialized_ids), ""
        ),
    }


def _exclusive_cumsum(flags: np.ndarray) -> np.ndarray:
    return np.cumsum(flags) - flags
