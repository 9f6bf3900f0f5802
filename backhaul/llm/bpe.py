"""Byte-level BPE encoding and decoding, with long texts encoded in parallel as overlapping chunks."""

from __future__ import annotations

import base64
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    flatten,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    struct,
    when,
)

from backhaul.llm.batches import to_list_array, map_batches
from backhaul.runtime import stage

# Splits text into pre-tokens: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# There is always a pre-token boundary between these two characters, regardless of the preceding text.
_ANCHOR_PATTERN = regex.compile(r"\S ")


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer defined by merge ranks, which are also the token IDs, and a pre-tokenization pattern.

    The pattern must match every character, use no lookbehind, use lookahead only after whitespace, and end
    a pre-token wherever a space follows a non-whitespace character.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a .tiktoken file with one base64 token and its rank per line. Executors don't need the file."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token IDs.

        tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters. In
        that case, fall back to pre-tokenizing in Python and encoding each pre-token separately.
        """
        try:
            return self.merger.encode_to_numpy(text, disallowed_special=()).astype(
                np.int32
            )
        except ValueError:
            id_lists = map(
                self.pre_token_merger.encode_ordinary, regex.findall(self.pattern, text)
            )
            return np.fromiter(chain.from_iterable(id_lists), np.int32)

    @cached_property
    def merger(self) -> tiktoken.Encoding:
        """The tiktoken encoding that pre-tokenizes text and applies the BPE merges."""
        return tiktoken.Encoding(
            "ranks", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    @cached_property
    def pre_token_merger(self) -> tiktoken.Encoding:
        """The tiktoken encoding that applies the BPE merges to a single pre-token without splitting it again."""
        return tiktoken.Encoding(
            "unsplit", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )

    @cached_property
    def tokens(self) -> pa.BinaryArray:
        """Token bytes indexed by ID, with a trailing null sentinel for out-of-range IDs."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)],
            pa.binary(),
        )


def encode_documents(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    chunk_bytes: int = 32768,
    overlap_bytes: int = 256,
) -> DataFrame:
    """Return one (doc_id, ids) row per input row, with the same token IDs as encoding the whole text at once.

    Long texts are split into chunks and pre-tokenized in parallel. A chunk may start inside a pre-token, so
    the split offset is the first boundary it shares with the previous chunk in their overlap. The pieces
    between split offsets are encoded independently. Texts that fit in one chunk are encoded without a
    shuffle. Chunk and overlap sizes affect only performance.

    Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. There are no special tokens.
    Rows with a null or duplicate doc_id are encoded normally. Other columns are ignored.
    """
    if not 0 < overlap_bytes <= chunk_bytes:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    text = make_valid_utf8(coalesce("text", lit(""))).cast("binary").alias("text")
    is_long = coalesce(octet_length("text"), lit(0)) > chunk_bytes + overlap_bytes
    short_df, long_df = (
        docs_df.filter(condition).select(col("doc_id").cast("long"), text)
        for condition in (~is_long, is_long)
    )
    long_df = stage(long_df.withColumn("row", monotonically_increasing_id()))

    pieces_df = _split_at_offsets(
        long_df,
        _find_split_offsets(long_df, tokenizer.pattern, chunk_bytes, overlap_bytes),
    )
    encoded_df = map_batches(
        pieces_df,
        partial(_encode, tokenizer),
        "row long, doc_id long, start int, ids array<int>",
    )
    ids = flatten(sort_array(collect_list(struct("start", "ids"))).ids)
    reassembled_df = (
        encoded_df.groupBy("row", "doc_id").agg(ids.alias("ids")).drop("row")
    )
    return map_batches(
        short_df, partial(_encode, tokenizer), "doc_id long, ids array<int>"
    ).unionByName(reassembled_df)


def decode_documents(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return (doc_id, ids, decoded) rows, where `decoded` is the concatenated bytes of the tokens.

    The column is binary because a token may end inside a multibyte character. It is null if `ids` is null or
    contains a null or unknown ID. Other columns are ignored.
    """
    ids_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    return map_batches(
        ids_df,
        partial(_decode, tokenizer),
        "doc_id long, ids array<int>, decoded binary",
    )


def _find_split_offsets(
    texts: DataFrame, pattern: str, chunk_bytes: int, overlap_bytes: int
) -> DataFrame:
    """Return the byte offsets at which each row's pieces start, in the `seams` column.

    A chunk's boundaries are only reliable from its split offset or an anchor onward. If an overlap has no common
    boundary, e.g. inside a very long pre-token, the piece therefore extends through the next chunk with an anchor.
    """
    starts_df = texts.withColumn(
        "start", expr(f"explode(sequence(0, length(text) - 1, {chunk_bytes:d}))")
    )
    chunks_df = starts_df.selectExpr(
        "row",
        "start",
        f"substring(text, start + 1, {chunk_bytes + overlap_bytes:d}) AS text",
    )
    boundaries_df = map_batches(
        chunks_df.repartition("row", "start"),
        partial(_pre_tokenize, pattern, chunk_bytes, overlap_bytes),
        "row long, start int, head array<int>, tail array<int>, anchored boolean",
    )
    chunk_info = struct("start", "head", "tail", "anchored")
    grouped_df = boundaries_df.groupBy("row").agg(
        sort_array(collect_list(chunk_info)).alias("scans")
    )
    common_boundary_sql = "zip_with(scans.tail, slice(scans.head, 2, size(scans)), (a, b) -> array_min(array_intersect(a, b)))"
    overlaps = arrays_zip(
        expr(common_boundary_sql).alias("agreed"),
        col("scans.anchored").alias("anchored"),
    )

    def append_offset(offsets: Column, overlap: Column) -> Column:
        is_aligned = overlap.anchored | element_at(offsets, -1).isNotNull()
        return array_append(offsets, when(is_aligned, overlap.agreed))

    offsets = aggregate(overlaps, lit([0]).cast("array<int>"), append_offset)
    return grouped_df.select("row", array_compact(offsets).alias("seams"))


def _split_at_offsets(texts: DataFrame, offsets_df: DataFrame) -> DataFrame:
    starts_df = texts.join(offsets_df, "row").select(
        "*", posexplode("seams").alias("piece", "start")
    )
    piece_sql = "substring(text, start + 1, coalesce(get(seams, piece + 1), length(text)) - start) AS text"
    return starts_df.selectExpr("row", "doc_id", "start", piece_sql).repartition(
        "row", "start"
    )


def _pre_tokenize(
    pattern: str, chunk_bytes: int, overlap_bytes: int, chunks: pa.RecordBatch
) -> dict:
    """Find each chunk's pre-token boundaries in its overlaps with the previous (`head`) and next (`tail`) chunk."""
    splitter = regex.compile(pattern)
    heads = []
    tails = []
    anchored = []
    for start, chunk in zip(chunks["start"].to_pylist(), chunks["text"].to_pylist()):
        boundaries = _find_pre_token_boundaries(splitter, chunk)
        heads.append(
            [start + offset for offset in boundaries if offset < overlap_bytes]
        )
        tails.append([start + offset for offset in boundaries if offset >= chunk_bytes])
        anchored.append(
            bool(_ANCHOR_PATTERN.search(chunk[:chunk_bytes].decode(errors="ignore")))
        )
    return {
        "row": chunks["row"],
        "start": chunks["start"],
        "head": heads,
        "tail": tails,
        "anchored": anchored,
    }


def _find_pre_token_boundaries(splitter: regex.Pattern, chunk: bytes) -> list[int]:
    """Return the byte offsets in a chunk where a pre-token ends and the text can be split.

    The last two pre-tokens are dropped because they may be truncation artifacts. Whitespace is tokenized
    depending on what follows it, so a piece must not end in whitespace.
    """
    aligned_chunk = chunk.lstrip(_CONTINUATION_BYTES)
    pre_tokens = splitter.findall(aligned_chunk.decode(errors="ignore"))[:-2]
    end_offsets = accumulate(len(pre_token.encode()) for pre_token in pre_tokens)
    skipped_bytes = len(chunk) - len(aligned_chunk)
    return [
        skipped_bytes + end
        for pre_token, end in zip(pre_tokens, end_offsets)
        if not pre_token[-1].isspace()
    ]


def _encode(tokenizer: Tokenizer, pieces: pa.RecordBatch) -> dict:
    """Encode the `text` column and return the batch's columns with `ids` added."""
    ids = to_list_array(
        [tokenizer.encode(text.decode()) for text in pieces["text"].to_pylist()]
    )
    return dict(zip(pieces.column_names, pieces.columns)) | {"ids": ids}


def _decode(tokenizer: Tokenizer, batch: pa.RecordBatch) -> dict:
    ids, tokens = batch["ids"], tokenizer.tokens
    flat_ids = ids.values.fill_null(-1).to_numpy()
    indices = np.where(
        (flat_ids >= 0) & (flat_ids < len(tokens)), flat_ids, len(tokens) - 1
    )
    token_bytes = pa.ListArray.from_arrays(
        ids.offsets.to_numpy(), tokens.take(indices), mask=ids.is_null()
    )
    return {
        "doc_id": batch["doc_id"],
        "ids": ids,
        "decoded": pc.binary_join(token_bytes, pa.scalar(b"")),
    }
