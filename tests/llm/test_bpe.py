from random import Random

import pytest
import tiktoken

from backhaul.llm.bpe import (
    SPLIT_PATTERN,
    _find_split_offsets,
    decode_documents,
    encode_documents,
)
from backhaul.llm.queries import load_default_tokenizer
from tests.llm.corpora import to_multiset, documents, edge_case_rows, make_df

# Synthetic fragments whose pre-tokenization depends on the surrounding context.
TEXT_FRAGMENTS = [
    "'s",
    "'ll",
    "'",
    "l",
    "s",
    " ",
    "  ",
    "\n",
    "\n\n",
    " ",
    "!",
    "12",
    "word",
    " the",
    "é",
    "漢",
    "🙂",
    "\x1c",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_default_tokenizer()


@pytest.mark.parametrize(
    ("chunk_bytes", "overlap_bytes"), [(32768, 256), (64, 40), (13, 13)]
)
def test_chunked_encoding_matches_unchunked_and_round_trips(
    tokenizer, chunk_bytes, overlap_bytes
):
    rng = Random(9)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(400))) for _ in range(200)
    ]
    texts += [
        "a few words first " * 9 + "x" * 700 + " and more" * 30,
        " " * 500 + "a",
        "<|endoftext|>",
    ]
    rows = [*enumerate(texts), *edge_case_rows(rng)]
    reference_encoder = tiktoken.Encoding(
        "whole",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    encoded_df = encode_documents(
        documents(rows), tokenizer, chunk_bytes, overlap_bytes
    )
    actual = decode_documents(encoded_df, tokenizer).collect()
    assert to_multiset(
        (doc_id, tuple(ids), bytes(decoded)) for doc_id, ids, decoded in actual
    ) == to_multiset(
        (
            doc_id,
            tuple(reference_encoder.encode_ordinary(text or "")),
            (text or "").encode(),
        )
        for doc_id, text in rows
    )


def test_million_character_whitespace_run_is_single_pre_token(tokenizer):
    whitespace = " " * 1_100_000
    actual = decode_documents(
        encode_documents(documents([(1, f"it's{whitespace} over")]), tokenizer),
        tokenizer,
    ).first()
    whitespace_encoder = tiktoken.Encoding(
        "blanks", pat_str=" +", mergeable_ranks=tokenizer.ranks, special_tokens={}
    )
    encode = tokenizer.merger.encode_ordinary
    assert actual.ids == encode("it's") + whitespace_encoder.encode_ordinary(
        whitespace
    ) + encode(" over")
    assert actual.decoded == f"it's{whitespace} over".encode()


def test_splitting_resumes_after_pre_token_longer_than_overlap():
    text = b"some words " * 20 + b"x" * 500 + b" and more" * 100
    offsets = (
        _find_split_offsets(
            make_df([(0, text)], "row long, text binary"), SPLIT_PATTERN, 64, 32
        )
        .first()
        .seams
    )
    *other_lengths, max_length = sorted(
        end - start for start, end in zip(offsets, [*offsets[1:], len(text)])
    )
    assert max_length < 500 + 3 * 64 and max(other_lengths) < 2 * 64


def test_invalid_utf8_bytes_are_replaced(tokenizer):
    docs = make_df([(1, b"a\xffb")], "doc_id long, text binary").selectExpr(
        "doc_id", "string(text) AS text"
    )
    assert (
        decode_documents(encode_documents(docs, tokenizer), tokenizer).first().decoded
        == "a�b".encode()
    )


def test_decoding_concatenates_raw_bytes_and_returns_null_for_unknown_ids(tokenizer):
    lead_byte_id = tokenizer.ranks[b"\xc3"]
    rows = [
        (1, [lead_byte_id]),
        (2, []),
        (3, None),
        (4, [lead_byte_id, None]),
        (5, [-1]),
        (6, [len(tokenizer.ranks)]),
        (7, [10**9]),
    ]
    actual = (
        decode_documents(make_df(rows, "doc_id long, ids array<int>"), tokenizer)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.decoded for row in actual] == [
        b"\xc3",
        b"",
        None,
        None,
        None,
        None,
        None,
    ]


def test_empty_input_returns_empty_result(tokenizer):
    assert decode_documents(
        encode_documents(documents([]), tokenizer), tokenizer
    ).isEmpty()
