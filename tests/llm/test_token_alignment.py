import os
import subprocess
import sys
import tracemalloc
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark import cloudpickle

from backhaul.llm import bpe, pair_runs, queries, token_alignment
from backhaul.llm.token_alignment import SpillConfig, align_tokenizers
from backhaul.llm.vocabularies import ByteLevelVocabulary, SentencePieceVocabulary
from tests.llm.corpora import to_multiset, documents, edge_case_rows, random_text

FRAGMENTS = [
    *(
        "the",
        "unbelievable",
        "Straße",
        "привет",
        "漢字",
        "🙂",
        "it's",
        "'ll",
        "12345",
        "...",
        "<s>",
        "<|endoftext|>",
    ),
    *(
        " ",
        " ",
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x00",
        "\x1c",
        "\x7f",
        "\x85",
        "\xa0",
        "<0x41>",
        "<unk>",
    ),
    *(
        "\N{EM SPACE}",
        "\N{IDEOGRAPHIC SPACE}",
        "\N{OGHAM SPACE MARK}",
        "\N{MONGOLIAN VOWEL SEPARATOR}",
        "€",
        "»",
        "ﬁ",
    ),
    *(
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "\N{REPLACEMENT CHARACTER}",
        "e\N{COMBINING ACUTE ACCENT}",
    ),
]


@pytest.fixture(scope="module")
def folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def pair(folder):
    a_vocab = ByteLevelVocabulary.from_file(folder / queries.BYTE_LEVEL_FILE)
    return a_vocab, SentencePieceVocabulary.from_file(folder / queries.PIECE_FILE)


@pytest.fixture(scope="module")
def corpus():
    rng = Random(22)
    rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))))
        for doc_id in range(900)
    ]
    edge_cases = [
        " ",
        "  ",
        "a ",
        "a  ",
        " a",
        "the ▁ mark",
        "▁",
        "the▁ end",
        "x" * 3000,
        " " * 500 + "a",
    ]
    return [*rows, *enumerate(edge_cases, 1000), *edge_case_rows(rng)]


def reference_alignment(rows, folder):
    """Align whole texts using tokenizers and sentencepiece directly. Tokenizer A's token bytes come from the rank file."""
    a_tokenizer = tokenizers.Tokenizer.from_file(str(folder / queries.BYTE_LEVEL_FILE))
    a_tokenizer.encode_special_tokens = True
    a_bytes = {
        rank: token
        for token, rank in bpe.Tokenizer.from_file(
            folder / "byte_bpe_50k.tiktoken"
        ).ranks.items()
    }
    b_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(folder / queries.PIECE_FILE)
    )

    def get_b_bytes(token_id):
        piece = b_tokenizer.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align(text):
        a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
        b_ids = b_tokenizer.encode(text)
        token_bytes = [a_bytes[token_id] for token_id in a_ids], [
            get_b_bytes(token_id) for token_id in b_ids
        ]
        if not text or any(
            b"".join(tokens) != f" {text}".encode() for tokens in token_bytes
        ):
            return 0, 0, [], []
        a_ends, b_ends = (list(accumulate(map(len, tokens))) for tokens in token_bytes)
        links = [
            (a_id, b_id)
            for a_id, start, end in zip(a_ids, [0, *a_ends], a_ends)
            for b_id in b_ids[
                bisect_right(b_ends, start) : bisect_left(b_ends, end) + 1
            ]
        ]
        shared_boundaries = sorted(set(a_ends) & set(b_ends))
        groups = [([], []) for _ in shared_boundaries]
        for side, (ids, ends) in enumerate([(a_ids, a_ends), (b_ids, b_ends)]):
            for token_id, end in zip(ids, ends):
                groups[bisect_left(shared_boundaries, end)][side].append(str(token_id))
        return (
            len(a_ids),
            len(b_ids),
            ["|".join(map(",".join, group)) for group in groups],
            links,
        )

    aligned = [align(text or "") for _, text in rows]
    doc_counts = Counter(link for *_, links in aligned for link in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), count in doc_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    best_links = {
        link for link, count in doc_counts.items() if count == max_counts[link[0]]
    }
    doc_totals = [
        (sum(link in best_links for link in links), sum(map(doc_counts.get, links)))
        for *_, links in aligned
    ]
    doc_rows = [
        (doc_id, n_a, n_b, len(groups), len(links), *totals, ";".join(groups))
        for (doc_id, _), (n_a, n_b, groups, links), totals in zip(
            rows, aligned, doc_totals
        )
    ]
    return doc_rows, [
        (*link, count, link in best_links) for link, count in doc_counts.items()
    ]


@pytest.mark.parametrize(
    "spilling", [SpillConfig(), SpillConfig(text_bytes=2000, radix_bits=2, fan_in=3)]
)
def test_alignment_matches_brute_force_with_single_or_multi_pass_merge(
    corpus, pair, folder, spilling
):
    assert pair[0].encode([" <|endoftext|>"]) != [[220, 50256]]
    result = align_tokenizers(documents(corpus), *pair, spilling)
    expected_docs, expected_pairs = reference_alignment(corpus, folder)
    assert to_multiset(result.documents) == to_multiset(expected_docs) and to_multiset(
        result.pairs
    ) == to_multiset(expected_pairs)


def test_sliced_long_texts_match_reference_and_are_counted_once(pair, folder):
    rng = Random(23)
    mixed_texts = ["".join(rng.choices(FRAGMENTS, k=300)) for _ in range(6)]
    unsplittable_text = f"a {'漢字' * 400} b{' ' * 900}c"
    lossy_text = "the end " * 200 + "▁"
    boundary_texts = [
        "ab " * 66 + suffix for suffix in ("", "a", "a ", "ab", "ab ", "a  ", "a b")
    ]
    rows = list(
        enumerate(
            [
                *mixed_texts,
                mixed_texts[0],
                None,
                unsplittable_text,
                "",
                lossy_text,
                "the end " * 200,
                *boundary_texts,
            ]
        )
    )
    result = align_tokenizers(
        documents(rows), *pair, SpillConfig(text_bytes=200, radix_bits=1)
    )
    expected_docs, expected_pairs = reference_alignment(rows, folder)
    assert to_multiset(result.documents) == to_multiset(expected_docs) and to_multiset(
        result.pairs
    ) == to_multiset(expected_pairs)


def test_long_text_alignment_has_bounded_memory_overhead(pair):
    text = f" {random_text(Random(24), 1000, vocabulary=50)}".encode() * 1000
    spill_config = SpillConfig(text_bytes=2**16)
    token_alignment._align_in_slices(*pair, b" loads both vocabularies", spill_config)
    tracemalloc.start()
    try:
        aligned, _ = token_alignment._align_in_slices(*pair, text, spill_config)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.2 * aligned["groups"].nbytes + 100 * spill_config.text_bytes


def test_alignment_query_matches_reference(spark, sample_dir, corpus, folder, tmp_path):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .take(100)
        + corpus[-25:]
    )
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (*row[:-1], row[-1] and sha256(row[-1].encode()).hexdigest())
        for row in reference_alignment(rows, folder)[0]
    ]
    assert to_multiset(
        queries.tokenizer_alignment(spark, str(tmp_path))
    ) == to_multiset(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, ""), (2, "▁")]])
def test_corpus_without_tokens_returns_zero_counts(pair, rows):
    result = align_tokenizers(documents(rows), *pair)
    assert (
        to_multiset(result.documents)
        == to_multiset((doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows)
        and result.pairs.isEmpty()
    )


def test_invalid_utf8_produces_no_tokens(spark, pair):
    # The invalid byte sequence is synthetic test data.
    docs_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert to_multiset(align_tokenizers(docs_df, *pair).documents) == to_multiset(
        [(1, 0, 0, 0, 0, 0, 0, "")]
    )


def test_tasks_deserialize_without_backhaul_installed(pair, monkeypatch):
    def spy_map_in_arrow(df, task, schema):
        tasks.append(task)
        return map_in_arrow(df, task, schema)

    docs_df, tasks = documents([]), []
    map_in_arrow = type(docs_df).mapInArrow
    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    align_tokenizers(docs_df, *pair)
    script = "import pickle, sys; sys.modules['backhaul'] = None; assert pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(tasks), check=True
    )


def test_merging_long_runs_keeps_each_first_id_in_one_batch():
    rng = np.random.RandomState(4)
    runs = []
    expected = Counter()
    for _ in range(5):
        pairs = pair_runs.pack_pairs(
            rng.randint(60, size=60_000) ** 3, rng.randint(2000, size=60_000)
        )
        doc_ids = rng.randint(2**16, size=60_000)
        runs += [
            frames
            for _, frames, _ in pair_runs.spill_runs(pairs, doc_ids, radix_bits=0)
        ]
        expected.update(pair for pair, _ in set(zip(pairs.tolist(), doc_ids.tolist())))
    batches = list(pair_runs.merge_frames(runs))
    first_ids = [
        a_id for pairs, _ in batches for a_id in set(pairs >> pair_runs.ID_BITS)
    ]
    assert len(batches) > 2 and len(first_ids) == 60
    assert [entry for batch in batches for entry in zip(*batch)] == sorted(
        expected.items()
    )
