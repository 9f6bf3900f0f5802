from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from backhaul.llm import hamming
from backhaul.llm.hamming import (
    MultiIndex,
    find_pairs_within_radius,
    find_shared_buckets,
)
from backhaul.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
    make_df,
)

COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def reference_near_dedup(rows):
    doc_words = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in doc_words
    ]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 75 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    canonical_rows = [
        min((rows[i] for i in group), key=lambda row: (row[0] is None, row[0] or 0))
        for group in groups
    ]
    return [
        (row[0], len(shingles), canonical[0], row == canonical)
        for row, shingles, canonical in zip(rows, shingle_sets, canonical_rows)
    ]


def edited(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_match_brute_force_when_buckets_are_split_into_many_blocks():
    rng = Random(1)
    original = random_text(rng, 200)
    passage = random_text(rng, 60)
    chain = [random_text(rng, 150)]
    for _ in range(25):
        chain.append(edited(rng, chain[-1], 3))
    texts = [
        *(edited(rng, original, rng.randrange(9)) for _ in range(120)),
        *(f"{passage} {random_text(rng, rng.randrange(30))}" for _ in range(100)),
        *chain,
        *(random_text(rng, rng.randrange(1, 90)) for _ in range(50)),
        *(
            original.upper().replace(" ", "\n "),
            "one two",
            "ONE\ttwo",
            "one two three",
            "É",
            "é",
        ),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows(rng), (None, original)]
    result_df = near_duplicate_groups(
        documents(rows), SimilarityConfig(block_weight=16)
    )
    assert to_multiset(result_df.select(COLUMNS)) == to_multiset(
        reference_near_dedup(rows)
    )


def test_skips_boilerplate_only_pairs_without_losing_matches(monkeypatch):
    rng = Random(3)
    boilerplate = random_text(rng, 79)
    texts = [f"{boilerplate} {random_text(rng, 45)}" for _ in range(400)]
    for _ in range(12):
        texts.append(edited(rng, texts[-1], 2))
    # The boilerplate alone has 75 shingles: exactly 75% of the second text below, and under 75% of the third.
    texts += [
        f"{boilerplate} {random_text(rng, num_words)}"
        for num_words in (0, 25, 26, 10, 12, 20)
    ]
    rows = list(enumerate(texts))
    max_block_counts = []
    original_tiles = hamming._tiles

    def spy_tiles(members, nodes, buckets):
        max_block_counts.append(buckets.agg(F.max("mixed")).first()[0])
        return original_tiles(members, nodes, buckets)

    monkeypatch.setattr(hamming, "_tiles", spy_tiles)
    result_df = near_duplicate_groups(documents(rows), SimilarityConfig(block_weight=2))
    assert to_multiset(result_df.select(COLUMNS)) == to_multiset(
        reference_near_dedup(rows)
    )
    assert max_block_counts[0] <= hamming.HOT_BUCKET_BLOCKS


def test_prefilter_only_removes_nodes_from_hot_buckets():
    index = MultiIndex(chunks=2, symbols=1, bits=8, errors=0)
    rows = [(node, [0, node], node, 1) for node in range(40)] + [(40, [1, 39], 40, 1)]
    nodes_df = make_df(
        rows, "node long, signature array<long>, label long, weight long"
    )
    tiles = find_pairs_within_radius(
        find_shared_buckets(nodes_df, index),
        nodes_df,
        index,
        2,
        lambda hot_df: hot_df.filter("node < 3"),
    ).collect()
    pairs = sorted(
        tuple(sorted((row.node, neighbor)))
        for row in tiles
        for neighbor in row.partners
    )
    assert pairs == [(0, 1), (0, 2), (1, 2), (39, 40)]


def test_matches_at_exactly_75_percent_and_keeps_one_document_per_group():
    words = [f"w{i}" for i in range(400)]
    rows = [
        (7, " ".join(words[:104])),
        (3, " ".join(words[:79])),
        (5, " ".join(words[200:305])),
        (6, " ".join(words[200:279])),
        (8, "a repeated row"),
        (8, "a repeated row"),
        (9, None),
        (10, None),
    ]
    docs_df = documents(rows)
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        docs_df.filter("doc_id != 7").distinct()
    )


def test_empty_input_returns_no_rows():
    assert drop_near_duplicates(documents([])).isEmpty()


@pytest.mark.parametrize(
    "index",
    [MultiIndex(4, 4, 2, 1), MultiIndex(3, 8, 1, 2), MultiIndex(5, 2, 3, 0)],
    ids=str,
)
def test_hamming_join_finds_each_pair_within_radius_once(index):
    rng = np.random.RandomState(2)
    symbols = np.tile(
        rng.randint(2**index.bits, size=(5, index.chunks * index.symbols)), (30, 1)
    )
    noise_mask = rng.rand(*symbols.shape) < 0.35
    symbols[noise_mask] = rng.randint(2**index.bits, size=noise_mask.sum())
    labels = [-1 if node % 3 == 0 else node for node in range(len(symbols))]
    rows = [
        (node, index.pack(node_symbols).tolist(), labels[node], 1)
        for node, node_symbols in enumerate(symbols)
    ]
    nodes_df = make_df(
        rows, "node long, signature array<long>, label long, weight long"
    )

    tiles = find_pairs_within_radius(
        find_shared_buckets(nodes_df, index), nodes_df, index, block_weight=8
    ).collect()
    assert sorted(
        tuple(sorted((row.node, neighbor)))
        for row in tiles
        for neighbor in row.partners
    ) == [
        (a, b)
        for a, b in combinations(range(len(symbols)), 2)
        if labels[a] != labels[b] and (symbols[a] != symbols[b]).sum() <= index.radius
    ]
    assert {(row.tile, neighbor) for row in tiles for neighbor in row.partners} <= {
        row[:2] for row in tiles
    }
    distances_df = nodes_df.orderBy("node").select(
        index.distance("signature", lit(rows[0][1]).cast("array<long>"))
    )
    assert [row[0] for row in distances_df.collect()] == (symbols != symbols[0]).sum(
        axis=1
    ).tolist()
