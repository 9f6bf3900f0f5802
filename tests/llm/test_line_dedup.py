import string
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from backhaul.llm.line_dedup import LineIndex, remove_repeated_lines
from backhaul.llm.perfect_hash import PerfectHash
from tests.llm.corpora import to_multiset, documents, edge_case_rows, random_text

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_line_dedup(rows, min_length=20, min_documents=3):
    def normalize(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        canonical_id = max(
            doc_ids,
            key=lambda candidate_id: (candidate_id is not None, candidate_id or 0),
        )
        return (
            len(normalize(line)) < min_length
            or len(doc_ids) < min_documents
            or doc_id == canonical_id
        )

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_ids_by_line = defaultdict(list)
    for doc_id, lines in doc_lines:
        for normalized_line in set(map(normalize, lines)):
            doc_ids_by_line[normalized_line].append(doc_id)
    for doc_id, lines in doc_lines:
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


@pytest.fixture(scope="module")
def corpus():
    rng = Random(21)
    footer = "Follow us on all our channels"
    shared_lines = [random_text(rng, 6) for _ in range(250)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "🙂" * 19,
        "🙂" * 20,
        "",
        " ",
    ] * 4

    def generate_line():
        text = rng.choice([footer, rng.choice(shared_lines), random_text(rng, 6)])
        return rng.choice(
            [text, text, text.upper(), f" \t{text}\x0b\r", f"\N{NO-BREAK SPACE}{text}"]
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randint(1, 14))))
        for doc_id in range(-100, 200)
    ]
    null_id_rows = [(None, "only documents without an id hold this")] * 3
    below_threshold_rows = [
        (300 + n, "in two documents, but many times\n" * 9) for n in range(2)
    ]
    footer_rows = [(None, footer), *[(2**40, footer)] * 2, (7, f"{footer}\n" * 9000)]
    return [
        *rows,
        *edge_case_rows(rng),
        *null_id_rows,
        *below_threshold_rows,
        *footer_rows,
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 63, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.RandomState(3).randint(2**64, size=(count, 2), dtype=np.uint64)
    keys[::2, 0], keys[1::2, 1] = 7, 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 64 * len(perfect_hash.words) <= 3.5 * count + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


@pytest.mark.parametrize("rule", [(20, 3), (0, 1)])
def test_line_dedup_matches_brute_force(corpus, rule):
    assert to_multiset(remove_repeated_lines(documents(corpus), *rule)) == to_multiset(
        reference_line_dedup(corpus, *rule)
    )


def test_broadcast_and_distributed_lookups_match_with_many_shards(corpus):
    index = LineIndex.build(documents(corpus), shard_lines=8)
    broadcast_df = index.remove_from(documents(corpus), 3)
    distributed_df = index.remove_from(
        documents(corpus), 3, broadcast_bytes=0, task_probes=40
    )
    assert (
        index.shard_count > 10
        and "Exchange"
        not in broadcast_df._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        to_multiset(broadcast_df)
        == to_multiset(distributed_df)
        == to_multiset(reference_line_dedup(corpus))
    )


def test_index_removes_duplicate_lines_from_unseen_documents(corpus):
    unseen_docs = documents(
        [(5000, "a line that nobody else has written\nFOLLOW US ON ALL OUR CHANNELS")]
    )
    deduplicated_df = LineIndex.build(documents(corpus)).remove_from(unseen_docs, 3)
    assert to_multiset(deduplicated_df) == to_multiset(
        [(5000, 2, 1, "a line that nobody else has written")]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "a long line that is not repeated")]]
)
@pytest.mark.parametrize("broadcast_bytes", [-1, 100])
def test_empty_index_removes_no_lines(rows, broadcast_bytes):
    index = LineIndex.build(documents(rows))
    assert to_multiset(
        index.remove_from(documents(rows), 3, broadcast_bytes)
    ) == to_multiset(reference_line_dedup(rows))
