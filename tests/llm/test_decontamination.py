import re
from random import Random

import pytest

from backhaul.llm import positional_index
from backhaul.llm.decontamination import contamination, drop_contaminated
from backhaul.llm.positional_index import PositionalIndex
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
    make_df,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, configured, work_done


def benchmark(rows):
    return with_conflicting_columns(make_df(rows, "item_id long, text string"))


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text, items):
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(hit_positions)),
        tuple(sorted(item_ids - {None})),
    )


def test_contamination_matches_brute_force():
    rng = Random(5)
    edge_cases = edge_case_rows(rng)
    items = [
        (item_id, random_text(rng, rng.randint(9, 30), 12)) for item_id in range(8)
    ]
    items += [
        (8, items[0][1]),
        (8, "w1 w1 w2"),
        (None, "w3, w4: W5"),
        (9, None),
        (10, "?!"),
        (11, "ÉCOLE"),
    ]
    items += [
        (12, "école"),
        (13, edge_cases[3][1]),
        (13, edge_cases[3][1]),
        (14, edge_cases[5][1][:99]),
        (15, edge_cases[-1][1][-200:]),
    ]
    texts = []
    for _ in range(80):
        leaked_words = rng.choice(items[:8])[1].split()[rng.randrange(4) :][
            : rng.randint(8, 20)
        ]
        texts.append(
            f"{random_text(rng, rng.randrange(9), 12)} {'_-'.join(leaked_words).upper()}.{random_text(rng, 30, 12)}"
        )
    rows = [*enumerate(texts), *edge_cases]
    actual = contamination(documents(rows), benchmark(items)).collect()
    assert to_multiset(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            tuple(i for span in row.spans for i in range(*span)),
            tuple(row.item_ids),
        )
        for row in actual
    ) == to_multiset(
        (doc_id, *reference_contamination(text, items)) for doc_id, text in rows
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_reloaded_index_finds_shortest_match_per_start_position(spark, tmp_path, slop):
    rng = Random(6)
    texts = [random_text(rng, 60, vocabulary=4).split() for _ in range(20)]
    phrases = [
        random_text(rng, length, vocabulary=4).split() for length in (1, 2, 3, 4, 4, 6)
    ] + [["w0", "absent"]]
    expected = []
    for phrase_id, phrase in enumerate(phrases):
        for doc_id, words in enumerate(texts):
            for start in (i for i, word in enumerate(words) if word == phrase[0]):
                remaining_words = iter(
                    enumerate(words[start : start + len(phrase) + slop], start + 1)
                )
                ends = [
                    next((end for end, word in remaining_words if word == term), None)
                    for term in phrase
                ]
                expected += [(phrase_id, doc_id, start, ends[-1])] if ends[-1] else []

    docs = documents([(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)])
    PositionalIndex.build(docs).postings.write.parquet(str(tmp_path / "index"))
    index = PositionalIndex(spark.read.parquet(str(tmp_path / "index")))
    phrases_df = make_df(
        [*enumerate(phrases), (98, []), (99, None)],
        "phrase_id long, terms array<string>",
    )
    assert to_multiset(
        index.search(phrases_df, slop).select("phrase_id", "doc.doc_id", "start", "end")
    ) == to_multiset(expected)


def test_long_posting_lists_are_fetched_in_batches_and_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(positional_index, "_STRETCHES_PER_WAVE", 2)
    text_expr = "concat(repeat('of the ', 500), if(id % 25 = 0, 'rare of the words', '')) AS text"
    index = PositionalIndex.build(
        spark.range(200, numPartitions=4).selectExpr("id AS doc_id", text_expr)
    )
    phrases_df = make_df(
        [(1, ["the", "rare", "of", "the", "words"])],
        "phrase_id long, terms array<string>",
    )
    with configured(spark, LARGE_DATA_CONF), work_done(spark) as metrics:
        assert to_multiset(
            index.search(phrases_df).select("doc.doc_id", "start")
        ) == to_multiset((n, 999) for n in range(0, 200, 25))
    assert metrics["shuffleRecordsWritten"] < index.postings.count() / 100


def test_only_contaminated_documents_are_dropped():
    docs = documents(
        [
            (1, "What is two plus two?"),
            (1, "two plus three"),
            (2, None),
            (None, "TWO plus two"),
        ]
        * 2
    )
    clean_df = drop_contaminated(docs, benchmark([(1, "two plus two")]))
    assert to_multiset(clean_df) == to_multiset(
        docs.filter("text IS NULL OR text = 'two plus three'")
    )


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_corpus_or_benchmark_has_no_matches(rows, items):
    actual = contamination(documents(rows), benchmark(items)).drop("doc").collect()
    assert [tuple(row) for row in actual] == [(1, 2, 0, [], [])] * len(rows)
