from collections import Counter
from random import Random

import pytest

from backhaul.llm.substring_dedup import (
    DedupConfig,
    factorize,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
    make_df,
)


def repeated_positions(texts, window_size):
    doc_words = [(text or "").encode().split() for text in texts]
    doc_windows = [
        [tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)]
        for words in doc_words
    ]
    counts = Counter(window for windows in doc_windows for window in windows)
    repeat_starts = [
        [i for i, window in enumerate(windows) if counts[window] > 1]
        for windows in doc_windows
    ]
    return doc_words, [
        {start + i for start in starts for i in range(window_size)}
        for starts in repeat_starts
    ]


def test_removal_matches_brute_force():
    rng = Random(3)
    passage = random_text(rng, 120).split()
    line = random_text(rng, 30)
    repeated_text = random_text(rng, 40)
    texts = [
        *(
            " ".join(
                [
                    random_text(rng, 9),
                    *passage[n:][: rng.randint(30, 45)],
                    random_text(rng, 9),
                ]
            )
            for n in range(70)
        ),
        *(
            f"{random_text(rng, 20, 3)} {line} {random_text(rng, 20, 3)}"
            for _ in range(40)
        ),
        f"{repeated_text} between {repeated_text}",
        "la " * 36,
        "lu " * 35,
        "tic\ttac\n" * 40,
    ]
    rows = [*enumerate(texts), *edge_case_rows(rng)]
    doc_words, removed_by_doc = repeated_positions([text for _, text in rows], 35)
    actual = remove_repeated_passages(
        documents(rows), DedupConfig(shelf_blocks=8)
    ).collect()
    assert to_multiset(
        (*row[:3], tuple(row.kept_text.encode().split())) for row in actual
    ) == to_multiset(
        (
            doc_id,
            len(words),
            len(removed),
            tuple(word for i, word in enumerate(words) if i not in removed),
        )
        for (doc_id, _), words, removed in zip(rows, doc_words, removed_by_doc)
    )


@pytest.mark.parametrize(
    "parsing",
    [DedupConfig(9, 2, 10**6), DedupConfig(9, 4, 12), DedupConfig(8, 8)],
    ids=str,
)
def test_factors_match_their_source_and_cover_all_repeats(parsing):
    rng = Random(4)
    texts = [random_text(rng, rng.randrange(80), vocabulary=3) for _ in range(80)]
    texts += texts[:5]
    doc_words, removed_by_doc = repeated_positions(texts, parsing.min_words)
    covered_by_doc = [set() for _ in texts]
    docs_df = make_df(
        [(doc, text.encode()) for doc, text in enumerate(texts)],
        "doc long, text binary",
    )
    for doc, start, length, source in factorize(docs_df, parsing).collect():
        assert length >= parsing.min_words and tuple(source) != (doc, start)
        assert (
            doc_words[doc][start : start + length]
            == doc_words[source.doc][source.start : source.start + length]
        )
        covered_by_doc[doc].update(range(start, start + length))
    assert covered_by_doc == removed_by_doc


def test_removes_repeat_across_factor_boundary_and_preserves_whitespace():
    rows = [
        (1, " Intro:\n\na b c d e f\nend,  really\n"),
        (2, "a b c d"),
        (3, "c d e f"),
        (4, "A b c d"),
    ]
    actual = (
        remove_repeated_passages(documents(rows), DedupConfig(4, 1))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.spans, row.kept_text) for row in actual] == [
        ([(1, 7)], " Intro:\n\nend,  really\n"),
        ([(0, 4)], ""),
        ([(0, 4)], ""),
        ([], "A b c d"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_removes_nothing_when_no_document_reaches_window_size(rows):
    assert [
        row.n_removed for row in remove_repeated_passages(documents(rows)).collect()
    ] == [0] * len(rows)
