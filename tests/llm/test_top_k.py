from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col

from backhaul.llm.top_k import quantize, threshold_search, top_inner_products
from tests.llm.corpora import to_multiset, make_df, with_conflicting_columns
from tests.support import work_done


def make_vectors_df(rows):
    return with_conflicting_columns(make_df(rows, "vec_id long, vector array<long>"))


def reference_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum((a or 0) * (b or 0) for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vector is not None and vec_id not in (None, query_id)
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def test_merged_block_results_match_brute_force():
    rng = Random(7)
    rows = [
        (n, [2, -1, 2, 0] if n % 3 == 0 else [rng.randint(-3, 3) for _ in range(4)])
        for n in range(-20, 200)
    ]
    rows += [
        (300, [0, 0, 0, 0]),
        (310, []),
        (320, [3, None]),
        (330, [1, 1, 1, 1, 9]),
        (1, [3, -3, 3, 3]),
        rows[5],
    ]
    queries = [row for row in rows if row[0] % 10 == 0]
    candidates = [*rows, (None, [9, 9, 9, 9]), (400, None), (401, [2**55 + 1, 0, 0, 0])]
    queries_df = make_vectors_df([*queries, queries[0], (None, [1]), (400, None)])
    result_df = top_inner_products(
        queries_df, make_vectors_df(candidates), 12, query_block=8, candidate_block=50
    )
    assert to_multiset(result_df) == to_multiset(
        reference_top_k(queries, candidates, 12)
    )


def test_handles_skew_from_duplicate_rows_and_ids():
    queries = [(0, [1, 1]), (7, [1, 1]), (8, [-1, 2])]
    rows = (
        [(7, [90, 90])] * 100
        + [(8, [-n, n]) for n in range(100)]
        + [(n, [n % 9, n % 5]) for n in range(10, 110)]
    )
    result_df = top_inner_products(
        make_vectors_df(queries), make_vectors_df(rows), 5, candidate_block=40
    )
    assert to_multiset(result_df) == to_multiset(reference_top_k(queries, rows, 5))


@pytest.mark.parametrize("rows", [[], [(0, [1])], [(0, [1]), (1, [-2]), (2, [-2])]])
def test_fewer_than_k_candidates(rows):
    assert to_multiset(
        top_inner_products(make_vectors_df(rows), make_vectors_df(rows), 5)
    ) == to_multiset(reference_top_k(rows, rows, 5))


@settings(deadline=None, database=None)
@given(st.data(), st.integers(1, 4), st.integers(1, 60), st.integers(1, 5))
def test_early_termination_preserves_results(data, num_dims, num_candidates, k):
    queries, candidates = (
        data.draw(arrays(np.int64, (n, num_dims), elements=st.integers(-4, 4)))
        for n in (3, num_candidates)
    )
    top_indices, scores, _ = threshold_search(queries, candidates, k)
    expected = np.argsort(-(queries @ candidates.T), axis=1, kind="stable")[:, :k]
    assert (top_indices == expected).all() and (
        scores == np.take_along_axis(queries @ candidates.T, expected, 1)
    ).all()


def test_upper_bound_prunes_most_candidates_in_low_dimensions():
    vectors = np.random.RandomState(8).normal(scale=1000, size=(20_000, 3)).round()
    assert threshold_search(vectors[:5], vectors, 10)[2].max() < len(vectors) / 3


def test_lower_bound_from_earlier_blocks_terminates_search_sooner():
    vectors = np.random.RandomState(9).normal(scale=1000, size=(20_000, 3)).round()
    lower_bounds = threshold_search(vectors[:5], vectors[2000:], 10)[1][:, -1].astype(
        np.int64
    )
    scanned_without_bounds, scanned_with_bounds = (
        threshold_search(vectors[:5], vectors[:2000], 10, floors=bounds)[2]
        for bounds in (None, lower_bounds)
    )
    assert scanned_with_bounds.sum() < scanned_without_bounds.sum()


def test_shuffle_size_scales_linearly_with_row_count_over_multiple_rounds(spark):
    def measure_shuffle_bytes(num_rows):
        vector_expr = "transform(sequence(1, 32), d -> xxhash64(id, d) % 50) AS vector"
        vectors_df = spark.range(num_rows, numPartitions=2).selectExpr(
            "id AS vec_id", vector_expr
        )
        with work_done(spark) as metrics:
            assert (
                len(
                    top_inner_products(
                        vectors_df.filter("vec_id % 20 = 0"),
                        vectors_df,
                        20,
                        query_block=100,
                    ).collect()
                )
                == num_rows
            )
        return metrics["shuffleBytesWritten"]

    assert measure_shuffle_bytes(8000) < 2.2 * measure_shuffle_bytes(4000)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors():
    rows = [
        ([0.5, -0.001, 0.0],),
        ([1.0, None],),
        ([float("nan")],),
        ([float("-inf")],),
        (None,),
        ([],),
    ]
    actual = (
        make_df(rows, "embedding array<float>")
        .select(quantize(col("embedding"), 64))
        .collect()
    )
    assert [row[0] for row in actual] == [[32, -1, 0], None, None, None, None, []]
