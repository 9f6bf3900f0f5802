from hashlib import sha256
from itertools import product
from math import floor, isfinite
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from backhaul.llm.clustering import ZoneMaps, find_candidate_centroids, cluster_vectors
from backhaul.llm.hilbert import hilbert_keys
from backhaul.llm.queries import read_table, vector_clusters
from tests.llm.corpora import to_multiset, make_df, with_conflicting_columns


def make_vectors_df(rows):
    return with_conflicting_columns(make_df(rows, "vec_id long, vector array<long>"))


def reference_kmeans(rows, num_clusters, num_iterations, seed):
    def init_sort_key(row):
        return row[0] is None, sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1]

    def find_nearest(vector):
        return min(
            (sum((x - c) ** 2 for x, c in zip(vector, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    centroids = [vector for _, vector in sorted(rows, key=init_sort_key)[:num_clusters]]
    for _ in range(num_iterations):
        clusters = [[] for _ in centroids]
        for _, vector in rows:
            clusters[find_nearest(vector)[1]].append(vector)
        centroids = [
            [sum(xs) // len(members) for xs in zip(*members)] or previous
            for members, previous in zip(clusters, centroids)
        ]
    return centroids, [
        (vec_id, find_nearest(vector)[1], min(find_nearest(vector)[0], 2**63 - 1))
        for vec_id, vector in rows
    ]


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2), (9, 1)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


@settings(deadline=None, database=None)
@given(
    *(
        arrays(np.int64, (num_rows, 2), elements=st.integers(-5, 5))
        for num_rows in (6, 2)
    )
)
def test_candidates_include_nearest_centroids_of_every_point_in_bounding_box(
    centroids, corners
):
    low = corners.min(axis=0)
    high = corners.max(axis=0)
    candidates = set(find_candidate_centroids(centroids, low, high))
    for point in product(*map(range, low, high + 1)):
        distances = ((centroids - point) ** 2).sum(axis=1)
        assert set(np.flatnonzero(distances == distances.min())) <= candidates


def test_hilbert_ordering_is_robust_to_outliers():
    rng = np.random.RandomState(6)
    centroids = rng.randint(-1000, 1000, (8, 64))
    points = centroids[rng.randint(8, size=8000)] + rng.randint(-20, 20, (8000, 64))
    points[::1500] = 10**7
    blocks = ZoneMaps.build(
        make_vectors_df(enumerate(points.tolist())), block_rows=32
    ).blocks.collect()
    candidate_counts = [
        len(
            find_candidate_centroids(
                centroids, np.array(block.low), np.array(block.high)
            )
        )
        for block in blocks
    ]
    assert (
        sum(len(block.ids) for block in blocks) == 8000
        and np.mean(candidate_counts) < 2
    )


def test_zone_maps_prune_most_centroids():
    points = np.random.RandomState(1).randint(-1000, 1000, (20_000, 3))
    blocks = ZoneMaps.build(
        make_vectors_df(enumerate(points.tolist())), block_rows=64
    ).blocks.collect()
    candidate_counts = [
        len(
            find_candidate_centroids(
                points[:100], np.array(block.low), np.array(block.high)
            )
        )
        for block in blocks
    ]
    assert sorted(vec_id for block in blocks for vec_id in block.ids) == list(
        range(20_000)
    )
    assert np.mean(candidate_counts) < 12


@pytest.mark.parametrize("outlier", [9, 2**40, 2**63 - 1])
def test_matches_reference_kmeans_with_ties_duplicates_and_extreme_values(outlier):
    rng = Random(2)
    rows = [
        (n, [1, -2, 0] if n % 3 == 0 else [rng.randint(-4, 4) for _ in range(3)])
        for n in range(-50, 250)
    ]
    rows += [rows[7]] * 20 + [
        (None, [4, 4, 4]),
        (8, [0, 0, 0]),
        (300, [outlier] * 3),
        (301, [outlier, 0, -outlier]),
    ]
    invalid_rows = [(400, None), (401, []), (402, [1, None, 1]), (403, [1, 2, 3, 4])]
    actual = cluster_vectors(
        make_vectors_df(rows + invalid_rows),
        dimensions=3,
        clusters=7,
        rounds=3,
        seed=5,
        block_rows=8,
    )
    centroids, assignments = reference_kmeans(rows, 7, 3, 5)
    assert actual.centroids == centroids and to_multiset(
        actual.assignments
    ) == to_multiset(assignments)
    assert actual.inertias() == [
        sum(row[2] for row in assignments if row[1] == cluster) for cluster in range(7)
    ]


def test_uses_vectors_as_centroids_when_fewer_vectors_than_clusters():
    rows = [(1, [5]), (2, [5]), (None, [-3])]
    actual = cluster_vectors(make_vectors_df(rows), dimensions=1, clusters=8, rounds=2)
    assert actual.centroids == [[5], [5], [-3]] and to_multiset(
        actual.assignments
    ) == to_multiset([(1, 0, 0), (2, 0, 0), (None, 2, 0)])


@pytest.mark.parametrize("count", [0, 150])
def test_vector_clusters_query_matches_reference(spark, sample_dir, tmp_path, count):
    rows = [
        tuple(row)
        for row in read_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .take(count)
    ]
    rows += [
        (-1, None),
        (-2, [0.5] * 63),
        *((-3, [0.5] * 63 + [x]) for x in (None, float("nan"), float("inf"))),
    ]
    make_df(rows, "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    valid_rows = [
        row
        for row in rows
        if len(row[1] or ()) == 64
        and all(x is not None and isfinite(x) for x in row[1])
    ]
    centroids, assignments = reference_kmeans(
        [(vec_id, [floor(1024 * x) for x in vector]) for vec_id, vector in valid_rows],
        8,
        10,
        3,
    )
    inertias = [
        sum(row[2] for row in assignments if row[1] == cluster) for cluster in range(8)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    assert to_multiset(vector_clusters(spark, str(tmp_path))) == to_multiset(expected)
