"""Tests for vantage-point tree k-NN search, checked against a brute-force search."""

import math

import numpy as np
import pytest

from tastegrid.llm.kernels.vantage_tree import KnnSearch, Vectors, build_tree
from tastegrid.llm.neighbours import TreeSettings, nearest_neighbours
from tests.comparing import rows_of
from tests.llm.corpus import table

SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0, 0.0],
    [1.0, None, 0.0],
    [1.0, math.nan, 0.0],
    [1.0, math.inf, 0.0],
]


def find_neighbours_brute_force(vectors: np.ndarray, query_ids: range) -> list[tuple]:
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    results = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:6]
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(neighbour_ids[:5], 1)
        ]
    return results


@pytest.mark.parametrize(
    "shard_numbers", [1 << 20, 8000], ids=["one tile", "many tiles"]
)
def test_search_without_relaxation_is_exact_with_many_duplicate_vectors(
    spark, shard_numbers
):
    vectors = np.random.default_rng(0).normal(size=(600, 3))
    vectors[::3] = vectors[0]
    rows = [
        *enumerate(vectors.tolist()),
        (7, vectors[7].tolist()),
        *enumerate(INVALID_EMBEDDINGS, 700),
        (None, [1.0, 2.0, 3.0]),
    ]
    vectors_df = table(spark, [*rows, (800, [1.0, 2.0])], SCHEMA).selectExpr(
        "*", "0 AS length", "0 AS score"
    )
    settings = TreeSettings(relaxation=1, leaf_size=4, shard_numbers=shard_numbers)
    result = nearest_neighbours(
        vectors_df.filter("vec_id % 5 = 0 OR vec_id >= 700"), vectors_df, 5, settings
    )
    assert rows_of(result) == find_neighbours_brute_force(vectors, range(0, 600, 5))


@pytest.mark.parametrize(
    "n_dimensions, n_clusters", [(64, 1), (64, 200), (8, 1), (3, 1)]
)
def test_default_relaxation_achieves_90_percent_recall(n_dimensions, n_clusters):
    rng = np.random.default_rng(1)
    settings = TreeSettings()
    centres = rng.normal(size=(n_clusters, n_dimensions)) * 2 * (n_clusters > 1)
    points = centres[rng.integers(n_clusters, size=8000)] + rng.normal(
        size=(8000, n_dimensions)
    )
    vectors = Vectors.of(np.arange(8000), points)
    search = KnnSearch(
        build_tree(vectors, settings.leaf_size),
        vectors[vectors.ids[::50]],
        5,
        settings.relaxation,
    )
    exact = find_neighbours_brute_force(points, range(0, 8000, 50))
    assert (
        np.mean(
            [
                neighbour_id in search.ids[query_id // 50]
                for query_id, _, neighbour_id, _ in exact
            ]
        )
        >= 0.9
    )


def test_higher_relaxation_compares_fewer_vectors():
    vectors = Vectors.of(
        np.arange(2000), np.random.default_rng(2).normal(size=(2000, 5))
    )
    exact, relaxed = (
        KnnSearch(build_tree(vectors, 16), vectors[np.arange(50)], 5, relaxation)
        for relaxation in (1, 3)
    )
    assert relaxed.n_compared < exact.n_compared < 50 * 2000 / 2


def test_handles_few_candidates_extreme_magnitudes_and_empty_tables(spark):
    vectors_df = table(spark, [(1, [1e300, 0.0]), (2, [1e-300, 0.0])], SCHEMA)
    assert rows_of(nearest_neighbours(vectors_df, vectors_df)) == [
        (1, 1, 2, 1.0),
        (2, 1, 1, 1.0),
    ]
    assert nearest_neighbours(vectors_df, vectors_df.limit(0)).collect() == []
    assert nearest_neighbours(vectors_df.limit(0), vectors_df).collect() == []
