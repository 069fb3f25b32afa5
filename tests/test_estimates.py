"""Test approximate jobs, and exact jobs with no reference SQL, against brute-force results."""

import random
from collections import defaultdict
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tastegrid.models.published import ModelSelector
from tastegrid.operators.rating_graph import find_connected_components
from tastegrid.operators.vector_similarity import find_approx_nearest_neighbours
from tastegrid.plans import recommending, reports, reports_sql, similarity
from tastegrid.plans.shared_sql import IS_COMPLETE_RATING
from tastegrid.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of, run_sql
from tests.settings import LARGE_SCALE_SETTINGS


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def user_vectors(spark, data_dir) -> pd.DataFrame:
    users = ModelSelector().vectors(spark, data_dir, "user").toPandas()
    return pd.DataFrame(np.stack(users.factors), users.user_id)


def test_approx_distinct_raters_are_within_tolerance(spark, data_dir):
    exact = run_sql(data_dir, reports_sql.EXACT_DISTINCT_RATERS).to_pandas()
    joined = exact.merge(
        reports.approx_distinct_raters(spark, data_dir).toPandas(),
        "outer",
        ["genre", "period"],
    )
    assert (
        (joined.n_raters_x - joined.n_raters_y).abs()
        <= np.maximum(2, 0.05 * joined.n_raters_x)
    ).all()


def test_approx_heavy_hitters_match_exact_results(spark, data_dir):
    assert_matches_sql(
        reports.approx_heavy_hitters(spark, data_dir),
        data_dir,
        reports_sql.EXACT_HEAVY_HITTERS,
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    ratings = run_sql(data_dir, f"FROM ratings WHERE {IS_COMPLETE_RATING}").to_pandas()
    estimates = reports.approx_activity_quantiles(spark, data_dir).collect()
    assert len(estimates) == 4 * 7
    for measure, percentile, estimate in estimates:
        entity, statistic = measure.split("_")
        values = np.sort(ratings.groupby(f"{entity}_id").rating.agg(statistic))
        ranks = np.flatnonzero(np.isclose(values, estimate, rtol=1e-12)) + 1
        assert (
            np.abs(ranks - percentile / 100 * len(values)).min()
            <= 0.005 * len(values) + 1
        )


def test_approx_recommendations_have_high_recall(spark, data_dir):
    approx_df = recommending.approx_recommend_all_users(spark, data_dir)
    exact_pdf = recommending.recommend_all_users(spark, data_dir).toPandas()
    approx_pdf = approx_df.toPandas()
    top_k_cutoffs = exact_pdf.groupby("user_id").predicted_rating.min()

    assert len(approx_pdf.drop_duplicates(["user_id", "movie_id"])) == len(exact_pdf)
    assert (
        approx_pdf.predicted_rating >= approx_pdf.user_id.map(top_k_cutoffs)
    ).mean() >= 0.9
    assert approx_df.join(
        read_table(spark, data_dir, "ratings"), ["user_id", "movie_id"]
    ).isEmpty()
    assert_same_rows(
        approx_df,
        ModelSelector()
        .load(spark, data_dir)
        .predict(approx_df.drop("predicted_rating")),
    )


def test_approx_recommendations_are_independent_of_size_limits(
    spark, session_with, odd_dir
):
    job = partial(
        recommending.approx_recommend_all_users, data_dir=odd_dir, n=2, max_cosine=0.1
    )
    approx_rows = rows_of(job(spark), "user_id", "rank", "movie_id")
    assert approx_rows == rows_of(
        job(session_with(LARGE_SCALE_SETTINGS)), "user_id", "rank", "movie_id"
    )
    assert approx_rows != rows_of(
        recommending.recommend_all_users(spark, odd_dir, n=2),
        "user_id",
        "rank",
        "movie_id",
    )


def test_approx_similar_users_are_close_to_exact_nearest_neighbours(
    spark, data_dir, user_vectors
):
    neighbours = similarity.approx_similar_users(spark, data_dir).toPandas()
    unit_vectors = user_vectors.div(
        np.linalg.norm(user_vectors, axis=1), axis=0
    ).dropna()
    exact_similarity = (
        unit_vectors.loc[neighbours.user_id].values
        * unit_vectors.loc[neighbours.similar_id].values
    ).sum(axis=1)

    np.testing.assert_allclose(neighbours.similarity, exact_similarity, atol=1e-12)
    assert len(
        neighbours.query("user_id != similar_id").drop_duplicates(
            ["user_id", "similar_id"]
        )
    ) == 10 * len(unit_vectors)
    assert (
        neighbours.similarity.mean()
        >= 0.9 * np.sort(unit_vectors.values @ unit_vectors.values.T)[:, -11:-1].mean()
    )


def test_returns_n_neighbours_despite_duplicate_vectors_and_sparse_cells(session_with):
    random_vectors = np.random.default_rng(1).normal(size=(24, 3)).tolist()
    vectors = [[1.0, 2.0, 2.0]] * 15 + random_vectors + [[0.0, 0.0, 0.0]]
    df = session_with(LARGE_SCALE_SETTINGS).createDataFrame(
        enumerate(vectors), "id bigint, factors array<double>"
    )
    neighbours = (
        find_approx_nearest_neighbours(df, n=10, n_probes=1)
        .toPandas()
        .groupby("id")
        .similar_id.agg(set)
    )
    assert (
        list(neighbours.index) == list(range(39)) and (neighbours.map(len) == 10).all()
    )
    assert neighbours[14] <= set(range(11))


def test_user_clusters_are_compact_and_converged(
    spark, data_dir, user_vectors, tmp_path
):
    assignments = similarity.cluster_users(spark, data_dir, str(tmp_path)).toPandas()
    points = user_vectors.loc[assignments.user_id].values
    centroids = pd.DataFrame(points).groupby(assignments.segment).mean()
    squared_distances = ((points[:, None] - centroids.values) ** 2).sum(axis=2)
    saved_segments = pd.read_parquet(tmp_path / "segments").sort_values("segment")

    assert len(assignments) == len(user_vectors) and list(centroids.index) == list(
        range(10)
    )
    np.testing.assert_allclose(
        assignments.squared_distance,
        squared_distances[assignments.index, assignments.segment],
    )
    assert (squared_distances.argmin(axis=1) == assignments.segment).mean() >= 0.95
    assert (
        assignments.squared_distance.sum()
        <= 0.65 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    np.testing.assert_allclose(np.stack(saved_segments.centre), centroids, atol=1e-12)
    assert list(saved_segments.n_users) == list(np.bincount(assignments.segment))


def test_connected_components_handle_long_paths(spark, odd_dir):
    movie_ids = random.Random(3).sample(range(5000, 6000), 200)
    path_edges = [
        (7000 + i, movie_ids[i + offset]) for i in range(199) for offset in (0, 1)
    ]
    edges = path_edges + rows_of(
        read_table(spark, odd_dir, "ratings"), "user_id", "movie_id"
    )

    component_by_node = defaultdict(set)
    for user_id, movie_id in edges:
        if user_id is not None and movie_id is not None:
            endpoints = {("user", user_id), ("movie", movie_id)}
            merged = endpoints.union(*(component_by_node[node] for node in endpoints))
            component_by_node.update(dict.fromkeys(merged, merged))
    expected = []
    for (node_type, user_id), component in component_by_node.items():
        user_ids = [
            member_id for member_type, member_id in component if member_type == "user"
        ]
        if node_type == "user":
            expected.append(
                (user_id, min(user_ids), len(user_ids), len(component) - len(user_ids))
            )

    assert rows_of(
        find_connected_components(
            spark.createDataFrame(edges, "user_id bigint, movie_id bigint")
        )
    ) == sorted(expected)
