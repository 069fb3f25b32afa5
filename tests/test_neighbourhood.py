"""Tests for movie similarities and neighbourhood predictions: edge-case results and shuffle volume."""

import pyarrow as pa
import pytest

from tastegrid.kernels.bundles import tile_bundles
from tastegrid.operators.neighbourhood import Neighbourhood
from tastegrid.plans import similarity, similarity_sql
from tastegrid.sources.tables import create_literal_dataframe
from tests.comparing import assert_matches_sql, rows_of
from tests.costs import measure_execution
from tests.settings import NO_BROADCAST_SETTINGS
from tests.tables import write_tables
from tests.test_growth import generate_random_ratings

LARGE_ID = 2**62 + 1
SHARDED_CONF = {
    "spark.tastegrid.movies_per_block": 4,
    "spark.tastegrid.entries_per_tile": 8,
    "spark.tastegrid.rows_per_part": 40,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 2,
}


@pytest.fixture(scope="module")
def faulty_dir(tmp_path_factory) -> str:
    """Write synthetic ratings with nulls, duplicates, out-of-range values and movies with too few co-raters."""
    movies = [1, 2, 3, 4, -5, LARGE_ID, LARGE_ID + 1]
    base = [
        (user, movie, (user * movie) % 5 + 1)
        for user in [1, 2, 3, 4, -5, LARGE_ID]
        for movie in movies
    ]
    base += [(1, 1, 2)] * 60 + [
        (None, 1, 3),
        (1, None, 3),
        (1, 2, None),
        (None, None, None),
    ]
    base += [
        (user, movie, rating)
        for user in (1, 2, 3)
        for movie, rating in [(10, 0), (11, -2), (12, 70)]
    ]
    base += [(1, 20, 4), (1, 21, 4), (2, 21, 5), (30, 22, 1)] * 3
    test = [
        (user, movie, 3)
        for user in [1, -5, LARGE_ID, 30, 99, None]
        for movie in [*movies, 10, 11, 21, 99, None]
    ]
    tables = {
        "ratings": base,
        "ratings_base": base,
        "ratings_test": [*test, *test, (2, 1, None)],
    }
    timestamped_tables = {
        name: [(*row, 0) for row in rows] for name, rows in tables.items()
    }
    return write_tables(tmp_path_factory.mktemp("faulty"), timestamped_tables)


@pytest.mark.parametrize(
    "settings",
    [{}, SHARDED_CONF, SHARDED_CONF | NO_BROADCAST_SETTINGS],
    ids=["whole", "shards", "joined"],
)
@pytest.mark.parametrize("name", ["similar_movies_by_ratings", "predict_by_neighbours"])
def test_results_match_sql_on_edge_case_ratings(
    session_with, faulty_dir, name, settings
):
    result = getattr(similarity, name)(session_with(settings), faulty_dir)
    assert_matches_sql(result, faulty_dir, getattr(similarity_sql, name.upper()))


def test_similarities_shuffle_rating_rows_only_once(session_with):
    session = session_with({"spark.tastegrid.rows_per_part": 20_000})
    n_ratings = 100_000
    ratings = generate_random_ratings(session, n_ratings, 5000, 200)
    metrics = measure_execution(
        session, lambda: Neighbourhood(ratings, 3).most_similar(2).collect()
    )
    assert metrics.shuffled_rows < 1.2 * n_ratings


def test_partition_count_scales_with_row_count_regardless_of_file_size(session_with):
    session = session_with({"spark.tastegrid.rows_per_part": 50})
    n_partitions = 3 * session.sparkContext.defaultParallelism
    ratings = session.range(50 * n_partitions).selectExpr(
        "id DIV 5 AS user_id", "id % 5 AS movie_id", "3 AS rating"
    )
    neighbourhood = Neighbourhood(ratings, 3)
    assert neighbourhood.strips().rdd.getNumPartitions() >= n_partitions
    assert (
        neighbourhood.predict(ratings.drop("rating"), 40).rdd.getNumPartitions()
        >= n_partitions
    )


def test_baskets_are_aggregated_in_bounded_partitions_without_broadcast(session_with):
    session = session_with(
        NO_BROADCAST_SETTINGS | {"spark.tastegrid.rows_per_part": 1000}
    )
    similarities = Neighbourhood(
        generate_random_ratings(session, 10_000, 1000, 20), 3
    ).strips()
    assert len(similarities.inputFiles()) >= 20


def test_bundle_size_is_bounded_regardless_of_input_batch_size():
    rows = [
        {"user_id": user, "movie_ids": [1, 2], "values": [3.0, 4.0], "blocks": [0, 0]}
        for user in range(20)
    ]
    for batch_size in (1, 20):
        bundles = tile_bundles(
            pa.Table.from_pylist(rows).to_batches(batch_size), part_size=10
        )
        assert pa.Table.from_batches(bundles)["size"].to_pylist() == [10] * 4


def test_predict_shuffles_pair_rows_once_and_no_rating_rows(session_with):
    session = session_with(NO_BROADCAST_SETTINGS)
    n_users = 1000
    n_pairs = 30_000
    neighbourhood = Neighbourhood(
        generate_random_ratings(session, 50_000, n_users, 200), 3
    )
    pairs = session.range(n_pairs).selectExpr(
        f"id % {n_users} AS user_id", f"id DIV {n_users} AS movie_id"
    )
    assert (
        measure_execution(
            session, lambda: neighbourhood.predict(pairs, 40).toArrow()
        ).shuffled_rows
        < 1.5 * n_pairs
    )


@pytest.mark.parametrize(
    "min_common, known", [(2, (1, 4.0)), (3, (0, 3.0))], ids=["similar", "none_similar"]
)
def test_null_or_unknown_ids_fall_back_to_global_mean(spark, min_common, known):
    rating_rows = [(1, 0, 1), (1, 2, 4), (2, 0, 2), (2, 2, 5)] * 2
    ratings = create_literal_dataframe(
        spark, "user_id bigint, movie_id bigint, rating int", rating_rows
    )
    unmatched_pairs = [(None, None), (None, 2), (1, None), (1, 9), (9, None), (9, 2)]
    pairs = create_literal_dataframe(
        spark, "user_id bigint, movie_id bigint", [*unmatched_pairs, (1, 0)]
    )
    predictions = rows_of(Neighbourhood(ratings, min_common).predict(pairs, 40))
    assert predictions.pop(3) == (1, 0, *known)
    assert predictions == [(*pair, 0, 3.0) for pair in unmatched_pairs]
