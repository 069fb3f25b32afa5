"""Tests for the core operators on a dataset small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from tastegrid.models.evaluation import measure
from tastegrid.models.factor_model import FactorModel
from tastegrid.models.training import TrainingSettings, fit_ratings
from tastegrid.operators.catalog import attach_titles, join_ratings_with_titles
from tastegrid.operators.leaderboards import get_top_rated, compute_movie_averages
from tastegrid.operators.ranking import rank_all
from tastegrid.operators.recommendations import (
    rank_unrated,
    recommend,
    recommend_best_rated,
)
from tastegrid.operators.requests import validate_parameters, check_user_existence
from tastegrid.operators.users import get_user_ratings, get_unrated_movies
from tastegrid.plans.leaderboards import top_movies
from tastegrid.plans.lookups import all_movies, distinct_user_ids
from tests.comparing import rows_of
from tests.settings import NO_BROADCAST_SETTINGS


@pytest.fixture(scope="module")
def movies(spark):
    return spark.sql(
        "VALUES (1L, 'Alpha'), (2, 'Café'), (3, 'Alpha'), (4, 'Unrated'), (5, NULL) AS t(movie_id, title)"
    )


@pytest.fixture(scope="module")
def ratings(spark):
    rating_values = (
        "(1L, 1L, 5), (1, 2, 3), (2, 1, 3), (2, 3, 5), (2, 99, 1), (3, 2, 5), (3, 5, 2)"
    )
    return spark.sql(f"VALUES {rating_values} AS t(user_id, movie_id, rating)")


@pytest.fixture(scope="module")
def model(spark):
    user_factors = spark.sql(
        "VALUES (1L, 0.5D, array(1D, 0)), (2, -1, array(-1, 1)) AS t(user_id, bias, factors)"
    )
    movie_values = (
        "(1L, 0.25D, array(0.5D, 0.5)), (2, -0.5, array(1, 0)), (3, 1, array(1, 1))"
    )
    return FactorModel(
        3.0,
        2,
        user_factors,
        spark.sql(f"VALUES {movie_values} AS t(movie_id, bias, factors)"),
    )


def test_join_excludes_unrated_and_unknown_movies(movies, ratings):
    assert rows_of(join_ratings_with_titles(movies, ratings), "movie_id") == [
        (1,),
        (1,),
        (2,),
        (2,),
        (3,),
        (5,),
    ]


def test_movies_with_duplicate_titles_are_averaged_separately(movies, ratings):
    expected = [(1, "Alpha", 4.0), (2, "Café", 4.0), (3, "Alpha", 5.0), (5, None, 2.0)]
    assert rows_of(compute_movie_averages(movies, ratings)) == expected


def test_movie_with_one_rating_can_rank_first_unless_min_count_is_set(movies, ratings):
    assert rows_of(
        get_top_rated(compute_movie_averages(movies, ratings), 2), "rank", "movie_id"
    ) == [(1, 3), (2, 1)]
    assert rows_of(
        get_top_rated(compute_movie_averages(movies, ratings, 2), 2), "rank", "movie_id"
    ) == [(1, 1), (2, 2)]


def test_unknown_user_returns_no_rows_and_is_reported(spark, movies, ratings, model):
    requested_users = spark.sql("VALUES (2L), (9) AS t(user_id)")
    assert get_user_ratings(ratings, 9).isEmpty()
    assert rank_unrated(model, movies, ratings, 9).isEmpty()
    assert rows_of(
        recommend(model, movies, ratings, 1, requested_users), "user_id"
    ) == [(2,)]
    assert rows_of(check_user_existence(requested_users, ratings)) == [
        (2, 3, True, None),
        (9, 0, False, "Not Found User 9"),
    ]


def test_rating_for_unknown_movie_does_not_affect_candidates(movies, ratings):
    assert rows_of(get_unrated_movies(movies, ratings, 2), "movie_id") == [
        (2,),
        (4,),
        (5,),
    ]


def test_title_defaults_to_unknown_only_for_unmatched_ids(spark, movies):
    requested_movies = spark.sql("VALUES (2L), (5), (99) AS t(movie_id)")
    assert rows_of(attach_titles(requested_movies, movies)) == [
        (2, "Café"),
        (5, None),
        (99, "Unknown"),
    ]


def test_predict_returns_clipped_rating_for_every_pair(spark, model):
    expected = [
        (1, 1, 4.25),
        (1, 3, 5.0),
        (1, 4, 3.5),
        (2, 2, 1.0),
        (3, 1, 3.25),
        (3, 4, 3.0),
    ]
    pairs = spark.createDataFrame(
        [row[:2] for row in expected], "user_id int, movie_id int"
    )
    assert rows_of(model.predict(pairs)) == expected


def test_metrics_handle_positive_and_negative_errors(model, ratings):
    assert tuple(
        measure(model, ratings.filter("user_id = 1")).first()
    ) == pytest.approx((2, 0.883883, 0.875))


def test_recommend_returns_all_candidates_when_fewer_than_n(movies, ratings, model):
    recommendations = recommend(model, movies, ratings, 10).filter("user_id = 1")
    assert rows_of(recommendations) == [(1, 1, 3, 5.0), (1, 2, 4, 3.5), (1, 3, 5, 3.5)]


def test_recommend_rejects_zero_limit(movies, ratings, model):
    with pytest.raises(ValueError, match="at least 1"):
        recommend(model, movies, ratings, 0)


def test_recommend_supports_per_user_limits(spark, movies, ratings, model):
    recommendations = recommend(
        model,
        movies,
        ratings,
        users=spark.sql("VALUES (1L, 2), (3, 1) AS t(user_id, n)"),
    )
    assert rows_of(recommendations, "user_id", "movie_id") == [(1, 3), (1, 4), (3, 3)]


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_custom_tables_support_int32_ids_and_fractional_ratings(session_with, settings):
    session = session_with(settings)
    custom_ratings = session.sql(
        "VALUES (1, 1, 4.5), (1, 2, 0.5), (2, 2, 1.5), (2, 3, 3.0) AS t(user_id, movie_id, rating)"
    )
    fitted_model = fit_ratings(
        custom_ratings, TrainingSettings(n_factors=2, iterations=1)
    )
    recommendations = recommend(
        fitted_model, session.range(1, 4).toDF("movie_id"), custom_ratings
    )
    assert rows_of(recommendations, "user_id", "movie_id") == [(1, 3), (2, 1)]


def test_recommend_best_rated_excludes_movies_without_ratings(movies, ratings):
    assert rows_of(recommend_best_rated(movies, ratings, 10).filter("user_id = 1")) == [
        (1, 1, 3, 5.0),
        (1, 2, 5, 2.0),
    ]


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        (("top_movies", 0, None), (None, 10, None)),
        (("top_movies", None, 15), (None, 15, "n must be one of [10, 20, 50, 100]")),
        (("top_movies", None, 9), (None, 9, "n out of range")),
        (("user_ratings", None, 500), (1, None, None)),
        (("recommend", 1_000_000, 1), (1_000_000, 1, None)),
        (("recommend", 1_000_001, 0), (1_000_001, 0, "user_id out of range")),
        (("recommend", None, 101), (1, 101, "n out of range")),
        (("Recommend", 1, 10), (None, None, "unknown kind")),
    ],
)
def test_request_parameter_validation(spark, given, expected):
    request = spark.sql(
        "SELECT ? AS kind, bigint(?) AS user_id, int(?) AS n", list(given)
    )
    assert rows_of(validate_parameters(request), "user_id", "n", "error") == [expected]


@pytest.mark.parametrize("job", [all_movies, distinct_user_ids, top_movies])
def test_results_are_sorted_by_first_column(spark, odd_dir, job):
    keys = [row[0] for row in job(spark, odd_dir).collect()]
    assert keys == sorted(keys)


def test_ranks_are_consecutive_across_partitions(session_with):
    df = session_with({"spark.sql.adaptive.coalescePartitions.enabled": False}).range(
        1000
    )
    assert rows_of(rank_all(df, [F.desc("id")])) == [
        (row_id, 1000 - row_id) for row_id in range(1000)
    ]
