"""Tests for report, evaluation and similarity jobs on small tables with hand-computed expected values."""

from datetime import date
from math import log2, sqrt

import pytest

from tastegrid.models.store import PRODUCTION_MODEL
from tastegrid.plans import evaluation, recommending, reports, similarity
from tests.comparing import rows_of
from tests.tables import movie, write_tables

JANUARY = 0
FEBRUARY = 31 * 86_400
APRIL = 90 * 86_400
BASE_RATINGS = [
    (1, 1, 4, JANUARY),
    (1, 2, 3, JANUARY),
    (2, 1, 4, FEBRUARY),
    (2, 1, 4, FEBRUARY),
    (2, 3, 5, APRIL),
]
TEST_RATINGS = [(2, 2, 4, APRIL), (3, 1, 6, APRIL), (3, 9, 1, None)]
TABLES = {
    "movies": [
        movie(1, "Dune", "1-Jan-1984", "action", "drama"),
        movie(2, " dune ", "5-MAR-1989", "drama"),
        movie(3, "Other", "30-Feb-2000"),
        movie(4, "Unrated", "1-Jan-1980", "action"),
    ],
    "ratings": [
        *BASE_RATINGS,
        *TEST_RATINGS,
        (None, None, None, 0),
        (3, 2, None, JANUARY),
    ],
    "ratings_base": BASE_RATINGS,
    "ratings_test": [*TEST_RATINGS, (1, 1, 4, JANUARY)],
    "stored_models": [(PRODUCTION_MODEL, "models", 3.0)],
    "user_factors": [
        (PRODUCTION_MODEL, 1, 1.0, [2.0]),
        (PRODUCTION_MODEL, 2, 0.0, [1.0]),
    ],
    "movie_factors": [
        (PRODUCTION_MODEL, 1, 0.0, [1.0]),
        (PRODUCTION_MODEL, 2, 0.0, [-1.0]),
    ],
}

# The model scores the test pairs (2, 2), (3, 1), (3, 9) and (1, 1) as 2, 3, 3 and 6 (clipped to 5).
EXPECTED_ROWS_BY_REPORT = {
    reports.rating_quality_report: [
        *[
            ("null_movie", 1),
            ("null_rating", 2),
            ("null_time", 1),
            ("null_user", 1),
            ("off_scale", 1),
        ],
        *[
            ("repeated_pair", 1),
            ("repeated_row", 1),
            ("total", 10),
            ("unlisted_movie", 1),
        ],
    ],
    reports.audit_predefined_split: [
        (1, 2, 2, 1, 1, 0, 0),
        (2, 4, 3, 1, 0, 0, 0),
        (3, 3, 0, 2, 0, 1, 1),
    ],
    reports.duplicate_titles: [("dune", [1, 2], 6, 25 / 6)],
    reports.genre_decade_summary: [
        *[("action", "1980", 2, 4, 4.5), ("action", "all", 2, 4, 4.5)],
        *[
            ("all", "1980", 3, 6, 25 / 6),
            ("all", "all", 4, 7, 30 / 7),
            ("all", "undated", 1, 1, 5.0),
        ],
        *[("drama", "1980", 2, 6, 25 / 6), ("drama", "all", 2, 6, 25 / 6)],
        *[("none", "all", 1, 1, 5.0), ("none", "undated", 1, 1, 5.0)],
    ],
    reports.movie_rating_distribution: [
        (1, 4, 0, 0, 0, 3, 0, 1, 4.5, 4.0, 1.0),
        (2, 2, 0, 0, 1, 1, 0, 0, 3.5, 3.5, sqrt(0.5)),
        (3, 1, 0, 0, 0, 0, 1, 0, 5.0, 5.0, None),
        (9, 1, 1, 0, 0, 0, 0, 0, 1.0, 1.0, None),
    ],
    reports.monthly_movie_trends: [
        (1, date(1970, 1, 1), 1, 4.0, 1, 4.0, None),
        (1, date(1970, 2, 1), 2, 4.0, 3, 4.0, 4.0),
        (1, date(1970, 4, 1), 1, 6.0, 4, 4.5, None),
        (2, date(1970, 1, 1), 1, 3.0, 1, 3.0, None),
        (2, date(1970, 4, 1), 1, 4.0, 2, 3.5, None),
        (3, date(1970, 4, 1), 1, 5.0, 1, 5.0, None),
    ],
    reports.user_profiles: [
        (1, 2, 2, JANUARY, JANUARY, 3.5, 4.0),
        (2, 4, 3, FEBRUARY, APRIL, 4.25, 4.375),
        (3, 3, 3, JANUARY, APRIL, 3.5, 2.75),
    ],
    reports.user_genre_affinity: [
        *[(1, "action", 1, 4.0, 0.5, 2), (1, "drama", 2, 3.5, 1.0, 1)],
        *[(2, "action", 2, 4.0, 0.5, 2), (2, "drama", 3, 4.0, 0.75, 1)],
        *[(3, "action", 1, 6.0, 0.5, 1), (3, "drama", 1, 6.0, 0.5, 2)],
    ],
    evaluation.error_by_segment: [
        ("both", "light", 2, sqrt(2.5), 1.5, -0.5),
        ("movie_only", "none", 1, 3.0, 3.0, -3.0),
        ("neither", "none", 1, 2.0, 2.0, 2.0),
    ],
    evaluation.prediction_calibration: [
        (4, 1, 2.0, 4.0, 0),
        (8, 2, 3.0, 3.5, 0),
        (15, 1, 5.0, 4.0, 1),
    ],
    evaluation.ranking_metrics: [(2, 1, 1, 0.1, 1.0, 1 / log2(3))],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


def approx_rows(rows: list[tuple]) -> list[tuple]:
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


@pytest.mark.parametrize("job", EXPECTED_ROWS_BY_REPORT)
def test_report_matches_expected_rows(spark, data_dir, job):
    assert rows_of(job(spark, data_dir)) == approx_rows(EXPECTED_ROWS_BY_REPORT[job])


def test_random_walk_recommends_movie_liked_by_similar_user(spark, data_dir):
    # Movie 1 propagates 1/3 of its probability mass to user 2. After damping (0.85), 1/3 of that reaches movie 3.
    assert rows_of(
        recommending.recommend_by_walk(spark, data_dir, steps=2)
    ) == approx_rows([(3, "Other", 0.85 / 9)])


def test_cosine_similarity_is_computed_over_all_users(spark, data_dir):
    cosine = (4 * 3 + 4 * 4) / (sqrt(16 + 16 + 36) * 5)
    similar_movies = similarity.similar_movies_by_ratings(spark, data_dir, min_common=2)
    assert rows_of(similar_movies) == approx_rows(
        [(1, 1, 2, 2, cosine), (2, 1, 1, 2, cosine)]
    )


def test_prediction_uses_neighbours_with_global_mean_fallback(spark, data_dir):
    predictions = similarity.predict_by_neighbours(spark, data_dir, min_common=1)
    assert rows_of(predictions) == approx_rows(
        [(1, 1, 1, 3.0), (2, 2, 1, 4.0), (3, 1, 0, 4.0), (3, 9, 0, 4.0)]
    )
