"""Average movie ratings and top-rated leaderboards.

Ratings are always aggregated per movie before joining the catalog, so titles are never shuffled
with individual ratings and a popular movie contributes only one shuffled row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.ratings import (
    average_rating,
    merge_rating_totals,
    rating_totals,
)
from tastegrid.operators.catalog import (
    explode_movie_genres,
    select_movie_titles,
    build_title_lookup,
)
from tastegrid.operators.ranking import rank_all, get_top_n_per_group, get_top_n
from tastegrid.sources.workspace import materialize

# The leaderboard sizes that the service offers.
TIERS = (10, 20, 50, 100)


def compute_movie_totals(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and ``rating_sum`` for each ``movie_id`` in ``ratings``, including null."""
    return ratings.groupBy("movie_id").agg(*rating_totals())


def overall_mean(totals: DataFrame) -> Column:
    """Return the global mean rating from ``compute_movie_totals`` output, as a scalar subquery."""
    return totals.agg(*merge_rating_totals()).select(average_rating()).scalar()


def compute_movie_averages(
    movies: DataFrame, ratings: DataFrame, min_ratings: int = 0
) -> DataFrame:
    """Compute ``average_rating`` for each distinct id and title. Movies that share a title are not merged."""
    totals = compute_movie_totals(ratings).filter(F.col("n_ratings") >= min_ratings)
    return (
        select_movie_titles(movies)
        .distinct()
        .join(totals, "movie_id")
        .select("movie_id", "title", average_rating())
    )


def get_top_rated(averages: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` highest-rated rows from ``compute_movie_averages`` output."""
    return get_top_n(averages, [*_average_rating_order(), "title"], n).select(
        "rank", "movie_id", "title", "average_rating"
    )


def build_tiered_leaderboards(
    averages: DataFrame, tiers: Sequence[int] = TIERS
) -> DataFrame:
    """Build a leaderboard for each size in ``tiers`` from a single ranking."""
    leaderboard = get_top_rated(averages, max(tiers))
    return leaderboard.select(F.explode(F.lit(list(tiers))).alias("tier"), "*").filter(
        F.col("rank") <= F.col("tier")
    )


def build_leaderboard_entries(
    movies: DataFrame, totals: DataFrame, min_ratings: int = 1
) -> DataFrame:
    """Add ``title`` and ``average_rating`` to ``compute_movie_totals`` output for catalog movies, one row per id."""
    eligible_totals = totals.filter(F.col("n_ratings") >= min_ratings)
    return eligible_totals.join(build_title_lookup(movies), "movie_id").select(
        "*", average_rating()
    )


def rank_all_movies(movies: DataFrame, totals: DataFrame) -> DataFrame:
    """Return all rows from ``build_leaderboard_entries`` with their ``rank``."""
    return rank_all(build_leaderboard_entries(movies, totals), _average_rating_order())


def get_top_ranked_movies(movies: DataFrame, totals: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows of the ``rank_all_movies`` ranking."""
    return get_top_n(
        build_leaderboard_entries(movies, totals), _average_rating_order(), n
    )


def get_top_rated_damped(
    movies: DataFrame, ratings: DataFrame, n: int, damping: float
) -> DataFrame:
    """Return the top ``n`` movies by Bayesian average, using ``damping`` pseudo-ratings at the global mean."""
    totals = materialize(compute_movie_totals(ratings))
    damped_rating = (F.col("rating_sum") + damping * overall_mean(totals)) / (
        F.col("n_ratings") + damping
    )
    entries = build_leaderboard_entries(movies, totals).withColumn(
        "damped_rating", damped_rating
    )
    leaderboard = get_top_n(entries, [F.desc("damped_rating"), "movie_id"], n)
    return leaderboard.select(
        "rank", "movie_id", "title", "n_ratings", "average_rating", "damped_rating"
    )


def get_top_rated_per_genre(
    movies: DataFrame, ratings: DataFrame, n: int, min_ratings: int
) -> DataFrame:
    """Return the top ``n`` movies per genre among those with at least ``min_ratings`` ratings."""
    entries = build_leaderboard_entries(
        movies, compute_movie_totals(ratings), min_ratings
    ).join(explode_movie_genres(movies), "movie_id")
    leaderboard = get_top_n_per_group(entries, ["genre"], _average_rating_order(), n)
    return leaderboard.select(
        "genre", "rank", "movie_id", "title", "n_ratings", "average_rating"
    )


def _average_rating_order() -> list[Column]:
    return [F.desc_nulls_last("average_rating"), F.asc("movie_id")]
