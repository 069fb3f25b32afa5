"""Jobs that build leaderboards of top-rated movies."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators.leaderboards import (
    get_top_rated,
    get_top_rated_damped,
    get_top_rated_per_genre,
    compute_movie_averages,
    build_tiered_leaderboards,
)
from tastegrid.sources.tables import read_tables


def average_ratings(
    spark: SparkSession, data_dir: str, min_ratings: int = 0
) -> DataFrame:
    """Compute the mean rating of every rated movie in the catalog."""
    return compute_movie_averages(
        *read_tables(spark, data_dir, "movies", "ratings"), min_ratings
    )


def top_movies(
    spark: SparkSession, data_dir: str, n: int = 10, min_ratings: int = 0
) -> DataFrame:
    """Return the top ``n`` movies by mean rating. Without ``min_ratings``, a movie with one rating can rank first."""
    return get_top_rated(average_ratings(spark, data_dir, min_ratings), n)


def top_movie_tiers(
    spark: SparkSession, data_dir: str, min_ratings: int = 0
) -> DataFrame:
    """Return the top 10, 20, 50 and 100 leaderboards as one table."""
    return build_tiered_leaderboards(average_ratings(spark, data_dir, min_ratings))


def top_movies_damped(
    spark: SparkSession, data_dir: str, n: int = 100, damping: float = 10.0
) -> DataFrame:
    """Return the top ``n`` movies by damped mean (Bayesian average).

    Each mean is shrunk toward the global mean so that movies with few ratings do not dominate.
    """
    return get_top_rated_damped(
        *read_tables(spark, data_dir, "movies", "ratings"), n, damping
    )


def top_movies_by_genre(
    spark: SparkSession, data_dir: str, n: int = 10, min_ratings: int = 5
) -> DataFrame:
    """Return the ``n`` top-rated movies per genre, among those with at least ``min_ratings`` ratings."""
    return get_top_rated_per_genre(
        *read_tables(spark, data_dir, "movies", "ratings"), n, min_ratings
    )
