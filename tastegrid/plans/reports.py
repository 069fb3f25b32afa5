"""Data quality and summary reports on ratings, movies and users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators import movie_statistics, quality, rating_graph, sketches, users
from tastegrid.sources.tables import read_table, read_tables


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, out-of-range values, unknown movie ids and duplicates in the ratings."""
    return quality.count_quality_issues(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def audit_predefined_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the predefined base/test split per user for leakage, unassigned ratings and cold-start movies."""
    return quality.audit_split(
        *read_tables(spark, data_dir, "ratings", "ratings_base", "ratings_test")
    )


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles with multiple movie ids and combine their ratings, which leaderboards aggregate separately."""
    return movie_statistics.find_duplicate_titles(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def genre_decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie counts, rating counts and mean ratings by genre and release decade, with totals."""
    return movie_statistics.compute_genre_decade_totals(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def movie_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rating distribution: counts per star, mean, median and standard deviation."""
    return movie_statistics.compute_rating_distribution(
        read_table(spark, data_dir, "ratings")
    )


def monthly_movie_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's monthly mean rating and its cumulative mean at month end."""
    return movie_statistics.compute_monthly_trends(
        read_table(spark, data_dir, "ratings")
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's activity and mean rating, alongside the mean of all users for the same movies."""
    return users.build_user_profiles(read_table(spark, data_dir, "ratings"))


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per user and genre."""
    return users.compute_genre_affinity(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie graph. No model can relate users across components."""
    return rating_graph.find_connected_components(
        read_table(spark, data_dir, "ratings")
    )


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each genre, per month and overall."""
    return sketches.estimate_distinct_raters(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def approx_activity_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of rating counts and means, for choosing thresholds such as a minimum count."""
    return sketches.estimate_activity_quantiles(
        read_table(spark, data_dir, "ratings"), percents
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, min_share: float = 0.0025
) -> DataFrame:
    """Find users and movies whose share of the ratings is large enough to dominate means and training."""
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, "ratings"), min_share
    )
