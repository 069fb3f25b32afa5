"""Simple lookup jobs on the catalog and the rating history."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators.catalog import select_movie_titles, join_ratings_with_titles
from tastegrid.operators.requests import DEFAULT_USER_ID
from tastegrid.operators.users import get_user_ratings, get_unrated_movies, user_ids
from tastegrid.sources.tables import read_table, read_tables


def all_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and title of every catalog movie, including unrated ones, ordered by id."""
    return select_movie_titles(read_table(spark, data_dir, "movies")).orderBy(
        "movie_id"
    )


def movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rating of a catalog movie, joined with the movie's title."""
    return join_ratings_with_titles(*read_tables(spark, data_dir, "movies", "ratings"))


def distinct_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user ids in the rating history, in ascending order."""
    return user_ids(read_table(spark, data_dir, "ratings")).orderBy("user_id")


def user_ratings(
    spark: SparkSession, data_dir: str, user_id: int = DEFAULT_USER_ID
) -> DataFrame:
    """Return one user's ratings as ``movie_id, rating``."""
    return get_user_ratings(read_table(spark, data_dir, "ratings"), user_id)


def unrated_movies(
    spark: SparkSession, data_dir: str, user_id: int = DEFAULT_USER_ID
) -> DataFrame:
    """Return one user's recommendation candidates: the catalog movies they have not rated."""
    return get_unrated_movies(
        *read_tables(spark, data_dir, "movies", "ratings"), user_id
    ).select("movie_id")
