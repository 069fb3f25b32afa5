"""User-level transformations on the rating history. A user exists if their id appears in any row."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.functions.ratings import (
    average_rating,
    has_user_and_movie,
    is_complete,
    rating_totals,
)
from tastegrid.functions.times import min_time_nulls_first
from tastegrid.operators.catalog import build_genre_lookup, get_distinct_movie_ids
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.leaderboards import compute_movie_totals
from tastegrid.operators.partitioning import apply_partitioned
from tastegrid.operators.ranking import get_top_n_per_group
from tastegrid.sources.workspace import materialize


def select_rating_triples(ratings: DataFrame) -> DataFrame:
    """Select ``user_id, movie_id, rating`` from every row."""
    return ratings.select("user_id", "movie_id", "rating")


def user_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null values of ``user_id``."""
    return df.select("user_id").filter(F.col("user_id").isNotNull()).distinct()


def get_distinct_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct non-null user-movie pairs, regardless of the rating value."""
    return ratings.filter(has_user_and_movie()).select("user_id", "movie_id").distinct()


def count_ratings_per_user(ratings: DataFrame) -> DataFrame:
    """Return each user's row count as ``n_ratings``."""
    return (
        ratings.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("*").alias("n_ratings"))
    )


def cluster_by_user(df: DataFrame) -> DataFrame:
    """Sort by user and movie before writing so lookups can skip data. A hot user key still spans several tasks."""
    return df.orderBy("user_id", "movie_id")


def get_seen_movies(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, movie_id`` pairs, clustered by user.

    Rows with a null ``movie_id`` are kept because they show that the user exists.
    """
    return cluster_by_user(
        ratings.select("user_id", "movie_id").dropna(subset="user_id").distinct()
    )


def build_timestamped_history(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, movie_id`` pairs with a ``known_since`` timestamp.

    The timestamp is the earliest arrival in ``feed``, or null for pairs in ``ratings``, which count as always known.
    """
    key_columns = ["user_id", "movie_id"]
    combined = feed.select(*key_columns, "arrived_at").unionByName(
        ratings.select(*key_columns), allowMissingColumns=True
    )
    return combined.groupBy(*key_columns).agg(
        min_time_nulls_first("arrived_at").alias("known_since")
    )


def get_user_ratings(ratings: DataFrame, user_id: int) -> DataFrame:
    """Return one user's ratings. The result is empty for an unknown user."""
    return ratings.filter(F.col("user_id") == user_id).select("movie_id", "rating")


def get_unrated_movies(
    movies: DataFrame, ratings: DataFrame, user_id: int
) -> DataFrame:
    """Return ``user_id, movie_id`` for catalog movies not in the user's history, or no rows for an unknown user."""
    history = ratings.filter(F.col("user_id") == user_id)
    unrated = get_distinct_movie_ids(movies).join(
        history.select("movie_id").distinct(), "movie_id", "left_anti"
    )
    known_user_id = history.select("user_id").limit(1).scalar()
    return unrated.select(known_user_id.alias("user_id"), "movie_id").filter(
        F.col("user_id").isNotNull()
    )


def build_user_profiles(ratings: DataFrame) -> DataFrame:
    """Aggregate each user's activity and mean rating, along with the mean rating of the same movies across all users."""
    movie_means = materialize(
        compute_movie_totals(ratings).select(
            "movie_id", average_rating().alias("movie_mean")
        )
    )
    pair_stats = (
        ratings.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
            *rating_totals(),
        )
    )
    weight = F.when(F.col("movie_mean").isNotNull(), F.col("n_ratings"))
    return (
        join_lookup(pair_stats, movie_means, "movie_id", "left")
        .groupBy("user_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("movie_id").alias("n_movies"),
            F.min("first_rated_at").alias("first_rated_at"),
            F.max("last_rated_at").alias("last_rated_at"),
            F.try_divide(F.sum("rating_sum"), F.sum("n_ratings")).alias(
                "average_rating"
            ),
            F.try_divide(F.sum(weight * F.col("movie_mean")), F.sum(weight)).alias(
                "crowd_rating"
            ),
        )
    )


def compute_genre_affinity(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the rating count, mean rating and share of the user's ratings for each user and genre."""
    # Also count every rating under a null genre to get the user's total in the same pass.
    genre_or_total = F.explode(
        F.array_append(F.coalesce("genres", F.array()), F.lit(None).cast("string"))
    )
    totals = (
        join_lookup(
            ratings.filter(is_complete()),
            build_genre_lookup(movies),
            "movie_id",
            "left",
        )
        .select("user_id", "rating", genre_or_total.alias("genre"))
        .groupBy("user_id", "genre")
        .agg(*rating_totals())
    )
    total_first_window = Window.partitionBy("user_id").orderBy(
        F.desc("n_ratings"), F.asc_nulls_first("genre")
    )
    return totals.select(
        "user_id",
        "genre",
        "n_ratings",
        average_rating(),
        (F.col("n_ratings") / F.first("n_ratings").over(total_first_window)).alias(
            "rating_share"
        ),
        (F.row_number().over(total_first_window) - 1).alias("rank"),
    ).filter(F.col("genre").isNotNull())


def get_favourite_genres(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each user's top ``genre`` by number of distinct movies rated, breaking ties alphabetically."""
    genre_lookup = materialize(build_genre_lookup(movies).select("movie_id", "genres"))

    def get_top_genre_per_user(pairs: DataFrame) -> DataFrame:
        counts = (
            join_lookup(get_distinct_rated_pairs(pairs), genre_lookup, "movie_id")
            .select("user_id", F.explode("genres").alias("genre"))
            .groupBy("user_id", "genre")
            .count()
        )
        return get_top_n_per_group(
            counts, ["user_id"], [F.desc("count"), "genre"], 1
        ).select("user_id", "genre")

    return apply_partitioned(
        ratings.filter(has_user_and_movie()).select("user_id", "movie_id"),
        ["user_id"],
        get_top_genre_per_user,
    )
