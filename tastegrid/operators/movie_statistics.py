"""Descriptive statistics of movies and their ratings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.functions.movies import genre_names, title_key
from tastegrid.functions.ratings import (
    MAX_RATING,
    MIN_RATING,
    average_rating,
    is_valid_rating,
    merge_rating_totals,
    rating_totals,
)
from tastegrid.functions.times import is_valid_epoch, utc_month
from tastegrid.operators.catalog import build_movie_features
from tastegrid.operators.leaderboards import compute_movie_totals

TOTAL_LABEL = "all"


def compute_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Compute each movie's count per star rating, mean, exact median and sample standard deviation.

    All statistics are derived from a per-movie histogram, so no task holds all of a movie's raw ratings.
    """
    histogram = (
        ratings.dropna(subset=["movie_id", "rating"])
        .groupBy("movie_id", "rating")
        .count()
    )
    rating = F.col("rating")
    frequency = F.col("count")
    n_ratings = F.col("n_ratings")
    movie_window = Window.partitionBy("movie_id")
    histogram = histogram.withColumns(
        {
            "n_ratings": F.sum(frequency).over(movie_window),
            "average_rating": F.sum(frequency * rating).over(movie_window)
            / F.sum(frequency).over(movie_window),
            "votes_up_to": F.sum(frequency).over(movie_window.orderBy(rating)),
        }
    )

    def count_ratings_where(condition: Column) -> Column:
        return F.sum(F.when(condition, frequency).otherwise(0))

    lower_median = F.min(F.when(2 * F.col("votes_up_to") >= n_ratings, rating))
    upper_median = F.min(F.when(2 * F.col("votes_up_to") > n_ratings, rating))
    squared_deviations = F.sum(frequency * (rating - F.col("average_rating")) ** 2)
    return histogram.groupBy("movie_id", "n_ratings").agg(
        *[
            count_ratings_where(rating == stars).alias(f"stars_{stars}")
            for stars in range(MIN_RATING, MAX_RATING + 1)
        ],
        count_ratings_where(~is_valid_rating()).alias("off_scale"),
        F.first("average_rating").alias("average_rating"),
        (lower_median / 2 + upper_median / 2).alias("median_rating"),
        F.sqrt(F.try_divide(squared_deviations, n_ratings - 1)).alias("stddev_rating"),
    )


def compute_monthly_trends(ratings: DataFrame) -> DataFrame:
    """Compute each movie's rating count and mean per UTC month, their cumulative values and the prior month's mean."""
    rated_at = F.col("rated_at")
    monthly_totals = (
        ratings.dropna(subset=["movie_id", "rating"])
        .filter(is_valid_epoch(rated_at))
        .groupBy("movie_id", utc_month(rated_at).alias("month_start"))
        .agg(*rating_totals())
        .select("*", average_rating())
    )
    movie_window = Window.partitionBy("movie_id").orderBy("month_start")
    is_consecutive_month = F.add_months(
        F.lag("month_start").over(movie_window), 1
    ) == F.col("month_start")
    return monthly_totals.withColumns(
        {
            "running_count": F.sum("n_ratings").over(movie_window),
            "running_average": F.sum("rating_sum").over(movie_window)
            / F.sum("n_ratings").over(movie_window),
            "previous_average": F.when(
                is_consecutive_month, F.lag("average_rating").over(movie_window)
            ),
        }
    ).drop("rating_sum")


def compute_genre_decade_totals(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate movies and ratings by genre and release decade, with totals that count each movie once."""
    genre_mask = F.col("genre_bits")
    year = F.col("release_year")
    genres = F.when(genre_mask == 0, F.array(F.lit("none"))).otherwise(
        genre_names(genre_mask)
    )
    decade = F.coalesce((year - year % 10).cast("string"), F.lit("undated"))
    return (
        build_movie_features(movies)
        .join(compute_movie_totals(ratings), "movie_id", "left")
        .withColumn("genre", F.explode(F.array_append(genres, TOTAL_LABEL)))
        .withColumn("decade", F.explode(F.array(decade, F.lit(TOTAL_LABEL))))
        .groupBy("genre", "decade")
        .agg(F.count("*").alias("n_movies"), *merge_rating_totals())
        .select("genre", "decade", "n_movies", "n_ratings", average_rating())
    )


def find_duplicate_titles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find titles shared by two or more movie ids and aggregate the ratings across those ids."""
    title_keys = (
        movies.select("movie_id", title_key(F.col("title")).alias("title_key"))
        .filter("title_key <> ''")
        .distinct()
    )
    return (
        title_keys.join(compute_movie_totals(ratings), "movie_id", "left")
        .groupBy("title_key")
        .agg(
            F.sort_array(F.collect_list("movie_id")).alias("movie_ids"),
            *merge_rating_totals(),
        )
        .filter(F.size("movie_ids") > 1)
        .select("title_key", "movie_ids", "n_ratings", average_rating())
    )
