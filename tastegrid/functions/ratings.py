"""Rating scale constants, row predicates and aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 1
MAX_RATING = 5
RATING_MIDPOINT = (MIN_RATING + MAX_RATING) / 2
LIKED_RATING = 4


def clip_rating(score: Column) -> Column:
    """Clamp a score to the rating scale. Null and NaN map to null rather than the maximum rating."""
    clipped = F.when(score < MIN_RATING, MIN_RATING).when(score <= MAX_RATING, score)
    return clipped.when(score <= float("inf"), MAX_RATING).cast("double")


def has_user_and_movie() -> Column:
    """Check that ``user_id`` and ``movie_id`` are both non-null."""
    return F.expr("user_id IS NOT NULL AND movie_id IS NOT NULL")


def is_complete() -> Column:
    """Check that the user, movie and rating are all non-null, as required for training."""
    return has_user_and_movie() & F.col("rating").isNotNull()


def is_valid_rating() -> Column:
    """Check that the rating is within the allowed range."""
    return F.col("rating").between(MIN_RATING, MAX_RATING)


def is_like() -> Column:
    """Check that the row has a user, a movie and a rating of at least ``LIKED_RATING``."""
    return has_user_and_movie() & (F.col("rating") >= LIKED_RATING)


def rating_totals() -> list[Column]:
    """Return the ``n_ratings`` and ``rating_sum`` aggregates. Unlike a mean, they can be re-aggregated exactly."""
    return [F.count("rating").alias("n_ratings"), F.sum("rating").alias("rating_sum")]


def merge_rating_totals() -> list[Column]:
    """Return aggregates that merge partial ``rating_totals``."""
    return [
        F.coalesce(F.sum("n_ratings"), F.lit(0)).alias("n_ratings"),
        F.sum("rating_sum").alias("rating_sum"),
    ]


def average_rating() -> Column:
    """Compute the mean rating from ``rating_totals``, or null if there are no ratings."""
    return F.try_divide("rating_sum", "n_ratings").alias("average_rating")
