"""Data quality checks for the rating history, which is loaded without constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.ratings import has_user_and_movie, is_valid_rating
from tastegrid.operators.catalog import get_distinct_movie_ids
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.partitioning import apply_partitioned
from tastegrid.sources.workspace import materialize


def count_quality_issues(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return ``check_name, n_rows`` for each check, aggregating by user-movie pair, then by movie, then globally."""
    n_rows = F.col("count")
    issue_counts = {
        "total": n_rows,
        "null_user": F.when(F.isnull("user_id"), n_rows),
        "null_movie": F.when(F.isnull("movie_id"), n_rows),
        "null_rating": F.col("null_rating"),
        "null_time": F.col("null_time"),
        "off_scale": F.col("off_scale"),
        "unlisted_movie": F.when(F.isnotnull("movie_id"), n_rows),
        "repeated_row": F.col("repeated_row"),
        "repeated_pair": F.when(has_user_and_movie(), n_rows - 1),
    }
    per_pair = apply_partitioned(
        ratings, ["user_id", "movie_id"], _count_issues_per_pair
    )
    per_movie = per_pair.groupBy("movie_id").agg(
        *[F.sum(count).alias(name) for name, count in issue_counts.items()]
    )
    return (
        join_lookup(
            per_movie,
            get_distinct_movie_ids(movies).withColumn("listed", F.lit(True)),
            "movie_id",
            "left",
        )
        .withColumn(
            "unlisted_movie", F.when(F.isnull("listed"), F.col("unlisted_movie"))
        )
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in issue_counts])
        .unpivot([], list(issue_counts), "check_name", "n_rows")
    )


def _count_issues_per_pair(ratings: DataFrame) -> DataFrame:
    n_rows = F.col("count")
    return (
        ratings.groupBy("user_id", "movie_id", "rating", "rated_at")
        .count()
        .groupBy("user_id", "movie_id")
        .agg(
            F.sum(n_rows).alias("count"),
            F.sum(n_rows - 1).alias("repeated_row"),
            F.sum(F.when(F.isnull("rating"), n_rows)).alias("null_rating"),
            F.sum(F.when(F.isnull("rated_at"), n_rows)).alias("null_time"),
            F.sum(F.when(~is_valid_rating(), n_rows)).alias("off_scale"),
        )
    )


def audit_split(ratings: DataFrame, base: DataFrame, test: DataFrame) -> DataFrame:
    """Return per-user row counts for each split, with counts of leaked, unassigned and cold-start movies."""
    count_cols = ("n_all", "n_base", "n_test")
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]

    def tag_source(df: DataFrame, count_col: str) -> DataFrame:
        return df.select(
            "user_id",
            "movie_id",
            *[F.lit(int(name == count_col)).alias(name) for name in count_cols],
        )

    def count_movies_where(condition: str) -> Column:
        return F.count(F.when(F.expr(condition), F.col("movie_id")))

    tagged = (
        tag_source(ratings, "n_all")
        .unionByName(tag_source(base, "n_base"))
        .unionByName(tag_source(test, "n_test"))
    )
    per_pair = (
        tagged.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(*sum_exprs)
    )
    base_movies = materialize(
        base.select("movie_id").distinct().withColumn("in_base", F.lit(True))
    )
    return (
        join_lookup(per_pair, base_movies, "movie_id", "left")
        .groupBy("user_id")
        .agg(
            *sum_exprs,
            count_movies_where("n_base > 0 AND n_test > 0").alias("leaked_movies"),
            count_movies_where("n_base = 0 AND n_test = 0").alias("unsplit_movies"),
            count_movies_where("n_test > 0 AND in_base IS NULL").alias("cold_movies"),
        )
    )
