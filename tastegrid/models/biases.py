"""Baseline predictor: a global mean plus a damped bias for each movie and user."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.ratings import is_complete, merge_rating_totals, rating_totals
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.leaderboards import compute_movie_totals
from tastegrid.operators.rating_graph import RatingGraph
from tastegrid.sources.workspace import truncate_lineage, materialize


def fit_damped_biases(
    ratings: DataFrame, damping: float, iterations: int = 1
) -> DataFrame:
    """Return ``side, id, n_ratings, bias, global_mean`` for each movie and user with a complete rating row.

    Each bias is the sum of residuals (rating minus the global mean and the other side's bias), divided
    by the rating count plus ``damping``. Each iteration fits movie biases first, then user biases.
    User biases are initialized to 0.
    """
    complete_ratings = ratings.filter(is_complete())
    movies = materialize(compute_movie_totals(complete_ratings))
    n_movies, n_rows, rating_sum = movies.agg(
        F.count("*"), *merge_rating_totals()
    ).first()
    global_mean = F.lit(rating_sum / n_rows if n_rows else 0.0)
    n_ratings = F.col("n_ratings")

    def compute_residual(other_bias: Column) -> Column:
        return F.col("rating_sum") - n_ratings * (global_mean + other_bias)

    def fit_biases(totals: DataFrame, key: str, other_bias: Column) -> DataFrame:
        bias = F.sum(compute_residual(other_bias)) / (F.sum(n_ratings) + damping)
        return totals.groupBy(key).agg(
            F.sum(n_ratings).alias("n_ratings"), bias.alias("bias")
        )

    movies = movies.select(
        "movie_id",
        n_ratings,
        (compute_residual(F.lit(0.0)) / (n_ratings + damping)).alias("bias"),
    )
    if iterations > 1:
        with RatingGraph(
            complete_ratings.groupBy("user_id", "movie_id").agg(*rating_totals()),
            n_movies,
            n_rows,
        ) as graph:
            for _ in range(iterations - 1):
                edges = graph.with_movie_values(movies.select("movie_id", "bias"))
                edges = graph.with_user_sums(
                    edges,
                    user_rest=compute_residual(F.col("bias")),
                    user_rows=n_ratings,
                )
                movies = truncate_lineage(
                    fit_biases(
                        edges,
                        "movie_id",
                        F.col("user_rest") / (F.col("user_rows") + damping),
                    )
                )
        movies = materialize(movies)

    row_totals = complete_ratings.selectExpr(
        "user_id", "movie_id", "1 AS n_ratings", "rating AS rating_sum"
    )
    users = fit_biases(
        join_lookup(row_totals, movies.select("movie_id", "bias"), "movie_id"),
        "user_id",
        F.col("bias"),
    )
    biases = movies.selectExpr(
        "'movie' AS side", "movie_id AS id", "n_ratings", "bias"
    ).unionByName(
        users.selectExpr("'user' AS side", "user_id AS id", "n_ratings", "bias")
    )
    return biases.withColumn("global_mean", global_mean)
