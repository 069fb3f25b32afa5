"""Post-processing and analysis of recommendation lists (``user_id, rank, movie_id, predicted_rating``)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.ratings import has_user_and_movie, is_like
from tastegrid.functions.vectors import dot_product
from tastegrid.kernels.arrays import column, to_matrix
from tastegrid.kernels.list_entries import (
    find_most_similar_liked,
    rerank_by_genre_diversity,
)
from tastegrid.limits import Limits
from tastegrid.models.factor_model import FactorModel
from tastegrid.operators.catalog import build_genre_lookup, get_distinct_movie_ids
from tastegrid.operators.joins import collect_if_small, join_lookup
from tastegrid.sources.workspace import materialize

DIVERSIFIED_SCHEMA = "user_id bigint, rank int, movie_id bigint, predicted_rating double, adjusted_score double"
EXPLANATION_SCHEMA = (
    "user_id bigint, rank int, movie_id bigint, because_id bigint, affinity double"
)


def diversify(
    candidates: DataFrame, movies: DataFrame, n: int, penalty: float
) -> DataFrame:
    """Greedily select ``n`` movies per user, subtracting ``penalty`` for each prior selection that shares a genre."""
    candidates_by_user = (
        join_lookup(candidates, build_genre_lookup(movies), "movie_id", "left")
        .groupBy("user_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("movie_id", "predicted_rating", "genre_bits"))
            ).alias("pool")
        )
        .select("user_id", "pool.movie_id", "pool.predicted_rating", "pool.genre_bits")
    )

    def rerank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from rerank_by_genre_diversity(batch, n, penalty)

    return candidates_by_user.mapInArrow(rerank_batches, DIVERSIFIED_SCHEMA)


def explain(
    recommendations: DataFrame, model: FactorModel, history: DataFrame
) -> DataFrame:
    """For each recommendation, find the liked movie (``because_id``) with the highest factor dot product (``affinity``)."""
    spark = recommendations.sparkSession
    n_factors = model.n_factors
    likes = history.filter(is_like()).select("user_id", "movie_id")
    collected_movies = collect_if_small(
        model.movies, Limits.of(spark).broadcast_rows(n_factors)
    )
    if not collected_movies:
        return _explain_by_joins(recommendations, model, likes)

    likes_by_user = (
        likes.join(
            F.broadcast(model.movies.select("movie_id")), "movie_id", "left_semi"
        )
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set("movie_id")).alias("liked"))
    )
    entries_by_user = recommendations.groupBy("user_id").agg(
        F.collect_list(F.struct("rank", "movie_id")).alias("entries")
    )
    entries_with_likes = entries_by_user.join(likes_by_user, "user_id", "left").select(
        "user_id", "entries.rank", "entries.movie_id", "liked"
    )
    broadcast_movies = spark.sparkContext.broadcast(
        collected_movies.sort_by("movie_id")
    )

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        movie_ids = column(broadcast_movies.value, "movie_id")
        factors = to_matrix(broadcast_movies.value, "factors", n_factors)
        for batch in batches:
            yield find_most_similar_liked(batch, movie_ids, factors)

    return entries_with_likes.mapInArrow(explain_batches, EXPLANATION_SCHEMA)


def compute_exposure(
    recommendations: DataFrame, movies: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute each catalog movie's recommendation count, top-rank count, mean score and distinct rater count."""
    exposure = recommendations.groupBy("movie_id").agg(
        F.count("*").alias("n_lists"),
        F.count_if(F.col("rank") == 1).alias("n_first"),
        F.avg("predicted_rating").alias("mean_score"),
    )
    rater_counts = (
        history.filter(has_user_and_movie())
        .groupBy("movie_id")
        .agg(F.count_distinct("user_id").alias("n_raters"))
    )
    joined = (
        get_distinct_movie_ids(movies)
        .join(exposure, "movie_id", "left")
        .join(rater_counts, "movie_id", "left")
    )
    return joined.fillna(0, ["n_lists", "n_first", "n_raters"])


def overlap(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare each user's old and new lists: shared movie count, Jaccard similarity and the top movie of each."""
    combined = old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )
    union_size = F.size(F.collect_set("movie_id"))
    is_top_ranked = F.col("rank") == 1
    is_new = F.col("is_new")
    return combined.groupBy("user_id").agg(
        (F.count("*") - union_size).cast("int").alias("n_shared"),
        ((F.count("*") - union_size) / union_size).alias("jaccard"),
        F.max(F.when(is_top_ranked & ~is_new, F.col("movie_id"))).alias("old_first"),
        F.max(F.when(is_top_ranked & is_new, F.col("movie_id"))).alias("new_first"),
    )


def compute_affinities(
    recommendations: DataFrame, model: FactorModel, likes: DataFrame
) -> DataFrame:
    """Score each liked movie against the user's few recommendations. The inner join lets Spark split skewed users."""
    recommended = join_lookup(
        recommendations, model.movies.select("movie_id", "factors"), "movie_id"
    )
    liked = join_lookup(likes.distinct(), model.movies, "movie_id")
    liked = liked.selectExpr(
        "user_id", "movie_id AS because_id", "factors AS liked_factors"
    )
    affinity = dot_product("factors", "liked_factors", model.n_factors).alias(
        "affinity"
    )
    return join_lookup(liked, recommended, "user_id").select(
        "user_id", "rank", "because_id", affinity
    )


def _explain_by_joins(
    recommendations: DataFrame, model: FactorModel, likes: DataFrame
) -> DataFrame:
    """Compute ``explain`` with joins when the model is too large to broadcast."""
    recommendations = materialize(recommendations.select("user_id", "rank", "movie_id"))
    best_match = F.min(F.struct(-F.col("affinity"), "because_id", "affinity")).alias(
        "best"
    )
    explanations = (
        compute_affinities(recommendations, model, likes)
        .groupBy("user_id", "rank")
        .agg(best_match)
    )
    return recommendations.join(explanations, ["user_id", "rank"], "left").select(
        *recommendations.columns, "best.because_id", "best.affinity"
    )
