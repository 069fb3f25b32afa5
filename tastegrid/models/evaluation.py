"""Evaluate predictions and recommendations against holdout ratings."""

import math
from collections.abc import Mapping
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.ratings import (
    MAX_RATING,
    MIN_RATING,
    average_rating,
    clip_rating,
    is_complete,
    is_like,
)
from tastegrid.models.factor_model import FactorModel
from tastegrid.operators.catalog import get_distinct_movie_ids
from tastegrid.operators.joins import join_lookup, filter_by_keys
from tastegrid.operators.leaderboards import compute_movie_totals, overall_mean
from tastegrid.operators.ranking import get_top_n
from tastegrid.operators.users import count_ratings_per_user, select_rating_triples
from tastegrid.sources.workspace import materialize

BINS_PER_STAR = 4
MEAN_PREDICTORS = ("overall_mean", "movie_mean", "user_mean")

# Minimum number of training rows for each activity level, ordered from most to least active.
ACTIVITY_LEVELS = {"heavy": 100, "regular": 20, "light": 1}


def rmse(prediction: Column | str = "predicted_rating") -> Column:
    """Return an aggregate expression for the root mean squared error against ``rating``."""
    return F.sqrt(F.avg(_error(prediction) ** 2))


def mae(prediction: Column | str = "predicted_rating") -> Column:
    """Return an aggregate expression for the mean absolute error against ``rating``."""
    return F.avg(F.abs(_error(prediction)))


def error_metrics() -> list[Column]:
    """Return aggregate expressions for ``n_ratings``, ``rmse`` and ``mae``."""
    return [F.count("*").alias("n_ratings"), rmse().alias("rmse"), mae().alias("mae")]


def error_totals() -> list[Column]:
    """Return aggregates for ``error_metrics_from_totals`` that are additive across groups and batches."""
    error = _error("predicted_rating")
    return [
        F.count("*").alias("n_ratings"),
        F.sum(error).alias("error_sum"),
        F.sum(F.abs(error)).alias("absolute_error_sum"),
        F.sum(error**2).alias("squared_error_sum"),
    ]


def error_metrics_from_totals() -> list[Column]:
    """Return expressions that derive ``rmse`` and ``mae`` from the ``error_totals`` columns."""
    return [
        F.expr("sqrt(squared_error_sum / n_ratings) AS rmse"),
        F.expr("absolute_error_sum / n_ratings AS mae"),
    ]


def select_complete_ratings(ratings: DataFrame) -> DataFrame:
    """Filter to complete rows and select ``user_id, movie_id, rating``."""
    return select_rating_triples(ratings.filter(is_complete()))


def measure(model: FactorModel, holdout: DataFrame) -> DataFrame:
    """Return one row of ``n_ratings, rmse, mae`` over all complete rows, including unseen users and movies."""
    return model.predict(select_complete_ratings(holdout)).agg(*error_metrics())


def rank_predictors(
    models: Mapping[str, FactorModel], training: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Rank the models and the overall, movie and user mean baselines from ``training`` by ascending RMSE."""
    training = select_complete_ratings(training)
    totals = materialize(compute_movie_totals(training))
    movie_means = totals.select("movie_id", average_rating().alias("movie_mean"))
    user_means = training.groupBy("user_id").agg(F.avg("rating").alias("user_mean"))
    with_means = join_lookup(
        join_lookup(select_complete_ratings(holdout), user_means, "user_id", "left"),
        movie_means,
        "movie_id",
        "left",
    )
    with_means = with_means.withColumn("overall_mean", overall_mean(totals))

    means = {
        name: clip_rating(F.coalesce(name, "overall_mean")) for name in MEAN_PREDICTORS
    }
    metric_structs = [
        F.struct(F.lit(name), F.count("*"), rmse(value), mae(value))
        for name, value in means.items()
    ]
    baseline_metrics = with_means.agg(F.array(*metric_structs).alias("entries")).select(
        F.inline("entries")
    )
    model_metrics = [
        measure(model, holdout).select(F.lit(name), "*")
        for name, model in models.items()
    ]
    results = reduce(DataFrame.union, model_metrics, baseline_metrics).toDF(
        "predictor", "n_ratings", "rmse", "mae"
    )
    return get_top_n(
        results, [F.asc_nulls_last("rmse"), "predictor"], len(means) + len(models)
    )


def errors_by_segment(
    model: FactorModel, training: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Compute error metrics by ``coverage`` (which of a pair's ids are in the model) and user ``activity``."""
    is_known_user = F.col("user_bias").isNotNull()
    is_known_movie = F.col("movie_bias").isNotNull()
    coverage = (
        F.when(is_known_user & is_known_movie, "both")
        .when(is_known_user, "user_only")
        .when(is_known_movie, "movie_only")
        .otherwise("neither")
    )
    levels = [
        F.when(F.col("n_ratings") >= min_ratings, level)
        for level, min_ratings in ACTIVITY_LEVELS.items()
    ]
    activity = count_ratings_per_user(select_complete_ratings(training)).select(
        "user_id", F.coalesce(*levels).alias("activity")
    )
    per_user = (
        model.score(select_complete_ratings(holdout))
        .groupBy("user_id", coverage.alias("coverage"))
        .agg(*error_totals())
    )
    totals = (
        per_user.join(activity, "user_id", "left")
        .groupBy("coverage", F.coalesce("activity", F.lit("none")).alias("activity"))
        .agg(
            *[
                F.sum(name).alias(name)
                for name in per_user.drop("user_id", "coverage").columns
            ]
        )
    )
    mean_error = F.expr("error_sum / n_ratings AS mean_error")
    return totals.select(
        "coverage", "activity", "n_ratings", *error_metrics_from_totals(), mean_error
    )


def calibration(model: FactorModel, holdout: DataFrame) -> DataFrame:
    """Compute the mean prediction, mean rating and number of clipped scores per quarter-star bin."""
    last_bin = (MAX_RATING - MIN_RATING) * BINS_PER_STAR - 1
    bin_index = F.floor((F.col("predicted_rating") - MIN_RATING) * BINS_PER_STAR)
    return (
        model.score(select_complete_ratings(holdout))
        .groupBy(F.least(bin_index, F.lit(last_bin)).cast("int").alias("bin"))
        .agg(
            F.count("*").alias("n_ratings"),
            F.avg("predicted_rating").alias("mean_predicted"),
            F.avg("rating").alias("mean_rating"),
            F.count_if(F.col("raw_score") != F.col("predicted_rating")).alias(
                "n_clipped"
            ),
        )
    )


def get_relevant_pairs(
    movies: DataFrame, training: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Return the distinct liked pairs in ``holdout`` for catalog movies, excluding pairs in ``training``."""
    pair_key = ["user_id", "movie_id"]
    likes = filter_by_keys(
        holdout.filter(is_like()), get_distinct_movie_ids(movies), "movie_id"
    ).selectExpr(*pair_key, "false AS seen")
    combined = likes.unionByName(training.selectExpr(*pair_key, "true AS seen"))
    return (
        combined.groupBy(*pair_key)
        .agg(F.bool_or("seen").alias("seen"))
        .filter(~F.col("seen"))
        .select(*pair_key)
    )


def compute_ranking_metrics(
    recommendations: DataFrame, relevant: DataFrame, n: int
) -> DataFrame:
    """Compute precision, recall and NDCG at ``n`` for each user with recommendations and a ``relevant`` pair."""
    ideal_dcgs = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, n + 1)))
    )
    hit_rank = F.when(F.col("is_relevant"), F.col("rank"))
    per_user = (
        relevant.withColumn("is_relevant", F.lit(True))
        .join(recommendations, ["user_id", "movie_id"], "full")
        .groupBy("user_id")
        .agg(
            F.count("is_relevant").alias("n_relevant"),
            F.count(hit_rank).cast("int").alias("hits"),
            F.coalesce(F.sum(1 / F.log2(hit_rank + 1)), F.lit(0.0)).alias("gain"),
            F.count("rank").alias("n_listed"),
        )
        .filter("n_relevant > 0 AND n_listed > 0")
    )
    ideal_dcg = F.element_at(ideal_dcgs, F.least("n_relevant", F.lit(n)).cast("int"))
    return per_user.withColumns(
        {
            f"precision_at_{n}": F.col("hits") / n,
            f"recall_at_{n}": F.col("hits") / F.col("n_relevant"),
            f"ndcg_at_{n}": F.col("gain") / ideal_dcg,
        }
    ).drop("gain", "n_listed")


def _error(prediction: Column | str) -> Column:
    return (F.col(prediction) if isinstance(prediction, str) else prediction) - F.col(
        "rating"
    )
