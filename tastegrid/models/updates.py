"""Incremental updates to a fitted model from new ratings, without full retraining."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.kernels.least_squares import Penalty
from tastegrid.models.factor_model import FactorModel
from tastegrid.models.ridge import ridge_by_key
from tastegrid.models.training import aggregate_ratings_by_pair
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.partitioning import repartition_evenly
from tastegrid.sources.workspace import materialize


def fit_new_users(
    model: FactorModel, ratings: DataFrame, regularisation: float
) -> DataFrame:
    """Fit ``user_id, n_ratings, bias, factors`` for users not in the model from their ratings of known movies.

    Solves each user's ridge regression exactly, with movie parameters fixed and ``regularisation`` applied per rating.
    """
    new_user_ratings = join_lookup(
        aggregate_ratings_by_pair(ratings),
        model.users.select("user_id"),
        "user_id",
        "left_anti",
    )
    observations = join_lookup(new_user_ratings, model.movies, "movie_id").select(
        F.col("user_id").alias("id"),
        F.col("factors").alias("features"),
        (F.col("rating") - model.global_mean - F.col("bias")).alias("target"),
        "weight",
    )
    penalty = Penalty(bias_per_row=regularisation, factors_per_row=regularisation)
    return ridge_by_key(observations, model.n_factors, penalty).toDF(
        "user_id", "n_ratings", "bias", "factors"
    )


def update_model_incrementally(
    model: FactorModel, ratings: DataFrame, user_inertia: float, movie_inertia: float
) -> FactorModel:
    """Return updated parameters for only the users and movies in ``ratings``, initialising new ids to zero.

    Updates users first, then movies. Each update minimises the squared error on these ratings plus
    an L2 penalty on the parameter change, weighted by that side's inertia. Unlike a gradient step,
    this cannot overshoot, regardless of how many ratings an id has.
    """
    pair_ratings = materialize(
        repartition_evenly(aggregate_ratings_by_pair(ratings), "user_id", "movie_id")
    )
    users = materialize(
        _update_side_parameters(model, pair_ratings, "user", "movie", user_inertia)
    )
    movies = materialize(
        _update_side_parameters(
            replace(model, users=users), pair_ratings, "movie", "user", movie_inertia
        )
    )
    return replace(model, users=users, movies=movies)


def _update_side_parameters(
    model: FactorModel,
    pair_ratings: DataFrame,
    side: str,
    other_side: str,
    inertia: float,
) -> DataFrame:
    key = f"{side}_id"
    observations = model.score(pair_ratings).selectExpr(
        f"{key} AS id",
        f"{other_side}_factors AS features",
        "rating - raw_score AS target",
        "weight",
    )
    deltas = ridge_by_key(
        observations, model.n_factors, Penalty(bias=inertia, factors=inertia)
    )
    deltas = deltas.selectExpr(
        f"id AS {key}", "bias AS bias_step", "factors AS factor_steps"
    )
    return deltas.join(model.side(side), key, "left").selectExpr(
        key,
        "coalesce(bias, 0) + bias_step AS bias",
        "coalesce(zip_with(factors, factor_steps, (entry, step) -> entry + step), factor_steps) AS factors",
    )
