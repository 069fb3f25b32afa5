"""Fit factor models with alternating least squares (ALS).

Spark's built-in ALS has no bias terms, supports only 32-bit ids and gathers all raters of a movie in one task.
This implementation fits biases jointly with the factors and pre-aggregates each movie's equations
map-side, so a movie rated by every user needs no more shuffle than any other.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.hashing import uniform_hash
from tastegrid.functions.ratings import (
    RATING_MIDPOINT,
    has_user_and_movie,
    is_complete,
    merge_rating_totals,
)
from tastegrid.kernels.alternation import (
    Objective,
    filter_ratings_by_period,
    build_movie_equations,
    solve_user_factors,
)
from tastegrid.kernels.least_squares import PACKED_SCHEMA, SOLUTION_SCHEMA
from tastegrid.limits import Limits, get_partition_count
from tastegrid.models.factor_model import FactorModel
from tastegrid.models.ridge import ridge_by_key, solve_condensed
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.partitioning import apply_partitioned
from tastegrid.session import run_concurrently
from tastegrid.sources.workspace import materialize, materialize_all

ModelPersister = Callable[[FactorModel], FactorModel]

INITIAL_FACTOR_RANGE = 0.35
CHOICE_UNRATED_WEIGHT = 0.3

# Each task is assigned one tile of ratings per this many movies it may emit equations for.
MOVIES_PER_TILE = 8192


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for fitting a factor model.

    Attributes:
        n_factors: Length of the factor vectors.
        regularisation: L2 penalty on the factors, per training row.
        bias_damping: L2 penalty on each bias, equivalent to that many extra rows at the mean.
        iterations: Number of ALS iterations.
        seed: Random seed for the initial factors and any random split made for training.
    """

    n_factors: int = 10
    regularisation: float = 0.1
    bias_damping: float = 5.0
    iterations: int = 6
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.n_factors, self.regularisation, self.bias_damping, self.iterations)
            <= 0
        ):
            raise ValueError(f"All settings but the seed must be positive: {self}")


def aggregate_ratings_by_pair(ratings: DataFrame, *within: str) -> DataFrame:
    """Aggregate each user-movie pair to its mean ``rating``, with the row count as ``weight``.

    This gives the same least squares solution from fewer rows. ``within`` lists additional grouping columns.
    """
    aggregates = F.avg("rating").cast("double").alias("rating"), F.count("*").alias(
        "weight"
    )
    complete = ratings.filter(is_complete())
    return apply_partitioned(
        complete,
        ["user_id"],
        lambda df: df.groupBy("user_id", "movie_id", *within).agg(*aggregates),
    )


def keep_in_shared_folder(model: FactorModel) -> FactorModel:
    """Materialize the model's user and movie tables so that they are computed only once."""
    return FactorModel(
        model.global_mean, model.n_factors, *materialize_all(model.users, model.movies)
    )


def fit_ratings(
    ratings: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    keep: ModelPersister = keep_in_shared_folder,
) -> FactorModel:
    """Fit a model to the complete rows of ``ratings``. If there are none, it predicts the rating scale's midpoint.

    ``keep`` persists the model as the final training step and returns the persisted model.
    """
    return _fit(
        aggregate_ratings_by_pair(ratings), [settings], unrated_weight=0.0, keep=keep
    )[0]


def fit_models_for_settings(
    ratings: DataFrame, candidates: Sequence[TrainingSettings]
) -> list[FactorModel]:
    """Fit one model for each of the candidate settings, preprocessing the ratings only once."""
    return _fit(aggregate_ratings_by_pair(ratings), candidates, unrated_weight=0.0)


def fit_models_at_cutoffs(
    ratings: DataFrame, cutoffs: Sequence[int], settings: TrainingSettings
) -> list[FactorModel]:
    """Fit one model per cutoff on the rows with an earlier ``rated_at``, preprocessing the ratings only once."""
    sorted_cutoffs = sorted(cutoffs)
    period = F.coalesce(
        *[
            F.when(F.col("rated_at") < cutoff, index)
            for index, cutoff in enumerate(sorted_cutoffs)
        ]
    )
    history = ratings.filter(F.col("rated_at") < sorted_cutoffs[-1]).withColumn(
        "period", period
    )
    last_periods = [sorted_cutoffs.index(cutoff) for cutoff in cutoffs]
    return _fit(
        aggregate_ratings_by_pair(history, "period"),
        [settings],
        unrated_weight=0.0,
        last_periods=last_periods,
    )


def fit_choices(
    ratings: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> FactorModel:
    """Fit an implicit feedback model of which movies users rate, ignoring rating values. It has no bias terms.

    Rated pairs are fitted toward 1, and all pairs toward 0 with a lower weight (Hu, Koren and Volinsky,
    2008). The all-pairs term is summed in closed form, so unrated pairs are never enumerated.
    """
    interactions = ratings.filter(has_user_and_movie()).selectExpr(
        "user_id", "movie_id", "1 AS rating", "1 AS weight"
    )
    return _fit(interactions.distinct(), [settings], CHOICE_UNRATED_WEIGHT)[0]


@dataclass(frozen=True)
class _TrainingSet:
    """Training pairs up to ``last_period`` (all pairs if it is ``None``), with their per-movie ``totals``."""

    last_period: int | None
    pairs: DataFrame
    totals: DataFrame
    n_movies: int
    n_common_movies: int
    n_rows: int
    mean_rating: float


def _build_training_set(
    pairs: DataFrame, last_period: int | None, n_unknowns: int
) -> _TrainingSet:
    if last_period is not None:
        pairs = pairs.filter(F.col("period") <= last_period)
    sums = F.expr("sum(weight) AS n_ratings"), F.expr(
        "sum(rating * weight) AS rating_sum"
    )
    totals = pairs.groupBy("movie_id").agg(*sums)
    is_common = F.col("n_ratings") > n_unknowns
    n_movies, n_common, n_rows, rating_sum = totals.agg(
        F.count("*"), F.count_if(is_common), *merge_rating_totals()
    ).first()
    mean_rating = float(rating_sum / n_rows) if n_rows else RATING_MIDPOINT
    return _TrainingSet(
        last_period, pairs, totals, n_movies, n_common, n_rows, mean_rating
    )


def _fit(
    pairs: DataFrame,
    candidates: Sequence[TrainingSettings],
    unrated_weight: float,
    keep: ModelPersister = keep_in_shared_folder,
    last_periods: Sequence[int | None] = (None,),
) -> list[FactorModel]:
    """Fit models to distinct ``user_id, movie_id, rating, weight`` rows, which are materialized once.

    If the rows also have a ``period``, a separate model can be fitted up to each of ``last_periods``.
    """
    spark = pairs.sparkSession
    limits, pairs = Limits.of(spark), materialize(pairs)
    params_per_movie = max(settings.n_factors for settings in candidates) + 1
    training_sets = run_concurrently(
        spark,
        [
            partial(_build_training_set, pairs, period, params_per_movie)
            for period in last_periods
        ],
    )

    def can_broadcast(data: _TrainingSet) -> bool:
        return 0 < data.n_movies <= limits.broadcast_rows(params_per_movie)

    # The training sets are nested, so the smaller ones can reuse the grouped ratings of the largest.
    if largest := max(
        filter(can_broadcast, training_sets), key=lambda data: data.n_rows, default=None
    ):
        ratings_by_user = _baskets(
            largest.pairs,
            *_compute_task_layout(spark, largest.n_rows, largest.n_common_movies),
        ).persist()

    def fit_model(data: _TrainingSet, settings: TrainingSettings) -> FactorModel:
        mean = 0.0 if unrated_weight else data.mean_rating
        objective = Objective(
            settings.n_factors,
            mean,
            settings.regularisation,
            settings.bias_damping,
            unrated_weight,
        )
        initial_movies = _initialize_movie_parameters(
            data.totals, objective, settings.seed
        )
        iterations = settings.iterations if data.n_movies else 0
        if can_broadcast(data):
            users, movies = _run_broadcast_als(
                ratings_by_user, data.last_period, initial_movies, objective, iterations
            )
        else:
            users, movies = _alternate_by_joins(
                data.pairs, initial_movies, objective, iterations
            )
        return keep(
            FactorModel(
                mean,
                settings.n_factors,
                _to_parameter_table(users, "user_id"),
                _to_parameter_table(movies, "movie_id"),
            )
        )

    try:
        return run_concurrently(
            spark,
            [
                partial(fit_model, data, settings)
                for data in training_sets
                for settings in candidates
            ],
        )
    finally:
        if largest:
            ratings_by_user.unpersist()


def _compute_task_layout(
    spark: SparkSession, n_rows: int, n_common_movies: int
) -> tuple[int, int]:
    """Return the number of tasks and the number of rating tiles per task.

    Each task emits equations for all its movies on every iteration. Tasks are therefore few and large, and
    grow with the catalog; otherwise shuffle size would scale as ratings times movies. Movies with no more
    ratings than unknowns are not counted, as their shuffle cost does not depend on the partitioning.
    """
    tile_size = Limits.of(spark).entries_per_tile
    n_tasks = get_partition_count(
        spark, n_rows, max(tile_size, tile_size * n_common_movies // MOVIES_PER_TILE)
    )
    return n_tasks, math.ceil(n_rows / (n_tasks * tile_size))


def _baskets(pairs: DataFrame, n_tasks: int, tiles_per_task: int) -> DataFrame:
    """Collect ratings into per-user arrays, with at most one entry per movie and period. Tasks group tile by tile."""
    value_columns = [name for name in pairs.columns if name != "user_id"]
    ratings_by_user = pairs.repartition(n_tasks * tiles_per_task, "user_id").groupBy(
        "user_id"
    )
    ratings_by_user = ratings_by_user.agg(
        F.collect_list(F.struct(*value_columns)).alias("basket")
    )
    if tiles_per_task > 1:
        ratings_by_user = ratings_by_user.coalesce(n_tasks)
    return ratings_by_user.selectExpr(
        "bigint(user_id) AS user_id", *[f"basket.{name}" for name in value_columns]
    )


def _initialize_movie_parameters(
    totals: DataFrame, objective: Objective, seed: int
) -> DataFrame:
    """Initialize each movie's bias from its damped mean, and its factors to small values hashed from its id."""
    n_ratings = F.col("n_ratings")
    bias = (F.col("rating_sum") - n_ratings * objective.mean) / (
        n_ratings + objective.penalty().bias
    )
    factors = F.transform(
        F.sequence(F.lit(1), F.lit(objective.n_factors)),
        lambda index: (uniform_hash(seed, index, "movie_id") - 0.5)
        * INITIAL_FACTOR_RANGE,
    )
    return totals.select(
        F.expr("bigint(movie_id) AS id"), bias.alias("bias"), factors.alias("factors")
    )


def _run_broadcast_als(
    ratings_by_user: DataFrame,
    last_period: int | None,
    movies: DataFrame,
    objective: Objective,
    iterations: int,
) -> tuple[DataFrame, DataFrame]:
    """Run ALS with broadcast movie factors, avoiding further shuffles of the ratings and user factors."""
    spark = ratings_by_user.sparkSession

    def pack_movie_equations(
        movie_broadcast: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for equations in build_movie_equations(
            filter_ratings_by_period(batches, last_period),
            movie_broadcast.value,
            objective,
        ):
            yield equations.pack()

    def solve_users(
        movie_broadcast: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from solve_user_factors(
            filter_ratings_by_period(batches, last_period),
            movie_broadcast.value,
            objective,
        )

    movie_params = movies.toArrow()
    for _ in range(iterations):
        movie_broadcast = spark.sparkContext.broadcast(movie_params)
        packed_equations = ratings_by_user.mapInArrow(
            partial(pack_movie_equations, movie_broadcast), PACKED_SCHEMA
        )
        movie_params = solve_condensed(
            packed_equations, objective.n_factors, objective.penalty()
        ).toArrow()
        movie_broadcast.destroy()
    users = ratings_by_user.mapInArrow(
        partial(solve_users, spark.sparkContext.broadcast(movie_params)),
        SOLUTION_SCHEMA,
    )
    return users, spark.createDataFrame(movie_params).hint("rebalance")


def _alternate_by_joins(
    pairs: DataFrame, movies: DataFrame, objective: Objective, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Run ALS by joining each side's factors to the ratings in turn. Neither side has to fit in a broadcast."""

    def fit_side(key: str, fixed_key: str, fixed_params: DataFrame) -> DataFrame:
        observations = join_lookup(
            pairs, _to_parameter_table(fixed_params, fixed_key), fixed_key
        ).select(
            F.col(key).alias("id"),
            F.col("factors").alias("features"),
            (F.col("rating") - objective.mean - F.col("bias")).alias("target"),
            "weight",
        )
        gram = (
            _compute_gram_matrix(fixed_params, objective.n_factors)
            if objective.unrated_weight
            else None
        )
        return ridge_by_key(observations, objective.n_factors, objective.penalty(gram))

    for _ in range(iterations):
        users = materialize(fit_side("user_id", "movie_id", movies))
        movies = materialize(fit_side("movie_id", "user_id", users))
    return fit_side("user_id", "movie_id", movies), movies


def _compute_gram_matrix(factors_df: DataFrame, n_factors: int) -> np.ndarray:
    """Return the sum of the outer products of all factor vectors."""
    grouped = factors_df.select(
        F.posexplode("factors").alias("position", "entry"), "factors"
    ).groupBy("position")
    sums = grouped.agg(
        *[F.expr(f"sum(entry * factors[{column}])") for column in range(n_factors)]
    )
    gram = np.zeros((n_factors, n_factors))
    for position, *row in sums.take(n_factors):
        gram[position] = row
    return gram


def _to_parameter_table(solutions: DataFrame, key: str) -> DataFrame:
    return solutions.selectExpr(f"id AS {key}", "bias", "factors")
