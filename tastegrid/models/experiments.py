"""Experiments that fit several models: cross-validation, hyperparameter search and a retraining backtest."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.models.evaluation import mae, rmse
from tastegrid.models.factor_model import FactorModel, predict_with_both
from tastegrid.models.training import (
    TrainingSettings,
    fit_ratings,
    fit_models_at_cutoffs,
    fit_models_for_settings,
)
from tastegrid.operators.splits import assign_folds, split_by_pair
from tastegrid.operators.users import select_rating_triples
from tastegrid.session import run_concurrently


@dataclass(frozen=True)
class Trial:
    """A fitted model with its holdout metrics and the RMSE of its global mean baseline."""

    settings: TrainingSettings
    model: FactorModel
    rmse: float | None
    mae: float | None
    mean_rmse: float | None


def cross_val_predict(
    ratings: DataFrame, n_folds: int, settings: TrainingSettings
) -> DataFrame:
    """Return every complete row with its ``fold`` and out-of-fold prediction."""
    with_folds = assign_folds(select_rating_triples(ratings), n_folds, settings.seed)

    def predict_fold(fold: int) -> DataFrame:
        is_held_out = F.col("fold") == fold
        return fit_ratings(with_folds.filter(~is_held_out), settings).predict_table(
            with_folds.filter(is_held_out)
        )

    predictions = run_concurrently(
        ratings.sparkSession,
        [partial(predict_fold, fold) for fold in range(1, n_folds + 1)],
    )
    return reduce(DataFrame.unionByName, predictions)


def search_hyperparameters(
    ratings: DataFrame, candidates: Sequence[TrainingSettings], seed: int
) -> list[Trial]:
    """Fit and evaluate all candidates on one split. Sort by ascending RMSE, with simpler settings first on ties."""
    split_ratings = split_by_pair(select_rating_triples(ratings), seed)
    models = fit_models_for_settings(
        split_ratings.filter("split = 'train'"), candidates
    )

    def evaluate(settings: TrainingSettings, model: FactorModel) -> Trial:
        metrics = model.predict_table(split_ratings.filter("split = 'test'")).agg(
            rmse(), mae(), rmse(F.lit(model.global_mean))
        )
        return Trial(settings, model, *metrics.first())

    trials = run_concurrently(
        ratings.sparkSession,
        [partial(evaluate, *fitted) for fitted in zip(candidates, models)],
    )
    return sorted(
        trials,
        key=lambda t: (t.rmse or 0.0, t.settings.n_factors, t.settings.regularisation),
    )


def backtest(
    ratings: DataFrame, months: Sequence[date], settings: TrainingSettings
) -> DataFrame:
    """Compute RMSE per UTC month for a model fitted on all earlier data, the first such model and the mean baseline."""
    valid_ratings = ratings.dropna()
    rated_at = F.col("rated_at")
    months = sorted({month.replace(day=1) for month in months})
    cutoffs = [_epoch_seconds(month) for month in months]
    is_before = [rated_at < cutoff for cutoff in cutoffs]
    n_train = valid_ratings.agg(
        *[F.count_if(condition) for condition in is_before]
    ).first()
    models = fit_models_at_cutoffs(valid_ratings, cutoffs, settings)

    def evaluate_month(index: int) -> DataFrame:
        month, fresh_model = months[index], models[index]
        next_month = (month + timedelta(days=31)).replace(day=1)
        test_ratings = select_rating_triples(
            valid_ratings.filter(
                ~is_before[index] & (rated_at < _epoch_seconds(next_month))
            )
        )
        has_training_data = F.lit(n_train[index] > 0)
        return predict_with_both(models[0], fresh_model, test_ratings).agg(
            F.lit(month).alias("month_start"),
            F.lit(n_train[index]).cast("bigint").alias("n_train"),
            F.count("*").alias("n_test"),
            F.when(has_training_data, rmse(F.lit(fresh_model.global_mean))).alias(
                "mean_rmse"
            ),
            F.when(has_training_data, rmse("new_prediction")).alias("fresh_rmse"),
            F.when(F.lit(n_train[0] > 0), rmse("old_prediction")).alias("stale_rmse"),
        )

    return reduce(DataFrame.unionByName, map(evaluate_month, range(len(months))))


def _epoch_seconds(day: date) -> int:
    return int(datetime(day.year, day.month, day.day, tzinfo=UTC).timestamp())
