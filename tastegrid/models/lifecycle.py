"""Train, evaluate and store models."""

from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame

from tastegrid.models.evaluation import error_metrics, select_complete_ratings
from tastegrid.models.factor_model import FactorModel
from tastegrid.models.store import (
    ModelConfig,
    StoredModel,
    load_model,
    read_parameters,
    save_config,
    save_parameters,
)
from tastegrid.models.training import TrainingSettings, fit_ratings
from tastegrid.operators.splits import split_by_pair
from tastegrid.sources.filesystem import StoragePath
from tastegrid.sources.workspace import materialize


def train_and_store(
    ratings: DataFrame,
    config: ModelConfig,
    settings: TrainingSettings,
    holdout: DataFrame | None = None,
) -> StoredModel:
    """Fit and evaluate a model before publishing it, so that its config includes the error metrics.

    If ``holdout`` is omitted, a random quarter of the rated pairs is held out for evaluation.
    """
    if holdout is None:
        split_ratings = split_by_pair(ratings, settings.seed)
        ratings = split_ratings.filter("split = 'train'")
        holdout = split_ratings.filter("split = 'test'")
    draft = _fit_draft(ratings, config, settings)
    return _publish(draft, draft.model.predict_table(select_complete_ratings(holdout)))


def train_store_and_predict(
    ratings: DataFrame,
    config: ModelConfig,
    settings: TrainingSettings,
    rows: DataFrame,
    is_held_out: Column | str,
) -> DataFrame:
    """Train and store a model, and return ``rows`` with predictions. Metrics use the rows matching ``is_held_out``."""
    draft = _fit_draft(ratings, config, settings)
    predictions = materialize(draft.model.predict_table(rows))
    _publish(draft, predictions.filter(is_held_out))
    return predictions


def load_or_train(
    ratings: DataFrame,
    config: ModelConfig,
    settings: TrainingSettings = TrainingSettings(),
) -> tuple[StoredModel, bool]:
    """Return the named model and whether it had to be trained. An existing model keeps its stored config."""
    spark = ratings.sparkSession
    StoragePath(spark, config.model_dir).make_folder()
    stored = load_model(spark, config.model_dir, config.model_name)
    return (
        (stored, False)
        if stored
        else (train_and_store(ratings, config, settings), True)
    )


def _fit_draft(
    ratings: DataFrame, config: ModelConfig, settings: TrainingSettings
) -> StoredModel:
    """Fit a model and write it directly to its model directory. It cannot be loaded until it is published."""
    parameters_dir = None

    def persist_model(model: FactorModel) -> FactorModel:
        nonlocal parameters_dir
        parameters_dir = save_parameters(model, config)
        return read_parameters(ratings.sparkSession, config, parameters_dir)

    model = fit_ratings(ratings, settings, persist_model)
    return StoredModel(
        model,
        replace(config, details={**config.details, **asdict(settings)}),
        parameters_dir,
    )


def _publish(draft: StoredModel, holdout_predictions: DataFrame) -> StoredModel:
    metrics = holdout_predictions.agg(*error_metrics()).first()
    config = replace(draft.config, test_rmse=metrics.rmse, test_mae=metrics.mae)
    save_config(holdout_predictions.sparkSession, config, draft.parameters)
    return replace(draft, config=config)
