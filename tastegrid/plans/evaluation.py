"""Model evaluation, tuning and backtesting jobs."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tastegrid.models import evaluation, experiments
from tastegrid.models.published import ModelSelector, iter_published_models
from tastegrid.models.store import CONFIG_COLUMNS, ModelTarget, save_config, save_model
from tastegrid.models.training import TrainingSettings
from tastegrid.operators.catalog import attach_titles
from tastegrid.operators.recommendations import recommend
from tastegrid.operators.users import get_distinct_rated_pairs, user_ids
from tastegrid.sources.outputs import Outputs
from tastegrid.sources.schemas import to_ddl
from tastegrid.sources.tables import read_table, read_tables, create_literal_dataframe


def score_pairs(
    spark: SparkSession, data_dir: str, model: ModelSelector = ModelSelector()
) -> DataFrame:
    """Predict a rating for every user-movie pair in the test set, including unseen pairs, and attach titles."""
    test, movies = read_tables(spark, data_dir, "ratings_test", "movies")
    scored = attach_titles(
        model.load(spark, data_dir).score(get_distinct_rated_pairs(test)), movies
    )
    return scored.select(
        "user_id", "movie_id", "title", "raw_score", "predicted_rating"
    )


def evaluate_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: ModelSelector = ModelSelector(),
) -> DataFrame:
    """Compute the model's RMSE and MAE on the test set and record them in its config.

    A model loaded from a model directory has its config updated in place. For a model loaded from the
    read-only input tables, the config is written as the JSON record ``evaluated_config``, separate
    from any stored model.
    """
    stored = model.find(spark, data_dir)
    metrics = evaluation.measure(
        stored.model, read_table(spark, data_dir, "ratings_test")
    ).first()
    config = replace(stored.config, test_rmse=metrics.rmse, test_mae=metrics.mae)
    if stored.parameters:
        save_config(spark, config, stored.parameters)
    else:
        record = tuple(config.to_record()[name] for name in CONFIG_COLUMNS)
        Outputs(spark, output_dir).write_json(
            "evaluated_config",
            create_literal_dataframe(spark, to_ddl(CONFIG_COLUMNS), [record]),
        )
    schema = "model_name string, n_ratings bigint, rmse double, mae double"
    return create_literal_dataframe(spark, schema, [(model.model_name, *metrics)])


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all published models and three mean baselines by their error on the same test set."""
    models = {
        stored.config.model_name: stored.model
        for stored in iter_published_models(spark, data_dir)
    }
    return evaluation.rank_predictors(
        models, *read_tables(spark, data_dir, "ratings_base", "ratings_test")
    )


def error_by_segment(
    spark: SparkSession, data_dir: str, model: ModelSelector = ModelSelector()
) -> DataFrame:
    """Break down test error by model coverage of the user and movie, and by user activity level."""
    base, test = read_tables(spark, data_dir, "ratings_base", "ratings_test")
    return evaluation.errors_by_segment(model.load(spark, data_dir), base, test)


def prediction_calibration(
    spark: SparkSession, data_dir: str, model: ModelSelector = ModelSelector()
) -> DataFrame:
    """Compare mean predicted and actual ratings per prediction bin, and count clipped predictions."""
    return evaluation.calibration(
        model.load(spark, data_dir), read_table(spark, data_dir, "ratings_test")
    )


def ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    model: ModelSelector = ModelSelector(),
    n: int = 10,
) -> DataFrame:
    """Compute precision, recall and NDCG of each user's recommendations against the movies they liked in the test set."""
    movies, base, test = read_tables(
        spark, data_dir, "movies", "ratings_base", "ratings_test"
    )
    recommended = recommend(
        model.load(spark, data_dir), movies, base, n, user_ids(test)
    )
    return evaluation.compute_ranking_metrics(
        recommended, evaluation.get_relevant_pairs(movies, base, test), n
    )


def cross_validate_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_folds: int = 4,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Compute an out-of-fold prediction for every base rating. Writes ``predictions`` and ``fold_errors``."""
    outputs = Outputs(spark, output_dir)
    base = read_table(spark, data_dir, "ratings_base")
    predictions = outputs.write_table(
        "predictions", experiments.cross_val_predict(base, n_folds, settings)
    )
    outputs.write_table(
        "fold_errors", predictions.groupBy("fold").agg(*evaluation.error_metrics())
    )
    return predictions


def tune_model(
    spark: SparkSession,
    data_dir: str,
    target: ModelTarget = ModelTarget(),
    factor_counts: Sequence[int] = (5, 10),
    regularisations: Sequence[float] = (0.02, 0.1, 0.2),
    seed: int = 42,
) -> DataFrame:
    """Run a grid search over factor count and regularisation, and save the model with the lowest holdout error."""
    param_grid = [
        TrainingSettings(n_factors, float(reg), seed=seed)
        for n_factors in factor_counts
        for reg in regularisations
    ]
    best, *_ = trials = experiments.search_hyperparameters(
        read_table(spark, data_dir, "ratings_base"), param_grid, seed
    )
    config = replace(
        target.config(spark),
        test_rmse=best.rmse,
        test_mae=best.mae,
        details=asdict(best.settings),
    )
    save_model(best.model, config)
    return create_literal_dataframe(
        spark,
        "n_factors int, regularisation double, rmse double, mae double, mean_rmse double, is_best boolean",
        [
            (
                t.settings.n_factors,
                t.settings.regularisation,
                t.rmse,
                t.mae,
                best.mean_rmse,
                t is best,
            )
            for t in trials
        ],
    )


def backtest_retraining(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[str] = ("2024-03", "2024-04", "2024-05"),
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Backtest monthly retraining on the rating history to measure the gain over keeping the initial model."""
    month_starts = [date.fromisoformat(f"{month}-01") for month in months]
    return experiments.backtest(
        read_table(spark, data_dir, "ratings"), month_starts, settings
    )
