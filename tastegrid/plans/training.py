"""Jobs for splitting ratings and for training and saving models.

Jobs that save a model take a ``ModelTarget``. Pass its directory and name as a ``ModelSelector`` to any
other job to use that model.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.ratings import is_complete
from tastegrid.models import lifecycle
from tastegrid.models.biases import fit_damped_biases
from tastegrid.models.cold_start import predict_from_catalog
from tastegrid.models.evaluation import select_complete_ratings
from tastegrid.models.factor_model import predict_with_both
from tastegrid.models.published import ModelSelector
from tastegrid.models.store import ModelTarget, save_model
from tastegrid.models.training import TrainingSettings
from tastegrid.models.updates import fit_new_users
from tastegrid.operators.recommendations import recommend_with_titles
from tastegrid.operators.splits import TEST_FRACTION, hold_out_latest, split_by_pair
from tastegrid.operators.users import select_rating_triples
from tastegrid.session import run_concurrently
from tastegrid.sources.delimited import format_lines
from tastegrid.sources.outputs import Outputs
from tastegrid.sources.tables import read_table, read_tables
from tastegrid.sources.workspace import materialize


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    seed: int = 42,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Create a reproducible random train/test split of the base ratings."""
    return split_by_pair(
        select_rating_triples(read_table(spark, data_dir, "ratings_base")),
        seed,
        test_share,
    )


def split_per_user(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_test: int = 10,
    min_ratings: int = 20,
) -> DataFrame:
    """Create a new base/test split by holding out each active user's latest ratings.

    Writes the ``split`` table, and both sets as tab-separated ``files``.
    """
    outputs = Outputs(spark, output_dir)
    split_ratings = outputs.write_table(
        "split",
        hold_out_latest(read_table(spark, data_dir, "ratings"), n_test, min_ratings),
    )
    lines_by_split = {
        split: format_lines(split_ratings.filter(F.col("split") == split), split)
        for split in ("base", "test")
    }
    run_concurrently(
        spark,
        [
            partial(outputs.write_dataset, split, lines)
            for split, lines in lines_by_split.items()
        ],
    )
    return split_ratings


def fit_biases(spark: SparkSession, data_dir: str, damping: float = 10.0) -> DataFrame:
    """Fit a baseline for evaluating factor models: a global mean plus per-movie and per-user biases."""
    return fit_damped_biases(read_table(spark, data_dir, "ratings_base"), damping)


def fit_biases_alternating(
    spark: SparkSession, data_dir: str, damping: float = 10.0, iterations: int = 10
) -> DataFrame:
    """Fit movie and user biases with alternating updates, improving on the single-pass baseline."""
    return fit_damped_biases(
        read_table(spark, data_dir, "ratings_base"), damping, iterations
    )


def fit_model(
    spark: SparkSession,
    data_dir: str,
    target: ModelTarget = ModelTarget(),
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train a model on the full predefined base set, save it and predict the predefined test set."""
    base, test = read_tables(spark, data_dir, "ratings_base", "ratings_test")
    return lifecycle.train_store_and_predict(
        base,
        target.config(spark),
        settings,
        select_complete_ratings(test),
        is_held_out="true",
    )


def train_evaluate_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: ModelTarget = ModelTarget(),
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train a model on 75% of the base set, evaluate it on the rest and save it with its error metrics.

    Returns each complete row with its split and prediction, and writes the other rows to ``incomplete``.
    """
    outputs = Outputs(spark, output_dir)
    base = read_table(spark, data_dir, "ratings_base")
    split_ratings = split_by_pair(select_rating_triples(base), settings.seed)
    config = target.config(spark, outputs.folder)
    train_ratings = split_ratings.filter("split = 'train'")
    train_task = partial(
        lifecycle.train_store_and_predict,
        train_ratings,
        config,
        settings,
        split_ratings,
        "split = 'test'",
    )
    return run_concurrently(
        spark,
        [
            train_task,
            partial(outputs.write_table, "incomplete", base.filter(~is_complete())),
        ],
    )[0]


def load_or_train(
    spark: SparkSession,
    data_dir: str,
    target: ModelTarget = ModelTarget(),
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Load the target model if it was fully saved; otherwise train, evaluate and save it.

    Returns a one-row model summary, including the mean prediction on the base set as a scoring sanity check.
    """
    base = read_table(spark, data_dir, "ratings_base")
    stored, was_trained = lifecycle.load_or_train(base, target.config(spark), settings)
    metadata = {
        name: getattr(stored.config, name)
        for name in ("model_version", "test_rmse", "test_mae")
    }
    return stored.model.predict(select_complete_ratings(base)).agg(
        F.lit(was_trained).alias("trained"),
        *[F.lit(value).cast("double").alias(name) for name, value in metadata.items()],
        F.avg("predicted_rating").alias("mean_prediction"),
    )


def train_and_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: ModelTarget = ModelTarget(),
    settings: TrainingSettings = TrainingSettings(),
    n: int = 10,
) -> DataFrame:
    """Run the end-to-end pipeline: train and save a model, then write ``recommendations`` for every user.

    Reruns load the saved model and skip training.
    """
    base, movies, ratings = read_tables(
        spark, data_dir, "ratings_base", "movies", "ratings"
    )
    outputs = Outputs(spark, output_dir)
    stored, _ = lifecycle.load_or_train(
        base, target.config(spark, outputs.folder), settings
    )
    recommendations = recommend_with_titles(stored.model, movies, ratings, n)
    test_rmse = F.lit(stored.config.test_rmse).cast("double")
    return outputs.write_table(
        "recommendations", recommendations.withColumn("test_rmse", test_rmse)
    )


def retrain_model(
    spark: SparkSession,
    data_dir: str,
    model: ModelSelector = ModelSelector(),
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Retrain an existing model on the base set and the rating feed, and save it as the next version.

    Returns the test set with predictions from both the old and new models.
    """
    base, feed, test = read_tables(
        spark, data_dir, "ratings_base", "rating_feed", "ratings_test"
    )
    existing = model.find_to_replace(spark, data_dir)
    if existing.parameters is None:
        save_model(existing.model, existing.config)
    train_ratings = select_rating_triples(base).unionByName(
        select_rating_triples(feed.dropDuplicates(["event_id"]))
    )
    retrained = lifecycle.train_and_store(
        train_ratings, existing.config.next_version(), settings, test
    )
    return predict_with_both(
        existing.model, retrained.model, select_complete_ratings(test)
    )


def fold_in_users(
    spark: SparkSession,
    data_dir: str,
    model: ModelSelector = ModelSelector(),
    regularisation: float = 0.02,
) -> DataFrame:
    """Fit factors for new users in the rating feed and save the extended model as the next version."""
    existing = model.find_to_replace(spark, data_dir)
    events = read_table(spark, data_dir, "rating_feed").dropDuplicates(["event_id"])
    new_users = materialize(fit_new_users(existing.model, events, regularisation))
    extended_model = replace(
        existing.model,
        users=existing.model.users.unionByName(new_users.drop("n_ratings")),
    )
    save_model(extended_model, existing.config.next_version())
    return new_users


def predict_new_movies(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Predict each movie's mean rating from its genres and year, so that unrated movies can be ranked."""
    return predict_from_catalog(
        *read_tables(spark, data_dir, "movies", "ratings"), n_folds
    )
