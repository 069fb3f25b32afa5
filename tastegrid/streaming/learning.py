"""Streaming jobs for model monitoring, periodic retraining and online updates."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.ratings import has_user_and_movie, is_complete
from tastegrid.functions.times import arrival_date
from tastegrid.models.evaluation import (
    error_totals,
    error_metrics_from_totals,
    select_complete_ratings,
)
from tastegrid.models.factor_model import FactorModel
from tastegrid.models.lifecycle import train_and_store
from tastegrid.models.published import ModelSelector
from tastegrid.models.store import ModelTarget, StoredModel, load_model
from tastegrid.models.training import TrainingSettings
from tastegrid.models.updates import update_model_incrementally
from tastegrid.operators.catalog import attach_titles
from tastegrid.operators.joins import build_key_filter
from tastegrid.operators.recommendations import (
    build_recommendation_upserts,
    drop_placeholders,
)
from tastegrid.operators.users import get_distinct_rated_pairs, user_ids
from tastegrid.session import run_concurrently
from tastegrid.sources.outputs import Outputs
from tastegrid.sources.schemas import SIDES
from tastegrid.sources.tables import read_table, read_tables, create_literal_dataframe
from tastegrid.streaming.runner import (
    StreamOptions,
    read_deduplicated_stream,
    run_batches,
    get_or_create_history,
)

DAILY_ERROR_SCHEMA = (
    "arrival_date date, n_ratings bigint, n_unseen bigint, rmse double, mae double"
)
FRESH_LIST_SCHEMA = "user_id bigint, rank int, movie_id bigint, predicted_rating double, title string, batch int"


def stream_model_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    model: ModelSelector = ModelSelector(),
) -> DataFrame:
    """Score incoming ratings and maintain the keyed table ``daily_errors``, which shows when to retrain.

    The model is reloaded for every micro-batch, so the metrics reflect the version being served.
    """
    outputs = Outputs(spark, output_dir)
    table = outputs.keyed_table("daily_errors", "arrival_date")

    def accumulate_errors(events: DataFrame, version: int) -> None:
        n_unseen = F.count_if(F.isnull("user_bias") | F.isnull("movie_bias")).alias(
            "n_unseen"
        )
        current_model = model.load(spark, data_dir).for_users(
            build_key_filter(events, "user_id")
        )
        scores_by_day = current_model.score(events).groupBy(
            arrival_date().alias("arrival_date")
        )
        table.accumulate(scores_by_day.agg(*error_totals(), n_unseen), version)

    run_batches(
        read_deduplicated_stream(
            spark, data_dir, "rating_feed", options, is_complete()
        ),
        accumulate_errors,
        outputs,
        options,
    )
    if not table.exists():
        return create_literal_dataframe(spark, DAILY_ERROR_SCHEMA)
    return table.read().select(
        "arrival_date", "n_ratings", "n_unseen", *error_metrics_from_totals()
    )


def stream_periodic_retrain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    target: ModelTarget = ModelTarget(),
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Retrain on the base set plus all events and publish the model after each trigger with new ratings.

    Events are stored in ``training_events``, and models in ``models`` unless ``target`` specifies a
    directory. Returns the test set with predictions from the latest published model.
    """
    outputs = Outputs(spark, output_dir)
    base_df, test_df = read_tables(spark, data_dir, "ratings_base", "ratings_test")
    initial_config = target.config(spark, outputs.folder)

    def load_published_model() -> StoredModel | None:
        return load_model(spark, initial_config.model_dir, initial_config.model_name)

    def train_and_publish(train_df: DataFrame) -> StoredModel:
        current_model = load_published_model()
        n_train = train_df.count()
        # The training set is append-only, so an unchanged row count means this batch is a replay.
        if current_model and current_model.config.details.get("n_train") == n_train:
            return current_model
        config = (
            current_model.config.next_version() if current_model else initial_config
        )
        return train_and_store(
            train_df, replace(config, details={"n_train": n_train}), settings, test_df
        )

    def retrain(new_events: DataFrame, version: int) -> None:
        outputs.write_table(f"training_events/batch={version}", new_events)
        all_events = spark.read.schema(new_events.schema).parquet(
            outputs.path("training_events")
        )
        train_and_publish(
            select_complete_ratings(base_df).unionByName(
                select_complete_ratings(all_events)
            )
        )

    run_batches(
        read_deduplicated_stream(
            spark, data_dir, "rating_feed", options, is_complete()
        ),
        retrain,
        outputs,
        options,
    )
    latest = load_published_model() or train_and_publish(
        select_complete_ratings(base_df)
    )
    n_train = F.lit(latest.config.details.get("n_train")).cast("bigint")
    return latest.model.predict(
        select_complete_ratings(test_df).withColumn("n_train", n_train)
    )


def stream_online_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    model: ModelSelector = ModelSelector(),
    n: int = 10,
    user_inertia: float = 10.0,
    movie_inertia: float = 50.0,
) -> DataFrame:
    """Update the model incrementally on each micro-batch and refresh recommendations for that batch's users.

    The selected model is not modified; updated parameters are stored separately in the keyed tables
    ``user_factors`` and ``movie_factors``. Returns ``recommendations``: the latest recommendations for
    every user who has rated since the stream started, with the ``batch`` that produced them.
    """
    outputs = Outputs(spark, output_dir)
    movies = read_table(spark, data_dir, "movies")
    history = get_or_create_history(outputs, data_dir)
    base_model = model.load(spark, data_dir)
    factor_tables = {
        side: outputs.keyed_table(f"{side}_factors", f"{side}_id") for side in SIDES
    }
    rated_table = outputs.keyed_table("rated", "user_id", "movie_id")
    recs_table = outputs.keyed_table("recommendations", "user_id")

    def get_model_as_of(version: int) -> FactorModel:
        user_factors, movie_factors = (
            table.overlay(base_model.side(side), version)
            for side, table in factor_tables.items()
        )
        return replace(base_model, users=user_factors, movies=movie_factors)

    def process_batch(events: DataFrame, version: int) -> None:
        user_filter = build_key_filter(events, "user_id")
        updates = update_model_incrementally(
            get_model_as_of(version - 1).for_users(user_filter),
            events,
            user_inertia,
            movie_inertia,
        )
        upserts = [
            (factor_tables["user"], updates.users),
            (factor_tables["movie"], updates.movies),
            (rated_table, get_distinct_rated_pairs(events)),
        ]
        run_concurrently(
            spark, [partial(table.upsert, df, version) for table, df in upserts]
        )
        user_history = user_filter(history.unionByName(rated_table.read(version)))
        new_recs = build_recommendation_upserts(
            get_model_as_of(version).for_users(user_filter),
            movies,
            user_history,
            user_ids(events),
            n,
        )
        recs_table.upsert(
            attach_titles(new_recs, movies).withColumn("batch", F.lit(version)), version
        )

    run_batches(
        read_deduplicated_stream(
            spark, data_dir, "rating_feed", options, has_user_and_movie()
        ),
        process_batch,
        outputs,
        options,
    )
    return (
        drop_placeholders(recs_table.read())
        if recs_table.exists()
        else create_literal_dataframe(spark, FRESH_LIST_SCHEMA)
    )
