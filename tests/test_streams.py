"""Tests that streaming results are unaffected by batch boundaries, duplicates and failures."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tastegrid.models.evaluation import measure
from tastegrid.models.factor_model import FactorModel
from tastegrid.models.published import ModelSelector
from tastegrid.models.store import PRODUCTION_MODEL, load_model
from tastegrid.models.training import TrainingSettings, fit_ratings
from tastegrid.models.updates import update_model_incrementally
from tastegrid.operators.recommendations import recommend
from tastegrid.operators.users import get_distinct_rated_pairs, user_ids
from tastegrid.plans.shared_sql import IS_COMPLETE_RATING
from tastegrid.sources.outputs import Outputs
from tastegrid.sources.tables import read_table, read_tables
from tastegrid.streaming import (
    learning,
    learning_sql,
    ratings,
    ratings_sql,
    requests,
    requests_sql,
    runner,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.tables import (
    FEED_START,
    UNLISTED_MOVIES,
    add_file,
    build_edge_case_tables,
    write_tables,
)


def run_job_in_two_batches(
    spark, base_dir: Path, job, table: str, monkeypatch=None, **options
):
    """Run a job on two randomly ordered, overlapping batches.

    With ``monkeypatch``, the job crashes before committing the second batch and is then restarted.
    """
    tables = build_edge_case_tables()
    rows = tables.pop(table)
    random.Random(5).shuffle(rows)
    data_dir = write_tables(base_dir / "data", tables)
    output_dir = str(base_dir / "output")

    add_file(data_dir, table, rows[:130])
    job(spark, data_dir, output_dir, **options)
    add_file(data_dir, table, rows[100:])
    if monkeypatch:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(f"{job.__module__}.run_batches", crash_before_commit)
            job(spark, data_dir, output_dir, **options)
    return job(spark, data_dir, output_dir, **options)


def crash_before_commit(stream, handle, *arguments, **options):
    def handle_and_crash(batch_df, version):
        handle(batch_df, version)
        raise RuntimeError("power cut")

    runner.run_batches(stream, handle_and_crash, *arguments, **options)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (ratings.stream_leaderboard, "rating_feed", ratings_sql.STREAM_LEADERBOARD),
        (ratings.stream_known_users, "rating_feed", ratings_sql.STREAM_KNOWN_USERS),
        (
            ratings.stream_trending_movies,
            "rating_feed",
            ratings_sql.STREAM_TRENDING_MOVIES,
        ),
        (learning.stream_model_error, "rating_feed", learning_sql.STREAM_MODEL_ERROR),
        (
            requests.stream_serve_requests,
            "requests",
            requests_sql.STREAM_SERVE_REQUESTS,
        ),
    ],
    ids=["leaderboard", "known users", "trending", "model error", "requests"],
)
def test_batch_replay_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch, job, table, sql
):
    assert_matches_sql(
        run_job_in_two_batches(spark, tmp_path, job, table, monkeypatch), odd_dir, sql
    )


def test_each_event_is_stored_or_quarantined_exactly_once_even_if_late(
    spark, odd_dir, tmp_path
):
    accepted = run_job_in_two_batches(
        spark, tmp_path, ratings.stream_ingest_ratings, "rating_feed"
    )
    stored = spark.read.parquet(f"{tmp_path}/output/events").toPandas()

    assert_matches_sql(accepted, odd_dir, ratings_sql.STREAM_INGEST_RATINGS)
    assert sorted(stored.event_id) == sorted(
        {event[0] for event in build_edge_case_tables()["rating_feed"]}
    )
    assert ((stored.status == "quarantined") == stored.reason.notna()).all()


def test_stream_filter_runs_before_arrow_udf_and_stateful_deduplication(
    spark, odd_dir, capsys
):
    stream = runner.read_deduplicated_stream(
        spark, odd_dir, "requests", runner.StreamOptions(), "kind = 'recommend'"
    )
    stream.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        plan.index("StreamingDeduplicate")
        < plan.index("MapInArrow")
        < plan.index("Filter")
    )


def test_history_source_is_read_only_on_first_run(spark, odd_dir, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    assert_same_rows(
        runner.get_or_create_history(outputs, odd_dir),
        runner.get_or_create_history(outputs, f"{tmp_path}/no tables"),
    )


def test_stream_preserves_session_conf(spark, odd_dir):
    original_conf = spark.conf.getAll
    ratings.stream_ingest_ratings(spark, odd_dir)
    assert spark.conf.getAll == original_conf


def test_each_batch_publishes_one_model_trained_on_cumulative_ratings(
    spark, odd_dir, tmp_path, monkeypatch
):
    job = learning.stream_periodic_retrain
    settings = TrainingSettings(n_factors=2, iterations=1)
    result = run_job_in_two_batches(
        spark, tmp_path, job, "rating_feed", monkeypatch, settings=settings
    )
    base, feed = read_tables(spark, odd_dir, "ratings_base", "rating_feed")
    all_ratings = base.unionByName(feed.distinct().select(*base.columns)).where(
        IS_COMPLETE_RATING
    )

    assert (
        load_model(
            spark, f"{tmp_path}/output/models", PRODUCTION_MODEL
        ).config.model_version
        == 2.0
    )
    assert {row.n_train for row in result.collect()} == {all_ratings.count()}
    assert_same_rows(
        result,
        fit_ratings(all_ratings, settings).predict(result.drop("predicted_rating")),
    )


def test_online_recommendations_recover_from_crash_and_exclude_rated_movies(
    spark, odd_dir, tmp_path, monkeypatch
):
    job = learning.stream_online_recommendations
    recommendations = run_job_in_two_batches(
        spark, tmp_path / "calm", job, "rating_feed"
    )
    assert_same_rows(
        run_job_in_two_batches(
            spark, tmp_path / "crashed", job, "rating_feed", monkeypatch
        ),
        recommendations,
    )
    for history in read_tables(spark, odd_dir, "ratings", "rating_feed"):
        assert recommendations.join(history, ["user_id", "movie_id"]).isEmpty()


def apply_events_to_model(model: FactorModel, events) -> FactorModel:
    updated_parameters = update_model_incrementally(
        model, events, user_inertia=10.0, movie_inertia=50.0
    ).parameters()
    parameters = (
        model.parameters()
        .join(updated_parameters, ["side", "id"], "left_anti")
        .unionByName(updated_parameters)
    )
    return FactorModel.of_parameters(model.global_mean, model.n_factors, parameters)


def test_online_recommendations_match_incrementally_updated_model(spark, odd_dir):
    movies, history, feed = read_tables(
        spark, odd_dir, "movies", "ratings", "rating_feed"
    )
    model = apply_events_to_model(ModelSelector().load(spark, odd_dir), feed.distinct())
    feed_pairs = get_distinct_rated_pairs(feed)
    expected = recommend(
        model,
        movies,
        get_distinct_rated_pairs(history).union(feed_pairs),
        users=user_ids(feed_pairs),
    )
    assert_same_rows(
        learning.stream_online_recommendations(spark, odd_dir).drop("title", "batch"),
        expected,
    )


def test_event_with_null_rating_does_not_change_user_recommendations(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        build_edge_case_tables()
        | {"rating_feed": [(1, 5, UNLISTED_MOVIES[0], None, 0, FEED_START)]},
    )
    expected = recommend(
        ModelSelector().load(spark, data_dir),
        *read_tables(spark, data_dir, "movies", "ratings"),
    )
    recommendations = learning.stream_online_recommendations(spark, data_dir)
    assert_same_rows(
        recommendations.drop("title", "batch"), expected.where("user_id = 5")
    )


def test_incremental_update_reduces_rmse_on_later_events(spark, medium_dir):
    model = ModelSelector().load(spark, medium_dir)
    feed = read_table(spark, medium_dir, "rating_feed").distinct()
    train = feed.where("arrived_at < '2024-06-21'")
    test = feed.where("arrived_at >= '2024-06-21'")
    assert (
        measure(apply_events_to_model(model, train), test).first().rmse
        < measure(model, test).first().rmse
    )
