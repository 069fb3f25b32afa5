"""Tests for model training, including accuracy on held-out ratings."""

import numpy as np
import pandas as pd
import pytest

from tastegrid.models.published import ModelSelector
from tastegrid.models.store import PRODUCTION_MODEL, ModelTarget, load_model
from tastegrid.models.training import TrainingSettings, fit_choices, fit_ratings
from tastegrid.operators.splits import split_by_pair
from tastegrid.plans import evaluation, recommending, training
from tastegrid.plans.shared_sql import (
    IS_COMPLETE_RATING,
    DISTINCT_EVENTS,
    best,
    unrated_pairs_sql,
)
from tastegrid.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql
from tests.settings import LARGE_SCALE_SETTINGS, SMALL_TASK_SETTINGS
from tests.tables import build_edge_case_tables, write_tables

# Maximum ratio of model RMSE to the global-mean baseline RMSE. A bias-only model does not meet this threshold.
MAX_ERROR_RATIO = 0.87


def rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean((predicted - actual) ** 2)))


def query_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def complete(data_dir: str, table: str) -> pd.DataFrame:
    return query_to_pandas(
        data_dir, f"SELECT * FROM {table} WHERE {IS_COMPLETE_RATING}"
    )


def test_split_keeps_pairs_together_and_is_independent_of_partitioning(
    spark, medium_dir
):
    split_df = training.split_train_test(spark, medium_dir)
    ratings = split_df.toPandas()
    pairs = ratings.drop_duplicates(["user_id", "movie_id", "split"])

    assert len(ratings) == len(complete(medium_dir, "ratings_base"))
    assert not pairs.duplicated(["user_id", "movie_id"]).any()
    assert (pairs.split == "test").mean() == pytest.approx(
        0.25, abs=2 / len(pairs) ** 0.5
    )
    assert_same_rows(split_by_pair(split_df.drop("split").repartition(5), 42), split_df)
    assert not split_by_pair(split_df.drop("split"), 43).exceptAll(split_df).isEmpty()


@pytest.mark.parametrize("fit", [fit_ratings, fit_choices])
def test_broadcast_and_join_training_produce_same_model(session_with, odd_dir, fit):
    settings = TrainingSettings(n_factors=3, iterations=2)
    default_params, small_task_params, join_params = (
        fit(read_table(session_with(overrides), odd_dir, "ratings"), settings)
        .parameters()
        .toArrow()
        for overrides in ({}, SMALL_TASK_SETTINGS, LARGE_SCALE_SETTINGS)
    )
    assert_same_rows(small_task_params, default_params)
    assert_same_rows(join_params, default_params)


def solve_ridge_per_id(
    ratings: pd.DataFrame,
    id_col: str,
    fixed_params: pd.DataFrame,
    mean: float,
    unrated_weight: float,
) -> pd.DataFrame:
    """Return the ridge solution ``[bias, factors]`` for each user or movie, using the default regularisation."""
    solutions = {}
    n_factors = fixed_params.shape[1] - 1
    for entity_id, group in ratings.groupby(id_col):
        params = fixed_params.loc[group[fixed_params.index.name]].values
        x = np.c_[np.full(len(group), not unrated_weight), params[:, 1:]]
        target = group.rating - mean - params[:, 0]
        gram = x.T @ x + np.diag([5.0] + [0.1 * len(group)] * n_factors)
        gram[1:, 1:] += (
            unrated_weight * fixed_params.values[:, 1:].T @ fixed_params.values[:, 1:]
        )
        solutions[entity_id] = np.linalg.solve(gram, x.T @ target)
    return pd.DataFrame(solutions).T


@pytest.mark.parametrize(
    ("fit", "sql", "unrated_weight"),
    [
        (fit_ratings, f"FROM ratings WHERE {IS_COMPLETE_RATING}", 0.0),
        (
            fit_choices,
            f"FROM (SELECT DISTINCT user_id, movie_id, 1 AS rating FROM ratings) WHERE {IS_COMPLETE_RATING}",
            0.3,
        ),
    ],
    ids=["ratings", "choices"],
)
def test_als_iteration_matches_ridge_solution_for_users_and_movies(
    spark, odd_dir, fit, sql, unrated_weight
):
    def to_parameter_matrix(factors_df):
        params = (
            factors_df.toArrow()
            .to_pandas()
            .set_index(factors_df.columns[0])
            .sort_index()
        )
        return pd.DataFrame(np.c_[params.bias, np.stack(params.factors)], params.index)

    ratings_pdf = query_to_pandas(odd_dir, sql)
    ratings_df = read_table(spark, odd_dir, "ratings")
    before, after = (
        fit(ratings_df, TrainingSettings(n_factors=3, iterations=n_iter))
        for n_iter in (1, 2)
    )
    for id_col, fitted, fixed in (
        ("movie_id", after.movies, before.users),
        ("user_id", after.users, after.movies),
    ):
        expected = solve_ridge_per_id(
            ratings_pdf,
            id_col,
            to_parameter_matrix(fixed),
            after.global_mean,
            unrated_weight,
        )
        np.testing.assert_allclose(to_parameter_matrix(fitted), expected, atol=1e-9)


def test_high_rank_training_uses_broadcast_and_is_unaffected_by_flushing(
    session_with, odd_dir, monkeypatch
):
    ratings = read_table(
        session_with({"spark.tastegrid.broadcast_bytes": 100_000}), odd_dir, "ratings"
    )
    settings = TrainingSettings(n_factors=100, iterations=1)
    monkeypatch.setattr("tastegrid.models.training._alternate_by_joins", None)
    default_params = fit_ratings(ratings, settings).parameters()
    monkeypatch.setattr(
        "tastegrid.kernels.alternation.EQUATION_CELLS_PER_PORTION", 5000
    )
    assert_same_rows(fit_ratings(ratings, settings).parameters(), default_params)


def test_settings_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        TrainingSettings(regularisation=0)


def test_fit_model_scores_full_test_set_and_beats_mean_baseline(spark, medium_dir):
    scored = training.fit_model(spark, medium_dir).toPandas()
    mean = complete(medium_dir, "ratings_base").rating.mean()
    assert len(scored) == len(complete(medium_dir, "ratings_test"))
    assert scored.predicted_rating.between(1, 5).all()
    assert rmse(scored.predicted_rating, scored.rating) < MAX_ERROR_RATIO * rmse(
        mean, scored.rating
    )


def test_cold_start_pair_falls_back_to_training_mean(spark, odd_dir):
    unseen = (
        training.fit_model(spark, odd_dir, settings=TrainingSettings(iterations=1))
        .where("user_id = 556")
        .first()
    )
    assert unseen.predicted_rating == pytest.approx(
        complete(odd_dir, "ratings_base").rating.mean()
    )


def test_stored_metrics_match_returned_test_predictions(spark, medium_dir, tmp_path):
    target = ModelTarget(f"{tmp_path}/models", "nightly", 7.0)
    scored = training.train_evaluate_store(
        spark, medium_dir, str(tmp_path), target
    ).toPandas()
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    stored = load_model(spark, target.model_dir, "nightly")

    assert stored.model.global_mean == pytest.approx(train.rating.mean())
    assert stored.config.test_rmse == pytest.approx(
        rmse(test.predicted_rating, test.rating)
    )
    assert stored.config.test_mae == pytest.approx(
        (test.predicted_rating - test.rating).abs().mean()
    )
    assert stored.config.test_rmse < MAX_ERROR_RATIO * rmse(
        train.rating.mean(), test.rating
    )
    n_incomplete = spark.read.parquet(f"{tmp_path}/incomplete").count()
    assert (
        len(scored) + n_incomplete
        == read_table(spark, medium_dir, "ratings_base").count()
    )


def test_stored_model_reproduces_original_recommendations(spark, small_dir, tmp_path):
    original = training.train_and_recommend(spark, small_dir, str(tmp_path)).toArrow()
    reproduced = recommending.recommend_all_users(
        spark, small_dir, model=ModelSelector(model_dir=f"{tmp_path}/models")
    )
    assert_same_rows(original.drop("test_rmse"), reproduced)
    assert_same_rows(
        training.train_and_recommend(spark, small_dir, str(tmp_path)), original
    )
    assert len(list(tmp_path.glob("models/*/parameters-*"))) == 1


def test_retraining_replaces_model_and_increments_version(spark, medium_dir, tmp_path):
    old_metrics = evaluation.evaluate_model(spark, medium_dir).first()
    scored = training.retrain_model(
        spark, medium_dir, ModelSelector(model_dir=str(tmp_path))
    ).toPandas()
    stored = load_model(spark, str(tmp_path), PRODUCTION_MODEL)
    mean = pd.concat(
        [
            complete(medium_dir, table).rating
            for table in ("ratings_base", DISTINCT_EVENTS)
        ]
    ).mean()

    assert stored.config.model_version == 2.0
    assert stored.model.global_mean == pytest.approx(mean)
    assert rmse(scored.old_prediction, scored.rating) == pytest.approx(old_metrics.rmse)
    assert rmse(scored.new_prediction, scored.rating) == pytest.approx(
        stored.config.test_rmse
    )
    assert stored.config.test_rmse < MAX_ERROR_RATIO * rmse(mean, scored.rating)


def test_cross_validation_beats_mean_baseline_on_every_fold(
    spark, medium_dir, tmp_path
):
    scored = evaluation.cross_validate_model(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    rmse_by_fold = pd.read_parquet(tmp_path / "fold_errors").set_index("fold").rmse
    assert len(scored) == len(complete(medium_dir, "ratings_base"))
    assert sorted(rmse_by_fold.index) == [1, 2, 3, 4]
    for fold, test in scored.groupby("fold"):
        assert rmse_by_fold[fold] == pytest.approx(
            rmse(test.predicted_rating, test.rating)
        )
        assert rmse_by_fold[fold] < MAX_ERROR_RATIO * rmse(
            scored[scored.fold != fold].rating.mean(), test.rating
        )


def test_held_out_edge_case_rows_do_not_leak_into_training(spark, odd_dir):
    settings = TrainingSettings(n_factors=2, iterations=1)
    folds_df = evaluation.cross_validate_model(spark, odd_dir, settings=settings)
    split_df = training.train_evaluate_store(spark, odd_dir, settings=settings)
    for scored, test_filter in ((folds_df, "fold = 3"), (split_df, "split = 'test'")):
        reference_model = fit_ratings(scored.where(f"NOT {test_filter}"), settings)
        test_df = scored.where(test_filter)
        assert_same_rows(
            test_df, reference_model.predict(test_df.drop("predicted_rating"))
        )


def test_tuning_stores_hyperparameters_with_lowest_rmse(spark, medium_dir, tmp_path):
    trials = evaluation.tune_model(
        spark, medium_dir, ModelTarget(str(tmp_path))
    ).collect()
    (best_trial,) = [trial for trial in trials if trial.is_best]
    config = load_model(spark, str(tmp_path), PRODUCTION_MODEL).config

    assert len(trials) == 6
    assert best_trial.rmse == min(trial.rmse for trial in trials) == config.test_rmse
    assert best_trial.rmse < MAX_ERROR_RATIO * best_trial.mean_rmse
    assert (
        config.details["n_factors"],
        config.details["regularisation"],
    ) == best_trial[:2]


def test_backtest_trains_only_on_ratings_before_test_month(spark, medium_dir):
    months = ["1960-01", "2024-03", "2024-05", "2090-01"]
    empty_train, march, may, empty_test = sorted(
        evaluation.backtest_retraining(spark, medium_dir, months).collect()
    )
    ratings = complete(medium_dir, "ratings")
    start, end = (pd.Timestamp(day).timestamp() for day in ("2024-03-01", "2024-04-01"))
    train = ratings[ratings.rated_at < start]
    test = ratings[ratings.rated_at.between(start, end - 1)]

    assert (march.n_train, march.n_test) == (len(train), len(test))
    assert march.mean_rmse == pytest.approx(rmse(train.rating.mean(), test.rating))
    assert all(
        month.fresh_rmse < MAX_ERROR_RATIO * month.mean_rmse for month in (march, may)
    )
    assert (
        empty_train[3:] == empty_test[3:] == (None, None, None)
        and march.stale_rmse is None
    )


def test_backtest_uses_first_model_as_stale_baseline(spark, small_dir):
    settings = TrainingSettings(iterations=1)
    first_month, second_month, _ = sorted(
        evaluation.backtest_retraining(spark, small_dir, settings=settings).collect()
    )
    assert (
        first_month.stale_rmse == first_month.fresh_rmse
        and second_month.stale_rmse != second_month.fresh_rmse
    )


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_user_fold_in_matches_ridge_solution(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    new_users = training.fold_in_users(
        spark, data_dir, ModelSelector(model_dir=str(tmp_path))
    ).collect()
    events = query_to_pandas(
        data_dir,
        f"""SELECT user_id, rating - global_mean - bias AS target, factors
            FROM {DISTINCT_EVENTS} JOIN movie_factors USING (movie_id) JOIN stored_models USING (model_name)
            ANTI JOIN user_factors USING (model_name, user_id)
            WHERE model_name = '{PRODUCTION_MODEL}' AND {IS_COMPLETE_RATING}""",
    )

    assert new_users and {user.user_id for user in new_users} == set(events.user_id)
    for user in new_users:
        user_events = events[events.user_id == user.user_id]
        x = np.c_[np.ones(len(user_events)), np.stack(user_events.factors)]
        expected = np.linalg.solve(
            x.T @ x + 0.02 * len(user_events) * np.eye(x.shape[1]),
            x.T @ user_events.target,
        )
        assert user.n_ratings == len(user_events)
        np.testing.assert_allclose([user.bias, *user.factors], expected, atol=1e-9)
    extended = load_model(spark, str(tmp_path), PRODUCTION_MODEL).model
    original = ModelSelector().load(spark, data_dir)
    assert extended.users.count() == original.users.count() + len(new_users)
    assert original.parameters().exceptAll(extended.parameters()).isEmpty()


def test_implicit_feedback_model_beats_popularity_baseline(spark, medium_dir):
    recommendations = recommending.recommend_from_implicit(spark, medium_dir).toPandas()
    baseline_hits = query_to_pandas(
        medium_dir,
        f"""WITH pairs AS (SELECT DISTINCT user_id, movie_id FROM ratings_base WHERE user_id + movie_id IS NOT NULL),
                 popularity AS (SELECT movie_id, count(*) AS n FROM pairs GROUP BY movie_id),
                 counted AS (FROM {unrated_pairs_sql("pairs")} JOIN popularity USING (movie_id))
            FROM {best("counted", 10, order="n DESC, movie_id")} SEMI JOIN ratings_test USING (user_id, movie_id)""",
    )
    train_pairs = query_to_pandas(
        medium_dir, "SELECT DISTINCT user_id, movie_id FROM ratings_base"
    )
    test_pairs = query_to_pandas(
        medium_dir, "SELECT DISTINCT user_id, movie_id FROM ratings_test"
    )

    assert (recommendations.groupby("user_id").movie_id.nunique() == 10).all()
    assert recommendations.merge(train_pairs).empty
    assert (
        recommendations.is_hit.sum()
        == len(recommendations.merge(test_pairs))
        > 1.05 * len(baseline_hits)
    )


def test_catalog_features_predict_average_ratings(spark, medium_dir):
    movies = training.predict_new_movies(spark, medium_dir).toPandas()
    popular = movies[movies.n_ratings >= 20]
    assert movies.predicted_average.between(1, 5).all()
    assert rmse(
        popular.predicted_average, popular.average_rating
    ) < 0.9 * popular.average_rating.std(ddof=0)


def test_new_movie_predictions_are_out_of_fold(spark, odd_dir, tmp_path):
    tables = build_edge_case_tables()
    tables["ratings"] += [(1, 15, 1, 0)] * 99
    modified_dir = write_tables(tmp_path, tables)
    before, after = (
        training.predict_new_movies(spark, data_dir)
        for data_dir in (odd_dir, modified_dir)
    )
    decreased = before.join(after, ["movie_id", "fold"]).where(
        before.predicted_average - after.predicted_average > 1e-9
    )
    assert {row.fold for row in decreased.collect()} == {1, 2, 3, 4}
