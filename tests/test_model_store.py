"""Tests for saving, loading and overwriting models."""

import json
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tastegrid.models.published import ModelSelector
from tastegrid.models.store import (
    ModelConfig,
    ModelTarget,
    load_model,
    save_config,
    save_model,
    save_parameters,
)
from tastegrid.models.training import TrainingSettings
from tastegrid.plans.evaluation import evaluate_model
from tastegrid.plans.training import load_or_train, train_evaluate_store
from tests.comparing import assert_same_rows

FAST_TRAINING_SETTINGS = TrainingSettings(n_factors=2, iterations=1)


@pytest.fixture(scope="module")
def model(spark, odd_dir):
    return ModelSelector().load(spark, odd_dir)


def test_model_and_config_round_trip(spark, model, tmp_path):
    config = ModelConfig(
        str(tmp_path), "시험/../모델", 1.5, datetime(2024, 6, 1, 12), 0.9
    )
    save_model(model, config)
    loaded = load_model(spark, config.model_dir, config.model_name)

    assert loaded.config == config
    assert (loaded.model.global_mean, loaded.model.n_factors) == (
        model.global_mean,
        model.n_factors,
    )
    assert_same_rows(loaded.model.parameters(), model.parameters())
    (config_file,) = tmp_path.glob("*/config-*.json")
    text = config_file.read_text("utf-8")
    assert config.model_name in text
    assert {
        "created_at": "2024-06-01T12:00:00",
        "test_mae": None,
    }.items() <= json.loads(text).items()


def test_default_model_name_uses_creation_timestamp():
    assert (
        ModelConfig("models", created_at=datetime(2024, 1, 2, 3, 4, 5)).model_name
        == "SVD_Model_20240102_030405"
    )


def test_failed_save_preserves_previous_model(spark, model, tmp_path):
    config = ModelConfig(str(tmp_path), "m", 1.0)
    save_model(model, config)
    failing_model = replace(
        model, users=model.users.filter(F.assert_true(F.col("user_id") != 5).isNull())
    )
    with pytest.raises(PySparkException):
        save_model(failing_model, config.next_version())
    loaded = load_model(spark, str(tmp_path), "m")
    assert loaded.config.model_version == 1.0
    assert_same_rows(loaded.model.users, model.users)


def test_partially_saved_model_does_not_load(spark, model, tmp_path):
    save_parameters(model, ModelConfig(str(tmp_path), "no config"))
    save_config(spark, ModelConfig(str(tmp_path), "no parameters"), "parameters-lost")
    assert [
        load_model(spark, str(tmp_path), name)
        for name in ("no config", "no parameters", "neither")
    ] == [None] * 3


def test_selector_raises_for_missing_model(spark, odd_dir):
    with pytest.raises(LookupError, match="never registered"):
        ModelSelector("never registered").load(spark, odd_dir)


def test_load_or_train_recovers_from_partial_save_then_reuses_model(
    spark, odd_dir, model, tmp_path
):
    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}

    target = ModelTarget(str(tmp_path / "models"))
    save_parameters(model, target.config(spark))
    first = load_or_train(spark, odd_dir, target, FAST_TRAINING_SETTINGS).first()
    mtimes_after_training = get_file_mtimes()
    second = load_or_train(
        spark, odd_dir, replace(target, model_version=2.0), FAST_TRAINING_SETTINGS
    ).first()

    assert (first.trained, second.trained) == (True, False)
    assert second[1:] == pytest.approx(first[1:]) and second.model_version == 1.0
    assert get_file_mtimes() == mtimes_after_training


def test_evaluating_stored_model_saves_error_metrics(spark, odd_dir, model, tmp_path):
    save_model(model, ModelConfig(str(tmp_path), "m", 3.0))
    metrics = evaluate_model(
        spark, odd_dir, model=ModelSelector("m", str(tmp_path))
    ).first()
    config = load_model(spark, str(tmp_path), "m").config
    assert (config.model_version, config.test_rmse, config.test_mae) == (
        3.0,
        metrics.rmse,
        metrics.mae,
    )


def test_evaluating_published_model_keeps_trained_model_loadable(
    spark, odd_dir, tmp_path
):
    train_evaluate_store(spark, odd_dir, str(tmp_path), settings=FAST_TRAINING_SETTINGS)
    metrics = evaluate_model(spark, odd_dir, str(tmp_path)).first()
    assert (
        not load_or_train(
            spark, odd_dir, ModelTarget(f"{tmp_path}/models"), FAST_TRAINING_SETTINGS
        )
        .first()
        .trained
    )
    assert (
        spark.read.json(f"{tmp_path}/evaluated_config").first().test_rmse
        == metrics.rmse
    )
    with pytest.raises(ValueError, match="names no parameters"):
        save_config(spark, ModelConfig(str(tmp_path), "m"), None)
