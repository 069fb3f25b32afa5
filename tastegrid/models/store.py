"""Save and load models.

A model is stored in ``<model_dir>/<model_name>/``. Each save writes its parameters to a new subdirectory
and then commits a numbered JSON config that references them. The latest config defines the model, so an
interrupted save leaves either the previous model or none, and concurrent readers are unaffected.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, fields
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import SparkSession

from tastegrid.models.factor_model import FactorModel
from tastegrid.sources.filesystem import CommitLog, StoragePath
from tastegrid.sources.outputs import Outputs

# The model name that the service loads, and the prefix for names generated from a timestamp.
PRODUCTION_MODEL = "SVD_Model_20240601_120000"
GENERATED_NAME_PREFIX = "SVD_Model_"

PARAMETER_SCHEMA = "id bigint, bias double, factors array<double>, side string"
FACTORS_TABLE = "factors"
SUMMARY_FILE = "summary.json"
CONFIG_COLUMNS = {
    "created_at": "string",
    "model_name": "string",
    "model_version": "double",
    "model_dir": "string",
    "test_rmse": "double",
    "test_mae": "double",
}


@dataclass
class ModelConfig:
    """Model metadata. A model is identified by directory and name, not by version. Timestamps are UTC."""

    model_dir: str
    model_name: str = ""
    model_version: float | None = None
    created_at: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )
    test_rmse: float | None = None
    test_mae: float | None = None
    details: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.model_name = (
            self.model_name or f"{GENERATED_NAME_PREFIX}{self.created_at:%Y%m%d_%H%M%S}"
        )

    def next_version(self) -> ModelConfig:
        """Return a new config for the next version of this model."""
        return ModelConfig(
            self.model_dir, self.model_name, (self.model_version or 0.0) + 1
        )

    def to_record(self) -> dict:
        return {**asdict(self), "created_at": self.created_at.isoformat()}

    @staticmethod
    def of_record(record: dict) -> ModelConfig:
        values = {
            f.name: record[f.name] for f in fields(ModelConfig) if f.name in record
        }
        return ModelConfig(
            **{**values, "created_at": datetime.fromisoformat(record["created_at"])}
        )


@dataclass(frozen=True)
class ModelTarget:
    """Output location for the model that a job trains.

    Attributes:
        model_dir: Model directory. Defaults to ``models`` in the job's output directory.
        model_name: Name of the model. If empty, it is generated from the creation time.
        model_version: Version recorded in the config.
    """

    model_dir: str | None = None
    model_name: str = PRODUCTION_MODEL
    model_version: float = 1.0

    def config(self, spark: SparkSession, output_dir: str | None = None) -> ModelConfig:
        model_dir = self.model_dir or Outputs(spark, output_dir).path("models")
        return ModelConfig(model_dir, self.model_name, self.model_version)


@dataclass(frozen=True)
class StoredModel:
    """A model with its config. ``parameters`` is its subdirectory name, if it was read from a model directory."""

    model: FactorModel
    config: ModelConfig
    parameters: str | None = None


def save_model(model: FactorModel, config: ModelConfig) -> StoredModel:
    """Save a model, replacing any existing model with the same name, and return the reloaded model."""
    spark = model.users.sparkSession
    save_config(spark, config, save_parameters(model, config))
    return load_model(spark, config.model_dir, config.model_name)


def save_parameters(model: FactorModel, config: ModelConfig) -> str:
    """Write the mean, biases and factors and return their subdirectory, which loads once a config references it."""
    target = _folder(
        model.users.sparkSession, config.model_dir, config.model_name
    ).fresh("parameters")
    model.parameters().write.parquet((target / FACTORS_TABLE).path, partitionBy="side")
    target.add_file(
        SUMMARY_FILE,
        json.dumps({"global_mean": model.global_mean, "n_factors": model.n_factors}),
    )
    return target.name


def read_parameters(
    spark: SparkSession, config: ModelConfig, parameters_dir: str
) -> FactorModel:
    """Read a model written by ``save_parameters``, even if no config references it yet."""
    return _read_parameters(
        _folder(spark, config.model_dir, config.model_name) / parameters_dir
    )


def save_config(spark: SparkSession, config: ModelConfig, parameters_dir: str) -> None:
    """Commit ``config`` as the current config. It must reference parameters, or it would shadow the previous ones."""
    if not parameters_dir:
        raise ValueError(f"The config of {config.model_name} names no parameters")
    config_log = CommitLog(
        _folder(spark, config.model_dir, config.model_name), "config"
    )
    config_log.add({**config.to_record(), "parameters": parameters_dir})


def load_model(
    spark: SparkSession, model_dir: str, model_name: str
) -> StoredModel | None:
    """Load the named model, or return ``None`` if its config or parameters are missing."""
    model_path = _folder(spark, model_dir, model_name)
    config_log = CommitLog(model_path, "config")
    latest_commit = config_log.latest()
    record = {} if latest_commit is None else config_log.read(latest_commit)
    parameters_dir = record.get("parameters")
    if not parameters_dir or not {SUMMARY_FILE, FACTORS_TABLE} <= set(
        (model_path / parameters_dir).child_names()
    ):
        return None
    return StoredModel(
        _read_parameters(model_path / parameters_dir),
        ModelConfig.of_record(record),
        parameters_dir,
    )


def _read_parameters(directory: StoragePath) -> FactorModel:
    summary = json.loads((directory / SUMMARY_FILE).read_text())
    parameters = directory.spark.read.schema(PARAMETER_SCHEMA).parquet(
        (directory / FACTORS_TABLE).path
    )
    return FactorModel.of_parameters(
        summary["global_mean"], summary["n_factors"], parameters
    )


def _folder(spark: SparkSession, model_dir: str, model_name: str) -> StoragePath:
    # Model names are free text, so escape each one to a single path segment under the model directory.
    return StoragePath(spark, model_dir) / (
        quote(model_name, safe="").replace(".", "%2E") or "%"
    )
