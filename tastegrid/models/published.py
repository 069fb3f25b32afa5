"""Look up models by name in a data directory's published model tables or in a model directory."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tastegrid.models.factor_model import FactorModel, vector_length
from tastegrid.models.store import (
    PRODUCTION_MODEL,
    ModelConfig,
    ModelTarget,
    StoredModel,
    load_model,
)
from tastegrid.sources.tables import read_table

PREVIOUS_MODEL = "SVD_Model_20240301_120000"


class ModelNotFoundError(LookupError):
    """Raised when no complete model exists with the requested name."""


@dataclass(frozen=True)
class ModelSelector:
    """Selects the model a job uses.

    Attributes:
        model_name: Name of the model.
        model_dir: Directory a training job saved the model to. If unset, it is read from the published tables.
    """

    model_name: str = PRODUCTION_MODEL
    model_dir: str | None = None

    def find(self, spark: SparkSession, data_dir: str) -> StoredModel:
        """Return the model with its config, or raise ``ModelNotFoundError`` if it does not exist."""
        if self.model_dir:
            stored = load_model(spark, self.model_dir, self.model_name)
        else:
            metadata = (
                read_table(spark, data_dir, "stored_models")
                .filter(F.col("model_name") == self.model_name)
                .first()
            )
            stored = metadata and _load_from_tables(spark, data_dir, metadata)
        if not stored:
            raise ModelNotFoundError(
                f"No model named {self.model_name!r} in {self.model_dir or data_dir}"
            )
        return stored

    def find_to_replace(self, spark: SparkSession, data_dir: str) -> StoredModel:
        """Return the model with a config for the directory its replacement will be saved to.

        If the model is not in that directory, return the published model as version 1 without saving it there.
        """
        config = ModelTarget(self.model_dir, self.model_name).config(spark)
        stored = load_model(spark, config.model_dir, config.model_name)
        return stored or StoredModel(
            ModelSelector(self.model_name).load(spark, data_dir), config
        )

    def load(self, spark: SparkSession, data_dir: str) -> FactorModel:
        return self.find(spark, data_dir).model

    def vectors(self, spark: SparkSession, data_dir: str, side: str) -> DataFrame:
        """Return only the model's ``user`` or ``movie`` parameter table."""
        if self.model_dir:
            return self.load(spark, data_dir).side(side)
        return _read_factors(spark, data_dir, self.model_name, side)


def iter_published_models(spark: SparkSession, data_dir: str) -> Iterator[StoredModel]:
    """Yield each model in the published tables."""
    for metadata in read_table(spark, data_dir, "stored_models").toLocalIterator():
        yield _load_from_tables(spark, data_dir, metadata)


def _load_from_tables(spark: SparkSession, data_dir: str, metadata: Row) -> StoredModel:
    users, movies = (
        _read_factors(spark, data_dir, metadata.model_name, side)
        for side in ("user", "movie")
    )
    model = FactorModel(
        metadata.global_mean,
        vector_length(movies) or vector_length(users),
        users,
        movies,
    )
    return StoredModel(model, ModelConfig(metadata.model_dir, metadata.model_name))


def _read_factors(
    spark: SparkSession, data_dir: str, model_name: str, side: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, f"{side}_factors")
        .filter(F.col("model_name") == model_name)
        .drop("model_name")
    )
