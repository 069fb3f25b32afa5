"""Model registry jobs for tracking models and their configs."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.times import iso_timestamp
from tastegrid.models import registry
from tastegrid.models.published import iter_published_models
from tastegrid.models.store import ModelConfig, StoredModel, load_model, save_model
from tastegrid.session import run_concurrently
from tastegrid.sources.outputs import Outputs
from tastegrid.sources.tables import read_table, read_tables, create_literal_dataframe
from tastegrid.sources.workspace import materialize, generate_scratch_path

SAVED_SCHEMA = (
    "model_name string, side string, id bigint, model_version double, global_mean double, "
    "bias double, factors array<double>"
)


def model_save_load(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    versions: Sequence[float] = (1.0, 2.0),
) -> DataFrame:
    """Save each published model to ``model_dir`` once per version and return the reloaded parameters.

    Models are keyed by name only, so each save overwrites the previous version.
    """
    model_dir = model_dir or generate_scratch_path(spark, "models")

    def save_and_load(published: StoredModel) -> DataFrame:
        name = published.config.model_name
        for version in versions:
            save_model(published.model, ModelConfig(model_dir, name, float(version)))
        loaded = load_model(spark, model_dir, name)
        return loaded.model.parameters().withColumns(
            {
                "model_name": F.lit(name),
                "model_version": F.lit(loaded.config.model_version),
                "global_mean": F.lit(loaded.model.global_mean),
            }
        )

    tasks = [
        partial(save_and_load, published)
        for published in iter_published_models(spark, data_dir)
    ]
    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, tasks),
        create_literal_dataframe(spark, SAVED_SCHEMA),
    )


def read_model_configs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all input config files into one table, parsing creation times and generating missing model names.

    Writes valid configs as JSON records to ``configs`` and invalid ones to ``quarantine``.
    """
    outputs = Outputs(spark, output_dir)
    parsed = materialize(
        registry.parse_configs(read_table(spark, data_dir, "model_configs"))
    )
    outputs.write_table("quarantine", registry.filter_invalid_configs(parsed))
    created_iso = iso_timestamp(F.col("created_at")).alias("created_iso")
    configs = registry.filter_valid_configs(parsed).select(
        "save_id",
        "created_at",
        created_iso,
        "model_name",
        "model_version",
        "model_dir",
        "test_rmse",
        "test_mae",
    )
    return outputs.write_json("configs", configs)


def upsert_model_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each model's latest config into the ``registry`` table and return it with a ``loadable`` flag.

    Valid configs are deduplicated by ``save_id`` in ``saves``, so batches may overlap and arrive out of order.
    """
    outputs = Outputs(spark, output_dir)
    configs, stored_models = read_tables(
        spark, data_dir, "model_configs", "stored_models"
    )
    saves_table = outputs.keyed_table("saves", "save_id")
    registry_table = outputs.keyed_table("registry", *registry.MODEL_KEY_COLUMNS)
    valid_configs = registry.filter_valid_configs(
        materialize(registry.parse_configs(configs).drop("config_json"))
    )
    saves_table.upsert(valid_configs)
    registry_table.upsert(
        registry.get_registry_upserts(saves_table.read(), valid_configs)
    )
    return registry.with_loadable(registry_table.read(), stored_models)
