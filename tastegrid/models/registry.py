"""Build model registry tables from the config files of training runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.fields import is_json_object, json_number, json_string
from tastegrid.functions.times import compact_timestamp, parse_iso_timestamp
from tastegrid.models.store import GENERATED_NAME_PREFIX

MODEL_KEY_COLUMNS = ["model_dir", "model_name"]
NUMERIC_FIELDS = ["model_version", "test_rmse", "test_mae"]
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def resolve_model_name(name: Column, created_at: Column) -> Column:
    """Return the model name, or generate one from the creation time if the name is null or empty."""
    return F.when(name != "", name).otherwise(
        F.concat(F.lit(GENERATED_NAME_PREFIX), compact_timestamp(created_at))
    )


def parse_configs(raw_configs: DataFrame) -> DataFrame:
    """Parse ``config_json`` into columns and add a rejection ``reason`` for invalid configs.

    Fields are read as variants so that their JSON types can be validated: a number is not a valid
    name, and a quoted number is not a valid version.
    """
    config_json = F.col("config_json")
    schema = ", ".join(
        f"{name} variant"
        for name in ["created_at", *MODEL_KEY_COLUMNS, *NUMERIC_FIELDS]
    )
    parsed = raw_configs.withColumn(
        "fields", F.from_json(config_json, schema, STRICT_JSON_OPTIONS)
    ).withColumns(
        {
            "created_at": parse_iso_timestamp(json_string(F.col("fields.created_at"))),
            **{name: json_string(F.col("fields")[name]) for name in MODEL_KEY_COLUMNS},
            **{name: json_number(F.col("fields")[name]) for name in NUMERIC_FIELDS},
        }
    )
    reason = (
        F.when(~is_json_object(config_json), "not a complete JSON object")
        .when(F.col("model_dir").isNull(), "model_dir is not a string")
        .when(F.col("created_at").isNull(), "created_at is not a valid time")
    )
    model_name = resolve_model_name(F.col("model_name"), F.col("created_at"))
    return parsed.withColumns({"model_name": model_name, "reason": reason}).drop(
        "fields"
    )


def filter_valid_configs(parsed: DataFrame) -> DataFrame:
    """Return the parsed configs that passed validation."""
    return parsed.filter(F.col("reason").isNull()).drop("reason", "config_json")


def filter_invalid_configs(parsed: DataFrame) -> DataFrame:
    """Return the invalid configs with their raw JSON and rejection ``reason``."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "save_id", "config_json", "reason"
    )


def get_registry_upserts(save_history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Build a registry row for each model in ``incoming`` from ``save_history``, keeping the highest ``save_id``."""
    affected_saves = save_history.join(
        incoming.select(*MODEL_KEY_COLUMNS).distinct(), MODEL_KEY_COLUMNS, "left_semi"
    )
    latest = F.max(F.struct("save_id", "created_at", *NUMERIC_FIELDS)).alias("latest")
    merged = affected_saves.groupBy(*MODEL_KEY_COLUMNS).agg(
        latest, F.count("*").alias("n_saves")
    )
    return merged.select(*MODEL_KEY_COLUMNS, "latest.*", "n_saves")


def with_loadable(registry: DataFrame, stored_models: DataFrame) -> DataFrame:
    """Add a ``loadable`` flag indicating whether parameters exist for the model's directory and name."""
    loadable_models = stored_models.select(
        *MODEL_KEY_COLUMNS, F.lit(True).alias("loadable")
    )
    return registry.join(loadable_models, MODEL_KEY_COLUMNS, "left").fillna(
        {"loadable": False}
    )
