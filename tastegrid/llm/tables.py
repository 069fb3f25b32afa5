"""Helpers for reading corpus tables and materializing the intermediate results of multi-step jobs."""

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession

from tastegrid.session import apply_defaults
from tastegrid.sources.tables import get_table_filename
from tastegrid.sources.workspace import materialize, scratch_scope

# Shuffle files are as large as the corpus and are no longer needed once a step's output is written.
STEP_DEFAULTS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{get_table_filename(name)}")


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Write the result of ``step`` to the shared directory, then clean up its intermediate tables and shuffle files."""
    applied_keys = apply_defaults(spark, STEP_DEFAULTS)
    outer_scope = copy_context()
    try:
        with scratch_scope(spark):
            return outer_scope.run(materialize, step())
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    return "_" * (max(map(len, df.columns)) + 1)
