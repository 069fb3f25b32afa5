"""Store intermediate results in the shared checkpoint directory so that they survive executor loss."""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tastegrid.session import run_concurrently, is_local
from tastegrid.sources.filesystem import StoragePath

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

logger = logging.getLogger(__name__)
_scratch_scope: ContextVar[StoragePath | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    It must be configured on a cluster. Local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tastegrid-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def generate_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the checkpoint directory for results with no explicit output location."""
    path = StoragePath(spark, get_checkpoint_dir(spark)).fresh(label).path
    logger.info("No folder was given for %s; using %s", label, path)
    return path


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet under the checkpoint directory and read it back, using ``spark`` if given.

    Besides truncating lineage, this gives Spark accurate size statistics, so a later join
    broadcasts the result only if it is actually below the session's broadcast threshold.
    """
    spark = spark or rows.sparkSession
    path = (
        (_scratch_scope.get() or StoragePath(spark, get_checkpoint_dir(spark)))
        .fresh("table")
        .path
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage between iterations."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized inside the block on exit. They must not be read afterwards."""
    scratch_dir = StoragePath(spark, get_checkpoint_dir(spark)).fresh("scratch")
    token = _scratch_scope.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        scratch_dir.remove()
