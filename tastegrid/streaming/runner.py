"""Shared streaming utilities: deduplicated sources, checkpointing and micro-batch execution."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tastegrid.kernels.arrays import column
from tastegrid.operators.users import get_seen_movies
from tastegrid.session import apply_defaults, parallelism
from tastegrid.sources.outputs import Outputs
from tastegrid.sources.tables import read_table, stream_table
from tastegrid.sources.workspace import materialize, scratch_scope

# Deduplication key for each streaming source table.
DEDUPLICATION_KEYS = {"rating_feed": "event_id", "requests": "request_id"}

# Keep state on disk in RocksDB with changelog checkpointing, unless the session overrides these settings.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and batch size options for a streaming job.

    Attributes:
        follow: Keep polling for new files instead of stopping once all available files are processed.
        interval: Processing-time trigger interval, used when ``follow`` is set.
        files_per_batch: Maximum number of files per micro-batch.
    """

    follow: bool = False
    interval: str = "1 minute"
    files_per_batch: int | None = None


def read_deduplicated_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    options: StreamOptions,
    condition: Column | str = "true",
) -> DataFrame:
    """Stream the rows matching ``condition``, deduplicated by key no matter how late duplicates arrive.

    Duplicates are identical, so the filter is pushed down to the scan and no state is kept for excluded rows.
    """
    key = DEDUPLICATION_KEYS[table]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(column(batch, key), return_index=True)[1])

    # Streaming deduplication has no map-side step, so deduplicate each Arrow batch first to reduce the shuffle.
    stream_df = stream_table(spark, data_dir, table, options.files_per_batch).filter(
        condition
    )
    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def get_or_create_history(outputs: Outputs, data_dir: str) -> DataFrame:
    """Return the ``history`` table, building it from the ratings with ``get_seen_movies`` on the stream's first run."""
    table = outputs.keyed_table("history", "user_id")
    if not table.exists():
        table.replace(get_seen_movies(read_table(outputs.spark, data_dir, "ratings")))
    return table.read()


def run_batches(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    outputs: Outputs,
    options: StreamOptions,
    output_mode: str = "append",
) -> None:
    """Call ``handler(df, version)`` for each non-empty micro-batch; versions start at 1.

    After a restart the last batch may be replayed with the same version, so ``handler`` must key its
    writes by version. Each batch is materialized first so that the stateful operators run only once
    and the handler's queries use adaptive query execution, which the stream's own session disables.
    """
    spark = outputs.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            materialized_df = materialize(batch_df, spark)
            if not materialized_df.isEmpty():
                handler(materialized_df, batch_id + 1)

    run(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        outputs,
        options,
    )


def run(writer: DataStreamWriter, outputs: Outputs, options: StreamOptions) -> None:
    """Run a streaming query until it terminates, checkpointing to the output directory."""
    trigger = (
        {"processingTime": options.interval}
        if options.follow
        else {"availableNow": True}
    )
    with _use_state_store_settings(outputs.spark):
        query = (
            writer.option("checkpointLocation", outputs.path("checkpoint"))
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    applied_keys = apply_defaults(
        spark,
        {
            **STATE_STORE_SETTINGS,
            "spark.sql.shuffle.partitions": str(parallelism(spark)),
        },
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
