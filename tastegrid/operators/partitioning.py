"""Partitioning helpers for workloads that are expensive relative to their input size.

Adaptive query execution sizes partitions by bytes, so it would run a matrix product over a few
megabytes of vectors on a single core.
"""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tastegrid.functions.hashing import bucket_of
from tastegrid.limits import BYTES_PER_NUMBER, Limits, get_partition_count
from tastegrid.session import parallelism

TileKernel = Callable[[pa.Table, pa.Table], pa.Table]

LOAD_BUCKETS = 4096


def estimate_task_count(*dfs: DataFrame) -> int:
    """Estimate the task count from input file sizes, with at least one task per core. Does not trigger a job."""
    spark = dfs[0].sparkSession
    tasks_by_size = math.ceil(
        sum(map(_get_input_file_bytes, dfs)) / Limits.of(spark).file_bytes_per_task
    )
    return max(parallelism(spark), tasks_by_size)


def repartition_evenly(rows: DataFrame, *key_cols: str) -> DataFrame:
    """Hash-partition ``rows`` evenly by a unique key into ``estimate_task_count`` partitions."""
    return rows.repartition(estimate_task_count(rows), F.xxhash64(*key_cols))


def apply_partitioned(
    rows: DataFrame,
    keys: Sequence[Column | str],
    transform: Callable[[DataFrame], DataFrame],
    weight: int = 1,
) -> DataFrame:
    """Apply ``transform``, which must group or join by ``keys`` and process each key independently.

    Spark sizes tasks by compressed bytes, so one task could hash or sort many millions of narrow rows.
    Unless the input files are small, rows are therefore counted and repartitioned to a bounded size.
    Skewed keys are left to Spark's partial aggregation and skew join handling.
    ``weight`` is the number of copies of each row that ``transform`` holds, and divides the partition size.
    """
    partition_size = Limits.of(rows.sparkSession).rows_per_part
    if _get_input_file_bytes(rows) <= partition_size * BYTES_PER_NUMBER:
        return transform(rows)
    partition_size = math.ceil(partition_size / weight)
    bucket = bucket_of(LOAD_BUCKETS, *keys)
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    n_rows = sum(bucket_sizes.values())
    skewed_buckets = [
        idx
        for idx, size in bucket_sizes.items()
        if size > partition_size + 2 * n_rows / LOAD_BUCKETS
    ]
    n_parts = get_partition_count(rows.sparkSession, n_rows, partition_size)
    if not skewed_buckets:
        return transform(rows.repartition(n_parts, *keys))
    is_skewed = bucket.isin(skewed_buckets)
    return transform(rows.filter(~is_skewed).repartition(n_parts, *keys)).unionByName(
        transform(rows.filter(is_skewed))
    )


def apply_to_tiles(
    left: DataFrame,
    right: DataFrame,
    tile: Column,
    kernel: TileKernel,
    schema: str,
    within: Sequence[str] = (),
    min_tasks: int = 1,
) -> DataFrame:
    """Cogroup by ``tile`` and the ``within`` columns, and apply ``kernel`` to groups present on both sides.

    The grouping keys must bound the tile size. Tiles are assigned to tasks round-robin by id, since
    hashing would give some tasks several and others none. Callers that know the row count can set
    ``min_tasks``, as highly compressed files understate the data volume.
    """
    n_tasks = max(estimate_task_count(left, right), min_tasks)

    def apply_if_both_present(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return (
            kernel(left_rows, right_rows)
            if len(left_rows) and len(right_rows)
            else pa.table({})
        )

    cogrouped = _partition_by_tile(left, tile, n_tasks, within).cogroup(
        _partition_by_tile(right, tile, n_tasks, within)
    )
    return cogrouped.applyInArrow(apply_if_both_present, schema)


def apply_to_each_tile(
    rows: DataFrame,
    tile: Column,
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
    min_tasks: int = 1,
) -> DataFrame:
    """Apply ``kernel`` to each tile of a single DataFrame. See ``apply_to_tiles``."""
    return _partition_by_tile(
        rows, tile, max(estimate_task_count(rows), min_tasks)
    ).applyInArrow(kernel, schema)


def _partition_by_tile(
    rows: DataFrame, tile: Column, n_tasks: int, within: Sequence[str] = ()
) -> GroupedData:
    assigned = rows.withColumns(
        {"tile": tile, "task": F.pmod(tile, F.lit(n_tasks)).cast("int")}
    )
    # toDF assigns new expression ids, which lets both sides of a cogroup derive from the same DataFrame.
    return (
        assigned.toDF(*assigned.columns)
        .repartitionById(n_tasks, "task")
        .groupBy("task", "tile", *within)
    )


def _get_input_file_bytes(rows: DataFrame) -> int:
    """Return the total input file size. Spark's own estimate would multiply the input sizes of every join."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    relations = (
        node.relation() for node in nodes if node.nodeName() == "LogicalRelation"
    )
    return sum(
        rel.sizeInBytes()
        for rel in relations
        if rel.getClass().getSimpleName() == "HadoopFsRelation"
    )
