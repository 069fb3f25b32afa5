"""Size thresholds for choosing between broadcast and shuffle, and for limiting the data held per task."""

from __future__ import annotations

import math
from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

from tastegrid.session import parallelism

SETTING_PREFIX = "spark.tastegrid."
BYTES_PER_NUMBER = 8
ROW_OVERHEAD_BYTES = 64
MIN_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class Limits:
    """Tuning limits, configurable on the session as ``spark.tastegrid.<field>``. They do not affect results.

    Attributes:
        broadcast_bytes: Maximum size of a broadcast.
        vectors_per_block: Number of queries, and of candidates, per tile of a top-k search.
        movies_per_block: Number of movies along each dimension of a tile of co-rating sums.
        entries_per_tile: Number of ratings or movie pairs that a task holds in memory at once.
        file_bytes_per_task: Input file bytes per task when distributing compute-heavy work.
        rows_per_part: Number of rows that a task groups or sorts when a large table is processed in partitions.
    """

    broadcast_bytes: int = 64 << 20
    vectors_per_block: int = 8192
    movies_per_block: int = 1024
    entries_per_tile: int = 4_000_000
    file_bytes_per_task: int = 128 << 20
    rows_per_part: int = 500_000

    @staticmethod
    def of(spark: SparkSession) -> Limits:
        return Limits(
            **{
                f.name: int(spark.conf.get(SETTING_PREFIX + f.name, str(f.default)))
                for f in fields(Limits)
            }
        )

    def broadcast_rows(self, numbers_per_row: int) -> int:
        """Return the maximum number of rows of the given width that can be broadcast."""
        return self.broadcast_bytes // (
            numbers_per_row * BYTES_PER_NUMBER + ROW_OVERHEAD_BYTES
        )

    def task_count(self, spark: SparkSession, n_rows: int) -> int:
        """Return the partition count for repeatedly scanned data, using all cores unless the input is too small."""
        usable_cores = min(parallelism(spark), math.ceil(n_rows / MIN_ROWS_PER_TASK))
        return max(1, usable_cores, math.ceil(n_rows / self.entries_per_tile))


def get_partition_count(spark: SparkSession, n_rows: int, part_size: int) -> int:
    """Return the smallest partition count that uses the available cores, with up to about ``part_size`` rows each."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / MIN_ROWS_PER_TASK)
    )
    return max(1, usable_cores, math.ceil(n_rows / part_size))
