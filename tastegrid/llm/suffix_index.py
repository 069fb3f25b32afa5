"""A log-structured index of suffix arrays that finds previously seen windows in each new batch of text."""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.kernels.arrays import column, run_starts, spans, sizes_to_offsets
from tastegrid.llm.kernels.suffix_arrays import SuffixArray
from tastegrid.session import parallelism
from tastegrid.sources.filesystem import CommitLog, StoragePath, OwnedStoragePath
from tastegrid.sources.tables import create_literal_dataframe
from tastegrid.sources.workspace import materialize

POSITION_COLUMNS = ["doc_id", "variant", "start"]
LEVEL_SCHEMA = "shard int, level int, text binary, suffixes binary"
STEP_SCHEMA = f"{LEVEL_SCHEMA}, repeats array<struct<doc_id: bigint, variant: int, start: int, n_windows: int>>"

# Each row holds an entire suffix array, so check the row group size after every row instead of every 100 rows.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "compression": "zstd",
}
SHARDS_PER_TASK = 16


class SuffixIndex:
    """Suffix arrays stored as levels in a directory. Level ``i`` holds ``2**i`` batches and exists at most once.

    Each level is a Parquet table with one suffix array per shard. Identical windows have the same route,
    so they map to the same shard. A task loads all levels of one shard at a time, so choose ``n_shards``
    for the expected final size of the index. Each batch is committed atomically, and the index can be
    reopened later with the same settings.
    """

    def __init__(
        self, spark: SparkSession, index_dir: str, n_shards: int, min_bytes: int = 100
    ) -> None:
        self._spark = spark
        self._folder = StoragePath(spark, index_dir)
        self._journal = CommitLog(self._folder, "levels")
        self._settings = {"n_shards": n_shards, "min_bytes": min_bytes}
        self._written: dict[str, OwnedStoragePath] = {}

    def levels(self) -> dict[int, str]:
        """Return the table name for each level."""
        latest_commit = self._journal.latest()
        if latest_commit is None:
            return {}
        record = self._journal.read(latest_commit)
        if record["settings"] != self._settings:
            raise ValueError(
                f"The index in {self._folder.path} was built with {record['settings']}"
            )
        return dict(record["levels"])

    def add(self, fragments: DataFrame) -> DataFrame:
        """Index a batch and return its runs of duplicate windows as ``doc_id, variant, start, n_windows``.

        ``fragments`` has columns ``doc_id, variant, start, route, bytes``; identical rows are deduplicated.
        A window is a duplicate if it occurs in an earlier batch or at an earlier position in this one. The
        batch's suffix array is merge-scanned against every level, then merged with the levels below the
        lowest free level and stored there, like a carry in a binary counter.
        """
        levels = self.levels()
        free_level = min(set(range(len(levels) + 1)) - set(levels))
        table_dir = self._folder.fresh(f"level-{free_level}")
        self._scan_and_merge(fragments, levels, free_level).write.options(
            **LARGE_ROW_WRITE_OPTIONS
        ).parquet(table_dir.path)
        duplicate_runs = materialize(
            self._spark.read.schema(STEP_SCHEMA)
            .parquet(table_dir.path)
            .select(F.inline("repeats"))
        )

        merged_tables = [levels.pop(level) for level in range(free_level)]
        self._journal.add(
            {
                "settings": self._settings,
                "levels": [(free_level, table_dir.name), *levels.items()],
            }
        )
        self._written[table_dir.name] = table_dir
        for name in self._written.keys() & merged_tables:
            self._written.pop(name).remove()
        return duplicate_runs

    def _scan_and_merge(
        self, fragments: DataFrame, levels: dict[int, str], free_level: int
    ) -> DataFrame:
        n_shards = self._settings["n_shards"]
        n_partitions = min(
            n_shards, max(parallelism(self._spark), n_shards // SHARDS_PER_TASK)
        )
        paths = [(self._folder / name).path for name in levels.values()]
        stored = (
            self._spark.read.schema(LEVEL_SCHEMA).parquet(*paths)
            if paths
            else create_literal_dataframe(self._spark, LEVEL_SCHEMA)
        )
        batch = fragments.select(
            F.pmod(F.xxhash64("route"), n_shards).cast("int").alias("shard"),
            *POSITION_COLUMNS,
            "bytes",
        )
        batch_by_shard, stored_by_shard = (
            df.repartition(n_partitions, "shard").groupBy("shard")
            for df in (batch, stored)
        )
        kernel = partial(_add_to_shard, free_level, self._settings["min_bytes"])
        return batch_by_shard.cogroup(stored_by_shard).applyInArrow(
            lambda left, right: kernel(left, right), STEP_SCHEMA
        )


def _add_to_shard(
    free_level: int, depth: int, batch: pa.Table, stored: pa.Table
) -> pa.Table:
    levels = {
        row["level"]: SuffixArray(
            row["text"], np.frombuffer(row["suffixes"], "<i4"), depth
        )
        for row in stored.to_pylist()
    }
    arrays_to_merge = [levels[level] for level in sorted(levels) if level < free_level]
    duplicate_runs = []
    if len(batch):
        distinct = batch.group_by(batch.column_names, use_threads=False).aggregate([])
        batch = distinct.sort_by(
            [(name, "ascending") for name in POSITION_COLUMNS],
            null_placement="at_start",
        )
        fragments = batch["bytes"].to_pylist()
        sizes = np.array([len(fragment) for fragment in fragments])
        new_suffixes = SuffixArray.build(
            b"".join(fragments),
            spans(sizes_to_offsets(sizes), sizes - depth + 1),
            depth,
        )
        new_suffixes = reduce(
            SuffixArray.without_matches_in, levels.values(), new_suffixes
        )
        arrays_to_merge = [new_suffixes.compacted(), *arrays_to_merge]
        duplicate_runs = _find_duplicate_windows(new_suffixes, batch, sizes)
    merged = (
        reduce(SuffixArray.merge, arrays_to_merge)
        if arrays_to_merge
        else SuffixArray(b"", np.empty(0, int), depth)
    )
    run_type = pa.struct(
        {
            "doc_id": pa.int64(),
            "variant": pa.int32(),
            "start": pa.int32(),
            "n_windows": pa.int32(),
        }
    )
    return pa.table(
        {
            "shard": (batch if len(batch) else stored)["shard"][:1],
            "level": pa.array([free_level], pa.int32()),
            "text": [merged.text],
            "suffixes": [merged.positions.astype("<i4").tobytes()],
            "repeats": pa.ListArray.from_arrays(
                [0, len(duplicate_runs)], pa.array(duplicate_runs, run_type)
            ),
        }
    )


def _find_duplicate_windows(
    new_suffixes: SuffixArray, batch: pa.Table, sizes: np.ndarray
) -> pa.StructArray:
    """Return the runs of windows in ``batch`` whose positions are not in ``new_suffixes``."""
    is_duplicate = np.zeros(len(new_suffixes.text), bool)
    is_duplicate[spans(sizes_to_offsets(sizes), sizes - new_suffixes.depth + 1)] = True
    is_duplicate[new_suffixes.positions] = False
    positions = np.flatnonzero(is_duplicate)
    run_offsets = run_starts(positions - np.arange(len(positions)))
    row_indices = (
        np.searchsorted(sizes_to_offsets(sizes), positions[run_offsets], "right") - 1
    )
    starts = (
        column(batch, "start")[row_indices]
        + positions[run_offsets]
        - sizes_to_offsets(sizes)[row_indices]
    )
    doc_keys = [
        batch[name].take(row_indices).combine_chunks() for name in ("doc_id", "variant")
    ]
    n_windows = np.diff(run_offsets, append=len(positions))
    return pa.StructArray.from_arrays(
        [*doc_keys, starts, n_windows], [*POSITION_COLUMNS, "n_windows"]
    )
