"""A merge-on-read Parquet table that supports upserts without a full rewrite."""

from collections import deque
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastegrid.sources.filesystem import CommitLog, StoragePath, OwnedStoragePath

MAX_DELTA_PARTS = 6
KEPT_VERSIONS = 60


class KeyedTable:
    """A table stored as a base part plus delta parts. Each key is read from the latest part that contains it.

    Every write goes to a new directory and is then recorded in the commit log. A failure at any
    point therefore leaves the previous version readable, and the cost of an upsert is proportional
    to the changed rows. Writing an already committed version is a no-op, which makes micro-batch
    replays idempotent. Concurrent writers are not supported, and keys must not be null.

    To limit disk usage in long-running streams, parts written by this instance are deleted
    once none of the last ``KEPT_VERSIONS`` versions references them.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self._spark = spark
        self._folder = StoragePath(spark, path)
        self._versions = CommitLog(self._folder / "_versions", "version")
        self._own_parts: dict[str, OwnedStoragePath] = {}
        self._recent_versions: deque[list[str]] = deque(maxlen=KEPT_VERSIONS)
        self.keys = list(keys)

    @property
    def version(self) -> int | None:
        return self._versions.latest()

    def exists(self) -> bool:
        return self.version is not None

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of ``version``."""
        record = self._record(version)
        return self._resolve(record["parts"], StructType.fromJson(record["schema"]))

    def overlay(self, base_df: DataFrame, version: int) -> DataFrame:
        """Return ``base_df`` merged with the snapshot as of ``version``, preferring the snapshot on matching keys."""
        if self._versions.latest(version) is None:
            return base_df
        snapshot_df = self.read(version)
        return base_df.join(snapshot_df, self.keys, "left_anti").unionByName(
            snapshot_df
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``. ``replace(read())`` compacts all deltas into the base part."""
        if not self._has(version):
            self._commit([], df, version)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Replace all existing rows whose key appears in ``df``, and insert rows with new keys."""
        if self._has(version):
            return
        parts = self._record()["parts"] if self.exists() else []
        if len(parts) > MAX_DELTA_PARTS:
            parts = self._compact(parts, df.schema)
        self._commit(parts, df, version)

    def accumulate(self, increments: DataFrame, version: int | None = None) -> None:
        """Add each non-key column of ``increments`` to the stored running totals for its key."""
        if self.exists():
            increments = increments.unionByName(
                self.read().join(increments, self.keys, "left_semi")
            )
        sums = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in self.keys
        ]
        self.upsert(increments.groupBy(*self.keys).agg(*sums), version)

    def _compact(self, parts: list[str], schema: StructType) -> list[str]:
        """Compact the latest parts, starting at the oldest one that is no larger than all later parts combined.

        A large part, including the base, is therefore rewritten only once the later deltas reach its size.
        If no part qualifies, the last two are merged.
        """
        sizes = [(self._folder / name).size() for name in parts]
        candidate_indexes = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        start = next(candidate_indexes, len(parts) - 2)
        return [
            *parts[:start],
            self._write_part(self._resolve(parts[start:], schema).orderBy(*self.keys)),
        ]

    def _has(self, version: int | None) -> bool:
        return (
            version is not None
            and (current := self.version) is not None
            and version <= current
        )

    def _record(self, version: int | None = None) -> dict:
        resolved_version = self._versions.latest(version)
        if resolved_version is None:
            raise FileNotFoundError(f"No table has been written to {self._folder.path}")
        return self._versions.read(resolved_version)

    def _commit(
        self, existing_parts: list[str], df: DataFrame, version: int | None
    ) -> None:
        parts = [*existing_parts, self._write_part(df)]
        self._versions.add({"parts": parts, "schema": df.schema.jsonValue()}, version)
        self._recent_versions.append(parts)
        for name in set(self._own_parts).difference(*self._recent_versions):
            self._own_parts.pop(name).remove()

    def _write_part(self, df: DataFrame) -> str:
        part = self._folder.fresh("rows")
        df.write.parquet(part.path)
        self._own_parts[part.name] = part
        return part.name

    def _resolve(self, parts: list[str], schema: StructType) -> DataFrame:
        def read_parts(names: list[str]) -> DataFrame:
            return self._spark.read.schema(schema).parquet(
                *[(self._folder / name).path for name in names]
            )

        active_dfs = [
            read_parts([part]).join(
                read_parts(parts[index + 1 :]), self.keys, "left_anti"
            )
            for index, part in enumerate(parts[:-1])
        ]
        return reduce(DataFrame.unionByName, active_dfs, read_parts(parts[-1:]))
