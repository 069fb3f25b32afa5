"""Small-file operations on any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._hadoop_path.getName()

    def fresh(self, label: str) -> OwnedStoragePath:
        """Return a child path that is unique across runs and retries."""
        return OwnedStoragePath(self, label)

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return (
            self.exists()
            and self._file_system.getFileStatus(self._hadoop_path).isFile()
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def child_names(self) -> Iterator[str]:
        """Iterate lazily over child names in descending order. Yields nothing if the directory does not exist."""
        glob_path = (
            StoragePath(self.spark, re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", self.path))
            / "*"
        )
        statuses = self._file_system.globStatus(glob_path._hadoop_path)
        return (
            statuses[index].getPath().getName()
            for index in reversed(range(len(statuses)))
        )

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> None:
        """Atomically create a UTF-8 file in this directory. Never overwrites an existing file."""
        temp_file = self.fresh(".draft")
        target = self / name
        if target.exists():
            raise FileExistsError(target.path)
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if not self._file_system.rename(temp_file._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not publish {target.path}")


class OwnedStoragePath(StoragePath):
    """A unique path generated by this run. Only these paths support deletion."""

    def __init__(self, parent: StoragePath, label: str) -> None:
        super().__init__(
            parent.spark, f"{parent.path.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        )

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)


class CommitLog:
    """A directory of versioned JSON commit records. A write becomes visible once its record is added."""

    def __init__(self, log_dir: StoragePath, label: str) -> None:
        self._folder = log_dir
        self._label = label

    def latest(self, max_version: int | None = None) -> int | None:
        """Return the latest committed version, at or below ``max_version`` if given."""
        matches = (
            re.fullmatch(rf"{self._label}-(\d+)\.json", name)
            for name in self._folder.child_names()
        )
        versions = (int(match[1]) for match in matches if match)
        return next(
            (
                version
                for version in versions
                if max_version is None or version <= max_version
            ),
            None,
        )

    def read(self, version: int) -> dict:
        return json.loads((self._folder / self._file_name(version)).read_text())

    def add(self, record: dict, version: int | None = None) -> None:
        """Commit a record as ``version``, which defaults to the next version."""
        if version is None:
            latest = self.latest()
            version = 0 if latest is None else latest + 1
        self._folder.add_file(
            self._file_name(version), json.dumps(record, ensure_ascii=False, indent=2)
        )

    def _file_name(self, version: int) -> str:
        return f"{self._label}-{version:08d}.json"
