"""Read and write job outputs."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastegrid.session import run_concurrently
from tastegrid.sources.delimited import get_file_format
from tastegrid.sources.filesystem import StoragePath
from tastegrid.sources.keyed_table import KeyedTable
from tastegrid.sources.workspace import generate_scratch_path

Writer = Callable[[str, DataFrame], DataFrame]

OWNERSHIP_MARKERS_FOLDER = "_results"
JSON_OPTIONS = {"lineSep": "\n", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"}


class Outputs:
    """The named outputs of a job, each in its own subdirectory of the output directory.

    Writing to the same name overwrites that output, so reruns never duplicate rows. Directories not
    created by a job are never overwritten. The default output directory is a new path under the
    checkpoint directory.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None) -> None:
        self.spark = spark
        self.folder = output_dir or generate_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def claim(self, name: str) -> str:
        """Mark an output as safe to overwrite and return its path.

        Raises ``FileExistsError`` if its top-level path already exists without an ownership marker.
        """
        output_dir = StoragePath(self.spark, self.folder)
        root_name = name.partition("/")[0]
        marker = output_dir / OWNERSHIP_MARKERS_FOLDER / root_name
        if (output_dir / root_name).exists() and not marker.exists():
            raise FileExistsError(
                f"{self.path(root_name)} is not the result of an earlier run, and is left as it is"
            )
        marker.make_folder()
        return self.path(name)

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back."""
        df.write.parquet(self.claim(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_json(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as UTF-8 JSON Lines, including null fields, and read it back."""
        df.write.json(
            self.claim(name), mode="overwrite", ignoreNullFields=False, **JSON_OPTIONS
        )
        return self.read_json(name, df.schema)

    def write_all(
        self, results: Mapping[str, DataFrame], writer: Writer | None = None
    ) -> dict[str, DataFrame]:
        """Write independent outputs concurrently, as Parquet by default, and return the written DataFrames by name."""
        actions = [
            partial(writer or self.write_table, name, df)
            for name, df in results.items()
        ]
        return dict(zip(results, run_concurrently(self.spark, actions)))

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def read_json(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.json(
            self.path(name), schema, mode="FAILFAST", **JSON_OPTIONS
        )

    def write_dataset(self, dataset: str, lines: DataFrame) -> str:
        """Write ``raw_line`` byte for byte as a dataset's text files, and return the datasets' root directory."""
        text_df = lines.select(lines["raw_line"].cast("string"))
        text_df.write.mode("overwrite").text(
            self.claim(f"files/{get_file_format(dataset).file_name}"), lineSep="\n"
        )
        return self.path("files")

    def keyed_table(self, name: str, *keys: str) -> KeyedTable:
        """Return an output table that supports upserts on ``keys``."""
        return KeyedTable(self.spark, self.path(name), keys)
