"""Read input tables from ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.sources.filesystem import StoragePath
from tastegrid.sources.schemas import TABLE_SCHEMAS, to_ddl


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference from the Parquet footers."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        _get_table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read each named table with ``read_table``."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream. Files added to its directory arrive as new micro-batches."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if StoragePath(spark, _get_table_path(data_dir, name)).is_file():
        # The file stream source requires a directory or a glob, so match a single file with a glob.
        return reader.parquet(_get_table_path(data_dir, f"{{{name}}}"))
    return reader.parquet(_get_table_path(data_dir, name))


def check_table(spark: SparkSession, data_dir: str, name: str) -> None:
    """Validate the table's schema. Raises ``ValueError`` if a declared column is missing or has the wrong type."""
    actual_types = dict(spark.read.parquet(_get_table_path(data_dir, name)).dtypes)
    mismatches = [
        f"{column} should be {data_type} but is {actual_types.get(column, 'missing')}"
        for column, data_type in TABLE_SCHEMAS[name].items()
        if actual_types.get(column) != data_type
    ]
    if mismatches:
        raise ValueError(f"Table {name}: {'; '.join(mismatches)}")


def create_literal_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a small or empty DataFrame. Rows are embedded in the query plan as literals, so no Python task runs."""
    row_structs = F.array(
        *[F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(row_structs.cast(f"array<struct<{schema}>>"))
    )


def get_table_filename(name: str) -> str:
    """Return the table's file name within a data directory."""
    return f"{name}.parquet"


def _get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{get_table_filename(name)}"
