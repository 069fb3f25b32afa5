"""Jobs that ingest raw text files into tables and export tables as JSON records."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.operators.catalog import select_movie_titles, join_ratings_with_titles
from tastegrid.operators.leaderboards import (
    TIERS,
    compute_movie_averages,
    build_tiered_leaderboards,
)
from tastegrid.session import run_concurrently
from tastegrid.sources import delimited
from tastegrid.sources.delimited import RATING_DATASETS, ParsedLines
from tastegrid.sources.filesystem import StoragePath
from tastegrid.sources.outputs import Outputs
from tastegrid.sources.tables import read_table, read_tables, get_table_filename
from tastegrid.sources.workspace import materialize

TABLE_OF_DATASET = {
    "rating": "ratings",
    "base": "ratings_base",
    "test": "ratings_test",
    "items": "movies",
}


def import_files(
    spark: SparkSession,
    data_dir: str,
    files_dir: str,
    header: bool = False,
    infer_types: bool = False,
) -> DataFrame:
    """Load the four source text files into a data directory and return the loaded and rejected row counts.

    This is the initial load for a service that only has the raw files. Raises ``FileExistsError`` if any
    target table already exists. Use ``infer_types`` for files with schema drift, such as half-star
    ratings; the operators accept the resulting tables, but the jobs expect the declared types.
    """
    outputs = Outputs(spark, data_dir)
    existing_names = set(StoragePath(spark, data_dir).child_names())
    if any(
        get_table_filename(table) in existing_names
        for table in TABLE_OF_DATASET.values()
    ):
        raise FileExistsError(
            f"{data_dir} already holds tables; import into a new folder"
        )

    def load_dataset(dataset: str, table: str) -> DataFrame:
        parsed = delimited.read_dataset(spark, files_dir, dataset, header, infer_types)
        stored = _write_parsed_lines(
            outputs, parsed, dataset, get_table_filename(table)
        )
        row_counts = stored.accepted.agg(
            F.lit(table).alias("name"), F.count("*").alias("n_rows")
        )
        return row_counts.withColumn(
            "n_rejected", stored.rejected.agg(F.count("*")).scalar()
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(load_dataset, *entry) for entry in TABLE_OF_DATASET.items()]
        ),
    )


def ingest_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the three rating files into one table each, quarantining malformed lines.

    Writes ``files``, the tables ``rating``, ``base`` and ``test``, and ``quarantine``.
    """
    outputs = Outputs(spark, output_dir)
    lines = read_table(spark, data_dir, "rating_lines")
    unknown_row = (
        lines.filter(~F.col("dataset").isin(*RATING_DATASETS)).select("dataset").first()
    )
    if unknown_row:
        raise ValueError(
            f"Unknown rating dataset {unknown_row.dataset!r}; expected one of {', '.join(RATING_DATASETS)}"
        )

    def load_dataset(dataset: str) -> DataFrame:
        table = _ingest_lines(
            outputs, lines.filter(F.col("dataset") == dataset), dataset
        )
        return table.select(F.lit(dataset).alias("dataset"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(load_dataset, dataset) for dataset in RATING_DATASETS]
        ),
    )


def ingest_catalog_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the Latin-1 catalog file into a table, quarantining malformed lines.

    Writes ``files``, the full table ``items``, its ids and titles as ``movies``, and ``quarantine``.
    """
    outputs = Outputs(spark, output_dir)
    items = _ingest_lines(outputs, read_table(spark, data_dir, "movie_lines"), "items")
    outputs.write_table("movies", select_movie_titles(items))
    return items


def leaderboards_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the rating and catalog files, then build and publish the four leaderboards.

    Writes ``files``, ``rating``, ``movies``, ``quarantine``, and JSON records ``top_10`` to ``top_100``.
    """
    outputs = Outputs(spark, output_dir)
    rating_lines, movie_lines = read_tables(
        spark, data_dir, "rating_lines", "movie_lines"
    )
    lines_by_dataset = {
        "movies": movie_lines,
        "rating": rating_lines.filter(F.col("dataset") == "rating"),
    }
    ingest_tasks = [
        partial(_ingest_lines, outputs, lines, dataset)
        for dataset, lines in lines_by_dataset.items()
    ]
    leaderboards = materialize(
        build_tiered_leaderboards(
            compute_movie_averages(*run_concurrently(spark, ingest_tasks))
        )
    )

    def publish_tier(tier: int) -> DataFrame:
        published = outputs.write_json(
            f"top_{tier}", leaderboards.filter(F.col("tier") == tier).drop("tier")
        )
        return published.select(F.lit(tier).alias("tier"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(publish_tier, tier) for tier in TIERS]),
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each rating file to detect drift from the declared schema."""
    return delimited.infer_column_types(
        read_table(spark, data_dir, "rating_lines"), "rating", by=("dataset",)
    )


def export_json_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ratings with their movie titles to ``records`` as JSON Lines, and return the written lines."""
    outputs = Outputs(spark, output_dir)
    outputs.write_json(
        "records",
        join_ratings_with_titles(*read_tables(spark, data_dir, "movies", "ratings")),
    )
    return spark.read.text(outputs.path("records"), lineSep="\n").toDF("record")


def _ingest_lines(outputs: Outputs, lines: DataFrame, dataset: str) -> DataFrame:
    # Lines with a byte-order mark (BOM) skip the file round trip, where BOM handling depends on line position.
    has_bom = delimited.has_byte_order_mark()
    file_lines = delimited.read_lines(
        outputs.spark, outputs.write_dataset(dataset, lines.filter(~has_bom)), dataset
    )
    parsed = delimited.parse_lines(file_lines, dataset)
    parsed_bom = delimited.parse_lines(
        lines.filter(has_bom).select(F.col("raw_line").cast("binary")), dataset
    )
    return _write_parsed_lines(
        outputs,
        replace(parsed, rejected=parsed.rejected.union(parsed_bom.rejected)),
        dataset,
        dataset,
    ).accepted


def _write_parsed_lines(
    outputs: Outputs, parsed: ParsedLines, dataset: str, name: str
) -> ParsedLines:
    tables = {name: parsed.accepted, f"quarantine/dataset={dataset}": parsed.rejected}
    return ParsedLines(*outputs.write_all(tables).values())
