"""Read and format the delimited text files that contain ratings and the movie catalog.

The files have no quoting or escaping, and malformed lines must be rejected rather than repaired.
They are therefore read as lines and split with column expressions instead of a permissive CSV parser.
"""

import re
from codecs import BOM_UTF8
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.fields import FIELD_TYPES, narrowest_type, parse_field
from tastegrid.sources.schemas import MOVIE_COLUMNS, RATING_COLUMNS, ColumnTypes


@dataclass(frozen=True)
class FileFormat:
    """File format of a dataset. ``exposed`` optionally selects a subset of the file's columns."""

    file_name: str
    separator: str
    encoding: str
    columns: ColumnTypes
    required: tuple[str, ...] = ()
    exposed: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return list(self.exposed or self.columns)


# File name, separator and encoding of each source dataset.
DATASETS = {
    "rating": FileFormat("u.data", "\t", "UTF-8", RATING_COLUMNS),
    "base": FileFormat("ua.base", "\t", "UTF-8", RATING_COLUMNS),
    "test": FileFormat("ua.test", "\t", "UTF-8", RATING_COLUMNS),
    "items": FileFormat(
        "u.item", "|", "ISO-8859-1", MOVIE_COLUMNS, required=("movie_id",)
    ),
}
DATASETS["movies"] = replace(DATASETS["items"], exposed=("movie_id", "title"))

RATING_DATASETS = ("rating", "base", "test")


@dataclass(frozen=True)
class ParsedLines:
    """Parse result. Each line is either accepted or rejected; rejected rows include ``raw_line`` and ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def get_file_format(dataset: str) -> FileFormat:
    """Return the dataset's file format. Raises ``ValueError`` for an unknown dataset."""
    if dataset not in DATASETS:
        raise ValueError(
            f"Unknown dataset {dataset!r}; expected one of {', '.join(DATASETS)}"
        )
    return DATASETS[dataset]


def read_dataset(
    spark: SparkSession,
    files_dir: str,
    dataset: str,
    header: bool = False,
    infer_types: bool = False,
) -> ParsedLines:
    """Read a dataset by name using its declared schema.

    With ``header``, lines that start with the first column's name are skipped instead of rejected.
    With ``infer_types``, column types are inferred from the data, which requires a second pass.
    """
    file_format = get_file_format(dataset)
    lines = read_lines(spark, files_dir, dataset)
    if infer_types:
        inferred_types = (
            infer_column_types(lines, dataset)
            .select("column_name", "inferred_type")
            .take(len(file_format.columns))
        )
        file_format = replace(
            file_format, columns={**file_format.columns, **dict(inferred_types)}
        )
    return _parse(_drop_headers(lines, file_format) if header else lines, file_format)


def has_byte_order_mark() -> Column:
    """Check whether ``raw_line`` starts with a UTF-8 BOM, which the text reader strips from a file's first line."""
    return F.col("raw_line").cast("binary").substr(1, len(BOM_UTF8)) == F.lit(BOM_UTF8)


def read_lines(spark: SparkSession, files_dir: str, dataset: str) -> DataFrame:
    """Read the lines of a dataset's file or directory into ``raw_line`` as undecoded bytes."""
    lines = spark.read.text(
        f"{files_dir}/{get_file_format(dataset).file_name}", lineSep="\n"
    )
    return lines.select(F.col("value").cast("binary").alias("raw_line"))


def format_lines(df: DataFrame, dataset: str) -> DataFrame:
    """Serialize typed rows to ``raw_line`` in the dataset's format. Nulls become empty fields."""
    file_format = get_file_format(dataset)
    fields = F.array(*[F.col(name).cast("string") for name in file_format.columns])
    line = F.array_join(fields, file_format.separator, "")
    encoded = (
        line.cast("binary")
        if file_format.encoding == "UTF-8"
        else F.encode(line, file_format.encoding)
    )
    return df.select(encoded.alias("raw_line"))


def parse_lines(lines: DataFrame, dataset: str) -> ParsedLines:
    """Parse ``raw_line`` into the dataset's columns by position. Other columns are passed through."""
    return _parse(lines, get_file_format(dataset))


def infer_column_types(
    lines: DataFrame, dataset: str, by: tuple[str, ...] = ()
) -> DataFrame:
    """Infer the narrowest type that fits all values of each column, per ``by`` group.

    Headers and lines with the wrong number of fields are ignored.
    """
    file_format = get_file_format(dataset)
    split_df = _split_fields(_drop_headers(lines, file_format), file_format).filter(
        F.size("fields") == len(file_format.columns)
    )
    value = F.col("value")
    widest_type_index = F.coalesce(
        F.max(narrowest_type(value)), F.lit(FIELD_TYPES.index("string"))
    )
    return (
        split_df.select(*by, F.posexplode("fields").alias("position", "value"))
        .groupBy(*by, "position")
        .agg(
            F.lit(list(file_format.columns))[F.col("position")].alias("column_name"),
            F.lit(list(FIELD_TYPES))[widest_type_index].alias("inferred_type"),
            F.count_if(value != "").alias("n_values"),
            F.count_if(value == "").alias("n_empty"),
        )
        .drop("position")
    )


def _parse(lines: DataFrame, file_format: FileFormat) -> ParsedLines:
    passthrough_cols = [name for name in lines.columns if name != "raw_line"]
    parsed_cols = [
        F.expr(f"try_cast(nullif(fields[{position}], '') AS {data_type}) AS {name}")
        for position, (name, data_type) in enumerate(file_format.columns.items())
        if name in file_format.column_names
    ]
    split_df = _split_fields(lines, file_format)
    reason = F.when(~_matches_fast_path(file_format), _rejection_reason(file_format))
    return ParsedLines(
        accepted=split_df.filter(reason.isNull()).select(
            *passthrough_cols, *parsed_cols
        ),
        rejected=split_df.filter(reason.isNotNull()).select(
            *passthrough_cols, "raw_line", reason.alias("reason")
        ),
    )


def _matches_fast_path(file_format: FileFormat) -> Column:
    """Match most valid lines with one regex to skip per-field validation. Digit limits rule out integer overflow."""
    separator = re.escape(file_format.separator)
    type_patterns = {
        "int": "[0-9]{1,9}",
        "bigint": "[0-9]{1,18}",
        "double": "[0-9]+",
        "string": f"[^{separator}]+",
    }
    field_patterns = [
        (
            type_patterns[data_type]
            if name in file_format.required
            else f"(?:{type_patterns[data_type]})?"
        )
        for name, data_type in file_format.columns.items()
    ]
    return _decode_line(file_format).rlike(rf"\A{separator.join(field_patterns)}\z")


def _rejection_reason(file_format: FileFormat) -> Column:
    n_expected = len(file_format.columns)
    reason = F.when(
        F.size("fields") != n_expected,
        F.format_string(f"%d fields, expected {n_expected}", F.size("fields")),
    )
    for position, (name, data_type) in enumerate(file_format.columns.items()):
        raw_value = F.get("fields", position)
        if name in file_format.required:
            reason = reason.when(raw_value == "", f"{name} is missing")
        if data_type != "string":
            is_invalid = (raw_value != "") & parse_field(raw_value, data_type).isNull()
            reason = reason.when(is_invalid, f"{name} is not a valid {data_type}")
    return reason


def _split_fields(lines: DataFrame, file_format: FileFormat) -> DataFrame:
    text = F.regexp_replace(_decode_line(file_format), r"\r\z", "")
    # Use a generator so each line is split once; a plain column would be inlined into every filter predicate.
    return lines.withColumn(
        "fields", F.explode(F.array(F.split(text, re.escape(file_format.separator))))
    )


def _drop_headers(lines: DataFrame, file_format: FileFormat) -> DataFrame:
    return lines.filter(
        ~_decode_line(file_format).startswith(
            next(iter(file_format.columns)) + file_format.separator
        )
    )


def _decode_line(file_format: FileFormat) -> Column:
    if file_format.encoding == "UTF-8":
        return F.make_valid_utf8(F.col("raw_line").cast("string"))
    return F.decode("raw_line", file_format.encoding)
