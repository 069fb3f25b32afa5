"""Column functions that operate on whole texts."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tastegrid.kernels.arrays import iter_chunk_slices
from tastegrid.session import apply_defaults

# Text rows are large. At Spark's default of 64 MB, in-flight Arrow batches would use more memory than the kernel itself.
BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "3m"}

SLICE_BYTES = 1 << 20
SPANS = "array<struct<start: int, end: int>>"


def utf8(text: Column | str) -> Column:
    """Return the UTF-8 bytes of ``text``, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_texts(
    kernel: Callable[..., Sequence],
    result_type: str,
    text: Column | str,
    *more: Column | str,
    slice_bytes: int = SLICE_BYTES,
    once: bool = False,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to chunks of about ``slice_bytes``, without splitting any text.

    The kernel receives a list of UTF-8 texts plus a list of values for each column in ``more``, and returns
    one value per row. ``once`` marks the UDF nondeterministic so that Spark does not re-evaluate it inside
    another Python UDF that reads its result. ``BATCH_DEFAULTS`` are applied to the session unless already set.
    """
    apply_defaults(SparkSession.active(), BATCH_DEFAULTS)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns: pa.Array) -> pa.Array:
        sizes = [
            pc.binary_length(column).to_numpy()
            for column in columns
            if column.type == columns[0].type
        ]
        chunks = iter_chunk_slices(np.sum(sizes, axis=0) + 1, slice_bytes)
        results = (
            kernel(*[column[chunk].to_pylist() for column in columns])
            for chunk in chunks
        )
        return pa.chunked_array(
            [pa.array(result, arrow_type) for result in results], arrow_type
        ).combine_chunks()

    udf = F.arrow_udf(apply, result_type)
    return (udf.asNondeterministic() if once else udf)(utf8(text), *more)


def struct_lists(sizes: Sequence[int], **fields: np.ndarray) -> pa.Array:
    """Build an Arrow array of struct lists from the list ``sizes`` and the flattened ``fields``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)),
        pa.StructArray.from_arrays(fields.values(), fields),
    )


def bytes_outside(text: str, spans: str) -> Column:
    """Return the bytes of ``text`` with the sorted, disjoint byte ``spans`` removed."""

    def kernel(texts: list[bytes], spans_per_text: list[list[dict]]) -> list[bytes]:
        return [
            b"".join(segments)
            for segments in map(_slices_outside_spans, texts, spans_per_text)
        ]

    has_spans = F.size(spans) > 0
    return F.when(
        has_spans, map_texts(kernel, "binary", F.when(has_spans, F.col(text)), spans)
    ).otherwise(utf8(text))


def text_outside(text: str, spans: str) -> Column:
    """Remove the sorted, disjoint byte ``spans`` from ``text``, dropping any partial characters. Nulls stay null."""

    def kernel(texts: list[bytes], spans_per_text: list[list[dict]]) -> list[str]:
        segments_per_text = map(_slices_outside_spans, texts, spans_per_text)
        return [
            "".join(segment.decode(errors="ignore") for segment in segments)
            for segments in segments_per_text
        ]

    has_spans = F.size(spans) > 0
    return F.coalesce(
        F.when(
            has_spans,
            map_texts(kernel, "string", F.when(has_spans, F.col(text)), spans),
        ),
        text,
    )


def _slices_outside_spans(text: bytes, spans: list[dict]) -> list[bytes]:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return [text[start:end] for start, end in zip(starts, ends)]
