"""Exact substring deduplication: use suffix arrays to remove passages that occur earlier in the corpus.

A window is a substring of ``min_bytes`` bytes within one text. Texts are split into fragments (runs of
windows with the same routing key, ``route``), which are added to a ``SuffixIndex`` in batches, in
document order. Hashes are used only for routing and pruning; windows are matched by comparing bytes.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.kernels.suffix_arrays import (
    MAX_DEPTH,
    MIN_DEPTH,
    anchor_widths,
    split_into_fragments,
)
from tastegrid.llm.suffix_index import POSITION_COLUMNS, SuffixIndex
from tastegrid.llm.tables import materialize_step, get_temp_column_name
from tastegrid.llm.texts import SPANS, map_texts, struct_lists, text_outside, utf8
from tastegrid.operators.joins import join_lookup, filter_by_keys
from tastegrid.sources.filesystem import StoragePath
from tastegrid.sources.tables import create_literal_dataframe
from tastegrid.sources.workspace import materialize, get_checkpoint_dir

FRAGMENT_BOUNDS_SCHEMA = (
    "array<struct<route: bigint, start: int, n_windows: int, periodic: boolean>>"
)
RUN_SCHEMA = "doc_id bigint, variant int, start int, n_windows int, anchor int, is_spared boolean"


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    n_batches: int = 3,
    windows_per_shard: int = 300_000,
    into: str = "repeats",
) -> DataFrame:
    """Add column ``into`` to ``doc_id, text`` with the maximal byte spans covered by duplicates of earlier windows.

    Windows are ordered by document id, then by start offset. Null ids sort first, and null text is
    treated as empty. Rows with the same id and text count as one document and get the same spans;
    different texts with the same id are ordered by hash. Other columns are preserved.
    ``n_batches`` and ``windows_per_shard`` do not affect the result.
    """
    runs = materialize_step(
        docs.sparkSession,
        lambda: _find_repeated_windows(docs, min_bytes, n_batches, windows_per_shard),
    )
    run_span = F.struct(
        "start",
        (F.col("start") + F.col("n_windows") + (min_bytes - 1)).alias("end"),
        "anchor",
    )
    all_spans = F.collect_set(run_span)
    exempt_spans = F.collect_set(F.when(F.col("is_spared"), run_span))
    # array_except is quadratic on structs even when its second argument is empty, so skip it in that case.
    duplicate_spans = F.when(F.size(exempt_spans) == 0, all_spans).otherwise(
        F.array_except(all_spans, exempt_spans)
    )
    runs_by_doc = runs.groupBy("doc_id", "variant").agg(
        F.sort_array(duplicate_spans).alias("runs")
    )
    spans = runs_by_doc.select(
        "doc_id", "variant", _merge_spans(F.col("runs")).alias("spans")
    )
    joined = _join_documents(
        docs.select(F.struct("*").alias("row"), *_document_key()), spans, "left"
    )
    return joined.select(
        F.col("row").withField(into, F.coalesce("spans", F.array())).alias("row")
    ).select("row.*")


def remove_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove the ``find_repeats`` spans from ``text``, possibly leaving it empty. All rows and columns are kept."""
    spans_col = get_temp_column_name(docs)
    return (
        find_repeats(docs, min_bytes, into=spans_col)
        .withColumn("text", text_outside("text", spans_col))
        .drop(spans_col)
    )


def build_fragments(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Return all fragments of ``doc_id, text``, unpruned, for a ``SuffixIndex`` that is updated incrementally."""
    return _resplit_fragments(
        _docs_to_fragments(docs), min_bytes, anchor_widths(min_bytes)[0]
    )


def _find_repeated_windows(
    docs: DataFrame, min_bytes: int, n_batches: int, windows_per_shard: int
) -> DataFrame:
    """Return runs of duplicate windows. A run is exempt if it also has an ``is_spared`` row with the same ``anchor``."""
    spark = docs.sparkSession
    fragments = materialize_step(
        spark, lambda: _find_candidate_fragments(_docs_to_fragments(docs), min_bytes)
    )
    fragments, duplicate_runs = _split_skewed_routes(
        fragments, min_bytes, windows_per_shard // 4
    )

    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    total_windows, upper_bounds = fragments.agg(
        F.sum(_n_windows(min_bytes)), F.percentile_approx("doc_id", quantiles)
    ).first()
    batch_id = sum(
        (
            F.when(F.col("doc_id") > bound, 1).otherwise(0)
            for bound in (upper_bounds or [])[:-1]
        ),
        F.lit(0),
    )
    index_dir = StoragePath(spark, get_checkpoint_dir(spark)).fresh("suffix-index")
    try:
        index = SuffixIndex(
            spark,
            index_dir.path,
            math.ceil((total_windows or 1) / windows_per_shard),
            min_bytes,
        )
        duplicate_runs += [
            index.add(fragments.filter(batch_id == i)) for i in range(n_batches)
        ]
    finally:
        index_dir.remove()
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        duplicate_runs,
        create_literal_dataframe(spark, RUN_SCHEMA),
    )


def _find_candidate_fragments(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Prune fragments whose route occurs only once in the corpus, since their windows cannot have duplicates."""

    def find_candidate_bounds() -> DataFrame:
        bounds_by_doc = materialize(
            texts.select(
                "doc_id",
                "variant",
                _fragment_bounds_column(min_bytes, anchor_widths(min_bytes)[0]),
            )
        )
        bounds = bounds_by_doc.select("doc_id", "variant", F.inline("cuts"))
        route_counts = bounds.groupBy("route").agg(
            F.sum(F.col("periodic").cast("int") + 1).alias("uses")
        )
        candidates = filter_by_keys(
            bounds,
            materialize(route_counts.filter("uses > 1").select("route")),
            "route",
        )
        bounds_struct = F.struct("route", "start", "n_windows")
        return candidates.groupBy("doc_id", "variant").agg(
            F.collect_set(bounds_struct).alias("cuts")
        )

    return _explode_fragments(
        _join_documents(
            texts, materialize_step(texts.sparkSession, find_candidate_bounds), "inner"
        ),
        min_bytes,
    )


def _split_skewed_routes(
    fragments: DataFrame, min_bytes: int, max_windows: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split routes with more than ``max_windows`` windows. Return the fragments and the duplicate runs found.

    Skew comes from many copies of one text, which deduplicate to a single fragment, or from a common
    passage in many different contexts, which longer anchors separate. Every fragment of a skewed route is
    recorded as a duplicate; the first occurrence of each distinct fragment is then marked ``is_spared`` and kept.
    """
    unskewed_parts, duplicate_runs = [], []
    for attempt, anchor in enumerate(anchor_widths(min_bytes)):
        window_counts = fragments.groupBy("route").agg(
            F.sum(_n_windows(min_bytes)).alias("load")
        )
        skewed_routes = materialize(
            window_counts.filter(F.col("load") > max_windows).select("route")
        )
        if skewed_routes.isEmpty():
            break
        unskewed_parts.append(
            join_lookup(fragments, skewed_routes, "route", "left_anti")
        )
        skewed_fragments = filter_by_keys(fragments, skewed_routes, "route")
        skewed_fragments = (
            materialize(_resplit_fragments(skewed_fragments, min_bytes, anchor))
            if attempt
            else skewed_fragments
        )
        first_occurrences = skewed_fragments.groupBy("route", "bytes").agg(
            F.min(F.struct(*POSITION_COLUMNS)).alias("place")
        )
        fragments = materialize(first_occurrences.select("place.*", "route", "bytes"))
        run_cols = [
            *POSITION_COLUMNS,
            _n_windows(min_bytes),
            F.lit(anchor).alias("anchor"),
        ]
        duplicate_runs += [
            skewed_fragments.select(*run_cols),
            fragments.select(*run_cols, F.lit(True).alias("is_spared")),
        ]
    return reduce(DataFrame.unionByName, unskewed_parts, fragments), duplicate_runs


def _n_windows(min_bytes: int) -> Column:
    return (F.length("bytes") - (min_bytes - 1)).alias("n_windows")


def _document_key() -> list[Column]:
    return [F.col("doc_id").cast("bigint"), F.hash(utf8("text")).alias("variant")]


def _docs_to_fragments(docs: DataFrame) -> DataFrame:
    return docs.select(
        *_document_key(), F.lit(0).alias("start"), utf8("text").alias("bytes")
    )


def _join_documents(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    renamed = right.withColumnsRenamed({"doc_id": "of_id", "variant": "of_variant"})
    return left.join(
        renamed, F.expr("doc_id <=> of_id AND variant = of_variant"), how
    ).drop("of_id", "of_variant")


def _resplit_fragments(fragments: DataFrame, min_bytes: int, anchor: int) -> DataFrame:
    return _explode_fragments(
        fragments.select(
            *POSITION_COLUMNS, "bytes", _fragment_bounds_column(min_bytes, anchor)
        ),
        min_bytes,
    )


def _explode_fragments(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Explode each text segment into one fragment per entry in ``cuts``."""

    def build_fragment(text: Column, bounds: Column) -> Column:
        content = F.substring(
            text, bounds["start"] + 1, bounds["n_windows"] + (min_bytes - 1)
        )
        start = F.col("start") + bounds["start"]
        return F.struct(
            bounds["route"].alias("route"), content.alias("bytes"), start.alias("start")
        )

    # Each read of a binary column copies the whole value, so bind the text to a lambda variable once for all fragments.
    fragments = F.transform(
        F.array("bytes"),
        lambda text: F.transform("cuts", lambda bounds: build_fragment(text, bounds)),
    )
    return segments.select("doc_id", "variant", F.inline(fragments[0]))


def _fragment_bounds_column(min_bytes: int, anchor: int) -> Column:
    if not MIN_DEPTH <= min_bytes <= MAX_DEPTH:
        raise ValueError(
            f"min_bytes must lie between {MIN_DEPTH} and {MAX_DEPTH}, not {min_bytes}"
        )
    return map_texts(
        partial(_compute_fragment_bounds, min_bytes, anchor),
        FRAGMENT_BOUNDS_SCHEMA,
        F.col("bytes").cast("string"),
    ).alias("cuts")


def _compute_fragment_bounds(
    min_bytes: int, anchor: int, texts: list[bytes]
) -> pa.Array:
    bounds = [split_into_fragments(text, min_bytes, anchor) for text in texts]
    fields = dict(
        zip(
            ["route", "start", "n_windows", "periodic"],
            map(np.concatenate, zip(*bounds)),
        )
    )
    return struct_lists([len(routes) for routes, *_ in bounds], **fields)


def _merge_spans(runs: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    first_runs = F.filter(
        runs,
        lambda run, i: F.coalesce(
            F.get(runs, i - 1)["end"] < run["start"], F.lit(True)
        ),
    )
    last_runs = F.filter(
        runs,
        lambda run, i: F.coalesce(
            run["end"] < F.get(runs, i + 1)["start"], F.lit(True)
        ),
    )
    return F.zip_with(
        first_runs, last_runs, lambda first, last: F.struct(first["start"], last["end"])
    ).cast(SPANS)
