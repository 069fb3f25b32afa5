"""Detect benchmark contamination in training documents, using one FM-index per corpus shard.

A shard is a few megabytes of whole documents, batched in read order, so the corpus is never shuffled.
The benchmark is sent to every task, split into blocks if it is too large to send at once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.kernels.arrays import sizes_to_run_ids, spans, sizes_to_offsets
from tastegrid.llm.kernels.fm_index import FMIndex
from tastegrid.llm.kernels.words import TokenizedTexts
from tastegrid.llm.tables import get_temp_column_name
from tastegrid.llm.texts import SPANS, map_texts, struct_lists, text_outside, utf8
from tastegrid.sources.workspace import materialize

OVERLAP_SCHEMA = f"struct<n_words: bigint, word_spans: {SPANS}, byte_spans: {SPANS}, item_ids: array<string>>"
SEPARATOR, FIRST_WORD = 1, 2


@dataclass(frozen=True)
class OverlapSettings:
    """Contamination thresholds and search settings.

    Attributes:
        window_words: N-gram size in words. Shorter benchmark items must match in full.
        one_word_in: A document is contaminated if at least ``1 / one_word_in`` of its words match.
        shard_bytes: Bytes of document text per index. Does not affect results.
        block_bytes: Bytes of benchmark text sent to each task at once. Does not affect results.
    """

    window_words: int = 13
    one_word_in: int = 20
    shard_bytes: int = 3 << 20
    block_bytes: int = 16 << 20


@dataclass(frozen=True)
class _BenchmarkNgrams:
    """N-grams of a block of benchmark items, each stored as an offset into ``words``, a length and an item index."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]

    @staticmethod
    def of(items: pa.Table, ngram_size: int) -> _BenchmarkNgrams:
        words = TokenizedTexts.of(items["text"].to_pylist())
        sizes = np.minimum(words.counts, ngram_size)
        ngram_counts = np.where(sizes > 0, words.counts - sizes + 1, 0)
        starts = spans(sizes_to_offsets(words.counts), ngram_counts)
        item_idx = sizes_to_run_ids(ngram_counts)
        return _BenchmarkNgrams(
            words.vocabulary,
            words.ids,
            starts,
            sizes[item_idx],
            item_idx,
            items["item_id"].to_pylist(),
        )


def find_overlap(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
    output_col: str = "overlap",
) -> DataFrame:
    """Add a struct ``output_col`` describing the n-gram overlap of ``text`` with the benchmark's ``item_id, text``.

    The struct contains ``n_words``, ``n_hit``, ``contaminated``, the merged matches as ``word_spans`` and
    ``byte_spans``, and the distinct ``item_ids`` as sorted strings. Rows are evaluated independently, and
    other columns pass through. Null text is treated as empty. Items with no words never match, and items
    with a null id can match but are omitted from ``item_ids``.
    """
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), utf8("text").alias("text")
    )
    n_bytes = items_df.agg(
        F.sum(F.length("text") + F.length(utf8("item_id")) + 1)
    ).first()[0]
    n_blocks = math.ceil((n_bytes or 1) / settings.block_bytes)
    docs_df = docs_df.withColumn(output_col, F.lit(None).cast(OVERLAP_SCHEMA))
    for block_idx in range(n_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_idx
        ).distinct()
        search = partial(
            _search_shard,
            _BenchmarkNgrams.of(block_df.toArrow(), settings.window_words),
        )
        docs_df = materialize(docs_df) if block_idx else docs_df
        docs_df = docs_df.withColumn(
            output_col,
            map_texts(
                search,
                OVERLAP_SCHEMA,
                "text",
                output_col,
                slice_bytes=settings.shard_bytes,
            ),
        )

    overlap = F.col(output_col)
    n_hit = F.aggregate(
        overlap["word_spans"],
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    is_contaminated = (n_hit > 0) & (n_hit * settings.one_word_in >= overlap["n_words"])
    return docs_df.withColumn(
        output_col,
        overlap.withField("n_hit", n_hit).withField("contaminated", is_contaminated),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Filter out contaminated documents, leaving the remaining rows unchanged."""
    overlap_col = get_temp_column_name(docs_df)
    return (
        find_overlap(docs_df, benchmark_df, settings, overlap_col)
        .filter(~F.col(overlap_col)["contaminated"])
        .drop(overlap_col)
    )


def remove_overlap(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Remove every matched span from ``text``, keeping all rows."""
    overlap_col = get_temp_column_name(docs_df)
    cleaned_text = text_outside("text", f"{overlap_col}.byte_spans")
    return (
        find_overlap(docs_df, benchmark_df, settings, overlap_col)
        .withColumn("text", cleaned_text)
        .drop(overlap_col)
    )


def _search_shard(
    windows: _BenchmarkNgrams, texts: list[bytes], earlier: list[dict | None]
) -> pa.Array:
    """Compute each text's overlap with one block of n-grams and merge it with the results of ``earlier`` blocks."""
    words = TokenizedTexts.of(texts)
    text_starts = sizes_to_offsets(words.counts + 1)
    position_to_text = sizes_to_run_ids(words.counts + 1)
    symbols = np.full(len(position_to_text), SEPARATOR, np.int32)
    symbols[spans(text_starts, words.counts)] = words.ids + FIRST_WORD
    index = FMIndex(symbols)

    word_to_symbol = (
        pc.index_in(windows.vocabulary, words.vocabulary)
        .fill_null(-FIRST_WORD)
        .to_numpy()
        + FIRST_WORD
    )
    lows, highs = index.search(
        word_to_symbol[windows.words], windows.starts, windows.sizes
    )
    matched_idx = np.flatnonzero(lows < highs)
    # Identical n-grams share an FM-index row range, so deduplicate the ranges before locating them.
    row_ranges = np.stack([lows, highs - lows, windows.sizes])[:, matched_idx]
    (first_rows, n_rows, sizes), inverse_idx = np.unique(
        row_ranges, axis=1, return_inverse=True
    )
    positions = index.locate(spans(first_rows, n_rows))
    hit_to_ngram = sizes_to_run_ids(n_rows)

    items_by_ngram = [set() for _ in sizes]
    items_by_text = [set() for _ in texts]
    for ngram_idx, item_idx in zip(inverse_idx.ravel(), windows.items[matched_idx]):
        items_by_ngram[ngram_idx].add(windows.item_ids[item_idx])
    for text_idx, ngram_idx in set(
        zip(position_to_text[positions].tolist(), hit_to_ngram.tolist())
    ):
        items_by_text[text_idx] |= items_by_ngram[ngram_idx]

    start_counts, end_counts = (
        np.bincount(offsets, minlength=len(symbols))
        for offsets in (positions, positions + sizes[hit_to_ngram])
    )
    is_hit = np.cumsum(start_counts - end_counts) > 0
    for text_idx, overlap in enumerate(earlier):
        if overlap:
            items_by_text[text_idx].update(overlap["item_ids"])
            for span in overlap["word_spans"]:
                is_hit[
                    text_starts[text_idx]
                    + span["start"] : text_starts[text_idx]
                    + span["end"]
                ] = True

    item_ids = pa.array(
        [sorted(items - {None}) for items in items_by_text], pa.list_(pa.string())
    )
    fields = [words.counts, *_merge_hit_spans(is_hit, words), item_ids]
    return pa.StructArray.from_arrays(
        fields, ["n_words", "word_spans", "byte_spans", "item_ids"]
    )


def _merge_hit_spans(
    is_hit: np.ndarray, words: TokenizedTexts
) -> tuple[pa.Array, pa.Array]:
    """Merge consecutive matches into word and byte spans per text. ``is_hit`` has a separator after each text."""
    starts, ends = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
    text_starts = sizes_to_offsets(words.counts + 1)
    text_idx = np.searchsorted(text_starts, starts, "right") - 1
    n_spans = np.bincount(text_idx, minlength=len(text_starts))
    first_word = starts - text_idx
    last_word = ends - text_idx - 1
    return (
        struct_lists(
            n_spans,
            start=starts - text_starts[text_idx],
            end=ends - text_starts[text_idx],
        ),
        struct_lists(
            n_spans,
            start=words.starts[first_word],
            end=words.starts[last_word] + words.sizes[last_word],
        ),
    )
