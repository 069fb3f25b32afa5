"""Test repeated-passage detection against a brute-force sliding-window reference."""

import random
import re
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastegrid.llm import texts as text_functions
from tastegrid.llm.kernels.suffix_arrays import (
    SuffixArray,
    anchor_widths,
    split_into_fragments,
)
from tastegrid.llm.repeated_passages import (
    build_fragments,
    find_repeats,
    remove_repeats,
)
from tastegrid.llm.suffix_index import SuffixIndex
from tests.comparing import rows_of
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    table,
    add_conflicting_columns,
)

PASSAGE = generate_text(1, 40)
DIGITS = "".join(random.Random(0).choices("0123456789", k=300))
DOCS = [
    (None, generate_text(2, 60)),
    (-4, generate_text(3, 12_000)),
    (1, None),
    (2, ""),
    (3, generate_text(2, 60)),
    (4, replace_random_words(generate_text(3, 12_000), 0, 300)),
    (5, "a" * 40_000),
    (6, "ab" * 51),
    (7, "\0" * 150 + "x"),
    (8, DIGITS),
    (9, f"<{DIGITS[:99]}>"),
    (10, f"<{DIGITS[100:200]}>"),
    (11, DIGITS[200:260]),
    (12, DIGITS[260:]),
    (13, generate_text(4, 50)),
    (13, generate_text(4, 50)),
    (13, generate_text(5, 50)),
    (1 << 40, generate_text(5, 50) + generate_text(4, 50)),
    *[
        (
            100 + seed,
            f"{generate_text(100 + seed, 20)} {PASSAGE} {generate_text(200 + seed % 20, 20)}",
        )
        for seed in range(60)
    ],
]


def find_spans_brute_force(
    docs: list[tuple], window_size: int
) -> dict[tuple, list[tuple]]:
    seen, spans = set(), {}
    for doc_id, text in sorted(set(docs), key=lambda doc: (doc[0] is not None, doc[0])):
        text_bytes = (text or "").encode()
        repeat_mask = bytearray(len(text_bytes))
        for start in range(len(text_bytes) - window_size + 1):
            if text_bytes[start : start + window_size] in seen:
                repeat_mask[start : start + window_size] = b"x" * window_size
            seen.add(text_bytes[start : start + window_size])
        spans[doc_id, text] = [
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ]
    return spans


@pytest.mark.parametrize(
    "settings",
    [{}, {"n_batches": 4, "windows_per_shard": 200}],
    ids=["default", "crowded"],
)
def test_repeat_spans_match_brute_force(spark, settings):
    docs = DOCS if not settings else [doc for doc in DOCS if doc[0] != 4]
    actual = find_repeats(table(spark, docs), **settings).collect()
    expected = find_spans_brute_force(docs, 100)
    assert len(actual) == len(docs)
    assert [
        row.doc_id for row in actual if row.repeats != expected[row.doc_id, row.text]
    ] == []
    assert [expected[doc] for doc in docs if doc[0] in (6, 9, 10, 12)] == [
        [(2, 102)],
        [],
        [(1, 101)],
        [],
    ]


def test_remove_repeats_preserves_rows_columns_and_utf8_boundaries(spark):
    # "é" and "è" share their first UTF-8 byte, so the repeated span ends mid-character.
    docs = table(
        spark, [(1, f"{DIGITS}é"), (2, f"start {DIGITS}è end"), (3, None), (4, DIGITS)]
    )
    docs = add_conflicting_columns(
        docs, "repeats", "variant", "row", "spans", "bytes", "a.b"
    )
    result = remove_repeats(docs)
    assert result.columns == docs.columns
    assert rows_of(result, "doc_id", "text") == [
        (1, f"{DIGITS}é"),
        (2, "start  end"),
        (3, None),
        (4, ""),
    ]
    assert {row[2:] for row in result.collect()} == {tuple(docs.columns[2:])}


def test_only_texts_with_spans_to_remove_are_sent_to_python(spark):
    map_texts = text_functions.map_texts

    def checked_map_texts(kernel, *args):
        def checked_kernel(texts, all_spans):
            assert all(spans or not text for text, spans in zip(texts, all_spans))
            return kernel(texts, all_spans)

        return map_texts(checked_kernel, *args)

    rows = [(1, "whole", []), (2, "shortened", [(5, 9)]), (3, None, [])]
    docs = spark.createDataFrame(
        rows, f"doc_id bigint, text string, spans {text_functions.SPANS}"
    )
    with patch.object(text_functions, "map_texts", checked_map_texts):
        result = docs.select(
            "doc_id", text_functions.bytes_outside("text", "spans").cast("string")
        )
    assert rows_of(result) == [(1, "whole"), (2, "short"), (3, "")]


def test_find_repeats_handles_empty_input(spark):
    assert find_repeats(table(spark, []), n_batches=2).collect() == []


def test_index_persists_across_batches_and_merges_levels_like_a_binary_counter(
    spark, tmp_path
):
    texts = [DIGITS, PASSAGE, f"x{DIGITS[:101]}", PASSAGE]
    levels = []
    repeat_offsets = []
    for doc_id, text in enumerate(texts):
        index = SuffixIndex(spark, str(tmp_path), n_shards=3)
        runs = index.add(build_fragments(table(spark, [(doc_id, text)]))).collect()
        repeat_offsets.append(
            sorted(
                start
                for run in runs
                for start in range(run.start, run.start + run.n_windows)
            )
        )
        levels.append(sorted(index.levels()))
    assert levels == [[0], [1], [0, 1], [2]]
    assert repeat_offsets == [[], [], [1, 2], list(range(len(PASSAGE.encode()) - 99))]
    with pytest.raises(ValueError, match="was built with"):
        SuffixIndex(spark, str(tmp_path), n_shards=4).levels()


TWO_SYMBOL_BYTES_STRATEGY = st.lists(
    st.sampled_from([0, 255]), min_size=9, max_size=120
).map(bytes)


@given(TWO_SYMBOL_BYTES_STRATEGY, TWO_SYMBOL_BYTES_STRATEGY)
def test_merged_suffix_array_contains_all_distinct_windows_sorted(old_text, new_text):
    old_array, new_array = (
        SuffixArray.build(text, np.arange(len(text) - 8), 9)
        for text in (old_text, new_text)
    )
    merged = new_array.without_matches_in(old_array).compacted().merge(old_array)
    windows = {
        text[start : start + 9]
        for text in (old_text, new_text)
        for start in range(len(text) - 8)
    }
    assert [merged.text[start : start + 9] for start in merged.positions] == sorted(
        windows
    )


@given(TWO_SYMBOL_BYTES_STRATEGY, st.sampled_from(anchor_widths(14)))
def test_equal_windows_share_routing_key_and_only_periodic_fragments_have_duplicates(
    text, anchor_width
):
    key_by_window, n_windows = {}, 0
    for routing_key, offset, size, is_periodic in zip(
        *split_into_fragments(text, 14, anchor_width)
    ):
        windows = [text[start : start + 14] for start in range(offset, offset + size)]
        assert offset == n_windows and (is_periodic or len(set(windows)) == size)
        assert all(
            key_by_window.setdefault(window, routing_key) == routing_key
            for window in windows
        )
        n_windows += size
    assert n_windows == max(0, len(text) - 13)
