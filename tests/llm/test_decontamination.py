"""Tests for benchmark decontamination, checked against a brute-force sliding-window search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.llm.decontamination import (
    OverlapSettings,
    drop_contaminated,
    find_overlap,
    remove_overlap,
)
from tastegrid.llm.kernels.fm_index import FMIndex, build_suffix_array
from tests.comparing import rows_of
from tests.llm.corpus import (
    get_physical_plan,
    generate_text,
    table,
    add_conflicting_columns,
    tokenize_words,
)

BENCHMARK_TEXT = generate_text(1, 30)
BENCHMARK_ITEMS = [
    *[
        (9, BENCHMARK_TEXT),
        (9, BENCHMARK_TEXT),
        (10, BENCHMARK_TEXT),
        (2, generate_text(2, 40)),
        (3, "Short Question?"),
        (4, "echo echo"),
    ],
    *[(5, None), (6, "?!"), (None, "nameless item"), (7, "ÉA")],
]
DOCS = [
    (1, BENCHMARK_TEXT),
    (1, BENCHMARK_TEXT),
    (
        None,
        f"{generate_text(3, 20)}\n{', '.join(BENCHMARK_TEXT.split()[4:17])}; {generate_text(4, 20)}",
    ),
    (2, " ".join(BENCHMARK_TEXT.split()[:12])),
    (3, " ".join(BENCHMARK_TEXT.split()[12:24])),
    (4, f"{generate_text(5, 30_000)} {generate_text(2, 40)} SHORT-question"),
    (5, "echo echo echo, echo. Nameless item"),
    (6, None),
    (7, ""),
    (8, "éa Éa"),
    (9, f"short question {generate_text(6, 38)}"),
    (10, f"short question {generate_text(6, 39)}"),
]


def compute_overlap_brute_force(text: str | None) -> tuple:
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item))
        for item_id, item in BENCHMARK_ITEMS
        if tokenize_words(item)
    ):
        size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.fixture(scope="module")
def items(spark):
    return table(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


@pytest.mark.parametrize(
    "rule",
    [OverlapSettings(), OverlapSettings(shard_bytes=100, block_bytes=300)],
    ids=["one", "many"],
)
def test_overlap_matches_brute_force_across_shard_and_block_sizes(spark, items, rule):
    result = (
        find_overlap(table(spark, DOCS).coalesce(1), items, rule)
        .select("text", "overlap.*")
        .collect()
    )
    assert len(result) == len(DOCS)
    for row in result:
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.contaminated,
        ) == compute_overlap_brute_force(row.text)
        span_words = [
            tokenize_words(row.text.encode()[start:end].decode())
            for start, end in row.byte_spans
        ]
        assert span_words == [
            tokenize_words(row.text)[start:end] for start, end in row.word_spans
        ]


def test_drops_contaminated_rows_without_shuffle(spark, items):
    docs = add_conflicting_columns(
        table(spark, DOCS), "overlap", "contaminated", "item_id"
    )
    clean_docs = drop_contaminated(docs, items)
    assert rows_of(clean_docs) == [
        (*doc, *docs.columns[2:]) for doc in DOCS if doc[0] in (2, 3, 4, 6, 7, 10)
    ]
    assert (
        "Exchange" not in get_physical_plan(clean_docs)
        and get_physical_plan(clean_docs).count("apply(") == 1
    )


def test_removes_matched_spans_from_text(spark, items):
    docs = table(
        spark, [(1, "é: Short question! echo echo echo ñ"), (2, None), (3, "clean")]
    )
    assert rows_of(remove_overlap(docs, items)) == [
        (1, "é:  ñ"),
        (2, None),
        (3, "clean"),
    ]


def test_handles_empty_tables(spark, items):
    assert drop_contaminated(table(spark, []), items).collect() == []
    assert drop_contaminated(table(spark, DOCS), items.limit(0)).count() == len(DOCS)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(1, 3), min_size=1, max_size=5),
)
def test_fm_index_locates_all_occurrences(text, phrase):
    terminated = [*text, 0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    index = FMIndex(np.array(text, int), spacing=5)
    query = np.array([symbol if symbol in text else 0 for symbol in phrase])
    (low,), (high,) = index.search(query, np.array([0]), np.array([len(phrase)]))
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected
