"""Tests for near-duplicate clustering, checked against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tastegrid.llm.kernels.darts import (
    ShingleBags,
    find_cluster_edges,
    dart_min_hash,
    paired_weighted_jaccard,
)
from tastegrid.llm.near_duplicates import (
    NearDedupSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.comparing import rows_of
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    table,
    add_conflicting_columns,
    tokenize_words,
)

LONG_TEXT_WORDS = generate_text(1, 900).split()
TEXTS = [
    *[None, "", "?!", "...", "...", "two words", "Two, words!", "two other words"],
    *[generate_text(2, 20_000), replace_random_words(generate_text(2, 20_000), 0, 50)],
    *["la " * 100, "la " * 90, "la " * 30],
    *[" ".join(LONG_TEXT_WORDS[800:844]), " ".join(LONG_TEXT_WORDS[800:854])],
    *[generate_text(3, 80)] * 30,
    *[" ".join(LONG_TEXT_WORDS[start : start + 200]) for start in range(0, 500, 20)],
    *[
        replace_random_words(generate_text(4, 200), seed, 2 + seed % 3)
        for seed in range(70)
    ],
    *[
        f"{generate_text(5, 100)} {generate_text(1000 + seed, 6 + seed)}"
        for seed in range(50)
    ],
    *[generate_text(2000 + seed, 50) for seed in range(20)],
]
DOCS = list(zip(np.random.default_rng(0).permutation(len(TEXTS)).tolist(), TEXTS))


def bag(text: str | None) -> Counter:
    words = tokenize_words(text) or [text or ""]
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def similarity(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def find_classes_brute_force(docs: list[tuple]) -> list[tuple]:
    clusters = {doc_id: doc_id for doc_id, _ in docs}
    for (left_id, left_bag), (right_id, right_bag) in combinations(
        [(doc_id, bag(text)) for doc_id, text in docs], 2
    ):
        if similarity(left_bag, right_bag) >= 0.8:
            target_label, source_label = sorted([clusters[left_id], clusters[right_id]])
            clusters = {
                doc_id: target_label if label == source_label else label
                for doc_id, label in clusters.items()
            }
    return sorted(clusters.items())


@pytest.mark.parametrize(
    "likeness",
    [NearDedupSettings(), NearDedupSettings(block_bytes=20_000)],
    ids=["default", "small tiles"],
)
def test_clusters_match_brute_force(spark, likeness):
    assert rows_of(
        cluster_near_duplicates(table(spark, DOCS), likeness)
    ) == find_classes_brute_force(DOCS)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        *[(5, generate_text(1, 99))] * 2,
        (7, generate_text(1, 100)),
        (8, "one"),
        (8, "other"),
        (None, "one"),
        (9, None),
    ]
    docs = add_conflicting_columns(
        table(spark, rows), "digest", "row", "rank", "class_id", "node"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(None, "one"), (5, generate_text(1, 99)), (8, "one"), (9, None)]
    assert rows_of(deduplicated) == [(*row, *docs.columns[2:]) for row in expected]


def test_handles_empty_table(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []


@pytest.mark.parametrize(
    "one, other",
    [
        (generate_text(1, 3000), replace_random_words(generate_text(1, 3000), 0, 100)),
        ("la " * 104, "la " * 34),
        ("a b c d e f", "a b c d e g"),
        ("x y " * 300 + generate_text(2, 50), "x y " * 77 + generate_text(3, 500)),
    ],
    ids=["sparse", "one heavy shingle", "tiny", "mixed weights"],
)
def test_minhash_collision_rate_approximates_weighted_jaccard(one, other):
    bags = ShingleBags.of([one.encode(), other.encode()], 5)
    expected = similarity(bag(one), bag(other))
    left_signature, right_signature = dart_min_hash(bags, 4096)
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=0.03
    )
    assert paired_weighted_jaccard(bags).tolist() == [expected]


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [(text or "").encode() for text in TEXTS]
    unbatched_signatures = np.vstack(
        [dart_min_hash(ShingleBags.of([text], 5), 128) for text in texts]
    )
    assert np.array_equal(
        dart_min_hash(ShingleBags.of(texts, 5), 128), unbatched_signatures
    )


def test_mutually_similar_texts_produce_spanning_tree():
    texts = [
        replace_random_words(generate_text(1, 500), seed, 1).encode()
        for seed in range(100)
    ]
    assert len(find_cluster_edges(ShingleBags.of(texts, 5), np.arange(100), 0.8)) == 99
