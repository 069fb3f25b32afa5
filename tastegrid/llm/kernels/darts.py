"""Weighted word shingles, DartMinHash signatures, and exact weighted Jaccard similarity."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from tastegrid.kernels.arrays import (
    sizes_to_run_ids,
    run_starts,
    spans,
    sizes_to_offsets,
    iter_chunk_slices,
)
from tastegrid.llm.kernels.words import TokenizedTexts, splitmix64

DART_BATCH_SIZE = 1 << 15
FEATURE_BATCH_SIZE = 1024

# Inverse-CDF lookup table that maps 16 random bits to a Poisson(1) sample.
POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
POISSON_LOOKUP = np.searchsorted(
    POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.int8)


@dataclass(frozen=True)
class ShingleBags:
    """Shingle multisets for a batch of texts, stored as flat arrays.

    Attributes:
        shingles: Distinct shingle hashes of each text, concatenated.
        weights: Occurrence count of each shingle within its text.
        sizes: Number of distinct shingles in each text.
    """

    shingles: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def of(texts: list[bytes], width: int) -> ShingleBags:
        """Hash and count the ``width``-word shingles of each text.

        A text with fewer than ``width`` words yields one shingle. If it has no words, its raw bytes are hashed.
        """
        words = TokenizedTexts.of(texts)
        padded_sizes = np.maximum(words.counts, width)
        padded = np.zeros(padded_sizes.sum(), np.uint64)
        padded[spans(sizes_to_offsets(padded_sizes), words.counts)] = (
            words.vocabulary_hashes()[words.ids]
        )
        empty_ids = np.flatnonzero(words.counts == 0)
        padded[sizes_to_offsets(padded_sizes)[empty_ids]] = np.array(
            [xxh3_64_intdigest(texts[i]) for i in empty_ids], np.uint64
        )
        rolling_hashes = padded
        for shift in range(1, width):
            rolling_hashes = splitmix64(rolling_hashes[:-1]) + padded[shift:]
        n_shingles = padded_sizes - width + 1
        shingles = rolling_hashes[spans(sizes_to_offsets(padded_sizes), n_shingles)]
        for text_shingles in np.split(shingles, np.cumsum(n_shingles)[:-1]):
            text_shingles.sort()
        text_ids = sizes_to_run_ids(n_shingles)
        starts = run_starts(text_ids, shingles)
        return ShingleBags(
            shingles[starts],
            np.diff(starts, append=len(shingles)),
            np.bincount(text_ids[starts]),
        )

    def take(self, text_ids: np.ndarray) -> ShingleBags:
        indices = spans(sizes_to_offsets(self.sizes)[text_ids], self.sizes[text_ids])
        return ShingleBags(
            self.shingles[indices], self.weights[indices], self.sizes[text_ids]
        )

    def totals(self) -> np.ndarray:
        return np.add.reduceat(self.weights, sizes_to_offsets(self.sizes))


def dart_min_hash(bags: ShingleBags, n_coordinates: int) -> np.ndarray:
    """Compute a DartMinHash signature for each text (Christiani, 2020).

    Two signatures match in a coordinate with probability equal to the texts' weighted Jaccard similarity.

    Each shingle hashes to a fixed set of points (darts) in the weight-rank plane, and each dart is
    assigned to one coordinate. A dart hits a text if it lies below the text's weight for that shingle,
    and each coordinate stores the minimum rank of its hits. Only about enough low-rank darts to fill
    all coordinates are generated, so the cost is O(darts + shingles) rather than their product.
    """
    ranks = np.empty((len(bags.sizes), n_coordinates))
    n_darts = math.ceil(n_coordinates * (math.log(n_coordinates) + 3))
    pending = np.arange(len(ranks))
    totals = bags.totals()
    while len(pending):
        for batch in iter_chunk_slices(bags.sizes[pending] + n_darts, DART_BATCH_SIZE):
            text_ids = pending[batch]
            ranks[text_ids] = _find_min_rank_darts(
                bags.take(text_ids), n_darts / totals[text_ids], n_coordinates
            )
        pending = pending[ranks[pending].max(axis=1) > n_darts / totals[pending]]
        n_darts *= 2
    return ranks.view(np.uint64)


def _find_min_rank_darts(
    bags: ShingleBags, rank_limits: np.ndarray, n_coordinates: int
) -> np.ndarray:
    """Return the minimum hit rank per text and coordinate, generating at least all darts up to each rank limit.

    The weight axis is split into the regions 0-1, 1-2, 2-4, 4-8 and so on, and each region is split along
    the rank axis into unit-area cells. A cell's hash determines the number and positions of its darts.
    """
    n_regions = np.frexp(bags.weights - 1)[1] + 1
    shingle_ids = sizes_to_run_ids(n_regions)
    levels = _positions_in_runs(n_regions)
    lower_bounds = 1 << levels >> 1
    widths = np.maximum(lower_bounds, 1)
    text_ids = sizes_to_run_ids(bags.sizes)[shingle_ids]

    n_cells = np.ceil(rank_limits[text_ids] * widths).astype(int)
    regions = sizes_to_run_ids(n_cells)
    rank_offsets = _positions_in_runs(n_cells)
    cell_hashes = splitmix64(
        splitmix64(bags.shingles[shingle_ids] + levels)[regions] + rank_offsets
    )

    n_darts = POISSON_LOOKUP[(cell_hashes >> 48).view(np.int64)].astype(int)
    cells = sizes_to_run_ids(n_darts)
    regions = regions[cells]
    dart_hashes = splitmix64(cell_hashes[cells] + _positions_in_runs(n_darts))
    ranks = (
        rank_offsets[cells] + (dart_hashes >> 11).view(np.int64) * 2.0**-53
    ) / widths[regions]
    random_bits = splitmix64(dart_hashes)
    hits = (random_bits & widths[regions] - 1) < (
        bags.weights[shingle_ids].view(np.uint64) - lower_bounds
    )[regions]
    coordinates = ((random_bits >> 32) * n_coordinates >> 32).view(np.int64)

    min_ranks = np.full(len(bags.sizes) * n_coordinates, np.inf)
    np.minimum.at(
        min_ranks,
        text_ids[regions] * n_coordinates + coordinates,
        np.where(hits, ranks, np.inf),
    )
    return min_ranks.reshape(-1, n_coordinates)


def band_buckets(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of each signature to an LSH bucket."""
    buckets = np.arange(n_bands, dtype=np.uint64)
    for row in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        buckets = splitmix64(splitmix64(buckets) ^ row)
    return buckets.view(np.int64)


def paired_weighted_jaccard(bags: ShingleBags) -> np.ndarray:
    """Compute the weighted Jaccard similarity between corresponding texts in the two halves of ``bags``."""
    n_pairs = len(bags.sizes) // 2
    pair_ids = sizes_to_run_ids(bags.sizes) % n_pairs
    keys = bags.shingles + splitmix64(pair_ids.view(np.uint64))
    order = np.argsort(keys)
    matches = np.flatnonzero(np.diff(keys[order]) == 0)
    left, right = order[matches], order[matches + 1]
    intersection = np.bincount(
        pair_ids[left], np.minimum(bags.weights[left], bags.weights[right]), n_pairs
    )
    return intersection / (bags.totals().reshape(2, -1).sum(axis=0) - intersection)


def find_cluster_edges(
    bags: ShingleBags, cluster_ids: np.ndarray, threshold: float
) -> np.ndarray:
    """Return edges that connect all clusters containing similar texts, with at most one edge per text."""
    totals = bags.totals()
    overlap = _intersection_weights(bags, cluster_ids)
    adjacency = (overlap / (totals[:, None] + totals - overlap) >= threshold) & (
        cluster_ids[:, None] != cluster_ids
    )
    roots = np.full(len(cluster_ids), -1)
    for seed in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [seed] if roots[seed] < 0 else []
        while len(frontier):
            roots[frontier] = seed
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    has_edge = (roots >= 0) & (cluster_ids[roots] != cluster_ids)
    return np.unique(
        np.column_stack([cluster_ids[has_edge], cluster_ids[roots[has_edge]]]), axis=0
    )


def _intersection_weights(bags: ShingleBags, cluster_ids: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection weights as a product of (shingle, occurrence) indicator matrices.

    Only entries for texts in different clusters are valid.
    """
    features = splitmix64(np.repeat(bags.shingles, bags.weights)) + _positions_in_runs(
        bags.weights
    )
    order = np.argsort(features)
    text_ids = sizes_to_run_ids(bags.totals())[order]
    starts = run_starts(features[order])
    counts = np.diff(starts, append=len(text_ids))
    is_cross_cluster = np.minimum.reduceat(
        cluster_ids[text_ids], starts
    ) < np.maximum.reduceat(cluster_ids[text_ids], starts)
    starts = starts[is_cross_cluster]
    counts = counts[is_cross_cluster]
    intersection = np.zeros((len(cluster_ids), len(cluster_ids)))
    for batch in iter_chunk_slices(np.ones(len(counts), int), FEATURE_BATCH_SIZE):
        indicators = np.zeros((len(cluster_ids), len(counts[batch])), np.float32)
        indicators[
            text_ids[spans(starts[batch], counts[batch])],
            sizes_to_run_ids(counts[batch]),
        ] = 1
        intersection += indicators @ indicators.T
    return intersection


def _positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each element within its run."""
    return spans(0, sizes).view(np.uint64)
