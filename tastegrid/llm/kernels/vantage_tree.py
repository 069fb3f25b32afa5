"""A vantage-point tree (Yianilos, 1993) for batched nearest-neighbour search by cosine similarity.

The metric is the chord distance ``sqrt(2 - 2 * cosine)``, which satisfies the triangle inequality.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tastegrid.kernels.arrays import row_numbers_by_key, iter_chunk_slices

# Tolerances for matrix product rounding error, in cosine similarity and in chord distance.
COSINE_SLACK, CHORD_SLACK = 1e-12, 1e-5


@dataclass(frozen=True)
class Vectors:
    """Non-zero vectors with their ids and L2 norms."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @staticmethod
    def of(ids: np.ndarray, values: np.ndarray) -> Vectors:
        # Scaling by a power of two preserves cosine similarity and keeps the squares from overflowing.
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return Vectors(ids, values, np.sqrt((values * values).sum(axis=1)))

    def __getitem__(self, rows: np.ndarray) -> Vectors:
        return Vectors(self.ids[rows], self.values[rows], self.norms[rows])

    def cosines(self, others: Vectors) -> np.ndarray:
        """Compute the cosine similarity matrix. Rounding error may depend on a pair's position in the matrix."""
        return self.values @ others.values.T / self.norms[:, None] / others.norms

    def paired_cosines(self, others: Vectors) -> np.ndarray:
        """Compute row-wise cosine similarities. Identical pairs always produce identical values."""
        return (self.values * others.values).sum(axis=1) / (self.norms * others.norms)

    def chords(self, vantage: Vectors) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * self.cosines(vantage)[:, 0], 0))

    def first_copies(self, n: int) -> Vectors:
        """Keep the ``n`` smallest ids in each group of duplicate vectors, since ties are broken by smallest id."""
        as_bytes = (
            np.ascontiguousarray(self.values).view(f"V{self.values[0].nbytes}").ravel()
        )
        group_ids = np.unique(as_bytes, return_inverse=True)[1]
        order = np.lexsort((self.ids, group_ids))
        return self[order[row_numbers_by_key(group_ids[order]) <= n]]


@dataclass(frozen=True)
class VantageNode:
    """An internal node that splits vectors into those within ``radius`` of the vantage point and those outside."""

    vantage: Vectors
    radius: float
    inner: VantageNode | Vectors
    outer: VantageNode | Vectors


def build_tree(vectors: Vectors, leaf_size: int) -> VantageNode | Vectors:
    """Build a tree by recursively splitting at the median distance from an outlying vantage point.

    Leaves hold at most ``leaf_size`` vectors, so each can be scored with one matrix product.
    """
    if len(vectors.ids) <= leaf_size:
        return vectors
    vantage = vectors[[vectors.chords(vectors[[0]]).argmax()]]
    distances = vectors.chords(vantage)
    inner, outer = np.array_split(np.argsort(distances, kind="stable"), 2)
    return VantageNode(
        vantage,
        distances[inner[-1]],
        *(build_tree(vectors[half], leaf_size) for half in (inner, outer)),
    )


class KnnSearch:
    """A batched k-nearest-neighbour search over a vantage-point tree.

    ``ids`` and ``scores`` hold the top ``k`` results for each query, best first. Unfilled entries score ``-inf``.

    Each query first searches the leaf it falls into. It then crosses a split only if its distance to the
    boundary, times ``relaxation``, is at most the distance to its current k-th neighbour. With a
    ``relaxation`` of 1, the triangle inequality guarantees exact results.
    """

    def __init__(
        self, tree: VantageNode | Vectors, queries: Vectors, k: int, relaxation: float
    ) -> None:
        self._queries = queries
        self._k = k
        self._relaxation = relaxation
        self.ids = np.zeros((len(queries.ids), k), np.int64)
        self.scores = np.full(self.ids.shape, -np.inf)
        self.n_compared = 0
        query_rows = np.arange(len(queries.ids))
        self._homes = np.empty_like(query_rows)
        self._visit_home(tree, query_rows)
        self._visit_rest(tree, query_rows)

    def _visit_home(self, node: VantageNode | Vectors, query_rows: np.ndarray) -> None:
        if isinstance(node, Vectors):
            self._homes[query_rows] = node.ids[0]
            self._compare(node, query_rows)
        elif len(query_rows):
            is_inside = self._queries[query_rows].chords(node.vantage) <= node.radius
            self._visit_home(node.inner, query_rows[is_inside])
            self._visit_home(node.outer, query_rows[~is_inside])

    def _visit_rest(self, node: VantageNode | Vectors, query_rows: np.ndarray) -> None:
        if isinstance(node, Vectors):
            self._compare(node, query_rows[self._homes[query_rows] != node.ids[0]])
        elif len(query_rows):
            signed_distance = (
                self._queries[query_rows].chords(node.vantage) - node.radius
            )
            for child, lower_bound in (
                (node.inner, signed_distance),
                (node.outer, -signed_distance),
            ):
                search_radius = np.sqrt(
                    np.maximum(2 - 2 * self.scores[query_rows, -1], 0)
                )
                self._visit_rest(
                    child,
                    query_rows[
                        (lower_bound - CHORD_SLACK) * self._relaxation <= search_radius
                    ],
                )

    def _compare(self, leaf: Vectors, query_rows: np.ndarray) -> None:
        queries = self._queries[query_rows]
        is_not_self = queries.ids[:, None] != leaf.ids
        approx_scores = np.where(is_not_self, queries.cosines(leaf), -np.inf)
        self.n_compared += approx_scores.size
        kth_scores = np.partition(
            np.hstack([approx_scores, self.scores[query_rows]]), -self._k
        )[:, -self._k, None]
        rows, leaf_rows = np.nonzero(
            is_not_self & (approx_scores >= kth_scores - COSINE_SLACK)
        )
        batches = iter_chunk_slices(np.full(len(rows), leaf.values.shape[1]))
        exact_scores = [
            queries[rows[batch]].paired_cosines(leaf[leaf_rows[batch]])
            for batch in batches
        ]

        updated_rows = query_rows[np.unique(rows)]
        query_keys = np.concatenate(
            [query_rows[rows], np.repeat(updated_rows, self._k)]
        )
        ids = np.concatenate([leaf.ids[leaf_rows], self.ids[updated_rows].ravel()])
        scores = np.concatenate([*exact_scores, self.scores[updated_rows].ravel()])
        order = np.lexsort((ids, -scores, query_keys))
        top_k = order[row_numbers_by_key(query_keys[order]) <= self._k].reshape(
            -1, self._k
        )
        self.ids[updated_rows], self.scores[updated_rows] = ids[top_k], scores[top_k]
