"""Top-k search over one block of candidates for a batch of queries."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tastegrid.kernels.arrays import (
    MAX_CHUNK_CELLS,
    Rows,
    column,
    flatten_list_column,
    locate,
    to_matrix,
    sizes_to_run_ids,
    row_numbers_by_key,
    iter_chunk_slices,
)

SHORTLIST_FRACTION = 1 / 8
MIN_QUERIES_PER_MATMUL = 32
SCORE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ScoringSettings:
    """Scoring parameters: score = ``offset`` + both biases + the dot product, clamped to ``bounds``.

    If ``cosine`` is set, vectors are L2-normalized first. If ``decimals`` is set, scores that are equal
    after rounding to that many places are treated as ties.
    """

    width: int
    offset: float = 0.0
    bounds: tuple[float, float] = (-np.inf, np.inf)
    cosine: bool = False
    decimals: int | None = None


@dataclass(frozen=True)
class Vectors:
    """Query or candidate vectors as NumPy arrays, with missing biases and factors filled with zeros."""

    ids: np.ndarray
    bias: np.ndarray
    factors: np.ndarray

    @staticmethod
    def of(rows: Rows, id_column: str, scoring: ScoringSettings) -> Vectors:
        factors = to_matrix(rows, "factors", scoring.width)
        if scoring.cosine:
            factors /= np.linalg.norm(factors, axis=1, keepdims=True)
        return Vectors(
            column(rows, id_column), np.nan_to_num(column(rows, "bias")), factors
        )

    def take(self, indices: np.ndarray) -> Vectors:
        return Vectors(self.ids[indices], self.bias[indices], self.factors[indices])


class CandidateBlock:
    """A non-empty block of ``option_id, bias, factors`` rows, prepared for top-k search.

    Candidates with a large bias or norm form a shortlist, which is searched first. A query's result
    is final if its k-th score exceeds an upper bound on the other candidates or, failing that, their
    exact maximum score. Only the remaining queries are ranked against the full block.
    """

    def __init__(self, rows: Rows, scoring: ScoringSettings) -> None:
        self._scoring = scoring
        self._all = Vectors.of(rows.sort_by("option_id"), "option_id", scoring)
        bias = self._all.bias
        norms = np.linalg.norm(self._all.factors, axis=1)
        priority_order = np.argsort(-(bias + norms * norms.mean()), kind="stable")
        shortlist, rest = np.split(
            priority_order,
            [0 if scoring.cosine else int(len(bias) * SHORTLIST_FRACTION)],
        )
        self._shortlist = self._all.take(np.sort(shortlist))
        self._rest = self._all.take(rest)

        # The upper bound depends only on the remaining candidates' Pareto frontier of bias and norm.
        rest = rest[np.lexsort((-bias[rest], -norms[rest]))]
        frontier = rest[
            np.unique(np.maximum.accumulate(bias[rest]), return_index=True)[1]
        ]
        self._bound_bias = bias[frontier]
        self._bound_reach = norms[frontier]

    def search(self, queries: Rows) -> Iterator[pa.RecordBatch]:
        """Yield ``id, rank, option_id, score`` matches for query rows of ``id, bias, factors, depth, seen``."""
        pending = queries.sort_by("depth")
        if len(self._shortlist.ids) and len(pending):
            final_masks = []
            for batch in self._parts(pending, self._shortlist):
                vectors = Vectors.of(batch, "id", self._scoring)
                query_idx, matches = self._best(batch, vectors, self._shortlist)
                final_masks.append(self._is_final(batch, vectors, query_idx, matches))
                yield matches.filter(final_masks[-1][query_idx])
            pending = pending.filter(~np.concatenate(final_masks))
        for batch in self._parts(pending, self._all):
            yield self._best(batch, Vectors.of(batch, "id", self._scoring), self._all)[
                1
            ]

    @staticmethod
    def _parts(queries: Rows, candidates: Vectors) -> Iterator[Rows]:
        batch_size = max(MIN_QUERIES_PER_MATMUL, MAX_CHUNK_CELLS // len(candidates.ids))
        return (
            queries.slice(start, batch_size)
            for start in range(0, len(queries), batch_size)
        )

    def _best(
        self, batch: Rows, queries: Vectors, candidates: Vectors
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        scoring = self._scoring
        top_k = column(batch, "depth")
        scores = queries.factors @ candidates.factors.T
        scores += candidates.bias
        scores += (scoring.offset + queries.bias)[:, None]
        np.clip(scores, *scoring.bounds, out=scores)

        seen_ids, seen_sizes = flatten_list_column(batch, "seen")
        found, seen_idx = locate(candidates.ids, seen_ids)
        scores[sizes_to_run_ids(seen_sizes)[found], seen_idx] = -np.inf

        sort_keys = (
            scores
            if scoring.decimals is None
            else np.rint(scores * 10.0**scoring.decimals)
        )
        kth = max(len(candidates.ids) - top_k.max(), 0)
        threshold = np.partition(sort_keys, kth, axis=1)[:, kth].clip(
            min=np.finfo(float).min
        )
        query_idx, candidate_idx = np.divmod(
            np.flatnonzero(sort_keys >= threshold[:, None]), len(candidates.ids)
        )
        # Candidates are sorted by id and the sort is stable, so ties are broken by smallest id.
        candidate_idx = candidate_idx[
            np.lexsort((-sort_keys[query_idx, candidate_idx], query_idx))
        ]
        rank = row_numbers_by_key(query_idx)
        query_idx, candidate_idx, rank = (
            array[rank <= top_k[query_idx]]
            for array in (query_idx, candidate_idx, rank)
        )
        matches = [
            queries.ids[query_idx],
            rank.astype(np.int32),
            candidates.ids[candidate_idx],
            scores[query_idx, candidate_idx],
        ]
        return query_idx, pa.record_batch(
            matches, names=["id", "rank", "option_id", "score"]
        )

    def _is_final(
        self,
        batch: Rows,
        queries: Vectors,
        query_idx: np.ndarray,
        matches: pa.RecordBatch,
    ) -> np.ndarray:
        is_kth = column(matches, "rank") == column(batch, "depth")[query_idx]
        kth_score = np.full(len(batch), -np.inf)
        kth_score[query_idx[is_kth]] = column(matches, "score")[is_kth]

        def exceeds_bound(candidate_terms: np.ndarray) -> np.ndarray:
            upper_bound = (
                self._scoring.offset + queries.bias + candidate_terms + SCORE_TOLERANCE
            )
            return kth_score > upper_bound.clip(*self._scoring.bounds)

        norms = np.linalg.norm(queries.factors, axis=1)
        rest_bound = (np.outer(norms, self._bound_reach) + self._bound_bias).max(axis=1)
        pending = np.flatnonzero(~exceeds_bound(rest_bound))
        for indices in (
            pending[chunk]
            for chunk in iter_chunk_slices(np.full(len(pending), len(self._rest.ids)))
        ):
            dot_products = queries.factors[indices] @ self._rest.factors.T
            rest_bound[indices] = np.add(
                dot_products, self._rest.bias, out=dot_products
            ).max(axis=1)
        return exceeds_bound(rest_bound)
