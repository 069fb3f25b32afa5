"""Batched ridge regression, solving one small system per key."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tastegrid.kernels.arrays import (
    column,
    sizes_to_run_ids,
    spans,
    sizes_to_offsets,
    vector_column,
    iter_chunk_slices,
)

PACKED_SCHEMA = "id bigint, equations binary"
SOLUTION_SCHEMA = "id bigint, n_rows bigint, bias double, factors array<double>"

PADDING_STEP = 1.3


@dataclass(frozen=True)
class Penalty:
    """L2 regularisation weights for the bias and factors, each with a constant and a per-observation term.

    ``background`` is a matrix ``B`` that adds ``factors' B factors`` to every key's loss.
    """

    bias: float = 0.0
    factors: float = 0.0
    bias_per_row: float = 0.0
    factors_per_row: float = 0.0
    background: np.ndarray | None = None


@dataclass(frozen=True)
class Equations:
    """Weighted ``[1, features, target]`` rows grouped by id, with ``sizes[i]`` contiguous rows for ``ids[i]``."""

    ids: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray

    @staticmethod
    def of(
        keys: np.ndarray, features: np.ndarray, target: np.ndarray, weight: np.ndarray
    ) -> Equations:
        """Build equations from observations. Equal keys must be contiguous."""
        return Equations.weighted(
            keys, np.column_stack((np.ones(len(keys)), features, target)), weight
        )

    @staticmethod
    def weighted(keys: np.ndarray, rows: np.ndarray, weight: np.ndarray) -> Equations:
        """Build equations from preassembled rows, scaling them in place. Equal keys must be contiguous."""
        rows *= np.sqrt(weight)[:, None]
        return Equations._of_rows(keys, rows)

    @staticmethod
    def merge(*chunks: Equations) -> Equations:
        """Merge chunks of equations into one contiguous run per id, in ascending id order."""
        keys = np.concatenate([np.repeat(chunk.ids, chunk.sizes) for chunk in chunks])
        order = np.argsort(keys, kind="stable")
        return Equations._of_rows(
            keys[order], np.concatenate([chunk.rows for chunk in chunks])[order]
        )

    @staticmethod
    def _of_rows(keys: np.ndarray, rows: np.ndarray) -> Equations:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        return Equations(keys[starts], np.diff(starts, append=len(keys)), rows)

    @staticmethod
    def unpack(batch: pa.RecordBatch, n_features: int) -> Equations:
        blobs = batch.column("equations").to_pylist()
        width = n_features + 2
        rows = np.frombuffer(b"".join(blobs)).reshape(-1, width)
        return Equations(
            column(batch, "id"),
            np.fromiter(map(len, blobs), np.int64) // rows[0].nbytes,
            rows,
        )

    def pack(self) -> pa.RecordBatch:
        """Serialise the equations to one ``PACKED_SCHEMA`` row per id."""
        offsets = np.r_[0, np.cumsum(self.sizes)] * self.rows[0].nbytes
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.rows)),
        ]
        blobs = pa.Array.from_buffers(pa.large_binary(), len(self.ids), buffers).cast(
            pa.binary()
        )
        return pa.record_batch({"id": self.ids.astype(np.int64), "equations": blobs})

    def condensed(self) -> Equations:
        """Compress each id's equations to an equivalent system with no more rows than columns.

        The R factor of a QR decomposition has the same least-squares solution as the original
        rows, so a task emits only a few rows even for an id with a million observations.
        """
        width = self.rows.shape[1]
        sizes = np.minimum(self.sizes, width)
        rows = self.rows[spans(sizes_to_offsets(self.sizes), sizes)]
        starts = sizes_to_offsets(sizes)
        for run_ids, stack in self._stacks(np.flatnonzero(self.sizes > width)):
            rows[spans(starts[run_ids], sizes[run_ids])] = np.linalg.qr(
                stack, mode="r"
            ).reshape(-1, width)
        return Equations(self.ids, sizes, rows)

    def total_weights(self) -> np.ndarray:
        return np.bincount(sizes_to_run_ids(self.sizes), self.rows[:, 0] ** 2)

    def solve(self, penalty: Penalty) -> np.ndarray:
        """Solve the ridge regressions and return one ``[bias, factors]`` row per id."""
        n_unknowns = self.rows.shape[1] - 1
        weights = self.total_weights()
        diagonals = np.repeat(
            (penalty.factors + penalty.factors_per_row * weights)[:, None],
            n_unknowns,
            axis=1,
        )
        diagonals[:, 0] = penalty.bias + penalty.bias_per_row * weights
        solutions = np.empty_like(diagonals)
        for run_ids, stack in self._stacks(np.arange(len(self.ids))):
            solutions[run_ids] = _solve_ridge(
                stack, diagonals[run_ids], penalty.background
            )[..., 0]
        return solutions

    def solution_batch(self, penalty: Penalty) -> pa.RecordBatch:
        """Solve the ridge regressions and return one ``SOLUTION_SCHEMA`` row per id."""
        solutions = self.solve(penalty)
        n_rows = np.rint(self.total_weights()).astype(np.int64)
        return pa.record_batch(
            {
                "id": self.ids,
                "n_rows": n_rows,
                "bias": solutions[:, 0],
                "factors": vector_column(solutions[:, 1:]),
            }
        )

    def _stacks(self, run_ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Bucket runs by size and stack them into zero-padded arrays for batched LAPACK calls."""
        starts = sizes_to_offsets(self.sizes)
        width = self.rows.shape[1]
        bucket_ids = np.floor(np.log(self.sizes[run_ids]) / np.log(PADDING_STEP))
        for bucket_runs in (
            run_ids[bucket_ids == bucket_id] for bucket_id in np.unique(bucket_ids)
        ):
            row_offsets = np.arange(self.sizes[bucket_runs].max())
            for chunk in iter_chunk_slices(
                np.full(len(bucket_runs), max(len(row_offsets), width) * width)
            ):
                stack = self.rows.take(
                    starts[bucket_runs[chunk], None] + row_offsets, axis=0, mode="clip"
                )
                stack[row_offsets >= self.sizes[bucket_runs[chunk], None]] = 0
                yield bucket_runs[chunk], stack


def regroup_by_id(chunks: Iterable[Equations]) -> Iterator[Equations]:
    """Rebatch equations so that no id spans two chunks. The input must be sorted by id."""
    buffer: list[Equations] = []
    for chunk in chunks:
        merged = Equations.merge(*buffer, chunk)
        last_run_start = len(merged.rows) - merged.sizes[-1]
        if last_run_start:
            yield Equations(
                merged.ids[:-1], merged.sizes[:-1], merged.rows[:last_run_start]
            )
        buffer = [
            Equations(
                merged.ids[-1:], merged.sizes[-1:], merged.rows[last_run_start:]
            ).condensed()
        ]
    yield from buffer


def _solve_ridge(
    stack: np.ndarray, diagonal: np.ndarray, penalty_matrix: np.ndarray | None
) -> np.ndarray:
    n_rows = stack.shape[1]
    n_unknowns = diagonal.shape[1]
    if n_rows < n_unknowns and penalty_matrix is None:
        # Use the dual form, which is the smaller system when there are fewer rows than unknowns.
        x, y = stack[..., :-1], stack[..., -1:]
        scaled = x.transpose(0, 2, 1) / diagonal[..., None]
        return scaled @ np.linalg.solve(x @ scaled + np.eye(n_rows), y)
    products = stack.transpose(0, 2, 1) @ stack
    gram = products[:, :-1, :-1]
    moments = products[:, :-1, -1:]
    gram[:, range(n_unknowns), range(n_unknowns)] += diagonal
    if penalty_matrix is not None:
        gram[:, 1:, 1:] += penalty_matrix
    return np.linalg.solve(gram, moments)
