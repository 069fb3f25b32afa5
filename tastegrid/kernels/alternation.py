"""Per-task computation of an alternating least squares (ALS) step, given all movie factors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tastegrid.kernels.arrays import (
    column,
    flatten_list_column,
    to_matrix,
    radix_argsort,
    sizes_to_run_ids,
    iter_chunk_slices,
)
from tastegrid.kernels.least_squares import Equations, Penalty

UserRatingBatches = Iterable[pa.RecordBatch]

# Large enough to force the bias to zero.
ZERO_BIAS_PENALTY = 1e30

EQUATION_CELLS_PER_PORTION = 1 << 23


@dataclass(frozen=True)
class Objective:
    """ALS loss parameters. A nonzero ``unrated_weight`` shrinks every user-movie score toward 0 and disables biases."""

    n_factors: int
    mean: float
    regularisation: float
    bias_damping: float
    unrated_weight: float

    def penalty(self, fixed_gram: np.ndarray | None = None) -> Penalty:
        if not self.unrated_weight:
            return Penalty(bias=self.bias_damping, factors_per_row=self.regularisation)
        background = None if fixed_gram is None else self.unrated_weight * fixed_gram
        return Penalty(
            bias=ZERO_BIAS_PENALTY,
            factors_per_row=self.regularisation,
            background=background,
        )


class _RatingChunk:
    """Builds user or movie equations from ``user_id`` rows with ``movie_id, rating, weight`` arrays."""

    def __init__(self, batch: pa.RecordBatch, movie_ids: pd.Index, mean: float) -> None:
        self._movie_ids, sizes = flatten_list_column(batch, "movie_id")
        self._movie_slots = movie_ids.get_indexer(self._movie_ids)
        self._user_slots = sizes_to_run_ids(sizes)
        self._user_ids = column(batch, "user_id")[self._user_slots]
        self._target = flatten_list_column(batch, "rating")[0] - mean
        self._weight = flatten_list_column(batch, "weight")[0]

    def of_users(self, movies: np.ndarray) -> Equations:
        return self._against(movies, self._movie_slots, self._user_ids, slice(None))

    def of_movies(self, users: np.ndarray) -> Equations:
        return self._against(
            users, self._user_slots, self._movie_ids, radix_argsort(self._movie_slots)
        )

    def _against(
        self,
        fixed_params: np.ndarray,
        indices: np.ndarray,
        keys: np.ndarray,
        order: np.ndarray | slice,
    ) -> Equations:
        """Build equations from ``fixed_params``, which has one ``[bias, factors]`` row per fixed user or movie."""
        rows = np.column_stack(
            (np.ones(len(fixed_params)), fixed_params[:, 1:], -fixed_params[:, 0])
        ).take(indices[order], axis=0)
        rows[:, -1] += self._target[order]
        return Equations.weighted(keys[order], rows, self._weight[order])


def filter_ratings_by_period(
    batches: UserRatingBatches, last_period: int | None
) -> Iterator[pa.RecordBatch]:
    """Keep ratings with ``period <= last_period`` and drop users left with none. ``None`` disables the filter."""
    if last_period is None:
        yield from batches
        return
    for batch in batches:
        periods, sizes = flatten_list_column(batch, "period")
        in_range = periods <= last_period
        if in_range.any():
            sizes = np.bincount(sizes_to_run_ids(sizes)[in_range], minlength=len(sizes))
            offsets = np.r_[0, np.cumsum(sizes[sizes > 0])].astype(np.int32)
            list_columns = {
                name: pa.ListArray.from_arrays(
                    offsets, flatten_list_column(batch, name)[0][in_range]
                )
                for name in ("movie_id", "rating", "weight")
            }
            yield pa.record_batch(
                {"user_id": column(batch, "user_id")[sizes > 0], **list_columns}
            )


def solve_user_factors(
    batches: UserRatingBatches, movies: pa.Table, objective: Objective
) -> Iterator[pa.RecordBatch]:
    """Solve for each user's bias and factors with the movie factors held fixed."""
    movie_params, penalty = _prepare_fixed_factors(movies, objective)
    return (
        chunk.of_users(movie_params).solution_batch(penalty)
        for chunk in _iter_rating_chunks(batches, movies, objective)
    )


def build_movie_equations(
    batches: UserRatingBatches, movies: pa.Table, objective: Objective
) -> Iterator[Equations]:
    """Fit user factors and yield QR-compressed movie equations, flushing the buffer at its size threshold."""
    buffer = []
    for equations in _build_raw_equations(batches, movies, objective):
        buffer = [Equations.merge(*buffer, equations.condensed()).condensed()]
        if buffer[0].rows.size >= EQUATION_CELLS_PER_PORTION:
            yield buffer.pop()
    yield from buffer


def _build_raw_equations(
    batches: UserRatingBatches, movies: pa.Table, objective: Objective
) -> Iterator[Equations]:
    movie_params, penalty = _prepare_fixed_factors(movies, objective)
    user_r_factor = np.empty((0, objective.n_factors))
    for chunk in _iter_rating_chunks(batches, movies, objective):
        user_params = chunk.of_users(movie_params).solve(penalty)
        yield chunk.of_movies(user_params)
        if objective.unrated_weight:
            user_r_factor = np.linalg.qr(
                np.vstack((user_r_factor, user_params[:, 1:])), mode="r"
            )
    if len(user_r_factor):
        # Shrinking these users' scores toward 0 adds the same few penalty rows to every movie.
        penalty_rows = np.pad(
            np.sqrt(objective.unrated_weight) * user_r_factor, ((0, 0), (1, 1))
        )
        for chunk_slice in iter_chunk_slices(
            np.full(len(movies), penalty_rows.size), EQUATION_CELLS_PER_PORTION
        ):
            ids = column(movies, "id")[chunk_slice]
            yield Equations(
                ids,
                np.full(len(ids), len(penalty_rows)),
                np.tile(penalty_rows, (len(ids), 1)),
            )


def _prepare_fixed_factors(
    movies: pa.Table, objective: Objective
) -> tuple[np.ndarray, Penalty]:
    factors = to_matrix(movies, "factors", objective.n_factors)
    return np.column_stack((column(movies, "bias"), factors)), objective.penalty(
        factors.T @ factors
    )


def _iter_rating_chunks(
    batches: UserRatingBatches, movies: pa.Table, objective: Objective
) -> Iterator[_RatingChunk]:
    """Split batches into chunks sized by factor count and ratings per user, to keep equation matrices small."""
    movie_ids = pd.Index(column(movies, "id"))
    for batch in batches:
        cell_counts = flatten_list_column(batch, "movie_id")[1] * (
            objective.n_factors + 2
        )
        for chunk_slice in iter_chunk_slices(cell_counts, EQUATION_CELLS_PER_PORTION):
            yield _RatingChunk(batch[chunk_slice], movie_ids, objective.mean)
