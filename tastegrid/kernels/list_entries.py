"""Vectorized operations on batches of recommendation lists, stored as array columns with one row per user."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tastegrid.kernels.arrays import (
    column,
    flatten_list_column,
    sizes_to_run_ids,
    sizes_to_offsets,
)


def rerank_by_genre_diversity(
    candidates: pa.RecordBatch, n: int, penalty: float
) -> Iterator[pa.RecordBatch]:
    """Yield each user's greedy selection for ranks 1 to ``n``, penalizing candidates that share a genre with it."""
    movie_ids, sizes = flatten_list_column(candidates, "movie_id")
    scores = flatten_list_column(candidates, "predicted_rating")[0]
    genre_bits = flatten_list_column(candidates, "genre_bits")[0]
    user_idx = sizes_to_run_ids(sizes)
    offsets = sizes_to_offsets(sizes)
    adjusted_scores = scores.copy()
    for rank in range(1, n + 1):
        # Candidates are sorted by id, so taking each user's first maximum breaks ties by smallest id.
        max_idx = np.flatnonzero(
            adjusted_scores == np.maximum.reduceat(adjusted_scores, offsets)[user_idx]
        )
        selected_idx = max_idx[np.searchsorted(max_idx, offsets)]
        yield pa.record_batch(
            {
                "user_id": column(candidates, "user_id"),
                "rank": np.full(len(selected_idx), rank, np.int32),
                "movie_id": movie_ids[selected_idx],
                "predicted_rating": scores[selected_idx],
                "adjusted_score": adjusted_scores[selected_idx],
            }
        ).filter(sizes >= rank)
        adjusted_scores -= penalty * (
            (genre_bits & genre_bits[selected_idx][user_idx]) != 0
        )
        adjusted_scores[selected_idx] = -np.inf


def find_most_similar_liked(
    recs: pa.RecordBatch, movie_ids: np.ndarray, factors: np.ndarray
) -> pa.RecordBatch:
    """Return the liked movie with the highest dot product for each recommendation.

    ``movie_ids`` and each ``liked`` array must be sorted.
    """
    rec_ids, n_recs = flatten_list_column(recs, "movie_id")
    liked_ids, n_liked = flatten_list_column(recs, "liked")
    rec_idx = np.searchsorted(movie_ids, rec_ids).clip(max=len(movie_ids) - 1)
    liked_idx = np.searchsorted(movie_ids, liked_ids)
    most_similar_ids = np.zeros(len(rec_ids), np.int64)
    affinity = np.zeros(len(rec_ids))
    rec_offsets = sizes_to_offsets(n_recs)
    liked_offsets = sizes_to_offsets(n_liked)
    for user_idx in np.flatnonzero(n_liked):
        rec_slice = slice(
            rec_offsets[user_idx], rec_offsets[user_idx] + n_recs[user_idx]
        )
        user_liked_idx = liked_idx[
            liked_offsets[user_idx] : liked_offsets[user_idx] + n_liked[user_idx]
        ]
        dot_products = factors[rec_idx[rec_slice]] @ factors[user_liked_idx].T
        most_similar_ids[rec_slice] = movie_ids[
            user_liked_idx[dot_products.argmax(axis=1)]
        ]
        affinity[rec_slice] = dot_products.max(axis=1)
    null_mask = (movie_ids[rec_idx] != rec_ids) | np.repeat(n_liked == 0, n_recs)
    return pa.record_batch(
        {
            "user_id": np.repeat(column(recs, "user_id"), n_recs),
            "rank": flatten_list_column(recs, "rank")[0],
            "movie_id": rec_ids,
            "because_id": pa.array(most_similar_ids, mask=null_mask),
            "affinity": pa.array(affinity, mask=null_mask),
        }
    )
