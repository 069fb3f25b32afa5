"""Helpers for Arrow/NumPy conversion and for indexing contiguous runs of rows."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

Rows = pa.RecordBatch | pa.Table

# Maximum number of elements in a kernel's temporary array; small enough to fit in the CPU cache.
MAX_CHUNK_CELLS = 1 << 19


def column(table: Rows, name: str) -> np.ndarray:
    """Convert a scalar column to a NumPy array. Nulls become NaN."""
    return _get_contiguous_column(table, name).to_numpy(zero_copy_only=False)


def flatten_list_column(table: Rows, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened elements and the size of each list. Null lists are treated as empty."""
    list_array = _get_contiguous_column(table, name)
    sizes = list_array.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return list_array.flatten().to_numpy(zero_copy_only=False), sizes


def to_matrix(table: Rows, name: str, width: int) -> np.ndarray:
    """Convert a vector column to a matrix. Null vectors become rows of zeros."""
    elements, sizes = flatten_list_column(table, name)
    matrix = np.zeros((len(sizes), width))
    if len(elements):
        matrix[sizes > 0] = elements.reshape(-1, width)
    return matrix


def vector_column(vectors: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one list per row."""
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    return pa.ListArray.from_arrays(offsets, vectors.ravel())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run (the exclusive prefix sum of ``sizes``)."""
    return np.cumsum(sizes) - sizes


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` of all runs."""
    return np.arange(sizes.sum()) + np.repeat(starts - sizes_to_offsets(sizes), sizes)


def run_starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    key_changed = np.logical_or.reduce([keys[1:] != keys[:-1] for keys in sorted_keys])
    return np.flatnonzero(np.append(len(sorted_keys[0]) > 0, key_changed))


def row_numbers_by_key(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's 1-based row number within its key."""
    return np.arange(1, len(sorted_keys) + 1) - np.searchsorted(
        sorted_keys, sorted_keys
    )


def factorize_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ids and each element's index into them."""
    codes, unique_ids = pd.factorize(ids, sort=True)
    return unique_ids, codes


def radix_argsort(values: np.ndarray) -> np.ndarray:
    """Return the stable argsort of small non-negative integers, downcasting so NumPy can use radix sort."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def locate(
    sorted_ids: np.ndarray, lookup_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``lookup_ids`` found in ``sorted_ids`` and the index of each match in ``sorted_ids``."""
    indices = np.searchsorted(sorted_ids, lookup_ids).clip(max=len(sorted_ids) - 1)
    found = sorted_ids[indices] == lookup_ids
    return found, indices[found]


def iter_chunk_slices(
    cell_counts: np.ndarray, chunk_size: int = MAX_CHUNK_CELLS
) -> Iterator[slice]:
    """Yield consecutive slices of items whose ``cell_counts`` sum to roughly ``chunk_size``."""
    starts = np.unique(sizes_to_offsets(cell_counts) // chunk_size, return_index=True)[
        1
    ]
    yield from map(slice, starts, [*starts[1:], len(cell_counts)])


def _get_contiguous_column(table: Rows, name: str) -> pa.Array:
    values = table.column(name)
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
