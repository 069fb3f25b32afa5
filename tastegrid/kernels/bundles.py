"""Dictionary encoding of per-user rating lists (baskets) to reduce shuffle size.

Each basket is replicated to every task that needs it. A *bundle* packs many baskets for the same task
into one row and dictionary-encodes the movie ids and values, so each rating is shuffled as two small integers.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tastegrid.kernels.arrays import (
    column,
    flatten_list_column,
    locate,
    factorize_ids,
    sizes_to_run_ids,
    run_starts,
    spans,
    sizes_to_offsets,
    iter_chunk_slices,
)

BUNDLE_SCHEMA = "size bigint, sizes array<int>, movie_ids array<bigint>, slots binary, levels array<double>, codes binary"
TILE_BUNDLE_SCHEMA = f"block bigint, partner bigint, first_user bigint, {BUNDLE_SCHEMA}"
QUERY_BUNDLE_SCHEMA = f"stripe bigint, user_ids array<bigint>, n_asked array<int>, asked array<bigint>, {BUNDLE_SCHEMA}"


def tile_bundles(
    batches: Iterable[pa.RecordBatch], part_size: int
) -> Iterator[pa.RecordBatch]:
    """For each ``(block, partner)`` pair, bundle the baskets in ``block`` of users with ratings in both blocks.

    Input batches have one ``user_id, movie_ids, values, blocks`` row per user and are processed in chunks
    of about ``part_size`` ratings. Both bundles of a block pair contain the same users in the
    same order, starting with ``first_user``.
    """
    for chunk in _iter_user_chunks(batches, part_size):
        yield from _build_tile_bundles(chunk)


def _iter_user_chunks(
    batches: Iterable[pa.RecordBatch], part_size: int
) -> Iterator[pa.Table]:
    """Rebatch user rows into tables of up to roughly ``part_size`` ratings."""
    buffer, n_buffered = [], 0
    for batch in batches:
        sizes = flatten_list_column(batch, "movie_ids")[1]
        for user_slice in iter_chunk_slices(sizes, part_size):
            if buffer and n_buffered + sizes[user_slice].sum() > part_size:
                yield pa.Table.from_batches(buffer)
                buffer, n_buffered = [], 0
            buffer.append(batch[user_slice])
            n_buffered += sizes[user_slice].sum()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_tile_bundles(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
    blocks, n_rated = flatten_list_column(chunk, "blocks")
    user_ids = np.repeat(column(chunk, "user_id"), n_rated)
    order = np.lexsort((blocks, user_ids))
    user_ids, blocks = user_ids[order], blocks[order]
    movie_ids, values = (
        flatten_list_column(chunk, name)[0][order] for name in ("movie_ids", "values")
    )

    starts, sizes = _find_runs(user_ids, blocks)
    user_offsets, n_baskets = _find_runs(user_ids[starts])
    user_idx = sizes_to_run_ids(n_baskets)
    for block, block_baskets in _group_indices(blocks[starts]):
        replicated_baskets = np.repeat(
            block_baskets, n_baskets[user_idx[block_baskets]]
        )
        partner_baskets = spans(
            user_offsets[user_idx[block_baskets]], n_baskets[user_idx[block_baskets]]
        )
        rows = []
        for partner_block, pair_idx in _group_indices(blocks[starts[partner_baskets]]):
            basket_idx = replicated_baskets[pair_idx]
            header = {
                "block": int(block),
                "partner": int(partner_block),
                "first_user": int(user_ids[starts[basket_idx[0]]]),
            }
            rows.append(
                header
                | _encode_bundle(
                    movie_ids, values, starts[basket_idx], sizes[basket_idx]
                )
            )
        yield pa.RecordBatch.from_pylist(rows)


def question_bundles(raters: pa.Table, questions: pa.Table) -> pa.Table:
    """Build one bundle per ``stripe`` with the queried movie ids (``asked``) and one copy of each querying user's basket.

    ``raters`` must have a ``user_id, movie_ids, values`` row for every ``user_id, asked, stripes`` row in ``questions``.
    """
    raters = raters.sort_by("user_id")
    user_ids = column(raters, "user_id")
    values = flatten_list_column(raters, "values")[0]
    movie_ids, sizes = flatten_list_column(raters, "movie_ids")
    starts, rows = sizes_to_offsets(sizes), []
    query_movie_ids, n_queries = flatten_list_column(questions, "asked")
    query_user_idx = np.repeat(
        locate(user_ids, column(questions, "user_id"))[1], n_queries
    )
    for stripe, query_idx in _group_indices(
        flatten_list_column(questions, "stripes")[0]
    ):
        user_offsets, queries_per_user = _find_runs(query_user_idx[query_idx])
        basket_idx = query_user_idx[query_idx[user_offsets]]
        header = {
            "stripe": int(stripe),
            "user_ids": user_ids[basket_idx].astype(np.int64),
        }
        query_fields = {
            "n_asked": queries_per_user.astype(np.int32),
            "asked": query_movie_ids[query_idx].astype(np.int64),
        }
        rows.append(
            header
            | query_fields
            | _encode_bundle(movie_ids, values, starts[basket_idx], sizes[basket_idx])
        )
    return pa.Table.from_pylist(rows)


def decode_bundles(
    bundles: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Decode bundles into unique movie ids, per-rating movie indices, rating values and basket sizes."""
    movie_ids, movie_idx = factorize_ids(flatten_list_column(bundles, "movie_ids")[0])
    values = flatten_list_column(bundles, "levels")[0][
        _decode_indices(bundles, "codes", "levels")
    ]
    sizes = flatten_list_column(bundles, "sizes")[0].astype(np.int64)
    return (
        movie_ids,
        movie_idx[_decode_indices(bundles, "slots", "movie_ids")],
        values,
        sizes,
    )


def _encode_bundle(
    movies: np.ndarray, values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> dict:
    rating_idx = spans(starts, sizes)
    (movie_ids, movie_codes), (unique_values, value_codes) = factorize_ids(
        movies[rating_idx]
    ), factorize_ids(values[rating_idx])
    return {
        "size": len(rating_idx),
        "sizes": sizes.astype(np.int32),
        "movie_ids": movie_ids.astype(np.int64),
        "slots": _downcast_to_bytes(movie_codes),
        "levels": unique_values,
        "codes": _downcast_to_bytes(value_codes),
    }


def _downcast_to_bytes(codes: np.ndarray) -> bytes:
    return codes.astype(f"<u{np.min_scalar_type(codes.max()).itemsize}").tobytes()


def _decode_indices(
    bundles: pa.Table, codes_col: str, dictionary_col: str
) -> np.ndarray:
    """Decode the binary ``codes_col`` into indices into the flattened ``dictionary_col``."""
    sizes = column(bundles, "size")
    codes = [
        np.frombuffer(blob, f"<u{len(blob) // size}")
        for blob, size in zip(bundles[codes_col].to_pylist(), sizes)
    ]
    return np.concatenate(codes) + np.repeat(
        sizes_to_offsets(flatten_list_column(bundles, dictionary_col)[1]), sizes
    )


def _find_runs(*sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = run_starts(*sorted_keys)
    return starts, np.diff(starts, append=len(sorted_keys[0]))


def _group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return ``(key, indices)`` for each distinct key, in ascending order."""
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return zip(keys[order[starts]], np.split(order, starts[1:]))
