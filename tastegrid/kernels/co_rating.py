"""Blocked sparse matrix products over per-user rating lists (baskets).

Tasks emit movie pairs in packed rows called *strips* rather than one row per pair. A strip covers one
movie and one block of candidate neighbours, with an array column for each pair attribute.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from tastegrid.kernels.arrays import (
    Rows,
    column,
    flatten_list_column,
    locate,
    factorize_ids,
    radix_argsort,
    sizes_to_run_ids,
    row_numbers_by_key,
    run_starts,
    spans,
    sizes_to_offsets,
    iter_chunk_slices,
)
from tastegrid.kernels.bundles import decode_bundles

STRIP_KEYS = ["movie_id", "block"]
SUMS_SCHEMA = "movie_id bigint, block bigint, similar_id array<bigint>, dot array<double>, n_common array<bigint>"
SIMILARITY_SCHEMA = "movie_id bigint, block bigint, similar_id array<bigint>, n_common array<bigint>, similarity array<double>"


def co_rating_sums(bundles: pa.Table, min_common: int) -> pa.Table:
    """Compute the dot product and co-rating count of movie pairs across two blocks, in both directions.

    ``bundles`` must contain the matching ``tile_bundles`` for both sides of the block pair.
    """
    blocks = column(bundles, "block")
    left_block = blocks.min()
    right_block = blocks.max()
    decoded = {
        block: decode_bundles(bundles.filter(blocks == block).sort_by("first_user"))
        for block in np.unique(blocks)
    }
    left_ids, left_codes, left_values, left_sizes = decoded[left_block]
    right_ids, right_codes, right_values, right_sizes = decoded[right_block]
    dot_products = np.zeros(len(left_ids) * len(right_ids))
    counts = np.zeros(len(dot_products), np.int64)

    movie_order = radix_argsort(left_codes)
    user_idx = sizes_to_run_ids(left_sizes)[movie_order]
    right_starts = sizes_to_offsets(right_sizes)
    for chunk in iter_chunk_slices(right_sizes[user_idx]):
        left_idx = movie_order[chunk]
        sizes = right_sizes[user_idx[chunk]]
        right_idx = spans(right_starts[user_idx[chunk]], sizes)
        offset = left_codes[left_idx[0]] * len(right_ids)
        flat_idx = (
            np.repeat(left_codes[left_idx] * len(right_ids) - offset, sizes)
            + right_codes[right_idx]
        )
        update_slice = slice(offset, offset + flat_idx.max() + 1)
        dot_products[update_slice] += np.bincount(
            flat_idx, np.repeat(left_values[left_idx], sizes) * right_values[right_idx]
        )
        counts[update_slice] += np.bincount(flat_idx)

    is_valid_pair = (counts >= min_common).reshape(len(left_ids), len(right_ids)) & (
        left_ids[:, None] != right_ids
    )

    def build_pairs(
        row: np.ndarray,
        col: np.ndarray,
        movie_ids: np.ndarray,
        block: int,
        similar_ids: np.ndarray,
    ) -> pa.Table:
        flat_idx = row * len(right_ids) + col
        sums = {"dot": dot_products[flat_idx], "n_common": counts[flat_idx]}
        return pa.table(
            {
                "movie_id": movie_ids,
                "block": np.full(len(flat_idx), block),
                "similar_id": similar_ids,
                **sums,
            }
        )

    row, col = np.nonzero(is_valid_pair)
    forward_pairs = build_pairs(row, col, left_ids[row], right_block, right_ids[col])
    if left_block == right_block:
        return forward_pairs
    col, row = np.nonzero(is_valid_pair.T)
    return pa.concat_tables(
        [
            forward_pairs,
            build_pairs(row, col, right_ids[col], left_block, left_ids[row]),
        ]
    )


def add_up(strips: pa.Table) -> Iterator[pa.Table]:
    """Merge the partial ``co_rating_sums`` from all shards, yielding the pairs of a few strips at a time."""
    group_keys = [*STRIP_KEYS, "similar_id"]
    buffer = []
    strips = strips.select([*group_keys, "dot", "n_common"]).combine_chunks()
    order = np.lexsort((column(strips, "block"), column(strips, "movie_id")))
    for chunk in iter_chunk_slices(flatten_list_column(strips, "similar_id")[1][order]):
        pairs = pa.concat_tables([*buffer, _unpack_pairs(strips.take(order[chunk]))])
        sums = pairs.group_by(group_keys, use_threads=False).aggregate(
            [("dot", "sum"), ("n_common", "sum")]
        )
        sums = sums.rename_columns(pairs.column_names).sort_by(
            [(name, "ascending") for name in group_keys]
        )
        last_strip_start = _strip_starts(sums)[-1]
        buffer = [sums[last_strip_start:]]
        yield sums[:last_strip_start]
    yield from buffer


def split_pairs(pairs: pa.Table) -> list[pa.Table]:
    """Split pairs into chunks at strip boundaries. Empty input produces a single empty chunk."""
    bounds = np.append(_strip_starts(pairs), len(pairs))
    return [
        pairs[bounds[chunk.start] : bounds[chunk.stop]]
        for chunk in iter_chunk_slices(np.diff(bounds))
    ] or [pairs]


def similarities(
    sums: pa.Table, norms: pa.Table, min_common: int, n_best: int | None, decimals: int
) -> pa.Table:
    """Return strips of positive cosine similarities for pairs with at least ``min_common`` users in common.

    If ``n_best`` is set, keep only the top ``n_best`` pairs per strip.
    ``norms`` must have a ``movie_ids, norms`` row for every block the movies belong to.
    """
    sums = sums.filter(
        (column(sums, "n_common") >= min_common) & (column(sums, "dot") > 0)
    )
    movie_index = pd.Index(flatten_list_column(norms, "movie_ids")[0])
    norm_values = flatten_list_column(norms, "norms")[0]
    left_norms, right_norms = (
        norm_values[movie_index.get_indexer(column(sums, name))]
        for name in ("movie_id", "similar_id")
    )
    cosines = column(sums, "dot") / (left_norms * right_norms)
    pairs = sums.drop_columns("dot").append_column("similarity", pa.array(cosines))
    if n_best:
        # Each strip is ordered by similar_id and the sort is stable, so ties go to the smaller id.
        strip_ids = sizes_to_run_ids(np.diff(_strip_starts(pairs), append=len(pairs)))
        pairs = pairs.take(
            np.lexsort((-np.rint(cosines * 10.0**decimals), strip_ids))[
                row_numbers_by_key(strip_ids) <= n_best
            ]
        )
    return pack_pairs(pairs)


def pack_pairs(pairs: pa.Table) -> pa.Table:
    """Pack pairs into one strip per ``(movie_id, block)``. Rows with the same key must be contiguous."""
    starts = _strip_starts(pairs)
    offsets = np.append(starts, len(pairs))
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, column(pairs, name))
        for name in pairs.column_names[len(STRIP_KEYS) :]
    }
    return pa.table(
        {name: column(pairs, name)[starts] for name in STRIP_KEYS} | list_columns
    )


def neighbour_means(
    bundles: pa.Table, strips: pa.Table, max_neighbours: int, decimals: int
) -> pa.Table:
    """Compute the similarity-weighted mean of a user's values over each queried movie's nearest rated neighbours.

    ``bundles`` contains ``question_bundles`` output, and ``strips`` the similarities for the same stripe.
    Returns one row per query, with a null mean if it has no neighbours.
    """
    query_movie_ids = flatten_list_column(bundles, "asked")[0]
    pairs = _unpack_pairs(strips.select([*STRIP_KEYS, "similar_id", "similarity"]))
    totals = (
        _aggregate_neighbours(bundles, pairs, max_neighbours, decimals)
        if len(pairs)
        else np.zeros((3, len(query_movie_ids)))
    )
    n_neighbours, weight_sums, value_sums = totals
    no_neighbours = n_neighbours == 0
    return pa.table(
        {
            "user_id": np.repeat(
                flatten_list_column(bundles, "user_ids")[0],
                flatten_list_column(bundles, "n_asked")[0],
            ),
            "movie_id": query_movie_ids,
            "n_neighbours": n_neighbours.astype(np.int32),
            "neighbour_mean": pa.array(
                value_sums / np.where(no_neighbours, 1, weight_sums), mask=no_neighbours
            ),
        }
    )


def _aggregate_neighbours(
    bundles: pa.Table, pairs: pa.Table, max_neighbours: int, decimals: int
) -> np.ndarray:
    """Return the neighbour count, sum of weights and weighted sum of values for each query."""
    # Rank pairs by similarity up front so a single integer sort can order the neighbours.
    target_ids, row = factorize_ids(column(pairs, "movie_id"))
    neighbour_ids, col = factorize_ids(column(pairs, "similar_id"))
    rank_order = np.lexsort(
        (col, -np.rint(column(pairs, "similarity") * 10.0**decimals))
    )
    weights = column(pairs, "similarity")[rank_order]
    rank_matrix = np.full((len(target_ids), len(neighbour_ids) + 1), -1, np.int32)
    rank_matrix[row[rank_order], col[rank_order]] = np.arange(len(weights))

    rated_ids, rated_codes, values, basket_sizes = decode_bundles(bundles)
    is_neighbour, matched_cols = locate(neighbour_ids, rated_ids)
    col_by_movie = np.full(len(rated_ids), len(neighbour_ids))
    col_by_movie[is_neighbour] = matched_cols
    col_by_rating = col_by_movie[rated_codes]
    has_target, target_rows = locate(
        target_ids, flatten_list_column(bundles, "asked")[0]
    )
    query_user_idx = sizes_to_run_ids(flatten_list_column(bundles, "n_asked")[0])[
        has_target
    ]
    starts = sizes_to_offsets(basket_sizes)[query_user_idx]
    sizes = basket_sizes[query_user_idx]

    totals = np.zeros((3, len(has_target)))
    output_idx = np.flatnonzero(has_target)
    for chunk in iter_chunk_slices(sizes):
        query_idx, rating_idx = sizes_to_run_ids(sizes[chunk]), spans(
            starts[chunk], sizes[chunk]
        )
        ranks = rank_matrix[target_rows[chunk][query_idx], col_by_rating[rating_idx]]
        valid_idx = np.flatnonzero(ranks >= 0)
        sorted_idx = valid_idx[
            np.argsort(query_idx[valid_idx] * len(weights) + ranks[valid_idx])
        ]
        top_idx = sorted_idx[
            row_numbers_by_key(query_idx[sorted_idx]) <= max_neighbours
        ]
        terms = (
            None,
            weights[ranks[top_idx]],
            weights[ranks[top_idx]] * values[rating_idx[top_idx]],
        )
        totals[:, output_idx[chunk]] = [
            np.bincount(query_idx[top_idx], term, len(sizes[chunk])) for term in terms
        ]
    return totals


def _strip_starts(pairs: pa.Table) -> np.ndarray:
    return run_starts(*(column(pairs, name) for name in STRIP_KEYS))


def _unpack_pairs(strips: Rows) -> pa.Table:
    strip_ids = sizes_to_run_ids(flatten_list_column(strips, "similar_id")[1])
    pair_columns = {
        name: flatten_list_column(strips, name)[0]
        for name in strips.column_names[len(STRIP_KEYS) :]
    }
    return pa.table(
        {name: column(strips, name)[strip_ids] for name in STRIP_KEYS} | pair_columns
    )
