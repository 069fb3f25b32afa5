"""Nearest-neighbour search by cosine similarity of factor vectors, returning ``id, rank, similar_id, similarity``."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.vectors import SIMILARITY_DECIMALS, is_nonzero
from tastegrid.kernels.selection import ScoringSettings
from tastegrid.models.factor_model import vector_length
from tastegrid.operators.matching import find_top_matches, find_top_matches_tiled
from tastegrid.operators.ranking import get_top_n_per_group
from tastegrid.sources.workspace import materialize


def find_nearest_neighbours(vectors: DataFrame, n: int) -> DataFrame:
    """Find the exact ``n`` nearest neighbours of each nonzero ``id, factors`` row, excluding self-matches."""
    points = _select_nonzero_vectors(vectors)
    scoring = ScoringSettings(
        vector_length(vectors), cosine=True, decimals=SIMILARITY_DECIMALS
    )
    return _rename_match_columns(
        find_top_matches(
            _build_self_pairs(points), points, _to_candidates(points), scoring, n
        )
    )


def find_approx_nearest_neighbours(
    vectors: DataFrame, n: int, n_probes: int
) -> DataFrame:
    """Approximate ``find_nearest_neighbours`` in about O(N^1.5) instead of O(N^2).

    Similarities are exact, but some neighbours may be missed.

    Uses an inverted file (IVF) index with about sqrt(N) sampled points as centroids. Each point is
    assigned to the cell of its nearest centroid and probes the ``n_probes`` nearest cells. Points
    with too few matches fall back to exact search, so every neighbour list has full length.
    """
    points = _select_nonzero_vectors(vectors)
    scoring = ScoringSettings(vector_length(vectors), cosine=True)
    n_points = points.count()
    centroids = points.orderBy(F.xxhash64("id"), "id").limit(math.isqrt(n_points))
    no_exclusions = points.select("id", F.lit(None).cast("bigint").alias("option_id"))
    probes = find_top_matches(
        no_exclusions, points, _to_candidates(centroids), scoring, n_probes
    )
    probes = materialize(probes.selectExpr("id", "rank", "option_id AS pool"))
    cell_assignments = probes.filter("rank = 1")

    # Among duplicate vectors, only those with the smallest ids can appear in a neighbour list.
    fingerprinted = cell_assignments.join(
        points.select("id", F.xxhash64("factors").alias("fingerprint")), "id"
    )
    eligible = materialize(
        get_top_n_per_group(
            fingerprinted, ["pool", "fingerprint"], ["id"], n + 1
        ).select("id", "pool")
    )
    indexed_points = points.join(eligible, "id")
    query_points = points.join(probes.drop("rank"), "id")
    matches = materialize(
        find_top_matches_tiled(
            query_points,
            _to_candidates(indexed_points),
            _build_self_pairs(eligible),
            scoring,
            n,
        )
    )
    fallback_ids = cell_assignments.select("id").join(
        matches.filter(F.col("rank") == min(n, n_points - 1)), "id", "left_anti"
    )
    if not fallback_ids.isEmpty():
        exact_matches = find_top_matches(
            _build_self_pairs(fallback_ids),
            points,
            _to_candidates(indexed_points.drop("pool")),
            scoring,
            n,
        )
        matches = matches.join(fallback_ids, "id", "left_anti").unionByName(
            exact_matches
        )
    return _rename_match_columns(matches)


def _select_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(is_nonzero("factors")).select(
        "id", F.lit(0.0).alias("bias"), "factors"
    )


def _build_self_pairs(points: DataFrame) -> DataFrame:
    return points.selectExpr("id", "id AS option_id")


def _to_candidates(points: DataFrame) -> DataFrame:
    return points.withColumnRenamed("id", "option_id")


def _rename_match_columns(matches: DataFrame) -> DataFrame:
    return matches.toDF("id", "rank", "similar_id", "similarity")
