"""Top-k search by dot product plus bias, used for recommendations and similarity lists.

Each query (``id``, in ``seekers``) is matched to its top candidates (``option_id``, in ``options``).
Pairs are scored by matrix multiplication within tasks and only the top matches are emitted, so the
full cross join is never shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.hashing import bucket_of, explode_bucket_ids
from tastegrid.kernels.arrays import column
from tastegrid.kernels.selection import CandidateBlock, ScoringSettings
from tastegrid.limits import Limits
from tastegrid.operators.joins import collect_if_small, join_lookup
from tastegrid.operators.partitioning import (
    apply_to_tiles,
    repartition_evenly,
    estimate_task_count,
)
from tastegrid.operators.ranking import validate_top_n, get_top_n_per_group
from tastegrid.session import run_concurrently, parallelism
from tastegrid.sources.workspace import materialize

MATCH_SCHEMA = "id bigint, rank int, option_id bigint, score double"


def find_top_matches(
    history: DataFrame,
    vectors: DataFrame,
    options: DataFrame,
    scoring: ScoringSettings,
    depth: int,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Return each query's top ``depth`` candidates as ``id, rank, option_id, score``; ties go to the smaller id.

    Candidates are broadcast if they fit the broadcast limit; otherwise the search is tiled.

    Args:
        history: ``id, option_id`` pairs to exclude. Its distinct ids define the queries.
        vectors: Query vectors as ``id, bias, factors``. Missing vectors are treated as zeros.
        options: Candidates as ``option_id, bias, factors`` and optionally ``pool``. Null parameters count as zeros.
        scoring: Settings for scoring a query-candidate pair.
        depth: Number of matches per query.
        orders: Restricts the queries to its ``id`` values. Optional ``depth`` and ``pool`` columns
            set each query's number of matches and the candidate pool to search.
    """
    validate_top_n(depth)
    spark = options.sparkSession
    collected_candidates = collect_if_small(
        _add_missing_columns(options, pool=0),
        Limits.of(spark).broadcast_rows(scoring.width),
    )
    if collected_candidates is None:
        options = materialize(options)
        candidate_ids = join_lookup(
            history,
            options.selectExpr("option_id", "option_id AS offered"),
            "option_id",
            "left",
        )
        queries = _build_queries(history.select("id").distinct(), vectors, orders)
        return find_top_matches_tiled(
            queries,
            options,
            candidate_ids.selectExpr("id", "offered AS option_id"),
            scoring,
            depth,
        )

    # Collect only candidate ids, which bounds each query's exclusion set regardless of history size.
    candidate_ids = spark.createDataFrame(
        pa.table({"offered": collected_candidates["option_id"].unique()})
    )
    exclusions = (
        history.join(
            F.broadcast(candidate_ids), F.col("option_id") == F.col("offered"), "left"
        )
        .groupBy("id")
        .agg(F.collect_set("offered").alias("seen"))
    )
    broadcast_candidates = spark.sparkContext.broadcast(collected_candidates)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pools = column(broadcast_candidates.value, "pool")
        blocks = {
            pool: CandidateBlock(
                broadcast_candidates.value.filter(pools == pool), scoring
            )
            for pool in np.unique(pools)
        }
        for batch in batches:
            for pool, block in blocks.items():
                yield from block.search(batch.filter(column(batch, "pool") == pool))

    # A single shuffle of the vectors both partitions them for the join and distributes queries across all cores.
    partitioned_vectors = vectors.repartition(estimate_task_count(vectors), "id").hint(
        "merge"
    )
    return _add_missing_columns(
        _build_queries(exclusions, partitioned_vectors, orders), depth=depth, pool=0
    ).mapInArrow(search_batches, MATCH_SCHEMA)


def find_top_matches_tiled(
    seekers: DataFrame,
    options: DataFrame,
    history: DataFrame,
    scoring: ScoringSettings,
    depth: int,
) -> DataFrame:
    """Compute the same result as ``find_top_matches`` for any number of candidates.

    Within each pool, queries and candidates are hash-partitioned into blocks of bounded size. Each
    pair of blocks forms a tile that yields partial top-k results, which a window merges per query.

    Args:
        seekers: Queries as ``id, bias, factors`` and optionally ``depth``; with pools, one row per ``pool`` to search.
        options: Candidates as ``option_id, bias, factors`` and optionally ``pool``.
        history: ``id, option_id`` pairs to exclude. Each ``option_id`` must be in ``options`` or null.
        scoring: Settings for scoring a query-candidate pair.
        depth: Number of matches per query.
    """
    validate_top_n(depth)
    query_depths = (
        seekers.select("id", "depth").distinct() if "depth" in seekers.columns else None
    )
    assign_grid = (
        _assign_pool_grids if "pool" in options.columns else _assign_global_grid
    )
    seekers, options, history = assign_grid(
        _add_missing_columns(seekers, depth=depth), options, history
    )

    n_rows, n_cols = F.col("n_rows"), F.col("n_cols")
    row_bucket = bucket_of(n_rows, "id")
    col_bucket = bucket_of(n_cols, "option_id")
    exclusions = history.groupBy("id", "pool", col_bucket.alias("col")).agg(
        F.collect_set("option_id").alias("seen")
    )
    query_tiles = seekers.withColumns(
        {"row": row_bucket, "col": explode_bucket_ids(n_cols)}
    )
    query_tiles = query_tiles.join(exclusions, ["id", "pool", "col"], "left")
    candidate_tiles = options.withColumns(
        {"row": explode_bucket_ids(n_rows), "col": col_bucket}
    )

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            CandidateBlock(tile_candidates, scoring).search(tile_queries)
        )

    tile_id = F.expr("hash(pool) + row * n_cols + col")
    tile_matches = apply_to_tiles(
        query_tiles,
        candidate_tiles,
        tile_id,
        search_tile,
        MATCH_SCHEMA,
        within=["pool"],
    )
    sort_key = (
        F.col("score")
        if scoring.decimals is None
        else F.rint(F.col("score") * 10.0**scoring.decimals)
    )
    if query_depths is not None:
        depth = query_depths.agg(F.max("depth")).first()[0] or depth
    top_matches = get_top_n_per_group(
        tile_matches, ["id"], [sort_key.desc(), "option_id"], depth
    )
    if query_depths is not None:
        top_matches = top_matches.join(query_depths, "id").filter("rank <= depth")
    return top_matches.select("id", "rank", "option_id", "score")


def _assign_global_grid(
    seekers: DataFrame, options: DataFrame, history: DataFrame
) -> list[DataFrame]:
    """Add a constant ``pool``, ``n_rows`` (query block count) and ``n_cols`` (candidate block count) to each input."""
    spark = options.sparkSession
    n_queries, n_candidates = run_concurrently(spark, [seekers.count, options.count])
    block_size = Limits.of(spark).vectors_per_block
    n_cols = max(1, math.ceil(n_candidates / block_size))
    n_rows = max(1, math.ceil(n_queries / block_size), parallelism(spark) // n_cols)

    # Repartition the smaller side: it is replicated the most but may have only one partition.
    if n_queries < n_candidates:
        seekers = repartition_evenly(seekers, "id")
    else:
        options = repartition_evenly(options, "option_id")
    grid_columns = {
        "pool": F.lit(0),
        "n_rows": F.lit(n_rows).cast("bigint"),
        "n_cols": F.lit(n_cols).cast("bigint"),
    }
    return [df.withColumns(grid_columns) for df in (seekers, options, history)]


def _assign_pool_grids(
    seekers: DataFrame, options: DataFrame, history: DataFrame
) -> list[DataFrame]:
    """Add per-pool grid dimensions to the inputs, so that larger pools get more tiles."""
    n_blocks = F.ceil(F.count("*") / Limits.of(options.sparkSession).vectors_per_block)
    grids = seekers.groupBy("pool").agg(n_blocks.alias("n_rows"))
    grids = materialize(
        grids.join(options.groupBy("pool").agg(n_blocks.alias("n_cols")), "pool")
    )
    options = join_lookup(options, grids, "pool")
    history = join_lookup(
        history, options.select("option_id", "pool", "n_cols"), "option_id"
    )
    return [
        join_lookup(seekers, grids, "pool"),
        repartition_evenly(options, "option_id"),
        history,
    ]


def _build_queries(
    query_ids: DataFrame, vectors: DataFrame, orders: DataFrame | None
) -> DataFrame:
    return (query_ids if orders is None else query_ids.join(orders, "id")).join(
        vectors, "id", "left"
    )


def _add_missing_columns(df: DataFrame, **defaults: int) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(value)
            for name, value in defaults.items()
            if name not in df.columns
        }
    )
