"""Nearest neighbour search by cosine similarity, using one vantage-point tree per shard of vectors."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.kernels.arrays import column, to_matrix
from tastegrid.llm.kernels.vantage_tree import KnnSearch, Vectors, build_tree
from tastegrid.operators.partitioning import apply_to_tiles
from tastegrid.operators.ranking import validate_top_n, get_top_n_per_group
from tastegrid.sources.workspace import materialize_all

NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"

# Per-vector overhead added to its component count, covering its share of a leaf's similarity matrix.
ROW_NUMBERS = 128


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and searching the vantage-point trees.

    Attributes:
        relaxation: Pruning factor. 1 is exact; larger values prune more aggressively and may miss neighbours.
        leaf_size: Number of vectors compared in one matrix product instead of being split further.
        shard_numbers: Target number of vector components per shard and per query block.
    """

    relaxation: float = 2.0
    leaf_size: int = 128
    shard_numbers: int = 2 << 20

    def __post_init__(self) -> None:
        if min(self.relaxation, self.leaf_size, self.shard_numbers) < 1:
            raise ValueError(f"All settings must be at least 1: {self}")


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the top ``k`` neighbours found per query, breaking ties by smaller id.

    Both inputs have columns ``vec_id, embedding``; ``score`` is the double-precision cosine similarity.
    Every query block is searched against every shard, emitting only the local top ``k`` per query.
    Vectors are sharded by id hash, so a heavily duplicated vector is spread across all shards.

    A query never matches itself and is compared only with vectors of the same dimension. Rows with a
    null id are ignored, as are vectors that are null, all zero or contain a null or non-finite
    component. Rows are deduplicated by id, keeping the greatest vector.
    """
    validate_top_n(k)
    queries, vectors = materialize_all(
        _filter_valid_vectors(queries), _filter_valid_vectors(vectors)
    )
    n_blocks, n_shards = (
        math.ceil(
            (df.agg(F.sum(F.col("length") + ROW_NUMBERS)).first()[0] or 1)
            / settings.shard_numbers
        )
        for df in (queries, vectors)
    )

    def assign_tiles(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        replica_ids = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        return df.withColumn(
            partition_col, F.pmod(F.xxhash64("vec_id"), n_partitions)
        ).withColumn(replica_col, replica_ids)

    candidates = apply_to_tiles(
        assign_tiles(queries, "block", n_blocks, "shard", n_shards),
        assign_tiles(vectors, "shard", n_shards, "block", n_blocks),
        F.col("block").cast("bigint") * n_shards + F.col("shard"),
        partial(_search_shard, k, settings),
        NEIGHBOUR_SCHEMA,
        within=["length"],
    )
    nearest = get_top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return nearest.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    valid = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda component: component != 0)
    )
    deduplicated = valid.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max(vector).alias("embedding")
    )
    return deduplicated.withColumn("length", F.size(vector))


def _search_shard(
    k: int, settings: TreeSettings, block: pa.Table, shard: pa.Table
) -> pa.Table:
    dimension = shard["length"][0].as_py()
    queries, vectors = (
        Vectors.of(column(table, "vec_id"), to_matrix(table, "embedding", dimension))
        for table in (block.sort_by("vec_id"), shard)
    )
    search = KnnSearch(
        build_tree(vectors.first_copies(k + 1), settings.leaf_size),
        queries,
        k,
        settings.relaxation,
    )
    hit_indices = np.nonzero(np.isfinite(search.scores))
    return pa.table(
        {
            "query_id": queries.ids[hit_indices[0]],
            "vec_id": search.ids[hit_indices],
            "score": search.scores[hit_indices],
        }
    )
