"""Item-based collaborative filtering using cosine similarity between movie rating vectors."""

import math
from collections.abc import Callable, Iterable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.hashing import bucket_of, explode_bucket_ids
from tastegrid.functions.ratings import clip_rating, is_complete
from tastegrid.functions.vectors import SIMILARITY_DECIMALS, similarity_sort_key
from tastegrid.kernels.bundles import (
    QUERY_BUNDLE_SCHEMA,
    TILE_BUNDLE_SCHEMA,
    question_bundles,
    tile_bundles,
)
from tastegrid.kernels.co_rating import (
    SIMILARITY_SCHEMA,
    STRIP_KEYS,
    SUMS_SCHEMA,
    add_up,
    co_rating_sums,
    split_pairs,
    neighbour_means,
    pack_pairs,
    similarities,
)
from tastegrid.limits import Limits, get_partition_count
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.partitioning import (
    apply_to_each_tile,
    apply_to_tiles,
    apply_partitioned,
    repartition_evenly,
)
from tastegrid.operators.ranking import validate_top_n, get_top_n_per_group
from tastegrid.session import parallelism
from tastegrid.sources.workspace import materialize


class Neighbourhood:
    """Exact cosine similarities between movies, based on each user's mean rating per movie.

    A self-join on ratings would be quadratic in each user's history size. Instead, movies are hashed
    into blocks and users into shards. Each task multiplies two blocks for one shard and emits one
    packed row (a strip) per movie, which bounds task size without truncating any user's history.
    Movies with too few ratings to reach ``min_common`` raters are filtered out before blocking.

    Each user's mean ratings are materialized as one row (a basket) to avoid regrouping them downstream.
    """

    def __init__(self, ratings: DataFrame, min_common: int) -> None:
        self._limits = Limits.of(ratings.sparkSession)
        self._min_common = max(1, min_common)
        self._complete = ratings.filter(is_complete())
        self._baskets = materialize(self._gathered())
        entries = F.arrays_zip(
            F.col("movie_ids").alias("movie_id"), F.col("values").alias("value")
        )
        agg_exprs = F.expr("sqrt(sum(value * value)) AS norm"), F.count("*").alias(
            "n_users"
        )
        self._movies = materialize(
            self._baskets.select(F.inline(entries)).groupBy("movie_id").agg(*agg_exprs)
        )
        self._n_movies, self._n_values = self._movies.selectExpr(
            "count(*)", "coalesce(sum(n_users), 0)"
        ).first()
        self._n_blocks = _parts(self._n_movies, self._limits.movies_per_block)
        self._part_size = min(self._limits.rows_per_part, self._limits.entries_per_tile)
        self._n_user_parts = get_partition_count(
            ratings.sparkSession, self._n_values, self._part_size
        )

    def strips(self, n_best: int | None = None) -> DataFrame:
        """Return ``similar_id, n_common, similarity`` arrays per ``movie_id`` and neighbour ``block``.

        Only positive similarities with at least ``min_common`` common raters are included.
        If ``n_best`` is set, each row is limited to its top ``n_best`` entries.
        """
        n_shards = _parts(
            self._n_values, self._n_blocks * self._limits.entries_per_tile
        )
        block_of = partial(bucket_of, self._n_blocks)
        min_common = self._min_common
        bundles = (
            self._baskets.withColumn(
                "blocks", F.transform("movie_ids", lambda movie_id: block_of(movie_id))
            )
            .mapInArrow(
                partial(tile_bundles, part_size=self._part_size), TILE_BUNDLE_SCHEMA
            )
            .withColumn("part", bucket_of(n_shards, "first_user"))
        )
        if n_shards == 1:
            return self._cosines(
                bundles,
                1,
                lambda tile: split_pairs(co_rating_sums(tile, min_common)),
                n_best,
            )

        sums = apply_to_each_tile(
            bundles,
            _tile_id(n_shards),
            lambda tile: pack_pairs(co_rating_sums(tile, 1)),
            SUMS_SCHEMA,
            self._n_user_parts,
        )
        # Each shard emits sums in both directions, so doubling the partitions caps each at one block pair's size.
        n_parts = 2 * n_shards
        sums = sums.withColumns(
            {"partner": block_of("movie_id"), "part": bucket_of(n_parts, *STRIP_KEYS)}
        )
        return self._cosines(sums, n_parts, add_up, n_best)

    def most_similar(self, n: int) -> DataFrame:
        """Return each movie's ``n`` nearest neighbours as ``movie_id, similar_id, n_common, similarity, rank``."""
        validate_top_n(n)
        candidates = self.strips(n).select(
            "movie_id", F.inline(F.arrays_zip("similar_id", "n_common", "similarity"))
        )
        return get_top_n_per_group(
            candidates,
            ["movie_id"],
            [similarity_sort_key(F.col("similarity")).desc(), "similar_id"],
            n,
        )

    def predict(self, pairs: DataFrame, max_neighbours: int) -> DataFrame:
        """Predict ratings for distinct ``user_id, movie_id`` pairs from the user's most similar rated movies.

        Pairs without neighbours fall back to the global mean. Each task receives the similarities for
        one stripe (a hash bucket of movies) and one copy of each user's basket with their queries for
        that stripe. To handle skew, heavy users are split by movie and hot stripes are sharded across
        tasks. Tasks return a row for every query, which avoids a join back to ``pairs``.
        """
        tile_size = self._limits.entries_per_tile
        n_shards = F.col("n_shares")
        # Use more stripes as the ratings grow, since each extra shard would replicate its stripe's similarities.
        n_stripes = max(
            _parts(self._n_movies**2, tile_size),
            parallelism(pairs.sparkSession),
            self._n_user_parts,
        )
        user_queries = materialize(self._askers(pairs))
        valid_queries = (
            user_queries.filter(F.col("n_rated").isNotNull())
            .withColumn("asked", F.array_compact("asked"))
            .withColumn(
                "stripes",
                F.transform("asked", lambda movie_id: bucket_of(n_stripes, movie_id)),
            )
        )
        loads = valid_queries.select(
            F.explode(F.array_distinct("stripes")).alias("stripe"), "n_rated"
        )
        # Size shards at half capacity, since hashing distributes the bundles unevenly.
        shards = materialize(
            loads.groupBy("stripe").agg(
                F.ceil(2 * F.sum("n_rated") / tile_size).alias("n_shares")
            )
        )
        user_bucket = bucket_of(self._n_user_parts, F.col("user_id").cast("bigint"))
        apply_tiled = partial(apply_to_tiles, min_tasks=self._n_user_parts)
        query_bundles = apply_tiled(
            self._baskets,
            valid_queries,
            user_bucket,
            question_bundles,
            QUERY_BUNDLE_SCHEMA,
        )
        shard_id = bucket_of(n_shards, F.get("user_ids", 0))
        query_bundles = join_lookup(query_bundles, shards, "stripe").withColumn(
            "share", shard_id
        )
        stripe = bucket_of(n_stripes, "movie_id").alias("stripe")
        strips = join_lookup(
            self.strips().select(*STRIP_KEYS, "similar_id", "similarity", stripe),
            shards,
            "stripe",
        )
        # Add an empty strip so that tiles are not skipped when their stripe has no similarities.
        empty = shards.withColumns({name: F.lit(0) for name in STRIP_KEYS})
        strips = strips.unionByName(empty, allowMissingColumns=True).withColumn(
            "share", explode_bucket_ids(n_shards)
        )

        kernel = partial(
            neighbour_means, max_neighbours=max_neighbours, decimals=SIMILARITY_DECIMALS
        )
        schema = (
            "user_id bigint, movie_id bigint, n_neighbours int, neighbour_mean double"
        )
        # With as many tasks as stripes, a stripe's shards are assigned to consecutive tasks, two per task.
        tile_id = F.expr(f"share * {n_stripes}L + (stripe + share DIV 2) % {n_stripes}")
        predictions = apply_tiled(query_bundles, strips, tile_id, kernel, schema)
        unscored = user_queries.withColumn("movie_id", F.explode("asked")).filter(
            "n_rated IS NULL OR movie_id IS NULL"
        )
        global_mean = F.lit(self._complete.agg(F.avg("rating")).first()[0])
        return predictions.unionByName(
            unscored.select("user_id", "movie_id"), allowMissingColumns=True
        ).select(
            "user_id",
            "movie_id",
            F.coalesce("n_neighbours", F.lit(0)).alias("n_neighbours"),
            clip_rating(F.coalesce("neighbour_mean", global_mean)).alias(
                "predicted_rating"
            ),
        )

    def _gathered(self) -> DataFrame:
        """Build the user baskets, excluding movies that cannot reach ``min_common`` raters."""
        max_raters = (
            F.when(F.min("user_id") == F.max("user_id"), 1)
            .otherwise(F.count("*"))
            .alias("most_raters")
        )
        totals = materialize(
            self._complete.groupBy("movie_id").agg(
                F.count("*").alias("n_rows"), max_raters
            )
        )
        movies = totals.filter(F.col("most_raters") >= self._min_common).select(
            "movie_id"
        )
        # Rows count twice because one task runs both the hash aggregation for means and the sort for baskets.
        weight = 2
        n_rows = totals.selectExpr("coalesce(sum(n_rows), 0)").first()[0]
        n_parts = get_partition_count(
            totals.sparkSession, n_rows, _parts(self._limits.rows_per_part, weight)
        )
        return apply_partitioned(
            self._complete,
            ["user_id"],
            partial(_baskets, movies=movies, n_parts=n_parts),
            weight,
        )

    def _askers(self, pairs: DataFrame) -> DataFrame:
        """Return each user's queried movies (``asked``) and basket size (``n_rated``, null without a basket)."""
        # Wrap the id in a struct so that collect_list preserves nulls.
        movie_ids = F.collect_list(F.struct("movie_id"))["movie_id"]
        queries = (
            repartition_evenly(pairs, "user_id")
            .groupBy("user_id")
            .agg(movie_ids.alias("asked"))
        )
        return queries.join(
            self._baskets.select("user_id", F.size("movie_ids").alias("n_rated")),
            "user_id",
            "left",
        )

    def _cosines(
        self,
        df: DataFrame,
        n_parts: int,
        compute_sums: Callable[[pa.Table], Iterable[pa.Table]],
        n_best: int | None,
    ) -> DataFrame:
        """Compute similarity strips from each tile's co-rating sums. Norms are unioned in as one row per block."""
        norms = (
            self._movies.groupBy(bucket_of(self._n_blocks, "movie_id").alias("block"))
            .agg(F.collect_list(F.struct("movie_id", "norm")).alias("movies"))
            .selectExpr("block", "movies.movie_id AS movie_ids", "movies.norm AS norms")
            .withColumn("partner", explode_bucket_ids(self._n_blocks))
            .withColumn("part", explode_bucket_ids(n_parts))
        )
        normalize = partial(
            similarities,
            min_common=self._min_common,
            n_best=n_best,
            decimals=SIMILARITY_DECIMALS,
        )

        def compute_tile_similarities(tile: pa.Table) -> pa.Table:
            data_rows = tile.filter(tile["norms"].is_null())
            norm_rows = tile.filter(tile["norms"].is_valid())
            if not len(data_rows):
                return pa.table({})
            return pa.concat_tables(
                normalize(sums, norm_rows) for sums in compute_sums(data_rows)
            )

        tiles = df.unionByName(norms, allowMissingColumns=True)
        return apply_to_each_tile(
            tiles,
            _tile_id(n_parts),
            compute_tile_similarities,
            SIMILARITY_SCHEMA,
            self._n_user_parts,
        )


def _tile_id(n_parts: int) -> Column:
    """Return a unique id for each unordered ``block, partner`` pair and ``part``."""
    pair_id = F.expr(
        "greatest(block, partner) * (greatest(block, partner) + 1) DIV 2 + least(block, partner)"
    )
    return pair_id * n_parts + F.col("part")


def _baskets(ratings: DataFrame, movies: DataFrame, n_parts: int) -> DataFrame:
    """Collect each user's ``movie_ids`` and ``values`` for ``movies``, sorted by value for better compression."""
    entry = F.struct("value", F.col("movie_id").cast("bigint").alias("movie_id"))
    return (
        join_lookup(_compute_mean_ratings(ratings), movies, "movie_id", "left_semi")
        # Restore the partitioning after a shuffle join. A broadcast join preserves it, so Spark skips this step.
        .repartition(n_parts, "user_id")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("basket"))
        .selectExpr("user_id", "basket.movie_id AS movie_ids", "basket.value AS values")
    )


def _compute_mean_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id", "movie_id").agg(F.avg("rating").alias("value"))


def _parts(total: int, part_size: int) -> int:
    return max(1, math.ceil(total / part_size))
