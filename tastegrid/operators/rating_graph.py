"""Algorithms on the bipartite user-movie rating graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.functions.ratings import has_user_and_movie, is_like
from tastegrid.limits import Limits
from tastegrid.operators.components import label_connected_components
from tastegrid.operators.joins import join_lookup
from tastegrid.sources.workspace import truncate_lineage, materialize


class RatingGraph:
    """Distinct ``user_id, movie_id`` edges, cached for iterative message passing.

    If the per-movie values are small enough to broadcast, each user's degree is bounded too.
    The edges are then partitioned by user once and never shuffled again. Otherwise every step is
    an aggregation or a skew-safe join. Use as a context manager, which unpersists the edges on exit.
    """

    def __init__(self, edges: DataFrame, n_movies: int, n_rows: int) -> None:
        limits = Limits.of(edges.sparkSession)
        self._few_movies = n_movies <= limits.broadcast_rows(numbers_per_row=2)
        if self._few_movies:
            n_tasks = limits.task_count(edges.sparkSession, n_rows)
            edges = edges.repartition(n_tasks, "user_id").sortWithinPartitions(
                "user_id"
            )
        self._edges = edges

    def __enter__(self) -> RatingGraph:
        self._edges.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._edges.unpersist()

    def with_movie_values(self, values: DataFrame) -> DataFrame:
        """Join ``values`` to the edges on ``movie_id``."""
        return join_lookup(
            self._edges, F.broadcast(values) if self._few_movies else values, "movie_id"
        )

    def with_user_sums(self, edges: DataFrame, **exprs: Column) -> DataFrame:
        """Add the per-user sum of each named expression as a column of ``edges``."""
        if self._few_movies:
            user_window = Window.partitionBy("user_id")
            return edges.withColumns(
                {name: F.sum(expr).over(user_window) for name, expr in exprs.items()}
            )
        user_sums = edges.groupBy("user_id").agg(
            *[F.sum(expr).alias(name) for name, expr in exprs.items()]
        )
        return join_lookup(edges, user_sums, "user_id")


def compute_random_walk_scores(
    ratings: DataFrame, user_id: int, n_steps: int, restart_prob: float
) -> DataFrame:
    """Return ``movie_id, walk_score`` from a random walk with restart over likes, starting at ``user_id``.

    In each step, users distribute their probability mass evenly over the movies they like, and movies
    over the users who like them. The walk returns to the starting user with probability ``restart_prob``.
    """
    is_start_user = F.col("user_id") == user_id
    n_likes = F.count("*").alias("n_likes")
    edges = materialize(
        ratings.filter(is_like()).select("user_id", "movie_id").distinct()
    )
    movies = truncate_lineage(
        edges.groupBy("movie_id").agg(n_likes, F.count_if(is_start_user).alias("own"))
    )
    n_movies, n_edges, start_degree = movies.agg(
        F.count("*"), F.sum("n_likes"), F.sum("own")
    ).first()
    movies = movies.withColumn("walk_score", F.col("own") / (start_degree or 1))

    user_mass = (1 - restart_prob) * F.col("received") + F.when(
        is_start_user, restart_prob
    ).otherwise(0.0)
    movie_mass = F.sum(user_mass / F.col("n_liked")).alias("walk_score")
    with RatingGraph(edges, n_movies, n_edges or 0) as graph:
        for _ in range(n_steps - 1):
            messages_to_users = graph.with_movie_values(
                movies.selectExpr("movie_id", "walk_score / n_likes AS share")
            )
            messages_to_movies = graph.with_user_sums(
                messages_to_users, received=F.col("share"), n_liked=F.lit(1)
            )
            movies = truncate_lineage(
                messages_to_movies.groupBy("movie_id").agg(movie_mass, n_likes)
            )
    return movies.filter(F.col("walk_score") > 0).select("movie_id", "walk_score")


def find_connected_components(ratings: DataFrame) -> DataFrame:
    """Return each user's connected component, identified by its smallest user id, with user and movie counts.

    A user only connects the movies they rated, so each user is replaced by edges from those movies to
    one anchor movie. Components are then computed on the much smaller movie graph.
    """
    user_edges = ratings.filter(has_user_and_movie()).select("user_id", "movie_id")
    anchors = materialize(
        user_edges.groupBy("user_id").agg(F.min("movie_id").alias("node"))
    )
    movie_edges = (
        join_lookup(user_edges, anchors, "user_id")
        .selectExpr("node", "movie_id AS other")
        .distinct()
    )
    labels = materialize(label_connected_components(materialize(movie_edges)))
    users = join_lookup(anchors, labels, "node")
    user_totals = users.groupBy("label").agg(
        F.min("user_id").alias("component_id"), F.count("*").alias("n_users")
    )
    totals = user_totals.join(
        labels.groupBy("label").agg(F.count("*").alias("n_movies")), "label"
    )
    return join_lookup(users, totals, "label").select(
        "user_id", "component_id", "n_users", "n_movies"
    )
