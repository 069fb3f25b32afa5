"""Biased matrix factorisation model for rating prediction."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.ratings import clip_rating
from tastegrid.functions.vectors import dot_product
from tastegrid.limits import Limits
from tastegrid.operators.joins import join_lookup, lookup_join_key
from tastegrid.operators.partitioning import apply_partitioned
from tastegrid.sources.schemas import SIDES


@dataclass(frozen=True)
class FactorModel:
    """Predicts ``global_mean`` + user bias + movie bias + the dot product of both factor vectors.

    ``users`` has one ``user_id, bias, factors`` row per known user, and ``movies`` has the
    equivalent per known movie. All vectors have length ``n_factors``.
    """

    global_mean: float
    n_factors: int
    users: DataFrame
    movies: DataFrame

    @staticmethod
    def of_parameters(
        global_mean: float, n_factors: int, parameters: DataFrame
    ) -> FactorModel:
        """Build a model from the combined table returned by ``parameters``."""
        users, movies = (
            parameters.filter(F.col("side") == side).selectExpr(
                f"id AS {side}_id", "bias", "factors"
            )
            for side in SIDES
        )
        return FactorModel(global_mean, n_factors, users, movies)

    def parameters(self) -> DataFrame:
        """Union the user and movie tables into one ``side, id, bias, factors`` table."""
        users = self.users.selectExpr(
            "'user' AS side", "user_id AS id", "bias", "factors"
        )
        return users.unionByName(
            self.movies.selectExpr(
                "'movie' AS side", "movie_id AS id", "bias", "factors"
            )
        )

    def side(self, name: str) -> DataFrame:
        """Return the ``user`` or ``movie`` parameter table."""
        return {"user": self.users, "movie": self.movies}[name]

    def for_user(self, user_id: int) -> FactorModel:
        """Restrict the model to one user, whose single row is read with predicate pushdown and broadcast."""
        return replace(
            self, users=F.broadcast(self.users.filter(F.col("user_id") == user_id))
        )

    def for_users(self, key_filter: Callable[[DataFrame], DataFrame]) -> FactorModel:
        """Restrict the model's users with a filter from ``build_key_filter``, so joins don't shuffle unused vectors."""
        return replace(self, users=key_filter(self.users))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating`` to rows with a ``user_id`` and a ``movie_id``. No row is dropped."""
        return self.score(pairs).select(*pairs.columns, "predicted_rating")

    def predict_table(self, ratings: DataFrame) -> DataFrame:
        """Run ``predict`` on a stored table, bounding the amount of data each task sorts."""
        return apply_partitioned(ratings, [lookup_join_key("user_id")], self.predict)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating`` along with the unclipped ``raw_score`` and its components.

        ``user_bias``, ``user_factors``, ``movie_bias`` and ``movie_factors`` are null for ids
        missing from the model, and contribute 0 to the score.
        """
        for side in SIDES:
            parameters = self.side(side).selectExpr(
                f"{side}_id", f"bias AS {side}_bias", f"factors AS {side}_factors"
            )
            if side == "movie" and self._can_broadcast_movies:
                # Broadcast to avoid a shuffle by movie, in which every row would include a copy of its user vector.
                parameters = F.broadcast(parameters)
            pairs = join_lookup(pairs, parameters, f"{side}_id", "left")
        interaction = F.coalesce(
            dot_product("user_factors", "movie_factors", self.n_factors), F.lit(0.0)
        )
        raw_score = (
            F.expr("coalesce(user_bias, 0) + coalesce(movie_bias, 0)")
            + self.global_mean
            + interaction
        )
        return pairs.withColumn("raw_score", raw_score).withColumn(
            "predicted_rating", clip_rating(F.col("raw_score"))
        )

    @cached_property
    def _can_broadcast_movies(self) -> bool:
        return self.movies.count() <= Limits.of(
            self.movies.sparkSession
        ).broadcast_rows(self.n_factors + 1)


def predict_with_both(
    old_model: FactorModel, new_model: FactorModel, pairs: DataFrame
) -> DataFrame:
    """Add ``old_prediction`` and ``new_prediction``."""
    old_predictions = old_model.predict(pairs).withColumnRenamed(
        "predicted_rating", "old_prediction"
    )
    # Without the hint, both models' joins would share a shuffle, in which a skewed user key could not be split.
    return new_model.predict(old_predictions.hint("rebalance")).withColumnRenamed(
        "predicted_rating", "new_prediction"
    )


def vector_length(factors_df: DataFrame) -> int:
    """Return the common length of a table's ``factors`` vectors, or 0 if the table is empty."""
    first_row = factors_df.select(F.size("factors")).first()
    return first_row[0] if first_row else 0
