"""Change detection between an incoming batch and a stored table. Each result is ready to upsert."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.ratings import is_complete
from tastegrid.operators.catalog import build_title_lookup

RATING_KEY_COLUMNS = ["user_id", "movie_id"]


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate to the latest complete rating per user and movie. History rows get a null ``event_id``.

    Rows are ordered by ``rated_at``, with null treated as oldest. Ties prefer events over history
    rows, then the higher ``event_id``, then the higher rating.
    """
    if "event_id" not in ratings.columns:
        ratings = ratings.withColumn("event_id", F.lit(None).cast("bigint"))
    return (
        ratings.filter(is_complete())
        .groupBy(*RATING_KEY_COLUMNS)
        .agg(F.max(_precedence()).alias("winner"))
        .select(*RATING_KEY_COLUMNS, "winner.*")
    )


def get_rating_upserts(target: DataFrame, events: DataFrame) -> DataFrame:
    """Return the events that supersede the stored ``current_ratings`` or rate a new user-movie pair."""
    existing = target.join(
        events.select(*RATING_KEY_COLUMNS).distinct(), RATING_KEY_COLUMNS, "left_semi"
    )
    joined = current_ratings(events).join(
        existing.select(*RATING_KEY_COLUMNS, _precedence().alias("standing")),
        RATING_KEY_COLUMNS,
        "left",
    )
    return joined.filter(
        F.col("standing").isNull() | (_precedence() > F.col("standing"))
    ).drop("standing")


def build_initial_titles(movies: DataFrame) -> DataFrame:
    """Build the initial title lookup from the catalog, preserving the original title in ``catalog_title``."""
    tracking_columns = [
        "'unchanged' AS outcome",
        "title AS catalog_title",
        "bigint(NULL) AS line_id",
    ]
    return build_title_lookup(movies).selectExpr("*", *tracking_columns)


def get_title_upserts(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Return upserts for ``line_id, movie_id, title`` updates, keeping each id's highest ``line_id`` across batches.

    ``outcome`` is relative to the original catalog, so it is independent of the order and number of batches.
    """
    latest_update = F.max(F.struct("line_id", "title")).alias("last")
    existing = target.drop("title").withColumnRenamed("line_id", "standing")
    joined = (
        updates.groupBy("movie_id")
        .agg(latest_update)
        .select("movie_id", "last.*")
        .join(existing, "movie_id", "left")
    )
    outcome = (
        F.when(F.col("outcome").isNull() | (F.col("outcome") == "inserted"), "inserted")
        .when(F.col("title").eqNullSafe(F.col("catalog_title")), "unchanged")
        .otherwise("updated")
    )
    upserts = joined.filter("standing IS NULL OR line_id > standing")
    return upserts.withColumn("outcome", outcome).select(*target.columns)


def _precedence() -> Column:
    return F.struct("rated_at", "event_id", "rating")
