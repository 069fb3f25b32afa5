"""Incremental merge jobs for keyed tables. The first run creates each table; every run upserts the incoming batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.ratings import is_complete
from tastegrid.models.published import ModelSelector
from tastegrid.operators import merges
from tastegrid.operators.recommendations import (
    recommend,
    build_recommendation_upserts,
    drop_placeholders,
)
from tastegrid.operators.users import get_distinct_rated_pairs, user_ids
from tastegrid.sources.delimited import parse_lines
from tastegrid.sources.outputs import Outputs
from tastegrid.sources.tables import read_tables


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into ``current_ratings``, which holds the latest rating for each user and movie.

    A late-arriving event never overwrites a newer rating. Rows missing an id or a rating are
    quarantined in ``incomplete_history`` and ``incomplete_events``.
    """
    outputs = Outputs(spark, output_dir)
    history, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    table = outputs.keyed_table("current_ratings", *merges.RATING_KEY_COLUMNS)
    if not table.exists():
        outputs.write_table("incomplete_history", history.filter(~is_complete()))
        table.replace(merges.current_ratings(history))
    outputs.keyed_table("incomplete_events", "event_id").upsert(
        feed.filter(~is_complete()).distinct()
    )
    table.upsert(merges.get_rating_upserts(table.read(), feed))
    source = F.when(F.col("event_id").isNull(), "history").otherwise("feed")
    return table.read().select(
        "user_id", "movie_id", "rating", "rated_at", source.alias("source")
    )


def merge_catalog_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert an incoming catalog file into the ``titles`` lookup table. Malformed lines go to ``quarantine``."""
    outputs = Outputs(spark, output_dir)
    movies, lines = read_tables(spark, data_dir, "movies", "movie_lines")
    parsed = parse_lines(lines, "movies")
    outputs.keyed_table("quarantine", "line_id").upsert(parsed.rejected)
    table = outputs.keyed_table("titles", "movie_id")
    if not table.exists():
        table.replace(merges.build_initial_titles(movies))
    table.upsert(merges.get_title_upserts(table.read(), parsed.accepted))
    return table.read().select("movie_id", "title", "outcome")


def refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: ModelSelector = ModelSelector(),
    n: int = 10,
) -> DataFrame:
    """Recompute the stored ``recommendations`` only for users in the feed, excluding movies they have rated.

    User-movie pairs from every feed accumulate in ``rated``, so a feed need not repeat earlier events.
    """
    movies, ratings, feed = read_tables(
        spark, data_dir, "movies", "ratings", "rating_feed"
    )
    factor_model = model.load(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    table = outputs.keyed_table("recommendations", "user_id")
    rated_pairs = outputs.keyed_table("rated", *merges.RATING_KEY_COLUMNS)
    if not table.exists():
        table.replace(
            recommend(factor_model, movies, ratings, n).withColumn(
                "refreshed", F.lit(False)
            )
        )
    rated_pairs.upsert(get_distinct_rated_pairs(feed))
    # Events with a null movie_id are not rated pairs, but they still show that the user exists.
    history = (
        rated_pairs.read()
        .union(ratings.select(*rated_pairs.keys))
        .union(feed.select(*rated_pairs.keys).filter("movie_id IS NULL"))
    )
    table.upsert(
        build_recommendation_upserts(
            factor_model, movies, history, user_ids(feed), n
        ).withColumn("refreshed", F.lit(True))
    )
    return drop_placeholders(table.read())
