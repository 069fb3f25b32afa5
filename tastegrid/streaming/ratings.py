"""Streaming jobs that incrementally maintain tables from the rating feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.ratings import (
    average_rating,
    is_valid_rating,
    merge_rating_totals,
    rating_totals,
)
from tastegrid.functions.times import SECONDS_PER_DAY, arrival_date, utc_date
from tastegrid.operators.joins import build_key_filter
from tastegrid.operators.leaderboards import rank_all_movies, compute_movie_totals
from tastegrid.operators.ranking import get_top_n_per_group
from tastegrid.operators.users import count_ratings_per_user
from tastegrid.sources.outputs import Outputs
from tastegrid.sources.tables import read_table, read_tables, create_literal_dataframe
from tastegrid.streaming.runner import (
    StreamOptions,
    read_deduplicated_stream,
    run,
    run_batches,
)

TRENDING_SCHEMA = "window_start date, rank int, movie_id bigint, n_ratings bigint, average_rating double"


def stream_ingest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    late_after_seconds: int = 3600,
) -> DataFrame:
    """Append incoming ratings to the ``events`` table exactly once, flagging late arrivals.

    Invalid events are written to the ``status=quarantined`` partition with a reason. Both partitions
    are committed atomically, so a failure cannot lose events. Returns the accepted events.
    """
    null_checks = [
        F.when(F.isnull(name), f"{name} is missing")
        for name in ("user_id", "movie_id", "rating", "rated_at")
    ]
    reason = F.coalesce(
        *null_checks, F.when(~is_valid_rating(), "rating is off the scale")
    )
    events = read_deduplicated_stream(
        spark, data_dir, "rating_feed", options
    ).withColumns(
        {
            "arrival_date": arrival_date(),
            "is_late": F.col("rated_at") < _arrival_seconds() - late_after_seconds,
            "reason": reason,
            "status": F.when(reason.isNull(), "accepted").otherwise("quarantined"),
        }
    )
    outputs = Outputs(spark, output_dir)
    writer = (
        events.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", outputs.path("events"))
    )
    run(writer, outputs, options)
    stored_events = spark.read.schema(events.schema).parquet(outputs.path("events"))
    return stored_events.filter("status = 'accepted'").drop(
        "arrived_at", "reason", "status"
    )


def stream_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain each movie's average rating and rank in the keyed table ``leaderboard``.

    Historical ratings are aggregated once. Each batch then processes one row per movie, regardless of history size.
    """
    outputs = Outputs(spark, output_dir)
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    history_table = outputs.keyed_table("history_totals", "movie_id")
    leaderboard_table = outputs.keyed_table("leaderboard", "movie_id")
    if not history_table.exists():
        history_table.replace(compute_movie_totals(ratings.dropna(subset="movie_id")))

    def update_leaderboard(feed_totals: DataFrame, version: int) -> None:
        history_totals = history_table.read().selectExpr("*", "0 AS n_new")
        new_totals = feed_totals.selectExpr("*", "n_ratings AS n_new")
        totals = (
            history_totals.unionByName(new_totals)
            .groupBy("movie_id")
            .agg(*merge_rating_totals(), F.sum("n_new").alias("n_new"))
        )
        leaderboard_table.replace(rank_all_movies(movies, totals), version)

    if not leaderboard_table.exists():
        update_leaderboard(history_table.read().limit(0), version=0)
    feed = read_deduplicated_stream(spark, data_dir, "rating_feed", options)
    run_batches(
        compute_movie_totals(feed),
        update_leaderboard,
        outputs,
        options,
        output_mode="complete",
    )
    return leaderboard_table.read().select(
        "movie_id", "title", "n_ratings", "n_new", "average_rating", "rank"
    )


def stream_known_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain the keyed table ``known_users`` so that user lookups avoid scanning the ratings."""
    outputs = Outputs(spark, output_dir)
    table = outputs.keyed_table("known_users", "user_id")
    if not table.exists():
        counts = count_ratings_per_user(read_table(spark, data_dir, "ratings")).orderBy(
            "user_id"
        )
        table.replace(
            counts.selectExpr(
                "user_id",
                "n_ratings AS n_history",
                "0L AS n_events",
                "timestamp(NULL) AS first_arrival",
                "timestamp(NULL) AS last_arrival",
            )
        )

    def upsert_users(updated_users: DataFrame, version: int) -> None:
        existing_users = build_key_filter(updated_users, "user_id")(table.read())
        merged_users = updated_users.join(
            existing_users.select("user_id", "n_history"), "user_id", "left"
        ).fillna({"n_history": 0})
        table.upsert(merged_users.select(*existing_users.columns), version)

    user_activity = (
        read_deduplicated_stream(
            spark, data_dir, "rating_feed", options, "user_id IS NOT NULL"
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_events"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
    run_batches(user_activity, upsert_users, outputs, options, output_mode="update")
    return table.read().withColumn("is_new", F.col("n_history") == 0)


def stream_trending_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    n: int = 10,
    window_days: int = 7,
    tolerance_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Maintain the ``n`` most-rated movies per sliding window in the keyed table ``trending``.

    Incomplete events, and those whose event time and arrival time differ by more than the tolerance,
    are quarantined in ``set_aside``. This check needs no watermark, so rankings do not depend on
    delivery order. Each batch increments ``daily_totals`` and re-ranks only the windows that overlap
    its date range.
    """
    outputs = Outputs(spark, output_dir)
    daily_totals_table = outputs.keyed_table("daily_totals", "day", "movie_id")
    trending_table = outputs.keyed_table("trending", "window_start")
    rated_at = F.col("rated_at")
    reason = (
        F.when(
            F.isnull("movie_id") | F.isnull("rating") | rated_at.isNull(), "incomplete"
        )
        .when(rated_at < _arrival_seconds() - tolerance_seconds, "too late")
        .when(rated_at > _arrival_seconds() + tolerance_seconds, "too early")
    )
    window_starts = F.explode(
        F.array(*[F.date_sub("day", days) for days in range(window_days)])
    ).alias("window_start")

    def update_trending(events: DataFrame, version: int) -> None:
        outputs.write_table(
            f"set_aside/batch={version}", events.filter("reason IS NOT NULL")
        )
        valid_events = events.filter("reason IS NULL").withColumn(
            "day", utc_date(rated_at)
        )
        daily_totals_table.accumulate(
            valid_events.groupBy("day", "movie_id").agg(*rating_totals()), version
        )
        first_day, last_day = valid_events.agg(F.min("day"), F.max("day")).first()
        first_window_start = F.date_sub(F.lit(first_day), window_days - 1)
        window_totals = (
            daily_totals_table.read(version)
            .filter(F.col("day") >= first_window_start)
            .select("*", window_starts)
            .filter(F.col("window_start").between(first_window_start, F.lit(last_day)))
            .groupBy("window_start", "movie_id")
            .agg(*merge_rating_totals())
        )
        top_movies = get_top_n_per_group(
            window_totals, ["window_start"], [F.desc("n_ratings"), "movie_id"], n
        )
        trending_table.upsert(
            top_movies.select(
                "window_start", "rank", "movie_id", "n_ratings", average_rating()
            ),
            version,
        )

    feed = read_deduplicated_stream(spark, data_dir, "rating_feed", options)
    run_batches(feed.withColumn("reason", reason), update_trending, outputs, options)
    return (
        trending_table.read()
        if trending_table.exists()
        else create_literal_dataframe(spark, TRENDING_SCHEMA)
    )


def _arrival_seconds() -> Column:
    return F.unix_seconds("arrived_at")
