"""Recommendations for requests with columns ``request_id, user_id, n``.

Each user is scored once, regardless of their number of requests. Their recommendations are
collected into one array, and each request takes the first ``n`` eligible entries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.models.factor_model import FactorModel
from tastegrid.operators.catalog import attach_titles
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.partitioning import repartition_evenly
from tastegrid.operators.recommendations import recommend


def answer_requests(
    model: FactorModel, movies: DataFrame, history: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return recommendations with titles for each request. Users with no history get no rows."""
    recommendations = recommend(
        model, movies, history, users=_get_max_n_per_user(requests)
    )
    responses = attach_titles(
        _truncate_recommendations(requests, recommendations, F.col("entries")), movies
    )
    return responses.select(
        "request_id", "user_id", "rank", "movie_id", "title", "predicted_rating"
    )


def answer_requests_as_of(
    model: FactorModel, movies: DataFrame, history: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return point-in-time recommendations, excluding only history known before each request's ``received_at``.

    ``history`` is the output of ``build_timestamped_history``. Rows known before the earliest request
    are excluded for all requests. Each user gets one extra candidate per remaining history row, and
    each request then filters out the movies known to be rated before it was received.
    """
    is_recent = F.col("known_since") >= requests.agg(F.min("received_at")).scalar()
    history = history.withColumn("is_recent", F.coalesce(is_recent, F.lit(False)))
    recent_history = history.filter("is_recent")
    prior_history = history.withColumn(
        "movie_id", F.expr("if(is_recent, NULL, movie_id)")
    )
    user_counts = _get_max_n_per_user(requests).join(
        recent_history.groupBy("user_id").count(), "user_id", "left"
    )
    candidates = recommend(
        model,
        movies,
        prior_history,
        users=user_counts.selectExpr("user_id", "int(n + coalesce(count, 0)) AS n"),
    )
    timestamped_candidates = candidates.join(
        recent_history.drop("is_recent"), ["user_id", "movie_id"], "left"
    )
    unrated_entries = F.expr(
        "filter(entries, entry -> entry.known_since IS NULL OR entry.known_since >= received_at)"
    )
    return _truncate_recommendations(requests, timestamped_candidates, unrated_entries)


def _get_max_n_per_user(requests: DataFrame) -> DataFrame:
    return requests.groupBy("user_id").agg(F.max("n").alias("n"))


def _truncate_recommendations(
    requests: DataFrame, recommendations: DataFrame, eligible_entries: Column
) -> DataFrame:
    entry = F.struct("rank", *recommendations.drop("user_id", "rank").columns)
    entries_by_user = recommendations.groupBy("user_id").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    responses = join_lookup(requests, entries_by_user, "user_id", "left").select(
        "request_id",
        "user_id",
        F.slice(eligible_entries, 1, F.col("n")).alias("answer"),
    )
    exploded = repartition_evenly(responses, "request_id").select(
        "request_id", "user_id", F.posexplode("answer").alias("place", "entry")
    )
    return exploded.selectExpr(
        "request_id",
        "user_id",
        "place + 1 AS rank",
        "entry.movie_id",
        "entry.predicted_rating",
    )
