"""Jobs for service startup and batch request serving."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.models.published import ModelSelector
from tastegrid.operators import requests as rules
from tastegrid.operators.answers import answer_requests
from tastegrid.operators.catalog import select_movie_titles, join_ratings_with_titles
from tastegrid.operators.joins import join_lookup, build_key_filter
from tastegrid.operators.leaderboards import (
    TIERS,
    get_top_rated,
    compute_movie_averages,
    build_tiered_leaderboards,
)
from tastegrid.operators.partitioning import repartition_evenly
from tastegrid.operators.users import cluster_by_user, select_rating_triples
from tastegrid.session import run_concurrently
from tastegrid.sources.outputs import Outputs
from tastegrid.sources.tables import check_table, read_table, read_tables
from tastegrid.sources.workspace import materialize


def start_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: ModelSelector = ModelSelector(),
) -> DataFrame:
    """Validate the inputs, publish the serving tables, leaderboards and model, and return their row counts."""
    input_tables = [
        "movies",
        "ratings",
        *(
            []
            if model.model_dir
            else ["stored_models", "user_factors", "movie_factors"]
        ),
    ]
    run_concurrently(
        spark, [partial(check_table, spark, data_dir, name) for name in input_tables]
    )

    outputs = Outputs(spark, output_dir)
    factor_model = model.load(spark, data_dir)
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    published = outputs.write_all(
        {
            "movies": select_movie_titles(movies),
            "ratings": cluster_by_user(select_rating_triples(ratings)),
            "movie_ratings": join_ratings_with_titles(movies, ratings),
            "average_ratings": compute_movie_averages(movies, ratings),
            "user_factors": factor_model.users,
            "movie_factors": factor_model.movies,
        }
    )
    published |= outputs.write_all(
        {f"top_{n}": get_top_rated(published["average_ratings"], n) for n in TIERS}
    )
    row_counts = [
        df.agg(F.lit(name).alias("name"), F.count("*").alias("n_rows"))
        for name, df in published.items()
    ]
    return reduce(DataFrame.union, row_counts)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its effective parameters and validation error, which is null for valid requests."""
    requests, ratings = read_tables(spark, data_dir, "requests", "ratings")
    validated = rules.validate_parameters(rules.deduplicate_requests(requests))
    return rules.validate_users_exist(validated, ratings, rules.USER_RATINGS)


def known_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings of each requested user id to determine whether the user exists."""
    return rules.check_user_existence(
        *read_tables(spark, data_dir, "requests", "ratings")
    )


def serve_top_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service_dir: str | None = None,
) -> DataFrame:
    """Return the top-N leaderboard for each valid top-movies request. Writes ``answers`` and ``rejected``.

    If ``service_dir`` (the output of ``start_service``) is set, uses its leaderboards without reading any ratings.
    """
    validated = _load_validated_requests(spark, data_dir, rules.TOP_MOVIES)
    if service_dir:
        leaderboards = build_tiered_leaderboards(
            Outputs(spark, service_dir).read_table(f"top_{max(TIERS)}")
        )
    else:
        leaderboards = build_tiered_leaderboards(
            compute_movie_averages(*read_tables(spark, data_dir, "movies", "ratings"))
        )
    answers = repartition_evenly(rules.accepted(validated), "request_id").join(
        F.broadcast(leaderboards), F.col("n") == F.col("tier")
    )
    return _write_responses(
        output_dir,
        validated,
        answers.select("request_id", "rank", "movie_id", "title", "average_rating"),
    )


def serve_user_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service_dir: str | None = None,
) -> DataFrame:
    """Return the ratings of each distinct user with a valid request. Writes ``answers`` and ``rejected``.

    If ``service_dir`` (the output of ``start_service``) is set, reads from its clustered ratings table.
    """
    validated = _load_validated_requests(spark, data_dir, rules.USER_RATINGS)
    if service_dir:
        ratings = build_key_filter(validated, "user_id")(
            Outputs(spark, service_dir).read_table("ratings")
        )
    else:
        ratings = read_table(spark, data_dir, "ratings")
    validated = materialize(
        rules.validate_users_exist(validated, ratings, rules.USER_RATINGS)
    )
    request_counts = (
        rules.accepted(validated)
        .groupBy("user_id")
        .agg(F.count("*").alias("n_requests"))
    )
    return _write_responses(
        output_dir,
        validated,
        join_lookup(select_rating_triples(ratings), request_counts, "user_id"),
    )


def serve_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: ModelSelector = ModelSelector(),
) -> DataFrame:
    """Return the requested number of recommendations per valid request. Writes ``answers`` and ``rejected``."""
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    kind = rules.RECOMMEND
    validated = _load_validated_requests(spark, data_dir, kind)
    answers = answer_requests(
        model.load(spark, data_dir), movies, ratings, rules.accepted(validated)
    )
    return _write_responses(
        output_dir, rules.validate_users_exist(validated, ratings, kind), answers
    )


def _load_validated_requests(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame:
    requests = read_table(spark, data_dir, "requests").filter(
        rules.matches_kind_or_unknown(kind)
    )
    return rules.validate_parameters(rules.deduplicate_requests(requests))


def _write_responses(
    output_dir: str | None, validated: DataFrame, answers: DataFrame
) -> DataFrame:
    outputs = Outputs(answers.sparkSession, output_dir)
    return outputs.write_all(
        {"answers": answers, "rejected": rules.rejected(validated)}, outputs.write_json
    )["answers"]
