"""Tests for the physical plan properties that jobs rely on to scale."""

from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.models.published import ModelSelector
from tastegrid.operators import neighbourhood
from tastegrid.operators.joins import MAX_PUSHDOWN_KEYS, join_lookup, build_key_filter
from tastegrid.operators.lists import compute_affinities
from tastegrid.operators.splits import hold_out_latest
from tastegrid.plans import leaderboards, lookups, recommending, similarity, training
from tastegrid.sources.tables import read_table
from tastegrid.sources.workspace import truncate_lineage
from tests.comparing import rows_of
from tests.settings import NO_BROADCAST_SETTINGS, SMALL_TASK_SETTINGS

SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
    "spark.sql.shuffle.partitions": 32,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_user_ratings_lookup_is_a_filtered_scan(spark, small_dir, plan_of):
    plan = plan_of(lookups.user_ratings(spark, small_dir))
    assert (
        "EqualTo(user_id,1)" in plan
        and "rated_at" not in plan
        and "Exchange" not in plan
    )


def test_leaderboard_prunes_columns_and_avoids_global_sort(spark, small_dir, plan_of):
    plan = plan_of(leaderboards.top_movies(spark, small_dir))
    assert (
        "TakeOrderedAndProject" in plan
        and "ReadSchema: struct<movie_id:bigint,rating:int>" in plan
    )


def test_random_split_does_not_shuffle(spark, small_dir, plan_of):
    assert "Exchange" not in plan_of(training.split_train_test(spark, small_dir))


@pytest.mark.parametrize(
    "job",
    [
        lookups.unrated_movies,
        leaderboards.top_movies_damped,
        recommending.recommend_with_fallback,
        recommending.audience_for_movies,
        similarity.predict_by_neighbours,
    ],
)
def test_all_joins_are_equi_joins(spark, odd_dir, plan_of, job):
    plan = plan_of(job(spark, odd_dir))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_skew_join_applies_between_aggregations_on_join_key(session_with, plan_of):
    df = session_with(NO_BROADCAST_SETTINGS | SMALL_PARTITIONS_CONF).range(
        0, 60_000, 1, 8
    )
    df = df.selectExpr("if(id % 3 = 0, 7, id) AS key", "xxhash64(id) AS value")
    totals = (
        join_lookup(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("count"), F.max("value"))
    )
    assert len(totals.collect()) == 40_000
    assert "skew=true" in plan_of(totals)


def test_holdout_spreads_skewed_user_duplicates_across_partitions(session_with):
    df = session_with({"spark.sql.adaptive.coalescePartitions.enabled": False}).range(
        0, 20_000, 1, 40
    )
    duplicates = truncate_lineage(
        df.selectExpr(
            "1L AS user_id", "2L AS movie_id", "3 AS rating", "4L AS rated_at"
        )
    )
    split = hold_out_latest(duplicates, n_test=10, min_ratings=20)
    assert rows_of(split.groupBy("split").count()) == [("base", 19_990), ("test", 10)]
    assert (
        max(
            row["count"]
            for row in split.groupBy(F.spark_partition_id(), "split").count().collect()
        )
        < 10_000
    )


def test_holdout_scans_ratings_once_and_reuses_exchange(session_with, odd_dir, plan_of):
    session = session_with(
        NO_BROADCAST_SETTINGS | {"spark.sql.adaptive.enabled": False}
    )
    plan = plan_of(
        hold_out_latest(
            read_table(session, odd_dir, "ratings"), n_test=10, min_ratings=20
        )
    )
    assert plan.count("ratings.parquet") == 1 and "ReusedExchange" in plan


def test_recommend_by_average_uses_no_arrow_udfs(spark, odd_dir, plan_of):
    assert "Arrow" not in plan_of(recommending.recommend_by_average(spark, odd_dir))


def test_user_factor_lookup_filters_without_shuffle(spark, odd_dir, plan_of):
    model = ModelSelector().load(spark, odd_dir)
    small_filter, large_filter = (
        build_key_filter(spark.range(1, n).toDF("user_id"), "user_id")
        for n in (4, MAX_PUSHDOWN_KEYS + 2)
    )
    assert rows_of(model.for_users(small_filter).users) == rows_of(
        model.users.filter("user_id IN (1, 2, 3)")
    )
    assert "In(user_id" in plan_of(model.for_users(small_filter).users)
    assert "hashpartitioning" not in plan_of(model.for_users(large_filter).users)


def test_affinities_use_skew_join_for_user_with_many_likes(
    session_with, odd_dir, plan_of
):
    session = session_with(
        NO_BROADCAST_SETTINGS
        | SMALL_PARTITIONS_CONF
        | {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    movies = session.range(0, 20_000, 1, 8).selectExpr(
        "id AS movie_id", "array(double(xxhash64(id))) AS factors"
    )
    model = replace(ModelSelector().load(session, odd_dir), n_factors=1, movies=movies)
    likes = movies.selectExpr(
        "if(movie_id % 2 = 0, 7, movie_id) AS user_id", "movie_id"
    )
    pairs = compute_affinities(
        movies.selectExpr("movie_id AS user_id", "1 AS rank", "movie_id"), model, likes
    )
    assert len(pairs.collect()) == 20_000 and "skew=true" in plan_of(pairs)


def test_tile_emits_only_top_k_neighbours_per_movie(session_with, odd_dir):
    similarities = neighbourhood.Neighbourhood(
        read_table(session_with(SMALL_TASK_SETTINGS), odd_dir, "ratings"), 1
    ).strips(n_best=2)
    rows = similarities.collect()
    assert max(len(row.similar_id) for row in rows) == 2 and len(
        {row[:2] for row in rows}
    ) == len(rows)


def test_prediction_groups_stay_within_size_limit_for_skewed_user(session_with):
    skewed_ratings = (
        session_with(SMALL_TASK_SETTINGS)
        .range(80)
        .selectExpr("1L AS user_id", "id AS movie_id", "3 AS rating")
    )
    with patch.object(
        neighbourhood, "apply_to_tiles", wraps=neighbourhood.apply_to_tiles
    ) as apply_spy:
        predictions = neighbourhood.Neighbourhood(skewed_ratings, 1).predict(
            skewed_ratings.drop("rating"), max_neighbours=5
        )
    queries, _, tile_key, *_ = apply_spy.call_args.args
    assert max(row[1] for row in queries.groupBy(tile_key).sum("size").collect()) <= 90
    assert rows_of(predictions) == [(1, movie, 5, 3.0) for movie in range(80)]
