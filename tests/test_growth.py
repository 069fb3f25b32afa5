"""Scalability tests: shuffle size grows at most linearly with the rating count, and per-task data stays bounded."""

from collections import Counter
from collections.abc import Callable
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid import limits
from tastegrid.models import experiments, lifecycle, training
from tastegrid.models.factor_model import FactorModel
from tastegrid.models.store import ModelConfig, load_model
from tastegrid.operators.neighbourhood import Neighbourhood
from tastegrid.operators.partitioning import apply_partitioned
from tastegrid.operators.quality import count_quality_issues
from tastegrid.operators.users import get_favourite_genres
from tastegrid.session import parallelism
from tastegrid.sources.tables import read_table
from tastegrid.sources.workspace import materialize
from tests.comparing import assert_same_rows, rows_of
from tests.costs import measure_execution
from tests.settings import NO_BROADCAST_SETTINGS, SMALL_TASK_SETTINGS

FAST_TRAINING_SETTINGS = training.TrainingSettings(n_factors=2, iterations=1)
PART_SIZE = 2000
N_PARTS = 20


def generate_random_ratings(
    spark: SparkSession, n_rows: int, n_users: int, n_movies: int
) -> DataFrame:
    """Generate synthetic ratings dated January to April 2024, materialized as a single file."""
    return materialize(
        spark.range(0, n_rows, 1, 1).selectExpr(
            f"pmod(xxhash64(id, 1), {n_users}) AS user_id",
            f"pmod(xxhash64(id, 2), {n_movies}) AS movie_id",
            "int(pmod(xxhash64(id, 3), 5)) + 1 AS rating",
            "1704067200 + pmod(xxhash64(id, 4), 10000000) AS rated_at",
        )
    )


def test_single_rater_movies_do_not_inflate_similarity_shuffle(session_with):
    session = session_with({"spark.tastegrid.movies_per_block": 50})
    ratings = generate_random_ratings(session, 40_000, 1000, 100)
    results = []
    long_tail = session.range(1000).selectExpr(
        "id AS user_id", "id + 100 AS movie_id", "3 AS rating", "0L AS rated_at"
    )

    def measure_shuffle_bytes(df: DataFrame) -> int:
        return measure_execution(
            session,
            lambda: results.append(rows_of(Neighbourhood(df, 3).most_similar(2))),
        ).shuffled_bytes

    assert measure_shuffle_bytes(
        ratings.union(long_tail)
    ) < 1.3 * measure_shuffle_bytes(ratings)
    assert [row[:3] for row in results[0]] == [row[:3] for row in results[1]] and len(
        results[0]
    ) == 200


def test_replicating_user_ratings_per_query_shuffles_few_bytes_per_rating(spark):
    n_users, queries_per_user = 1000, 40
    ratings = generate_random_ratings(spark, 200_000, n_users, 200)
    neighbourhood = Neighbourhood(ratings, 3)

    def measure_shuffle_bytes(n_queries: int) -> int:
        pairs = spark.range(n_users * n_queries).selectExpr(
            f"id % {n_users} AS user_id", f"id DIV {n_users} AS movie_id"
        )
        return measure_execution(
            spark, lambda: neighbourhood.predict(pairs, 40).collect()
        ).shuffled_bytes

    n_replicated_ratings = ratings.select(
        "user_id", "movie_id"
    ).distinct().count() * min(queries_per_user, parallelism(spark))
    assert (
        measure_shuffle_bytes(queries_per_user) - measure_shuffle_bytes(1)
        < 2.5 * n_replicated_ratings + 40 * n_users * queries_per_user
    )


def count_tasks_per_fit(
    spark: SparkSession, experiment: Callable[[DataFrame], object]
) -> list[int]:
    """Return the number of tasks that emit normal equations in each fit, simulating 200 shuffle partitions."""
    with (
        patch.object(limits, "parallelism", return_value=200),
        patch.object(limits, "MIN_ROWS_PER_TASK", 1),
        patch.object(training, "_baskets", wraps=training._baskets) as baskets_spy,
    ):
        experiment(generate_random_ratings(spark, 2000, 100, 20))
    return [call.args[1] for call in baskets_spy.call_args_list]


def test_cross_validation_emits_normal_equations_once_per_core_per_fold(spark):
    task_counts = count_tasks_per_fit(
        spark,
        lambda ratings: experiments.cross_val_predict(
            ratings, 2, FAST_TRAINING_SETTINGS
        ),
    )
    assert task_counts == [spark.sparkContext.defaultParallelism] * 2


def test_hyperparameter_search_emits_normal_equations_once_per_core(spark):
    task_counts = count_tasks_per_fit(
        spark,
        lambda ratings: experiments.search_hyperparameters(
            ratings, [FAST_TRAINING_SETTINGS], seed=1
        ),
    )
    assert task_counts == [spark.sparkContext.defaultParallelism]


def test_backtest_emits_normal_equations_once_per_core_per_month(spark):
    task_counts = count_tasks_per_fit(
        spark,
        lambda ratings: experiments.backtest(
            ratings, [date(2024, 3, 1)], FAST_TRAINING_SETTINGS
        ),
    )
    assert task_counts == [spark.sparkContext.defaultParallelism]


def test_backtest_shuffles_rating_history_once_for_all_months(spark):
    ratings = generate_random_ratings(spark, 100_000, 2000, 100)

    def measure_shuffle_bytes(*months: int) -> int:
        month_starts = [date(2024, month, 1) for month in months]
        return measure_execution(
            spark,
            lambda: experiments.backtest(
                ratings, month_starts, FAST_TRAINING_SETTINGS
            ).collect(),
        ).shuffled_bytes

    # Both runs evaluate only April's rows, so they differ only in the number of fits.
    assert measure_shuffle_bytes(4, 5, 6, 7) < 1.4 * measure_shuffle_bytes(4, 7)


@pytest.mark.parametrize(
    "changed",
    [
        SMALL_TASK_SETTINGS,
        {
            "spark.tastegrid.broadcast_bytes": 20
            * (3 * limits.BYTES_PER_NUMBER + limits.ROW_OVERHEAD_BYTES)
        },
    ],
    ids=["all_by_broadcast", "latest_by_joins"],
)
def test_fit_models_at_cutoffs_matches_independent_fits(spark, session_with, changed):
    session = session_with(changed)
    march_start = 1709251200
    april_start = 1711929600
    # Synthetic edge cases: an early user, a user and movie first seen on a month boundary, and rows with nulls.
    edge_cases = f"(900, 1, 5, 1), (901, 77, 1, {march_start}), (900, 1, 2, {march_start}), (902, 1, 4, NULL), (NULL, 1, 4, 1)"
    ratings = materialize(
        generate_random_ratings(spark, 400, 80, 20).union(
            spark.sql(f"VALUES {edge_cases}")
        )
    )
    cutoffs = [march_start, 0, 2, april_start]
    models = training.fit_models_at_cutoffs(
        materialize(ratings, session), cutoffs, FAST_TRAINING_SETTINGS
    )

    for cutoff, actual in zip(cutoffs, models, strict=True):
        expected = training.fit_ratings(
            ratings.filter(F.col("rated_at") < cutoff), FAST_TRAINING_SETTINGS
        )
        assert actual.global_mean == pytest.approx(expected.global_mean, abs=1e-12)
        assert_same_rows(actual.parameters(), expected.parameters())


def generate_random_model(
    spark: SparkSession, n_users: int, n_movies: int, n_factors: int
) -> FactorModel:
    """Generate a factor model with synthetic biases and factors."""

    def generate_factors(id_col: str, n_ids: int) -> DataFrame:
        factors_expr = f"transform(sequence(1, {n_factors}), place -> xxhash64(id, place, '{id_col}') / 3e19) AS factors"
        return materialize(
            spark.range(0, n_ids, 1, 1).selectExpr(
                f"id AS {id_col}", "sin(id) / 2 AS bias", factors_expr
            )
        )

    return FactorModel(
        3.0,
        n_factors,
        generate_factors("user_id", n_users),
        generate_factors("movie_id", n_movies),
    )


def test_prediction_shuffles_one_vector_per_user_not_per_rating(session_with):
    session = session_with({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    n_users = 5000
    ratings = generate_random_ratings(session, 40_000, n_users, 500)

    def measure_shuffle_bytes(n_factors: int) -> int:
        model = generate_random_model(session, n_users, 500, n_factors)
        return measure_execution(
            session, lambda: model.predict_table(ratings).toArrow()
        ).shuffled_bytes

    assert (
        measure_shuffle_bytes(12) - measure_shuffle_bytes(2)
        < 1.5 * n_users * 10 * limits.BYTES_PER_NUMBER
    )


def test_shuffle_join_fallback_matches_broadcast_predictions(spark, session_with):
    broadcast_df, shuffle_join_df = (
        generate_random_model(session, 90, 40, 3).predict(
            generate_random_ratings(session, 1000, 100, 50)
        )
        for session in (spark, session_with(NO_BROADCAST_SETTINGS))
    )
    assert_same_rows(shuffle_join_df, broadcast_df)
    assert (
        "Broadcast"
        not in shuffle_join_df._jdf.queryExecution().executedPlan().toString()
    )


def test_training_shuffle_scales_linearly_as_ratings_and_catalog_grow(
    spark, session_with, monkeypatch
):
    monkeypatch.setattr(training, "MOVIES_PER_TILE", 20)
    session = session_with({"spark.tastegrid.entries_per_tile": 4000})
    settings = training.TrainingSettings(iterations=2)
    models = []

    def measure_shuffle_bytes(scale: int) -> int:
        ratings = generate_random_ratings(
            session, 8000 * scale, 4000 * scale, 20 * scale
        )
        return measure_execution(
            session, lambda: models.append(training.fit_ratings(ratings, settings))
        ).shuffled_bytes

    assert measure_shuffle_bytes(8) < 1.1 * 8 * measure_shuffle_bytes(1)
    single_tile_model = training.fit_ratings(
        generate_random_ratings(spark, 64_000, 32_000, 160), settings
    )
    assert_same_rows(models[0].parameters(), single_tile_model.parameters())


@pytest.fixture(scope="module")
def whole_and_parted(spark, session_with) -> list[DataFrame]:
    """Return the same ratings, with duplicates and nulls, under default limits and a limit that forces partitioning."""
    ratings = generate_random_ratings(spark, N_PARTS * PART_SIZE, 4000, 60)
    invalid_row_exprs = [
        "nullif(user_id % 3, 0)",
        "nullif(movie_id % 2, 0)",
        "nullif(rating + 1, 2)",
        "NULL",
    ]
    ratings = ratings.union(ratings.limit(50)).union(
        ratings.limit(50).selectExpr(*invalid_row_exprs)
    )
    return [
        materialize(ratings),
        materialize(
            ratings, session_with({"spark.tastegrid.rows_per_part": PART_SIZE})
        ),
    ]


def test_favourite_genres_are_counted_in_bounded_partitions(whole_and_parted, odd_dir):
    baseline, partitioned = (
        get_favourite_genres(read_table(df.sparkSession, odd_dir, "movies"), df)
        for df in whole_and_parted
    )
    assert partitioned.rdd.getNumPartitions() >= N_PARTS
    assert rows_of(partitioned) == rows_of(baseline) != []


def test_skewed_key_is_spread_across_partitions(session_with):
    session = session_with({"spark.tastegrid.rows_per_part": PART_SIZE})
    skewed_df = materialize(
        session.range(0, 40_000, 1, 8).selectExpr(
            "if(id % 2 = 0, NULL, xxhash64(id)) AS key"
        )
    )
    partitioned = apply_partitioned(skewed_df, ["key"], lambda df: df)
    partition_sizes = [
        size
        for _, size in partitioned.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 20_000
    counts = apply_partitioned(skewed_df, ["key"], lambda df: df.groupBy("key").count())
    assert rows_of(counts.filter("count > 1")) == [(None, 20_000)]


def test_training_aggregates_and_predicts_in_bounded_partitions(
    whole_and_parted, tmp_path
):
    baseline, partitioned = whole_and_parted
    assert (
        training.aggregate_ratings_by_pair(partitioned).rdd.getNumPartitions()
        >= N_PARTS
    )
    assert rows_of(training.aggregate_ratings_by_pair(partitioned)) == rows_of(
        training.aggregate_ratings_by_pair(baseline)
    )

    config = ModelConfig(model_dir=str(tmp_path), model_name="parted")
    predictions = lifecycle.train_store_and_predict(
        partitioned, config, FAST_TRAINING_SETTINGS, partitioned, "true"
    )
    model = load_model(
        partitioned.sparkSession, config.model_dir, config.model_name
    ).model
    assert len(predictions.inputFiles()) >= N_PARTS
    assert Counter(predictions.collect()) == Counter(
        model.predict(partitioned).collect()
    )


def test_quality_issues_are_counted_in_bounded_partitions(whole_and_parted, odd_dir):
    baseline, partitioned = (
        count_quality_issues(read_table(df.sparkSession, odd_dir, "movies"), df)
        for df in whole_and_parted
    )
    assert (
        measure_execution(partitioned.sparkSession, partitioned.collect).rows_held
        <= PART_SIZE
    )
    assert rows_of(partitioned) == rows_of(baseline)
