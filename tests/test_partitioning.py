"""Tests that task counts scale with input size without changing results."""

import math

import pytest

from tastegrid.operators.partitioning import repartition_evenly, estimate_task_count
from tastegrid.plans.recommending import recommend_all_users
from tastegrid.session import parallelism

BYTES_PER_TASK_KEY = "spark.tastegrid.file_bytes_per_task"


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Write a Parquet table of 20,000 IDs and return its path and size in bytes."""
    path = tmp_path_factory.mktemp("partitioning") / "ids"
    spark.range(20_000).selectExpr("xxhash64(id) AS id").write.parquet(str(path))
    return str(path), sum(part_file.stat().st_size for part_file in path.glob("part-*"))


def test_small_table_gets_one_partition_per_core(spark, stored):
    path, _ = stored
    assert repartition_evenly(
        spark.read.parquet(path), "id"
    ).rdd.getNumPartitions() == parallelism(spark)


def test_large_table_gets_more_partitions_than_cores(spark, session_with, stored):
    path, n_bytes = stored
    n_tasks = 3 * parallelism(spark)
    df = repartition_evenly(
        session_with({BYTES_PER_TASK_KEY: math.ceil(n_bytes / n_tasks)}).read.parquet(
            path
        ),
        "id",
    )
    assert df.rdd.getNumPartitions() == n_tasks
    assert df.count() == 20_000


def test_task_estimate_sums_join_input_sizes(session_with, stored):
    path, n_bytes = stored
    session = session_with({BYTES_PER_TASK_KEY: 1})
    assert (
        estimate_task_count(
            session.read.parquet(path).join(session.read.parquet(path), "id")
        )
        == 2 * n_bytes
    )


def test_unknown_input_size_defaults_to_one_task_per_core(session_with):
    session = session_with({BYTES_PER_TASK_KEY: 1})
    assert estimate_task_count(
        session.createDataFrame([(1,)], "id bigint")
    ) == parallelism(session)


def test_task_count_does_not_change_recommendations(spark, session_with, small_dir):
    def collect_recommendations(session):
        return sorted(
            recommend_all_users(session, small_dir)
            .select("user_id", "rank", "movie_id")
            .collect()
        )

    assert collect_recommendations(
        session_with({BYTES_PER_TASK_KEY: 1000})
    ) == collect_recommendations(spark)
