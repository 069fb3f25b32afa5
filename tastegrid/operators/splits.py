"""Train/test splits and cross-validation folds for complete ratings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.functions.hashing import bucket_of, uniform_hash
from tastegrid.functions.ratings import is_complete
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.ranking import get_top_n_per_group
from tastegrid.session import parallelism
from tastegrid.sources.workspace import materialize

TEST_FRACTION = 0.25
SALT_BUCKETS_PER_TASK = 4


def split_by_pair(
    ratings: DataFrame, seed: int, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Add a pseudorandom ``split`` column (``train`` or ``test``) without a shuffle.

    The assignment is a hash of the seed, user id and movie id, so duplicate pairs stay in the same
    split and the result is independent of row order and partitioning.
    """
    split = F.when(_pair_uniform_hash(seed) < test_fraction, "test").otherwise("train")
    return ratings.filter(is_complete()).withColumn("split", split)


def assign_folds(ratings: DataFrame, n_folds: int, seed: int) -> DataFrame:
    """Add a ``fold`` column from 1 to ``n_folds``, hashed per user-movie pair as in ``split_by_pair``."""
    return ratings.filter(is_complete()).withColumn(
        "fold", (_pair_uniform_hash(seed) * n_folds).cast("int") + 1
    )


def hold_out_latest(ratings: DataFrame, n_test: int, min_ratings: int) -> DataFrame:
    """Add ``split``: ``test`` for the latest ``n_test`` rows of users with at least ``min_ratings``, else ``base``.

    Each task emits only the latest few rows per user, which determine the user's test cutoff. All rows
    are then compared with the cutoff, so the history is shuffled at most once and never fully ranked.
    """
    complete_ratings = ratings.filter(is_complete())
    sort_key = F.struct("rated_at", "movie_id", "rating")
    latest_first = [F.desc_nulls_last("rated_at"), F.desc("movie_id"), F.desc("rating")]
    latest = get_top_n_per_group(
        complete_ratings, ["user_id"], latest_first, max(n_test + 1, min_ratings)
    )
    latest_keys = latest.groupBy("user_id").agg(
        F.sort_array(F.collect_list(sort_key), asc=False).alias("newest")
    )
    cutoff_key = F.get("newest", n_test - 1)
    n_tied_tests = F.when(
        F.get("newest", n_test) == cutoff_key,
        n_test + 1 - F.array_position("newest", cutoff_key),
    )
    cutoffs = latest_keys.filter(F.size("newest") >= min_ratings).select(
        "user_id",
        F.array_min(F.slice("newest", 1, n_test)).alias("cut"),
        n_tied_tests.alias("n_tied_tests"),
    )

    joined = join_lookup(complete_ratings, materialize(cutoffs), "user_id", "left")
    # An equality predicate would become a join key in one branch and prevent shuffle reuse between the two.
    needs_tiebreak = (
        sort_key.between(F.col("cut"), F.col("cut")) & F.col("n_tied_tests").isNotNull()
    )
    unambiguous = joined.filter(~needs_tiebreak).withColumn(
        "is_test", sort_key >= F.col("cut")
    )
    flagged = unambiguous.unionByName(_split_tied_rows(joined.filter(needs_tiebreak)))
    return flagged.select(
        *ratings.columns,
        F.when(F.col("is_test"), "test").otherwise("base").alias("split")
    )


def _split_tied_rows(tied_rows: DataFrame) -> DataFrame:
    """Set ``is_test`` on ``n_tied_tests`` of each user's tied rows.

    Rows are salted to avoid skew, and only the first ``n_tied_tests`` of each salt bucket are ranked together.
    """
    n_salt_buckets = SALT_BUCKETS_PER_TASK * parallelism(tied_rows.sparkSession)
    in_top_n = F.row_number().over(
        Window.partitionBy("user_id", "lane").orderBy("movie_id")
    ) <= F.col("n_tied_tests")
    return (
        tied_rows.withColumn("lane", bucket_of(n_salt_buckets, F.spark_partition_id()))
        .withColumn("lane", F.when(~in_top_n, F.col("lane")))
        .withColumn("is_test", F.col("lane").isNull() & in_top_n)
        .drop("lane")
    )


def _pair_uniform_hash(seed: int) -> Column:
    return uniform_hash(seed, "user_id", "movie_id")
