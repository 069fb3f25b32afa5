"""Approximate aggregations using fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.functions.ratings import is_complete
from tastegrid.functions.times import is_valid_epoch, utc_month
from tastegrid.operators.catalog import explode_movie_genres
from tastegrid.operators.joins import join_lookup
from tastegrid.sources.schemas import SIDES

# 2^14 registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
QUANTILE_ACCURACY = 10_000


def estimate_distinct_raters(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Estimate the distinct user count per genre, for each UTC month and for the period ``all``.

    Ratings are aggregated into one HyperLogLog sketch per genre and month, and these are merged for the totals.
    """
    rated_at = F.col("rated_at")
    valid_ratings = ratings.filter(
        F.col("user_id").isNotNull() & is_valid_epoch(rated_at)
    )
    periods = F.array(
        F.substring(F.col("month").cast("string"), 1, len("yyyy-MM")), F.lit("all")
    )
    return (
        join_lookup(
            valid_ratings.withColumn("month", utc_month(rated_at)),
            explode_movie_genres(movies),
            "movie_id",
        )
        .groupBy("month", "genre")
        .agg(F.hll_sketch_agg("user_id", DISTINCT_SKETCH_BITS).alias("sketch"))
        .withColumn("period", F.explode(periods))
        .groupBy("genre", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_raters"))
    )


def estimate_activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the rating count and mean rating, across users and across movies."""
    quantiles = [percentile / 100 for percentile in percentiles]

    def estimate_quantiles(side: str) -> DataFrame:
        measures = {
            f"{side}_count": F.count("*").cast("double"),
            f"{side}_mean": F.avg("rating"),
        }
        return (
            ratings.filter(is_complete())
            .groupBy(f"{side}_id")
            .agg(*[expr.alias(name) for name, expr in measures.items()])
            .agg(
                *[
                    F.percentile_approx(name, quantiles, QUANTILE_ACCURACY).alias(name)
                    for name in measures
                ]
            )
            .unpivot([], list(measures), "measure", "estimates")
        )

    return (
        estimate_quantiles("user")
        .unionByName(estimate_quantiles("movie"))
        .select("measure", F.posexplode("estimates").alias("position", "estimate"))
        .select(
            "measure",
            F.lit(list(percentiles))[F.col("position")].alias("pct"),
            "estimate",
        )
    )


def find_heavy_hitters(ratings: DataFrame, min_support: float) -> DataFrame:
    """Return the users and movies that account for at least ``min_support`` of all rows, with exact row counts.

    A frequent-items sketch yields at most ``2 / min_support`` candidates per side, with no false negatives.
    A second scan counts only those individually, so per-id counts for the rest are never shuffled.
    """
    candidates = ratings.freqItems(
        [f"{side}_id" for side in SIDES], min_support / 2
    ).first()
    entries = []
    for side, ids in zip(SIDES, candidates):
        in_list = ", ".join(
            [
                "NULL",
                *(
                    str(candidate_id)
                    for candidate_id in ids
                    if candidate_id is not None
                ),
            ]
        )
        entries.append(
            F.expr(
                f"struct('{side}' AS side, if({side}_id IN ({in_list}), {side}_id, NULL) AS id)"
            )
        )
    counts = (
        ratings.select(F.inline(F.array(*entries)))
        .groupBy("side", "id")
        .agg(F.count("*").alias("n_rows"))
    )
    shares = counts.withColumn(
        "share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("side"))
    )
    return shares.filter(
        F.col("id").isNotNull() & (F.col("share") >= min_support)
    ).drop("share")
