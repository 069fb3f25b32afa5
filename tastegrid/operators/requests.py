"""Validation rules for service requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.times import min_time_nulls_first
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.leaderboards import TIERS
from tastegrid.operators.users import count_ratings_per_user, user_ids

TOP_MOVIES = "top_movies"
USER_RATINGS = "user_ratings"
RECOMMEND = "recommend"
REQUEST_KINDS = (TOP_MOVIES, USER_RATINGS, RECOMMEND)

# Defaults and inclusive ranges of the request parameters.
DEFAULT_USER_ID = 1
DEFAULT_LIST_LENGTH = 10
USER_ID_RANGE = (1, 1_000_000)
RECOMMEND_LENGTH_RANGE = (1, 100)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate requests. Rows with the same ``request_id`` are assumed to be identical."""
    return requests.select("request_id", "kind", "user_id", "n").distinct()


def validate_parameters(requests: DataFrame) -> DataFrame:
    """Apply defaults, null out parameters the request kind does not use and add ``error`` (null if valid)."""
    kind = F.col("kind")
    user_id = F.col("user_id")
    n = F.col("n")
    with_defaults = requests.withColumns(
        {
            "user_id": F.when(
                kind.isin(USER_RATINGS, RECOMMEND),
                F.coalesce(user_id, F.lit(DEFAULT_USER_ID)),
            ),
            "n": F.when(
                kind.isin(TOP_MOVIES, RECOMMEND),
                F.coalesce(n, F.lit(DEFAULT_LIST_LENGTH)),
            ),
        }
    )
    error = (
        F.when(_has_unknown_kind(), "unknown kind")
        .when(~user_id.between(*USER_ID_RANGE), "user_id out of range")
        .when(
            (kind == RECOMMEND) & ~n.between(*RECOMMEND_LENGTH_RANGE), "n out of range"
        )
        .when(
            (kind == TOP_MOVIES) & ~n.between(min(TIERS), max(TIERS)), "n out of range"
        )
        .when((kind == TOP_MOVIES) & ~n.isin(*TIERS), f"n must be one of {list(TIERS)}")
    )
    return with_defaults.withColumn("error", error)


def validate_users_exist(
    validated: DataFrame, ratings: DataFrame, kind: str
) -> DataFrame:
    """Set ``error`` on otherwise valid requests of ``kind`` whose user is not in ``ratings``."""
    joined = join_lookup(
        validated,
        user_ids(ratings).withColumn("_known", F.lit(True)),
        "user_id",
        "left",
    )
    return _reject_users(
        joined, (F.col("kind") == kind) & F.col("_known").isNull()
    ).drop("_known")


def validate_users_exist_as_of(validated: DataFrame, history: DataFrame) -> DataFrame:
    """Set ``error`` on otherwise valid requests whose user has no history before ``received_at``.

    ``history`` is the output of ``build_timestamped_history``.
    """
    first_seen = history.groupBy("user_id").agg(
        min_time_nulls_first("known_since").alias("_since")
    )
    joined = join_lookup(
        validated, first_seen.withColumn("_known", F.lit(True)), "user_id", "left"
    )
    return _reject_users(
        joined, F.expr("_known IS NULL OR _since >= received_at")
    ).select(*validated.columns)


def matches_kind_or_unknown(kind: str) -> Column:
    """Match requests of ``kind`` or of an unknown kind. Every serving job reports unknown kinds as rejected."""
    return (F.col("kind") == kind) | _has_unknown_kind()


def accepted(validated: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated.filter(F.col("error").isNull())


def rejected(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation."""
    return validated.filter(F.col("error").isNotNull())


def check_user_existence(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each requested user's rating count, a ``known`` flag and an ``error`` if the user is not found."""
    counts = (
        user_ids(requests)
        .join(count_ratings_per_user(ratings), "user_id", "left")
        .fillna({"n_ratings": 0})
    )
    is_known = F.col("n_ratings") > 0
    return counts.withColumns(
        {"known": is_known, "error": F.when(~is_known, _user_not_found_error())}
    )


def _reject_users(validated: DataFrame, is_unknown: Column) -> DataFrame:
    return validated.withColumn(
        "error", F.coalesce("error", F.when(is_unknown, _user_not_found_error()))
    )


def _user_not_found_error() -> Column:
    return F.concat(F.lit("Not Found User "), F.col("user_id").cast("string"))


def _has_unknown_kind() -> Column:
    return F.col("kind").isNull() | ~F.col("kind").isin(*REQUEST_KINDS)
