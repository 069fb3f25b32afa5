"""Top-N recommendations of unrated movies for every user in ``history``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.functions.ratings import (
    MAX_RATING,
    MIN_RATING,
    clip_rating,
    has_user_and_movie,
)
from tastegrid.functions.vectors import dot_product
from tastegrid.kernels.selection import (
    SCORE_TOLERANCE,
    SHORTLIST_FRACTION,
    ScoringSettings,
)
from tastegrid.models.factor_model import FactorModel
from tastegrid.operators.catalog import (
    attach_titles,
    get_distinct_movie_ids,
    explode_movie_genres,
)
from tastegrid.operators.joins import join_lookup, filter_by_keys
from tastegrid.operators.leaderboards import (
    rank_all_movies,
    get_top_ranked_movies,
    compute_movie_totals,
)
from tastegrid.operators.matching import find_top_matches, find_top_matches_tiled
from tastegrid.operators.ranking import validate_top_n, rank_all, get_top_n
from tastegrid.operators.users import get_favourite_genres, get_unrated_movies, user_ids
from tastegrid.sources.schemas import GENRES
from tastegrid.sources.workspace import materialize

# Number of vector norm buckets. Each bucket's maximum bias and norm bound the scores of non-shortlisted movies.
NORM_BUCKETS = 32


def recommend(
    model: FactorModel,
    movies: DataFrame,
    history: DataFrame,
    n: int = 10,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top ``n`` unrated movies as ``user_id, rank, movie_id, predicted_rating``.

    Scores are clipped before ranking, and ties are broken by ascending movie id. Users and movies
    missing from the model are scored without their bias and factors. ``users`` restricts the output
    to its distinct ``user_id`` values and may include a per-user ``n`` column.
    """
    queries = None
    if users is not None:
        users = materialize(users)
        history = filter_by_keys(history, users, "user_id")
        queries = users.withColumnsRenamed({"user_id": "id", "n": "depth"})
    return _search_candidates(
        history,
        model.users,
        _get_candidates(model, movies),
        _scoring(model),
        n,
        queries,
    )


def recommend_from_shortlist(
    model: FactorModel, movies: DataFrame, history: DataFrame, n: int, max_cosine: float
) -> DataFrame:
    """Approximate ``recommend`` by scoring a shortlist of the movies with the largest biases and vector norms.

    A user falls back to a full catalog search if a non-shortlisted movie could enter their top ``n`` with
    a cosine similarity of ``max_cosine`` to their vector. The shortlist and upper bound are computed over
    the whole catalog and both searches are exact, so size limits do not affect the results.
    """
    bias_and_norm = [
        F.coalesce("bias", F.lit(0.0)).alias("bias"),
        _factor_norm(model).alias("length"),
    ]
    candidates = materialize(
        _get_candidates(model, movies).select("movie_id", "factors", *bias_and_norm)
    )
    n_movies, mean_norm, max_norm = candidates.selectExpr(
        "count(*)", "float(avg(length))", "max(length)"
    ).first()
    ranked = rank_all(
        candidates,
        [(F.col("bias") + F.col("length") * F.lit(mean_norm)).desc(), "movie_id"],
    )
    is_shortlisted = F.col("rank") <= max(n, n_movies * SHORTLIST_FRACTION)
    recs = materialize(
        _search_candidates(
            history,
            model.users,
            ranked.filter(is_shortlisted).drop("rank"),
            _scoring(model),
            n,
        )
    )

    norm_bucket = F.ceil(F.try_divide("length", F.lit(max_norm)) * NORM_BUCKETS)
    maxima = F.array(F.max("bias"), F.max("length")).alias("greatest")
    bounds = (
        ranked.filter(~is_shortlisted)
        .groupBy(norm_bucket)
        .agg(maxima)
        .agg(F.collect_list("greatest"))
        .scalar()
    )
    max_movie_term = F.array_max(
        F.transform(
            "limits", lambda bound: bound[0] + max_cosine * F.col("length") * bound[1]
        )
    )
    cutoffs = recs.filter(F.col("rank") == n).join(model.users, "user_id", "left")
    cutoffs = cutoffs.select(
        "user_id", "predicted_rating", *bias_and_norm, bounds.alias("limits")
    )
    upper_bound = clip_rating(
        model.global_mean + F.col("bias") + max_movie_term + SCORE_TOLERANCE
    )
    resolved_users = materialize(
        cutoffs.filter(F.col("predicted_rating") > upper_bound).select("user_id")
    )
    fallback_history = join_lookup(history, resolved_users, "user_id", "left_anti")
    return filter_by_keys(recs, resolved_users, "user_id").union(
        recommend(model, movies, fallback_history, n)
    )


def recommend_with_titles(
    model: FactorModel, movies: DataFrame, history: DataFrame, n: int = 10
) -> DataFrame:
    """Run ``recommend`` for all users and add each movie's ``title``."""
    recs = attach_titles(recommend(model, movies, history, n), movies)
    return recs.select("user_id", "rank", "movie_id", "title", "predicted_rating")


def build_recommendation_upserts(
    model: FactorModel, movies: DataFrame, history: DataFrame, users: DataFrame, n: int
) -> DataFrame:
    """Build recommendation rows to upsert. Users with no candidates get a null row to overwrite their old list."""
    return users.join(recommend(model, movies, history, n, users), "user_id", "left")


def drop_placeholders(stored_recs: DataFrame) -> DataFrame:
    """Drop the null placeholder rows added by ``build_recommendation_upserts``."""
    return stored_recs.filter(F.col("rank").isNotNull())


def recommend_implicit(
    model: FactorModel, movies: DataFrame, history: DataFrame, n: int
) -> DataFrame:
    """Recommend movies with an implicit feedback model, whose ``score`` is not a rating and is not clipped."""
    candidates = _get_candidates(model, movies)
    recs = _search_candidates(
        history.filter(has_user_and_movie()),
        model.users,
        candidates,
        ScoringSettings(model.n_factors),
        n,
    )
    return recs.withColumnRenamed("predicted_rating", "score")


def rank_unrated(
    model: FactorModel,
    movies: DataFrame,
    history: DataFrame,
    user_id: int,
    n: int | None = None,
) -> DataFrame:
    """Rank one user's unrated movies as ``rank, movie_id, title, predicted_rating``, keeping the top ``n`` if set."""
    scored = attach_titles(
        model.for_user(user_id).predict(get_unrated_movies(movies, history, user_id)),
        movies,
    )
    order_by = [F.desc("predicted_rating"), "movie_id"]
    ranked = rank_all(scored, order_by) if n is None else get_top_n(scored, order_by, n)
    return ranked.select("rank", "movie_id", "title", "predicted_rating")


def recommend_in_favourite_genre(
    model: FactorModel, movies: DataFrame, history: DataFrame, n: int
) -> DataFrame:
    """Recommend movies from each user's most frequently rated ``genre``."""
    pool_id = F.array_position(F.lit(list(GENRES)), F.col("genre")).alias("pool")
    favourites = materialize(get_favourite_genres(movies, history))
    queries = favourites.select(F.col("user_id").alias("id"), pool_id)
    candidates = (
        explode_movie_genres(movies)
        .select("movie_id", pool_id)
        .join(model.movies, "movie_id", "left")
    )
    return _search_candidates(
        history, model.users, candidates, _scoring(model), n, queries
    ).join(favourites, "user_id")


def recommend_best_rated(movies: DataFrame, history: DataFrame, n: int) -> DataFrame:
    """Return each user's top ``n`` unrated movies by ``average_rating``. Does not require a trained model.

    All users share one global ranking. Recommendations come from the gaps between the ranks of a user's
    rated movies, so the cost scales with the number of ratings rather than users times movies.
    """
    validate_top_n(n)
    ranking = rank_all_movies(movies, compute_movie_totals(history)).selectExpr(
        "rank AS place", "movie_id", "average_rating"
    )
    rated = join_lookup(
        history.dropna(subset="user_id").select("user_id", "movie_id"),
        ranking,
        "movie_id",
        "left",
    )
    rated_ranks = rated.selectExpr(
        "user_id", "explode(array(0, coalesce(place, 0))) AS taken"
    ).distinct()
    user_window = Window.partitionBy("user_id").orderBy("taken")
    n_unrated_before = F.col("taken") + 1 - F.row_number().over(user_window)
    n_from_gap = F.least(
        n - n_unrated_before, F.lead("taken").over(user_window) - F.col("taken") - 1
    )
    gaps = rated_ranks.withColumns(
        {"n_before": n_unrated_before, "n_used": n_from_gap}
    ).filter("n_used > 0")
    recs = gaps.selectExpr("*", "explode(sequence(1, n_used)) AS step")
    recs = recs.selectExpr(
        "user_id", "n_before + step AS rank", "taken + step AS place"
    )
    return join_lookup(recs, ranking, "place").drop("place")


def recommend_or_fall_back(
    model: FactorModel, movies: DataFrame, history: DataFrame, users: DataFrame, n: int
) -> DataFrame:
    """Return ``user_id, rank, movie_id, score, source`` from the model, or the leaderboard for cold-start users."""
    model_recs = recommend(model, movies, history, n, users).withColumnRenamed(
        "predicted_rating", "score"
    )
    entry = F.struct("rank", "movie_id", F.col("average_rating").alias("score"))
    leaderboard = (
        get_top_ranked_movies(movies, compute_movie_totals(history), n)
        .agg(F.collect_list(entry))
        .scalar()
    )
    cold_start_users = users.join(user_ids(history), "user_id", "left_anti")
    fallback = cold_start_users.withColumn("board", leaderboard).select(
        "user_id", F.inline("board")
    )
    return model_recs.withColumn("source", F.lit("model")).unionByName(
        fallback.withColumn("source", F.lit("average"))
    )


def find_top_users_per_movie(
    model: FactorModel, movies: DataFrame, history: DataFrame, n: int
) -> DataFrame:
    """Return each catalog movie's top ``n`` users by predicted rating, excluding users who already rated it."""
    users = materialize(user_ids(history))
    matches = find_top_matches_tiled(
        seekers=_get_candidates(model, movies).withColumnRenamed("movie_id", "id"),
        options=users.join(model.users, "user_id", "left").withColumnRenamed(
            "user_id", "option_id"
        ),
        history=history.filter(has_user_and_movie()).selectExpr(
            "movie_id AS id", "user_id AS option_id"
        ),
        scoring=_scoring(model),
        depth=n,
    )
    return matches.toDF("movie_id", "rank", "user_id", "predicted_rating")


def _get_candidates(model: FactorModel, movies: DataFrame) -> DataFrame:
    return get_distinct_movie_ids(movies).join(model.movies, "movie_id", "left")


def _factor_norm(model: FactorModel) -> Column:
    return F.coalesce(
        F.sqrt(dot_product("factors", "factors", model.n_factors)), F.lit(0.0)
    )


def _scoring(model: FactorModel) -> ScoringSettings:
    return ScoringSettings(
        model.n_factors, offset=model.global_mean, bounds=(MIN_RATING, MAX_RATING)
    )


def _search_candidates(
    history: DataFrame,
    user_factors: DataFrame,
    candidates: DataFrame,
    scoring: ScoringSettings,
    n: int,
    queries: DataFrame | None = None,
) -> DataFrame:
    matches = find_top_matches(
        history=history.dropna(subset="user_id").selectExpr(
            "bigint(user_id) AS id", "bigint(movie_id) AS option_id"
        ),
        vectors=user_factors.withColumnRenamed("user_id", "id"),
        options=candidates.withColumn(
            "option_id", F.col("movie_id").cast("bigint")
        ).drop("movie_id"),
        scoring=scoring,
        depth=n,
        orders=queries,
    )
    return matches.toDF("user_id", "rank", "movie_id", "predicted_rating")
