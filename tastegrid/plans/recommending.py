"""Jobs that generate single-user and batch recommendations and report on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.models.factor_model import FactorModel
from tastegrid.models.published import PREVIOUS_MODEL, ModelSelector
from tastegrid.models.training import TrainingSettings, fit_choices
from tastegrid.operators import lists, recommendations
from tastegrid.operators.catalog import attach_titles
from tastegrid.operators.rating_graph import compute_random_walk_scores
from tastegrid.operators.recommendations import recommend, recommend_with_titles
from tastegrid.operators.requests import DEFAULT_USER_ID, RECOMMEND, validate_parameters
from tastegrid.operators.users import (
    get_distinct_rated_pairs,
    get_unrated_movies,
    user_ids,
)
from tastegrid.sources.outputs import Outputs
from tastegrid.sources.tables import read_tables


def recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: ModelSelector = ModelSelector(),
    n: int = 10,
) -> DataFrame:
    """Recommend the ``n`` highest-scoring unrated movies to every user with a rating history.

    Writes the table ``recommendations``.
    """
    with_titles = recommend_with_titles(*_load_inputs(spark, data_dir, model), n)
    return Outputs(spark, output_dir).write_table("recommendations", with_titles)


def approx_recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    model: ModelSelector = ModelSelector(),
    n: int = 10,
    max_cosine: float = 0.6,
) -> DataFrame:
    """Generate approximate recommendations for every user from a shortlist of the most promising eighth of the catalog.

    Most users only need the shortlist. The remaining movies are scored only if one of them could reach
    the user's top ``n``, assuming a cosine similarity of ``max_cosine`` to the user's vector.
    """
    return recommendations.recommend_from_shortlist(
        *_load_inputs(spark, data_dir, model), n, max_cosine
    )


def recommend_for_user(
    spark: SparkSession,
    data_dir: str,
    user_id: int = DEFAULT_USER_ID,
    n: int = 10,
    model: ModelSelector = ModelSelector(),
) -> DataFrame:
    """Return one user's top ``n`` unrated movies with titles, as served for a single request."""
    return recommendations.rank_unrated(
        *_load_inputs(spark, data_dir, model), user_id, n
    )


def rank_predictions(
    spark: SparkSession,
    data_dir: str,
    user_id: int = DEFAULT_USER_ID,
    model: ModelSelector = ModelSelector(),
) -> DataFrame:
    """Rank all of one user's unrated movies by predicted rating, without a top-N limit."""
    return recommendations.rank_unrated(*_load_inputs(spark, data_dir, model), user_id)


def recommend_by_average(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Recommend each user's top ``n`` unrated movies by mean rating. Does not require a model."""
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    with_titles = attach_titles(
        recommendations.recommend_best_rated(movies, ratings, n), movies
    )
    return with_titles.select("user_id", "rank", "movie_id", "title", "average_rating")


def recommend_with_fallback(
    spark: SparkSession,
    data_dir: str,
    model: ModelSelector = ModelSelector(),
    n: int = 10,
) -> DataFrame:
    """Generate model recommendations for every requesting user, falling back to the leaderboard for cold-start users."""
    requests, movies, ratings = read_tables(
        spark, data_dir, "requests", "movies", "ratings"
    )
    users = user_ids(validate_parameters(requests.filter(F.col("kind") == RECOMMEND)))
    recommended = recommendations.recommend_or_fall_back(
        model.load(spark, data_dir), movies, ratings, users, n
    )
    return attach_titles(recommended, movies).select(
        "user_id", "rank", "movie_id", "title", "score", "source"
    )


def recommend_by_genre(
    spark: SparkSession,
    data_dir: str,
    model: ModelSelector = ModelSelector(),
    n: int = 10,
) -> DataFrame:
    """Recommend the highest-scoring unrated movies in each user's most frequently rated genre."""
    recommended = recommendations.recommend_in_favourite_genre(
        *_load_inputs(spark, data_dir, model), n
    )
    return recommended.select(
        "user_id", "rank", "genre", "movie_id", "predicted_rating"
    )


def recommend_by_walk(
    spark: SparkSession,
    data_dir: str,
    user_id: int = DEFAULT_USER_ID,
    steps: int = 10,
    restart: float = 0.15,
) -> DataFrame:
    """Score one user's unrated movies by random walk with restart on the graph of users and the movies they liked.

    Does not require a model.
    """
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    scores = compute_random_walk_scores(ratings, user_id, steps, restart).join(
        get_unrated_movies(movies, ratings, user_id), "movie_id"
    )
    return attach_titles(scores, movies).select("movie_id", "title", "walk_score")


def recommend_from_implicit(
    spark: SparkSession,
    data_dir: str,
    n: int = 10,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Recommend what each user is likely to watch next using implicit feedback, ignoring rating values.

    The model is trained on the base set only; ``is_hit`` flags pairs that appear in the test set.
    """
    movies, base, test = read_tables(
        spark, data_dir, "movies", "ratings_base", "ratings_test"
    )
    recommended = recommendations.recommend_implicit(
        fit_choices(base, settings), movies, base, n
    )
    with_hits = recommended.join(
        get_distinct_rated_pairs(test).withColumn("is_hit", F.lit(True)),
        ["user_id", "movie_id"],
        "left",
    )
    return with_hits.fillna({"is_hit": False}).select(
        "user_id", "rank", "movie_id", "score", "is_hit"
    )


def audience_for_movies(
    spark: SparkSession,
    data_dir: str,
    model: ModelSelector = ModelSelector(),
    n: int = 10,
) -> DataFrame:
    """Return each movie's top ``n`` users by predicted rating, among those who have not rated it."""
    return recommendations.find_top_users_per_movie(
        *_load_inputs(spark, data_dir, model), n
    )


def explain_recommendations(
    spark: SparkSession,
    data_dir: str,
    model: ModelSelector = ModelSelector(),
    n: int = 10,
) -> DataFrame:
    """Explain each recommendation with the most similar movie that the user liked."""
    factor_model, movies, ratings = _load_inputs(spark, data_dir, model)
    return lists.explain(
        recommend(factor_model, movies, ratings, n), factor_model, ratings
    )


def diversify_recommendations(
    spark: SparkSession,
    data_dir: str,
    model: ModelSelector = ModelSelector(),
    n: int = 10,
    pool_size: int = 50,
    penalty: float = 0.125,
) -> DataFrame:
    """Re-rank each user's top ``pool_size`` candidates for genre diversity and keep ``n`` of them."""
    factor_model, movies, ratings = _load_inputs(spark, data_dir, model)
    return lists.diversify(
        recommend(factor_model, movies, ratings, pool_size), movies, n, penalty
    )


def recommendation_exposure(
    spark: SparkSession,
    data_dir: str,
    model: ModelSelector = ModelSelector(),
    n: int = 10,
) -> DataFrame:
    """Compare how often each movie is recommended and rated, to measure coverage and popularity bias."""
    factor_model, movies, ratings = _load_inputs(spark, data_dir, model)
    return lists.compute_exposure(
        recommend(factor_model, movies, ratings, n), movies, ratings
    )


def recommendation_overlap(
    spark: SparkSession,
    data_dir: str,
    model: ModelSelector = ModelSelector(),
    previous_model_name: str = PREVIOUS_MODEL,
    n: int = 10,
) -> DataFrame:
    """Measure the overlap between each user's recommendations from the previous and current models."""
    selectors = (ModelSelector(previous_model_name, model.model_dir), model)
    return lists.overlap(
        *[
            recommend(*_load_inputs(spark, data_dir, selector), n)
            for selector in selectors
        ]
    )


def _load_inputs(
    spark: SparkSession, data_dir: str, model: ModelSelector
) -> tuple[FactorModel, DataFrame, DataFrame]:
    return model.load(spark, data_dir), *read_tables(
        spark, data_dir, "movies", "ratings"
    )
