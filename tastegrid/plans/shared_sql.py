"""Subqueries shared by the jobs' SQL statements. They are intentionally simple and brute-force."""

from tastegrid.models.store import PRODUCTION_MODEL
from tastegrid.sources.schemas import GENRES

IS_COMPLETE_RATING = (
    "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"
)

TITLES = "(SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id)"

DISTINCT_EVENTS = "(SELECT DISTINCT * FROM rating_feed)"

MOVIE_MEANS = """(
    SELECT movie_id, count(*) AS n_ratings, sum(rating) AS rating_sum, sum(rating)::DOUBLE / count(*) AS average_rating
    FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
)"""

MOVIE_GENRES = "({})".format(
    " UNION ".join(
        f"SELECT movie_id, '{genre}' AS genre FROM movies WHERE genre_{genre} = 1"
        for genre in GENRES
    )
)

VALID_RECOMMEND_REQUESTS = """(
    SELECT DISTINCT request_id, coalesce(user_id, 1) AS user_id, coalesce(n, 10) AS n, received_at FROM requests
    WHERE kind = 'recommend' AND coalesce(user_id, 1) BETWEEN 1 AND 1000000 AND coalesce(n, 10) BETWEEN 1 AND 100
)"""

ARRIVAL_SECONDS = "floor(epoch_us(arrived_at) / 1e6)::BIGINT"


def utc_date_sql(epoch_seconds: str) -> str:
    """Build an expression that converts epoch seconds to a UTC date."""
    return f"(DATE '1970-01-01' + floor({epoch_seconds} / 86400)::INT)"


def scored_pairs_sql(pairs: str, model_name_expr: str = f"'{PRODUCTION_MODEL}'") -> str:
    """Build a subquery that scores ``pairs`` with the model named by the SQL expression ``model_name_expr``."""
    return f"""(
        SELECT *, greatest(1, least(5, raw_score)) AS predicted_rating FROM (
            SELECT p.*, u.bias IS NOT NULL AS knows_user, m.bias IS NOT NULL AS knows_movie,
                   s.global_mean + coalesce(u.bias, 0) + coalesce(m.bias, 0)
                       + coalesce(list_dot_product(u.factors, m.factors), 0) AS raw_score
            FROM {pairs} p
            JOIN stored_models s ON s.model_name = {model_name_expr}
            LEFT JOIN user_factors u ON u.model_name = s.model_name AND u.user_id = p.user_id
            LEFT JOIN movie_factors m ON m.model_name = s.model_name AND m.movie_id = p.movie_id
        )
    )"""


def unrated_pairs_sql(history: str = "ratings") -> str:
    """Build a subquery that pairs each user in ``history`` with every catalog movie they have no row for."""
    return f"""(
        SELECT user_id, movie_id FROM (
            SELECT user_id, unnest((SELECT list(DISTINCT movie_id) FROM movies)) AS movie_id
            FROM (SELECT DISTINCT user_id FROM {history} WHERE user_id IS NOT NULL)
        ) ANTI JOIN {history} USING (user_id, movie_id)
    )"""


def best(
    relation: str,
    n: int | str,
    per: str = "user_id",
    order: str = "predicted_rating DESC, movie_id",
) -> str:
    """Build a subquery that selects the top ``n`` rows per group and adds their ``rank``."""
    return f"""(
        SELECT *, (row_number() OVER (PARTITION BY {per} ORDER BY {order}))::INT AS rank FROM {relation} QUALIFY rank <= {n}
    )"""


def ranked_averages_sql(movies: str = "movies", ratings: str = "ratings") -> str:
    """Build a subquery that ranks each distinct (movie_id, title) with at least one rating row by mean rating."""
    return f"""(
        SELECT (row_number() OVER (ORDER BY average_rating DESC NULLS LAST, movie_id, title NULLS FIRST))::INT AS rank,
               movie_id, title, average_rating
        FROM (
            SELECT movie_id, title, sum(rating)::DOUBLE / count(rating) AS average_rating
            FROM {movies} JOIN {ratings} USING (movie_id) GROUP BY movie_id, title
        )
    )"""


def leaderboard_tiers_sql(ranked: str) -> str:
    """Build a query that expands each ranked row into one row per leaderboard tier that includes its rank."""
    return f"SELECT * FROM (SELECT unnest([10, 20, 50, 100]) AS tier, * FROM {ranked}) WHERE rank <= tier"
