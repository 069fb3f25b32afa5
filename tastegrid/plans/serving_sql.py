"""The serving jobs in DuckDB SQL."""

from tastegrid.models.store import PRODUCTION_MODEL
from tastegrid.plans.shared_sql import (
    TITLES,
    VALID_RECOMMEND_REQUESTS,
    best,
    ranked_averages_sql,
    scored_pairs_sql,
    unrated_pairs_sql,
)

START_SERVICE = f"""
SELECT 'movies' AS name, count(*) AS n_rows FROM movies
UNION ALL SELECT 'ratings', count(*) FROM ratings
UNION ALL SELECT 'movie_ratings', count(*) FROM movies JOIN ratings USING (movie_id)
UNION ALL SELECT 'average_ratings', count(*) FROM {ranked_averages_sql()}
UNION ALL SELECT 'top_' || n, least(n, (SELECT count(*) FROM {ranked_averages_sql()})) FROM unnest([10, 20, 50, 100]) t(n)
UNION ALL SELECT 'user_factors', count(*) FROM user_factors WHERE model_name = '{PRODUCTION_MODEL}'
UNION ALL SELECT 'movie_factors', count(*) FROM movie_factors WHERE model_name = '{PRODUCTION_MODEL}'
"""

VALIDATE_REQUESTS = """
SELECT *, CASE
    WHEN kind IS NULL OR kind NOT IN ('top_movies', 'user_ratings', 'recommend') THEN 'unknown kind'
    WHEN user_id NOT BETWEEN 1 AND 1000000 THEN 'user_id out of range'
    WHEN n > 100 OR n < if(kind = 'top_movies', 10, 1) THEN 'n out of range'
    WHEN kind = 'top_movies' AND n NOT IN (10, 20, 50, 100) THEN 'n must be one of [10, 20, 50, 100]'
    WHEN kind = 'user_ratings' AND user_id NOT IN (SELECT user_id FROM ratings WHERE user_id IS NOT NULL)
        THEN 'Not Found User ' || user_id
    END AS error
FROM (
    SELECT DISTINCT request_id, kind,
           CASE WHEN kind IN ('user_ratings', 'recommend') THEN coalesce(user_id, 1) END AS user_id,
           CASE WHEN kind IN ('top_movies', 'recommend') THEN coalesce(n, 10) END AS n
    FROM requests
)
"""

KNOWN_USERS = """
SELECT q.user_id, count(r.user_id) AS n_ratings, n_ratings > 0 AS known,
       CASE WHEN n_ratings = 0 THEN 'Not Found User ' || q.user_id END AS error
FROM (SELECT DISTINCT user_id FROM requests WHERE user_id IS NOT NULL) q
LEFT JOIN ratings r ON r.user_id = q.user_id GROUP BY q.user_id
"""

SERVE_TOP_MOVIES = f"""
SELECT request_id, rank, movie_id, title, average_rating
FROM (SELECT DISTINCT request_id, coalesce(n, 10) AS n FROM requests WHERE kind = 'top_movies')
JOIN {ranked_averages_sql()} ON rank <= n WHERE n IN (10, 20, 50, 100)
"""

SERVE_USER_RATINGS = """
SELECT user_id, movie_id, rating, n_requests FROM ratings JOIN (
    SELECT coalesce(user_id, 1) AS user_id, count(DISTINCT request_id) AS n_requests
    FROM requests WHERE kind = 'user_ratings' GROUP BY 1
) USING (user_id) WHERE user_id BETWEEN 1 AND 1000000
"""

SERVE_RECOMMENDATIONS = f"""
SELECT request_id, user_id, rank, movie_id, title, predicted_rating
FROM {VALID_RECOMMEND_REQUESTS} JOIN {best(scored_pairs_sql(unrated_pairs_sql()), 100)} USING (user_id) JOIN {TITLES} USING (movie_id)
WHERE rank <= n
"""
