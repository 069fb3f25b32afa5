"""The exact training jobs in DuckDB SQL."""

from tastegrid.plans.shared_sql import IS_COMPLETE_RATING

SPLIT_PER_USER = f"""
SELECT *, if(
    count(*) OVER (PARTITION BY user_id) >= 20
    AND row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, movie_id DESC, rating DESC) <= 10,
    'test', 'base') AS split
FROM ratings WHERE {IS_COMPLETE_RATING}
"""


def _fit_biases_sql(iterations: int) -> str:
    step_ctes = "".join(f""", movies_{step} AS MATERIALIZED (
            SELECT movie_id, count(*) AS n_ratings, sum(rating - mean - bias) / (count(*) + 10) AS bias
            FROM usable JOIN users_{step - 1} USING (user_id) GROUP BY movie_id
        ), users_{step} AS MATERIALIZED (
            SELECT user_id, count(*) AS n_ratings, sum(rating - mean - bias) / (count(*) + 10) AS bias
            FROM usable JOIN movies_{step} USING (movie_id) GROUP BY user_id
        )""" for step in range(1, iterations + 1))
    return f"""
        WITH usable AS MATERIALIZED (SELECT *, avg(rating) OVER () AS mean FROM ratings_base WHERE {IS_COMPLETE_RATING}),
             users_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS bias FROM usable){step_ctes}
        SELECT *, (SELECT max(mean) FROM usable) AS global_mean FROM (
            SELECT 'movie' AS side, movie_id AS id, n_ratings, bias FROM movies_{iterations}
            UNION ALL SELECT 'user', * FROM users_{iterations}
        )
    """


FIT_BIASES = _fit_biases_sql(1)

FIT_BIASES_ALTERNATING = _fit_biases_sql(10)
