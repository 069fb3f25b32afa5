"""The exact similarity jobs in DuckDB SQL."""

from tastegrid.models.store import PRODUCTION_MODEL
from tastegrid.plans.shared_sql import IS_COMPLETE_RATING, best

_MOST_SIMILAR_FIRST = "round(similarity, 9) DESC, similar_id"


def _similarities_sql(ratings: str) -> str:
    return f"""
        user_values AS (SELECT user_id, movie_id, avg(rating) AS value FROM {ratings} WHERE {IS_COMPLETE_RATING} GROUP BY ALL),
        normed AS (SELECT *, sqrt(sum(value * value) OVER (PARTITION BY movie_id)) AS norm FROM user_values),
        similarities AS (
            SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_common,
                   sum(a.value * b.value) / max(a.norm * b.norm) AS similarity
            FROM normed a JOIN normed b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
            GROUP BY ALL HAVING count(*) >= 3 AND sum(a.value * b.value) > 0
        )"""


SIMILAR_MOVIES_BY_FACTORS = f"""
WITH vectors AS (
    SELECT movie_id, factors FROM movie_factors SEMI JOIN movies USING (movie_id)
    WHERE model_name = '{PRODUCTION_MODEL}' AND list_dot_product(factors, factors) > 0
), similarities AS (
    SELECT a.movie_id, b.movie_id AS similar_id, list_cosine_similarity(a.factors, b.factors) AS similarity
    FROM vectors a JOIN vectors b ON a.movie_id <> b.movie_id
)
SELECT movie_id, rank, similar_id, similarity FROM {best("similarities", 10, "movie_id", _MOST_SIMILAR_FIRST)}
"""

SIMILAR_MOVIES_BY_RATINGS = f"""
WITH {_similarities_sql("ratings")}
SELECT movie_id, rank, similar_id, n_common, similarity FROM {best("similarities", 10, "movie_id", _MOST_SIMILAR_FIRST)}
"""

PREDICT_BY_NEIGHBOURS = f"""
WITH {_similarities_sql("ratings_base")},
     pairs AS (SELECT DISTINCT user_id, movie_id FROM ratings_test WHERE {IS_COMPLETE_RATING}),
     neighbours AS (
        SELECT p.user_id, p.movie_id, s.similar_id, s.similarity, v.value
        FROM pairs p JOIN user_values v ON v.user_id = p.user_id
        JOIN similarities s ON s.movie_id = p.movie_id AND s.similar_id = v.movie_id
     )
SELECT user_id, movie_id, n_neighbours,
       CASE WHEN mean < 1 THEN 1 WHEN mean > 5 THEN 5 ELSE mean END AS predicted_rating
FROM (
    SELECT user_id, movie_id, count(similar_id)::INT AS n_neighbours, coalesce(
        sum(similarity * value) / sum(similarity), (SELECT avg(rating) FROM ratings_base WHERE {IS_COMPLETE_RATING})
    ) AS mean
    FROM pairs LEFT JOIN {best("neighbours", 40, "user_id, movie_id", _MOST_SIMILAR_FIRST)} USING (user_id, movie_id)
    GROUP BY user_id, movie_id
)
"""
