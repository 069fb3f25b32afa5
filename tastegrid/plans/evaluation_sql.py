"""DuckDB reference queries for the exact evaluation jobs."""

from tastegrid.models.store import PRODUCTION_MODEL
from tastegrid.plans.shared_sql import (
    IS_COMPLETE_RATING,
    TITLES,
    best,
    scored_pairs_sql,
    unrated_pairs_sql,
)

ERROR_METRICS = "sqrt(avg((predicted_rating - rating) ^ 2)) AS rmse, avg(abs(predicted_rating - rating)) AS mae"

_BASE_RATINGS = f"(SELECT * FROM ratings_base WHERE {IS_COMPLETE_RATING})"
_TEST_RATINGS = f"(SELECT * FROM ratings_test WHERE {IS_COMPLETE_RATING})"

SCORE_PAIRS = f"""
WITH pairs AS (SELECT DISTINCT user_id, movie_id FROM ratings_test WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
SELECT user_id, s.movie_id, if(t.movie_id IS NULL, 'Unknown', title) AS title, raw_score, predicted_rating
FROM {scored_pairs_sql("pairs")} s LEFT JOIN {TITLES} t ON t.movie_id = s.movie_id
"""

EVALUATE_MODEL = f"SELECT '{PRODUCTION_MODEL}' AS model_name, count(*) AS n_ratings, {ERROR_METRICS} FROM {scored_pairs_sql(_TEST_RATINGS)}"

COMPARE_MODELS = f"""
WITH per_model AS (SELECT *, unnest((SELECT list(model_name) FROM stored_models)) AS predictor FROM {_TEST_RATINGS}),
     per_mean AS (
        SELECT rating, unnest(['overall_mean', 'movie_mean', 'user_mean']) AS predictor,
               unnest([overall, coalesce(of_movie, overall), coalesce(of_user, overall)]) AS mean
        FROM (SELECT *, (SELECT avg(rating) FROM {_BASE_RATINGS}) AS overall FROM {_TEST_RATINGS})
        LEFT JOIN (SELECT movie_id, avg(rating) AS of_movie FROM {_BASE_RATINGS} GROUP BY movie_id) USING (movie_id)
        LEFT JOIN (SELECT user_id, avg(rating) AS of_user FROM {_BASE_RATINGS} GROUP BY user_id) USING (user_id)
     ),
     predictions AS (
        SELECT predictor, rating, predicted_rating FROM {scored_pairs_sql("per_model", "p.predictor")}
        UNION ALL SELECT predictor, rating, CASE WHEN mean < 1 THEN 1 WHEN mean > 5 THEN 5 ELSE mean END FROM per_mean
     ),
     predictors AS (
        SELECT model_name AS predictor FROM stored_models
        UNION ALL SELECT unnest(['overall_mean', 'movie_mean', 'user_mean'])
     )
SELECT *, (row_number() OVER (ORDER BY rmse, predictor))::INT AS rank FROM (
    SELECT predictor, count(rating) AS n_ratings, {ERROR_METRICS}
    FROM predictors LEFT JOIN predictions USING (predictor) GROUP BY predictor
)
"""

ERROR_BY_SEGMENT = f"""
SELECT if(knows_user, if(knows_movie, 'both', 'user_only'), if(knows_movie, 'movie_only', 'neither')) AS coverage,
       CASE WHEN n IS NULL THEN 'none' WHEN n < 20 THEN 'light'
            WHEN n < 100 THEN 'regular' ELSE 'heavy' END AS activity,
       count(*) AS n_ratings, {ERROR_METRICS}, avg(predicted_rating - rating) AS mean_error
FROM {scored_pairs_sql(_TEST_RATINGS)} LEFT JOIN (SELECT user_id, count(*) AS n FROM {_BASE_RATINGS} GROUP BY user_id) USING (user_id)
GROUP BY coverage, activity
"""

PREDICTION_CALIBRATION = f"""
SELECT least(15, floor((predicted_rating - 1) * 4))::INT AS bin, count(*) AS n_ratings,
       avg(predicted_rating) AS mean_predicted, avg(rating) AS mean_rating,
       count(*) FILTER (raw_score < 1 OR raw_score > 5) AS n_clipped
FROM {scored_pairs_sql(_TEST_RATINGS)} GROUP BY bin
"""

RANKING_METRICS = f"""
WITH candidates AS {unrated_pairs_sql("ratings_base")},
     relevant AS (FROM candidates INTERSECT SELECT user_id, movie_id FROM ratings_test WHERE rating >= 4)
SELECT user_id, n_relevant, hits, hits / 10 AS precision_at_10, hits / n_relevant AS recall_at_10,
       gain / list_sum([1 / log2(place + 1) FOR place IN generate_series(1, least(10, n_relevant))]) AS ndcg_at_10
FROM (
    SELECT user_id, count(*) AS n_relevant, count(rank)::INT AS hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM relevant LEFT JOIN {best(scored_pairs_sql("candidates"), 10)} USING (user_id, movie_id) GROUP BY user_id
)
"""
