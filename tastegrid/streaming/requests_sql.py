"""DuckDB SQL equivalent of the streaming job that serves recommendation requests."""

from tastegrid.plans.shared_sql import VALID_RECOMMEND_REQUESTS, best, scored_pairs_sql

STREAM_SERVE_REQUESTS = f"""
WITH asked AS {VALID_RECOMMEND_REQUESTS},
     history AS (
        SELECT request_id, movie_id FROM asked JOIN ratings USING (user_id)
        UNION SELECT request_id, movie_id FROM asked JOIN rating_feed USING (user_id) WHERE arrived_at < received_at
     ),
     candidates AS (
        SELECT * FROM (
            SELECT *, unnest((SELECT list(DISTINCT movie_id) FROM movies)) AS movie_id
            FROM asked SEMI JOIN history USING (request_id)
        ) ANTI JOIN history USING (request_id, movie_id)
     )
SELECT request_id, rank, user_id, movie_id, predicted_rating FROM {best(scored_pairs_sql("candidates"), "n", per="request_id")}
"""
