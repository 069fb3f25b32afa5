"""DuckDB reference queries for the merge jobs."""

from tastegrid.plans.ingestion_sql import ACCEPTED_MOVIE_LINES
from tastegrid.plans.shared_sql import (
    IS_COMPLETE_RATING,
    TITLES,
    best,
    scored_pairs_sql,
    unrated_pairs_sql,
)

MERGE_RATING_FEED = f"""
SELECT user_id, movie_id, rating, rated_at, source
FROM (SELECT *, 'history' AS source FROM ratings UNION ALL BY NAME SELECT *, 'feed' AS source FROM rating_feed)
WHERE {IS_COMPLETE_RATING}
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, source = 'feed' DESC, event_id DESC, rating DESC
) = 1
"""

MERGE_CATALOG_DELIVERY = f"""
SELECT coalesce(d.movie_id, c.movie_id) AS movie_id, if(d.movie_id IS NULL, c.title, d.title) AS title,
       CASE WHEN c.movie_id IS NULL THEN 'inserted'
            WHEN d.movie_id IS NOT NULL AND d.title IS DISTINCT FROM c.title THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM {TITLES} c FULL JOIN (
    SELECT * FROM {ACCEPTED_MOVIE_LINES} QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id)
) d ON d.movie_id = c.movie_id
"""

REFRESH_RECOMMENDATIONS = f"""
WITH history AS (SELECT user_id, movie_id FROM ratings UNION SELECT user_id, movie_id FROM rating_feed)
SELECT user_id, rank, movie_id, predicted_rating,
       user_id IN (SELECT user_id FROM rating_feed WHERE user_id IS NOT NULL) AS refreshed
FROM {best(scored_pairs_sql(unrated_pairs_sql("history")), 10)}
"""
