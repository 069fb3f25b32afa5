"""DuckDB SQL that computes the final state of the rating streams."""

from tastegrid.plans.shared_sql import (
    ARRIVAL_SECONDS,
    IS_COMPLETE_RATING,
    DISTINCT_EVENTS,
    TITLES,
    utc_date_sql,
)

STREAM_INGEST_RATINGS = f"""
SELECT event_id, user_id, movie_id, rating, rated_at, {utc_date_sql(ARRIVAL_SECONDS)} AS arrival_date,
       {ARRIVAL_SECONDS} - rated_at::HUGEINT > 3600 AS is_late
FROM {DISTINCT_EVENTS} WHERE {IS_COMPLETE_RATING} AND rated_at IS NOT NULL AND rating BETWEEN 1 AND 5
"""

STREAM_LEADERBOARD = f"""
SELECT *, (row_number() OVER (ORDER BY average_rating DESC, movie_id))::INT AS rank FROM (
    SELECT movie_id, title, count(*) AS n_ratings, count(event_id) AS n_new,
           sum(rating)::DOUBLE / count(*) AS average_rating
    FROM (FROM ratings UNION ALL BY NAME FROM {DISTINCT_EVENTS}) JOIN {TITLES} USING (movie_id)
    WHERE rating IS NOT NULL GROUP BY movie_id, title
)
"""

STREAM_KNOWN_USERS = f"""
SELECT user_id, count(*) - count(event_id) AS n_history, count(event_id) AS n_events,
       make_timestamp(min(epoch_us(arrived_at))) AS first_arrival,
       make_timestamp(max(epoch_us(arrived_at))) AS last_arrival, n_history = 0 AS is_new
FROM (FROM ratings UNION ALL BY NAME FROM {DISTINCT_EVENTS}) WHERE user_id IS NOT NULL GROUP BY user_id
"""

STREAM_TRENDING_MOVIES = f"""
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, movie_id))::INT AS rank,
       movie_id, count(*) AS n_ratings, avg(rating) AS average_rating
FROM (
    SELECT movie_id, rating, {utc_date_sql("rated_at")} - unnest(range(7))::INT AS window_start FROM {DISTINCT_EVENTS}
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND abs({ARRIVAL_SECONDS} - rated_at::HUGEINT) <= 86400
) GROUP BY window_start, movie_id QUALIFY rank <= 10
"""
