"""DuckDB reference queries for the leaderboard jobs."""

from tastegrid.plans.shared_sql import (
    MOVIE_GENRES,
    MOVIE_MEANS,
    TITLES,
    ranked_averages_sql,
    leaderboard_tiers_sql,
)

AVERAGE_RATINGS = f"SELECT movie_id, title, average_rating FROM {ranked_averages_sql()}"

TOP_MOVIES = f"SELECT * FROM {ranked_averages_sql()} WHERE rank <= 10 ORDER BY rank"

TOP_MOVIE_TIERS = leaderboard_tiers_sql(ranked_averages_sql())

TOP_MOVIES_DAMPED = f"""
SELECT (row_number() OVER (ORDER BY damped_rating DESC, movie_id))::INT AS rank, * FROM (
    SELECT movie_id, title, n_ratings, average_rating,
           (rating_sum + 10 * (SELECT avg(rating) FROM ratings)) / (n_ratings + 10) AS damped_rating
    FROM {TITLES} JOIN {MOVIE_MEANS} USING (movie_id)
) QUALIFY rank <= 100
"""

TOP_MOVIES_BY_GENRE = f"""
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY average_rating DESC, movie_id))::INT AS rank,
       movie_id, title, n_ratings, average_rating
FROM {MOVIE_GENRES} JOIN {TITLES} USING (movie_id) JOIN {MOVIE_MEANS} USING (movie_id)
WHERE n_ratings >= 5 QUALIFY rank <= 10
"""
