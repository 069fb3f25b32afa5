"""DuckDB reference queries for the lookup jobs."""

ALL_MOVIES = "SELECT movie_id, title FROM movies ORDER BY movie_id"

MOVIE_RATINGS = (
    "SELECT movie_id, title, user_id, rating FROM movies JOIN ratings USING (movie_id)"
)

DISTINCT_USER_IDS = (
    "SELECT DISTINCT user_id FROM ratings WHERE user_id IS NOT NULL ORDER BY user_id"
)

USER_RATINGS = "SELECT movie_id, rating FROM ratings WHERE user_id = 1"

UNRATED_MOVIES = """
SELECT movie_id FROM movies WHERE EXISTS (SELECT 1 FROM ratings WHERE user_id = 1)
EXCEPT SELECT movie_id FROM ratings WHERE user_id = 1
"""
