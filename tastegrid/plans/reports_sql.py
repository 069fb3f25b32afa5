"""The reports in DuckDB SQL. The ``EXACT_`` queries provide the ground truth for the approximate reports."""

from tastegrid.plans.shared_sql import (
    IS_COMPLETE_RATING,
    MOVIE_GENRES,
    MOVIE_MEANS,
    utc_date_sql,
)

_HAS_VALID_TIMESTAMP = "rated_at BETWEEN 0 AND 253402300799"

RATING_QUALITY_REPORT = """
SELECT 'total' AS check_name, count(*) AS n_rows FROM ratings
UNION ALL SELECT 'null_user', count(*) - count(user_id) FROM ratings
UNION ALL SELECT 'null_movie', count(*) - count(movie_id) FROM ratings
UNION ALL SELECT 'null_rating', count(*) - count(rating) FROM ratings
UNION ALL SELECT 'null_time', count(*) - count(rated_at) FROM ratings
UNION ALL SELECT 'off_scale', count(*) FROM ratings WHERE rating NOT BETWEEN 1 AND 5
UNION ALL SELECT 'unlisted_movie', count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) FROM ratings
UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
"""

AUDIT_PREDEFINED_SPLIT = """
WITH history AS (SELECT user_id, movie_id FROM ratings WHERE movie_id IS NOT NULL),
     base AS (SELECT user_id, movie_id FROM ratings_base WHERE movie_id IS NOT NULL),
     test AS (SELECT user_id, movie_id FROM ratings_test WHERE movie_id IS NOT NULL),
     findings AS (
        SELECT user_id, 'all' AS finding FROM ratings
        UNION ALL SELECT user_id, 'base' FROM ratings_base
        UNION ALL SELECT user_id, 'test' FROM ratings_test
        UNION ALL SELECT user_id, 'leaked' FROM (FROM base INTERSECT FROM test)
        UNION ALL SELECT user_id, 'unsplit' FROM (FROM history EXCEPT FROM base EXCEPT FROM test)
        UNION ALL SELECT user_id, 'cold' FROM (SELECT DISTINCT * FROM test ANTI JOIN base USING (movie_id))
     )
SELECT user_id, count(*) FILTER (finding = 'all') AS n_all, count(*) FILTER (finding = 'base') AS n_base,
       count(*) FILTER (finding = 'test') AS n_test, count(*) FILTER (finding = 'leaked') AS leaked_movies,
       count(*) FILTER (finding = 'unsplit') AS unsplit_movies, count(*) FILTER (finding = 'cold') AS cold_movies
FROM findings WHERE user_id IS NOT NULL GROUP BY user_id
"""

DUPLICATE_TITLES = """
SELECT title_key, list_sort(list(DISTINCT movie_id)) AS movie_ids, count(rating) AS n_ratings,
       avg(rating) AS average_rating
FROM (SELECT DISTINCT movie_id, lower(regexp_replace(trim(title, ' '), ' +', ' ', 'g')) AS title_key FROM movies)
LEFT JOIN ratings USING (movie_id)
WHERE title_key <> '' GROUP BY title_key HAVING count(DISTINCT movie_id) > 1
"""

GENRE_DECADE_SUMMARY = f"""
WITH released AS (
    SELECT movie_id, min(year(try_strptime(release_date, '%d-%b-%Y'))) FILTER (
        regexp_full_match(release_date, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') AND release_date NOT LIKE '%0000'
    ) AS first_year FROM movies GROUP BY movie_id
), placed AS (
    SELECT movie_id, coalesce(genre, 'none') AS g, coalesce((first_year // 10 * 10)::VARCHAR, 'undated') AS d
    FROM released LEFT JOIN {MOVIE_GENRES} USING (movie_id)
), cells AS (
    SELECT movie_id, g AS genre, d AS decade FROM placed UNION SELECT movie_id, g, 'all' FROM placed
    UNION SELECT movie_id, 'all', d FROM placed UNION SELECT movie_id, 'all', 'all' FROM placed
)
SELECT genre, decade, count(DISTINCT movie_id) AS n_movies, count(rating) AS n_ratings, avg(rating) AS average_rating
FROM cells LEFT JOIN ratings USING (movie_id) GROUP BY genre, decade
"""

MOVIE_RATING_DISTRIBUTION = """
SELECT movie_id, count(*) AS n_ratings, count(*) FILTER (rating = 1) AS stars_1,
       count(*) FILTER (rating = 2) AS stars_2, count(*) FILTER (rating = 3) AS stars_3,
       count(*) FILTER (rating = 4) AS stars_4, count(*) FILTER (rating = 5) AS stars_5,
       count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS off_scale,
       avg(rating) AS average_rating, median(rating::DOUBLE) AS median_rating, stddev_samp(rating) AS stddev_rating
FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id
"""

MONTHLY_MOVIE_TRENDS = f"""
WITH months AS (
    SELECT movie_id, date_trunc('month', {utc_date_sql("rated_at")})::DATE AS month_start,
           count(*) AS n_ratings, sum(rating) AS rating_sum, avg(rating) AS average_rating
    FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND {_HAS_VALID_TIMESTAMP} GROUP BY ALL
)
SELECT m.movie_id, m.month_start, m.n_ratings, m.average_rating, (sum(m.n_ratings) OVER w)::BIGINT AS running_count,
       sum(m.rating_sum) OVER w / sum(m.n_ratings) OVER w AS running_average, p.average_rating AS previous_average
FROM months m LEFT JOIN months p ON p.movie_id = m.movie_id AND p.month_start = m.month_start - INTERVAL 1 MONTH
WINDOW w AS (PARTITION BY m.movie_id ORDER BY m.month_start)
"""

USER_PROFILES = f"""
SELECT user_id, count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies, min(rated_at) AS first_rated_at,
       max(rated_at) AS last_rated_at, avg(rating) AS average_rating,
       avg(m.average_rating) FILTER (rating IS NOT NULL) AS crowd_rating
FROM ratings LEFT JOIN {MOVIE_MEANS} m USING (movie_id) WHERE user_id IS NOT NULL GROUP BY user_id
"""

USER_GENRE_AFFINITY = f"""
SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS average_rating, count(*) / max(n_rows) AS rating_share,
       (row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre))::INT AS rank
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS n_rows FROM ratings WHERE {IS_COMPLETE_RATING})
JOIN {MOVIE_GENRES} USING (movie_id) GROUP BY user_id, genre
"""

EXACT_DISTINCT_RATERS = f"""
SELECT genre, coalesce(month, 'all') AS period, count(DISTINCT user_id) AS n_raters
FROM (SELECT *, strftime({utc_date_sql("rated_at")}, '%Y-%m') AS month FROM ratings WHERE user_id IS NOT NULL AND {_HAS_VALID_TIMESTAMP})
JOIN {MOVIE_GENRES} USING (movie_id) GROUP BY genre, ROLLUP (month)
"""

EXACT_HEAVY_HITTERS = """
SELECT side, id, count(*) AS n_rows
FROM (SELECT 'user' AS side, user_id AS id FROM ratings UNION ALL SELECT 'movie', movie_id FROM ratings)
WHERE id IS NOT NULL GROUP BY side, id HAVING count(*) >= 0.0025 * (SELECT count(*) FROM ratings)
"""
