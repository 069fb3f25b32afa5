"""The recommendation jobs in DuckDB SQL."""

from tastegrid.models.published import PREVIOUS_MODEL
from tastegrid.models.store import PRODUCTION_MODEL
from tastegrid.plans.lookups_sql import UNRATED_MOVIES
from tastegrid.plans.shared_sql import (
    MOVIE_GENRES,
    MOVIE_MEANS,
    TITLES,
    best,
    scored_pairs_sql,
    unrated_pairs_sql,
)

_TOP_TEN_PER_USER = best(scored_pairs_sql(unrated_pairs_sql()), 10)

RECOMMEND_ALL_USERS = f"""
SELECT user_id, rank, movie_id, title, predicted_rating FROM {_TOP_TEN_PER_USER} JOIN {TITLES} USING (movie_id)
"""

RANK_PREDICTIONS = f"""
SELECT (row_number() OVER (ORDER BY predicted_rating DESC, movie_id))::INT AS rank, movie_id, title, predicted_rating
FROM {scored_pairs_sql(f"(SELECT 1 AS user_id, movie_id FROM ({UNRATED_MOVIES}))")} JOIN {TITLES} USING (movie_id)
"""

RECOMMEND_FOR_USER = f"SELECT * FROM ({RANK_PREDICTIONS}) WHERE rank <= 10"

RECOMMEND_BY_AVERAGE = f"""
WITH candidates AS (SELECT * FROM {unrated_pairs_sql()} JOIN {MOVIE_MEANS} USING (movie_id))
SELECT user_id, rank, movie_id, title, average_rating
FROM {best("candidates", 10, order="average_rating DESC, movie_id")} JOIN {TITLES} USING (movie_id)
"""

RECOMMEND_WITH_FALLBACK = f"""
WITH asking AS (SELECT DISTINCT coalesce(user_id, 1) AS user_id FROM requests WHERE kind = 'recommend'),
     board AS (
        SELECT (row_number() OVER (ORDER BY average_rating DESC, movie_id))::INT AS rank, *
        FROM {TITLES} JOIN {MOVIE_MEANS} USING (movie_id)
     )
SELECT user_id, rank, movie_id, title, predicted_rating AS score, 'model' AS source
FROM asking JOIN {_TOP_TEN_PER_USER} USING (user_id) JOIN {TITLES} USING (movie_id)
UNION ALL
SELECT user_id, rank, movie_id, title, average_rating, 'average'
FROM board JOIN (SELECT *, unnest(range(1, 11))::INT AS rank FROM asking ANTI JOIN ratings USING (user_id)) USING (rank)
"""

RECOMMEND_BY_GENRE = f"""
WITH favourites AS (
    SELECT user_id, genre FROM ratings JOIN {MOVIE_GENRES} USING (movie_id) WHERE user_id IS NOT NULL
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(DISTINCT movie_id) DESC, genre) = 1
), candidates AS (
    SELECT * FROM favourites JOIN {MOVIE_GENRES} USING (genre) ANTI JOIN ratings USING (user_id, movie_id)
)
SELECT user_id, rank, genre, movie_id, predicted_rating FROM {best(scored_pairs_sql("candidates"), 10)}
"""

_WALK_STEP_CTES = "".join(f""", movies_{step} AS MATERIALIZED (
        SELECT movie_id, sum(mass / n_liked) AS mass FROM likes JOIN users_{step - 1} USING (user_id) GROUP BY movie_id
    ), users_{step} AS MATERIALIZED (
        SELECT user_id, 0.85 * sum(mass / n_likers) + if(user_id = 1, 0.15, 0) AS mass
        FROM likes JOIN movies_{step} USING (movie_id) GROUP BY user_id
    )""" for step in range(1, 11))

RECOMMEND_BY_WALK = f"""
WITH likes AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n_liked, count(*) OVER (PARTITION BY movie_id) AS n_likers FROM (
        SELECT DISTINCT user_id, movie_id FROM ratings
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating >= 4
    )
), users_0 AS (SELECT 1 AS user_id, 1::DOUBLE AS mass){_WALK_STEP_CTES}
SELECT movie_id, title, mass AS walk_score
FROM movies_10 JOIN ({UNRATED_MOVIES}) USING (movie_id) JOIN {TITLES} USING (movie_id) WHERE mass > 0
"""

AUDIENCE_FOR_MOVIES = f"""
SELECT movie_id, rank, user_id, predicted_rating
FROM {best(scored_pairs_sql(unrated_pairs_sql()), 10, per="movie_id", order="predicted_rating DESC, user_id")}
"""

EXPLAIN_RECOMMENDATIONS = f"""
WITH lists AS {_TOP_TEN_PER_USER},
     vectors AS (SELECT movie_id, factors FROM movie_factors WHERE model_name = '{PRODUCTION_MODEL}'),
     reasons AS (
        SELECT l.user_id, l.rank, r.movie_id AS because_id, list_dot_product(a.factors, b.factors) AS affinity
        FROM lists l JOIN (SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating >= 4) r ON r.user_id = l.user_id
        JOIN vectors a ON a.movie_id = l.movie_id JOIN vectors b ON b.movie_id = r.movie_id
        QUALIFY row_number() OVER (PARTITION BY l.user_id, l.rank ORDER BY affinity DESC, because_id) = 1
     )
SELECT user_id, rank, movie_id, because_id, affinity FROM lists LEFT JOIN reasons USING (user_id, rank)
"""

_GREEDY_SELECTION_CTES = "".join(f""", pick_{step} AS MATERIALIZED (
        SELECT *, {step} AS rank FROM pool_{step - 1}
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY adjusted_score DESC, movie_id) = 1
    ), pool_{step} AS MATERIALIZED (
        SELECT c.* REPLACE (c.adjusted_score - if(list_has_any(c.genres, p.genres), 0.125, 0) AS adjusted_score)
        FROM pool_{step - 1} c JOIN pick_{step} p ON p.user_id = c.user_id AND p.movie_id <> c.movie_id
    )""" for step in range(1, 11))

DIVERSIFY_RECOMMENDATIONS = f"""
WITH pool_0 AS MATERIALIZED (
    SELECT user_id, movie_id, genres, predicted_rating, predicted_rating AS adjusted_score
    FROM {best(scored_pairs_sql(unrated_pairs_sql()), 50)}
    LEFT JOIN (SELECT movie_id, list(genre) AS genres FROM {MOVIE_GENRES} GROUP BY movie_id) USING (movie_id)
){_GREEDY_SELECTION_CTES}
SELECT user_id, rank, movie_id, predicted_rating, adjusted_score
FROM ({" UNION ALL ".join(f"FROM pick_{step}" for step in range(1, 11))})
"""

RECOMMENDATION_EXPOSURE = f"""
SELECT m.movie_id, count(rank) AS n_lists, count(*) FILTER (rank = 1) AS n_first, avg(predicted_rating) AS mean_score,
       (SELECT count(DISTINCT r.user_id) FROM ratings r WHERE r.movie_id = m.movie_id) AS n_raters
FROM {TITLES} m LEFT JOIN {_TOP_TEN_PER_USER} USING (movie_id) GROUP BY m.movie_id
"""

RECOMMENDATION_OVERLAP = f"""
WITH old_lists AS {best(scored_pairs_sql(unrated_pairs_sql(), repr(PREVIOUS_MODEL)), 10)}, new_lists AS {_TOP_TEN_PER_USER}
SELECT user_id, count(o.rank + n.rank)::INT AS n_shared, n_shared / count(*) AS jaccard,
       max(movie_id) FILTER (o.rank = 1) AS old_first, max(movie_id) FILTER (n.rank = 1) AS new_first
FROM old_lists o FULL JOIN new_lists n USING (user_id, movie_id) GROUP BY user_id
"""
