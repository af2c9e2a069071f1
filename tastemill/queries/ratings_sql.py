"""DuckDB SQL for the queries in ``ratings``."""

from tastemill.queries.inputs_sql import (
    MERGED_RATINGS_CTE,
    CLEAN_RATINGS_CTE,
    USER_MOVIES_CTE,
)

USER_BASKETS = f"""
WITH {USER_MOVIES_CTE}
SELECT user_id, count(*) AS n_movies, string_agg(movie_id, ',' ORDER BY movie_id) AS movie_ids
FROM held GROUP BY user_id
"""

RATING_PROFILES = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT user_id, count(*) AS n_movies, list(movie_id ORDER BY movie_id) AS movie_ids,
       list(rating ORDER BY movie_id) AS movie_ratings
FROM clean GROUP BY user_id
"""

RATED_MOVIE_CATALOGUE = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT movie_id, title, count(*) AS n_users, avg(rating) AS mean_rating
FROM clean LEFT JOIN movies USING (movie_id) GROUP BY ALL
"""

DENSE_ID_INDEX = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT side, id, row_number() OVER (PARTITION BY side ORDER BY id) - 1 AS idx
FROM (SELECT 'user' AS side, user_id AS id FROM clean UNION SELECT 'movie', movie_id FROM clean)
"""

ENCODE_RATINGS = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
       dense_rank() OVER (ORDER BY movie_id) - 1 AS movie_idx, rating
FROM clean
"""

MATRIX_SHAPE = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(*) AS n_ratings, count(*) FILTER (rating = 0) AS n_zero,
       n_users * n_movies - n_ratings AS n_unrated,
       n_ratings / nullif(n_users * n_movies, 0) AS density
FROM clean
"""

UNRATED_PAIRS = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT user_id, movie_id
FROM (SELECT user_id FROM clean INTERSECT SELECT user_id FROM target_users),
     (SELECT DISTINCT movie_id FROM clean)
EXCEPT SELECT user_id, movie_id FROM clean
"""

AUDIT_RATINGS = """
WITH named AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
pairs AS (
    SELECT count(DISTINCT rating) FILTER (isfinite(rating)) AS n_values
    FROM named GROUP BY user_id, movie_id)
SELECT 'all_rows' AS finding, count(*) AS n FROM ratings
UNION ALL SELECT 'null_id', count(*) FROM ratings WHERE user_id IS NULL OR movie_id IS NULL
UNION ALL SELECT 'unusable_rating', count(*) FROM named WHERE rating IS NULL OR NOT isfinite(rating)
UNION ALL SELECT 'zero_rating', count(*) FROM named WHERE rating = 0
UNION ALL SELECT 'surplus_rows', count(*) - (SELECT count(*) FROM pairs) FROM named
UNION ALL SELECT 'conflicting_pairs', count(*) FROM pairs WHERE n_values > 1
UNION ALL SELECT 'unknown_movie', count(*) FROM named ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'unknown_user', count(*) FROM named ANTI JOIN viewers USING (user_id)
"""

MERGE_RATING_CHANGES = f"""
WITH {MERGED_RATINGS_CTE}
SELECT changed.*,
       CASE WHEN change_id IS NULL THEN 'kept'
            WHEN clean.rating IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM changed LEFT JOIN latest USING (user_id, movie_id) LEFT JOIN clean USING (user_id, movie_id)
"""

_COLUMNS_WITH_COUNTS = """user_id, movie_id, rating, count(*) OVER (PARTITION BY user_id) AS n_movies,
               count(*) OVER (PARTITION BY movie_id) AS n_users"""

WELL_RATED_CORE = f"""
WITH RECURSIVE {CLEAN_RATINGS_CTE}, passes AS (
    SELECT *, min(least(n_movies, n_users)) OVER () AS fewest FROM (SELECT {_COLUMNS_WITH_COUNTS} FROM clean)
    UNION ALL
    SELECT *, min(least(n_movies, n_users)) OVER ()
    FROM (SELECT {_COLUMNS_WITH_COUNTS} FROM passes WHERE fewest < 5 AND least(n_movies, n_users) >= 5)
)
SELECT * EXCLUDE fewest FROM passes WHERE fewest >= 5
"""
