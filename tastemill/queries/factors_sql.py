"""DuckDB SQL for the queries in ``factors`` that do not require a linear solver."""

from tastemill.queries.inputs_sql import CLEAN_RATINGS_CTE

_IS_VALID_VECTOR = "len(factors) = 5 AND len([x FOR x IN factors IF isfinite(x)]) = 5"

_VECTORS_CTE = f"""{CLEAN_RATINGS_CTE},
p AS (SELECT user_id, factors AS p FROM user_vectors WHERE {_IS_VALID_VECTOR}),
q AS (SELECT movie_id, factors AS q FROM movie_vectors WHERE {_IS_VALID_VECTOR})"""

_DOT_PRODUCT = "(p[1] * q[1] + p[2] * q[2] + p[3] * q[3] + p[4] * q[4] + p[5] * q[5])"

ALS_START_FACTORS = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT user_id, k,
       ((31 * (k + 1) * x * x + (17 + 101 * k) * x + 42 + 7 * k) % 1009 + 0.5::DOUBLE) / 1009
           AS value
FROM (SELECT DISTINCT user_id, (user_id % 1009 + 1009) % 1009 AS x FROM clean), range(5) t(k)
"""

RECONSTRUCTION_RMSE = f"""
WITH {_VECTORS_CTE},
users AS (FROM p SEMI JOIN clean USING (user_id)),
rated_movies AS (FROM q SEMI JOIN clean USING (movie_id)),
cells AS (SELECT user_id, movie_id, {_DOT_PRODUCT} AS score FROM users, rated_movies)
SELECT (SELECT count(*) FROM users) AS n_users, (SELECT count(*) FROM rated_movies) AS n_movies,
       count(rating) AS n_rated, sqrt(avg(pow(coalesce(rating, 0) - score, 2))) AS rmse_all,
       sqrt(avg(pow(rating - score, 2))) AS rmse_rated
FROM cells LEFT JOIN clean USING (user_id, movie_id)
"""

SCORE_UNRATED_FROM_VECTORS = f"""
WITH {_VECTORS_CTE},
cells AS (
    SELECT user_id, movie_id, {_DOT_PRODUCT} AS prediction FROM p, q
    WHERE user_id IN (SELECT user_id FROM target_users))
SELECT * FROM cells ANTI JOIN (FROM clean WHERE rating != 0) USING (user_id, movie_id)
WHERE prediction != 0
"""
