"""DuckDB SQL for the results of the queries in ``streams`` once all input has been processed."""

from tastemill.queries import mining_sql
from tastemill.queries.inputs_sql import (
    ADDED_RATINGS_CTE,
    CLEAN_RATINGS_CTE,
    USER_MOVIES_CTE,
    LATEST_CHANGES_CTE,
    CSV_LINES_CTE,
    build_lsh_cte,
    baskets,
    build_mining_cte,
    build_ranked_neighbors_cte,
)

STREAM_LOAD_CSV = f"""
WITH {CSV_LINES_CTE}
SELECT * FROM loaded
"""

STREAM_MERGE_CHANGES = f"""
WITH {LATEST_CHANGES_CTE}
SELECT * FROM latest
"""

STREAM_WEEKLY_FREQUENT_MOVIES = f"""
WITH {ADDED_RATINGS_CTE},
weekly AS (
    SELECT DISTINCT date_trunc('week', changed_at)::DATE AS week_start, user_id, movie_id
    FROM added),
weeks AS (SELECT week_start, count(DISTINCT user_id) AS n_users FROM weekly GROUP BY ALL)
SELECT week_start, movie_id, count(*) AS support, n_users FROM weekly JOIN weeks USING (week_start)
GROUP BY ALL HAVING support >= greatest(2, n_users / 200)
"""

STREAM_PAIR_SUPPORT = mining_sql.FREQUENT_PAIRS

STREAM_LSH_INDEX = f"""
WITH {USER_MOVIES_CTE}, {build_lsh_cte("held")}
SELECT * FROM held_buckets
"""

STREAM_RULE_TRIGGERS = f"""
WITH RECURSIVE {USER_MOVIES_CTE}, {ADDED_RATINGS_CTE}, {baskets("held")}, {build_mining_cte("held")},
events AS (
    SELECT change_id, user_id, movie_id, list_append(coalesce(movies, []), movie_id) AS seen
    FROM added LEFT JOIN held_baskets USING (user_id))
SELECT change_id, user_id, consequent, confidence
FROM events JOIN (SELECT *, unnest(antecedent) AS movie_id FROM held_rules) USING (movie_id)
WHERE list_has_all(seen, antecedent) AND NOT list_contains(seen, consequent)
QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY confidence DESC, consequent) = 1
"""

STREAM_NEIGHBOR_PREDICTIONS = f"""
WITH {CLEAN_RATINGS_CTE}, {build_ranked_neighbors_cte("clean")},
requests AS (SELECT DISTINCT request_id, user_id, movie_id FROM score_requests),
votes AS (
    SELECT request_id, avg(rating) AS prediction, count(*) AS n_raters
    FROM (FROM requests ANTI JOIN clean USING (user_id, movie_id)) r
    JOIN clean_ranked USING (user_id)
    JOIN clean ON clean.user_id = other_id AND clean.movie_id = r.movie_id
    WHERE rank <= 3 GROUP BY request_id HAVING sum(rating) != 0)
SELECT request_id,
       CASE WHEN known IS NULL OR movie_id IS NULL THEN 'unknown'
            WHEN rating IS NOT NULL THEN 'rated'
            WHEN prediction IS NULL THEN 'no_votes' ELSE 'scored' END AS status,
       prediction, n_raters
FROM requests LEFT JOIN (SELECT DISTINCT user_id, true AS known FROM clean) USING (user_id)
LEFT JOIN clean USING (user_id, movie_id) LEFT JOIN votes USING (request_id)
"""
