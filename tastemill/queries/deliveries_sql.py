"""DuckDB reference SQL for the queries in ``deliveries``."""

from tastemill.queries.inputs_sql import (
    CSV_LINES_CTE,
    build_mining_cte,
    predicted,
    threshold,
)

RULES_FROM_CSV = f"""
WITH RECURSIVE {CSV_LINES_CTE},
held AS (
    SELECT DISTINCT user_id, movie_id FROM typed
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
{build_mining_cte("held", threshold("held", at_least=6, one_in=50))}
SELECT 'itemsets' AS report, row_number() OVER (ORDER BY len(ids), ids) AS line_no,
       if(len(ids) = 1, ids[1]::VARCHAR, '(' || array_to_string(ids, ', ') || ')') AS entry,
       NULL::DOUBLE AS confidence
FROM held_sets
UNION ALL
SELECT 'rules', row_number() OVER (ORDER BY confidence, ids, consequent),
       '(' || array_to_string(ids, ', ') || ') , ' || consequent, confidence
FROM held_rules
"""

NEIGHBOR_PREDICTIONS_FROM_CSV = f"""
WITH {CSV_LINES_CTE}, {predicted("loaded")}
SELECT * FROM loaded_predictions
"""

LOAD_RATINGS_CSV = f"""
WITH {CSV_LINES_CTE}
SELECT user_id, movie_id, rating FROM loaded
"""

VALIDATE_RATINGS_CSV = f"""
WITH {CSV_LINES_CTE}
SELECT file_name, line_no, reason, line FROM judged WHERE reason IS NOT NULL
"""

LOAD_CSV_FILES_STRICT = f"""
WITH {CSV_LINES_CTE}
SELECT file_name, count(*) AS n_lines, count(reason) AS n_bad,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line, n_bad = 0 AS accepted,
       if(accepted, count(*) FILTER (NOT skipped), 0) AS n_loaded
FROM judged GROUP BY file_name
"""
