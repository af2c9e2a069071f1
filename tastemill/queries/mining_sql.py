"""DuckDB SQL for the queries in ``mining``."""

from tastemill.queries.inputs_sql import (
    MERGED_RATINGS_CTE,
    USER_MOVIES_CTE,
    baskets,
    build_mining_cte,
    threshold,
)

_WITH_MINING_CTE = f"WITH RECURSIVE {USER_MOVIES_CTE}, {build_mining_cte('held')}"

_CANDIDATES_CTE = """
candidates AS (
    SELECT list_sort(smaller.ids || single.ids) AS grown
    FROM held_sets smaller, held_sets single
    WHERE len(single.ids) = 1 AND NOT list_contains(smaller.ids, single.ids[1])
    GROUP BY grown HAVING count(*) = len(grown))"""

_BUNDLE_USERS_CTE = """
members AS (
    SELECT *, count(*) OVER (PARTITION BY bundle_id) AS n_movies
    FROM (SELECT DISTINCT * FROM bundle_movies WHERE movie_id IS NOT NULL)),
holders AS (
    SELECT bundle_id, user_id FROM members JOIN held USING (movie_id)
    GROUP BY bundle_id, user_id, n_movies HAVING count(*) = n_movies)"""

_WITH_SEGMENT_ITEMSETS_CTE = f"""
WITH RECURSIVE {USER_MOVIES_CTE},
labelled AS (
    SELECT coalesce(segment, '(none)') AS segment, user_id, movie_id
    FROM held LEFT JOIN viewers USING (user_id)),
limits AS (
    SELECT count(DISTINCT segment) AS n, greatest(8 * n, count(DISTINCT user_id) / 100) AS s
    FROM labelled),
holders(segment, user_id, ids) AS (
    SELECT segment, user_id, [movie_id] FROM labelled, limits
    QUALIFY n * count(*) OVER (PARTITION BY segment, movie_id) >= s
    UNION ALL
    SELECT segment, user_id, list_append(ids, movie_id)
    FROM holders JOIN labelled USING (segment, user_id), limits WHERE movie_id > ids[-1]
    QUALIFY n * count(*) OVER (PARTITION BY segment, ids, movie_id) >= s),
local_sets AS (SELECT segment, ids, count(*) AS support FROM holders GROUP BY ALL)"""

FREQUENT_MOVIES = f"""
WITH {USER_MOVIES_CTE}
SELECT movie_id, count(*) AS support FROM held GROUP BY ALL HAVING support >= {threshold("held")}
"""

FREQUENT_PAIRS = f"""
WITH {USER_MOVIES_CTE}
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS support
FROM held a JOIN held b USING (user_id) WHERE a.movie_id < b.movie_id
GROUP BY ALL HAVING support >= {threshold("held")}
"""

FREQUENT_ITEMSETS = f"""{_WITH_MINING_CTE}
SELECT array_to_string(ids, ',') AS itemset, len(ids) AS n_movies, support FROM held_sets
"""

CANDIDATE_ITEMSETS = f"""{_WITH_MINING_CTE}, {_CANDIDATES_CTE}
SELECT array_to_string(grown, ',') AS itemset, len(grown) AS n_movies FROM candidates
"""

CLOSED_ITEMSETS = f"""{_WITH_MINING_CTE}
SELECT array_to_string(s.ids, ',') AS itemset, len(s.ids) AS n_movies, s.support,
       count(larger.ids) = 0 AS is_maximal
FROM held_sets s
LEFT JOIN (SELECT *, unnest(ids) AS member FROM held_sets) larger
    ON member = s.ids[1] AND len(larger.ids) > len(s.ids) AND list_has_all(larger.ids, s.ids)
GROUP BY s.ids, s.support HAVING coalesce(max(larger.support), 0) < s.support
"""

BUNDLE_SUPPORT = f"""
WITH {USER_MOVIES_CTE}, {_BUNDLE_USERS_CTE}
SELECT bundle_id, n_movies, count(user_id) AS support,
       count(user_id) >= {threshold("held")} AS is_frequent
FROM (SELECT DISTINCT bundle_id, n_movies FROM members) LEFT JOIN holders USING (bundle_id)
GROUP BY bundle_id, n_movies
"""

BASKETS_CONTAINING = f"""
WITH {USER_MOVIES_CTE}, {_BUNDLE_USERS_CTE}, {baskets("held")}
SELECT bundle_id, user_id, len(movies) AS basket_size FROM holders JOIN held_baskets USING (user_id)
"""

SEGMENT_ITEMSETS = f"""{_WITH_SEGMENT_ITEMSETS_CTE}
SELECT segment, array_to_string(ids, ',') AS itemset, len(ids) AS n_movies, support FROM local_sets
"""

TWO_PASS_ITEMSETS = f"""{_WITH_SEGMENT_ITEMSETS_CTE}, {baskets("held")}
SELECT array_to_string(ids, ',') AS itemset, n_segments, count(*) AS support,
       count(*) >= (SELECT s FROM limits) AS is_frequent
FROM (SELECT ids, count(*) AS n_segments FROM local_sets GROUP BY ids)
JOIN held_baskets ON list_has_all(movies, ids) GROUP BY ids, n_segments
"""

LEVELWISE_ITEMSET_MINING = f"""{_WITH_MINING_CTE}, {_CANDIDATES_CTE}
SELECT n_movies,
       if(n_movies = 1, (SELECT count(DISTINCT movie_id) FROM held),
          (SELECT count(*) FROM candidates WHERE len(grown) = n_movies)) AS n_candidates,
       count(ids) AS n_frequent, coalesce(sum(support), 0)::BIGINT AS support_sum
FROM (SELECT 1 AS n_movies UNION SELECT len(ids) + 1 FROM held_sets)
LEFT JOIN held_sets ON len(ids) = n_movies GROUP BY n_movies
"""

REFRESH_ITEMSETS = f"""
WITH RECURSIVE {MERGED_RATINGS_CTE}, {build_mining_cte("clean")}, {build_mining_cte("changed")},
{baskets("clean")}, {baskets("changed")},
compared AS (
    SELECT ids, CASE WHEN a.support IS NULL THEN 'appeared'
                     WHEN b.support IS NULL THEN 'dropped' ELSE 'stayed' END AS status
    FROM clean_sets a FULL JOIN changed_sets b USING (ids))
SELECT array_to_string(ids, ',') AS itemset,
       (SELECT count(*) FROM clean_baskets WHERE list_has_all(movies, ids)) AS old_support,
       (SELECT count(*) FROM changed_baskets WHERE list_has_all(movies, ids)) AS new_support,
       status
FROM compared
"""

ASSOCIATION_RULES = f"""{_WITH_MINING_CTE}
SELECT array_to_string(antecedent, ',') AS antecedent, consequent,
       array_to_string(ids, ',') AS itemset, support, antecedent_support, confidence
FROM held_rules
"""

RULE_INTEREST = f"""{_WITH_MINING_CTE},
shares AS (
    SELECT movie_id AS consequent, count(*) / (SELECT count(DISTINCT user_id) FROM held) AS p
    FROM held GROUP BY movie_id)
SELECT array_to_string(r.antecedent, ',') AS antecedent, consequent, confidence,
       confidence / p AS lift, (1 - p) / nullif(1 - confidence, 0) AS conviction,
       EXISTS (SELECT 1 FROM held_rules s
               WHERE s.consequent = r.consequent AND s.confidence >= r.confidence
                 AND s.antecedent != r.antecedent AND list_has_all(r.antecedent, s.antecedent)
       ) AS is_redundant
FROM held_rules r JOIN shares USING (consequent)
"""

THRESHOLD_SWEEP = f"""{_WITH_MINING_CTE},
grid AS (
    SELECT f::BIGINT AS support_factor, c::BIGINT AS confidence_pct, f * {threshold("held")} AS s
    FROM unnest([1, 2, 4, 8]) factors(f), unnest([50, 70, 90]) confidences(c))
SELECT support_factor, confidence_pct,
       (SELECT count(*) FROM held_sets WHERE support >= s) AS n_itemsets,
       (SELECT coalesce(max(len(ids)), 0) FROM held_sets WHERE support >= s) AS largest_size,
       (SELECT count(*) FROM held_splits
        WHERE support >= s AND 100 * support > confidence_pct * antecedent_support) AS n_rules
FROM grid
"""

RULE_RECOMMENDATIONS = f"""{_WITH_MINING_CTE},
offers AS (
    SELECT user_id, consequent AS movie_id, max(confidence) AS confidence, count(*) AS n_rules
    FROM held_rules JOIN held_holders h ON h.ids = antecedent GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY confidence DESC, movie_id) AS rank,
       movie_id, confidence, n_rules
FROM offers ANTI JOIN held USING (user_id, movie_id) QUALIFY rank <= 10
"""

RULE_HOLDOUT_CHECK = f"""
WITH RECURSIVE dated AS (
    SELECT DISTINCT user_id, movie_id, rated_at < TIMESTAMP '2024-07-01' AS is_early FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
early AS (SELECT user_id, movie_id FROM dated WHERE is_early),
late AS (SELECT user_id, movie_id, true AS followed FROM dated WHERE NOT is_early),
{build_mining_cte("early")},
offers AS (
    SELECT * FROM (
        SELECT antecedent, consequent, user_id, consequent AS movie_id
        FROM early_rules JOIN early_holders h ON h.ids = antecedent)
    ANTI JOIN early USING (user_id, movie_id))
SELECT array_to_string(r.antecedent, ',') AS antecedent, consequent, confidence,
       count(user_id) AS n_offered, count(followed) AS n_followed,
       n_followed / nullif(n_offered, 0) AS follow_rate
FROM early_rules r
LEFT JOIN offers USING (antecedent, consequent) LEFT JOIN late USING (user_id, movie_id)
GROUP BY r.antecedent, consequent, confidence
"""

RULES_BY_SEGMENT = f"""{_WITH_MINING_CTE},
counted AS (
    SELECT antecedent, consequent, coalesce(v.segment, '(none)') AS segment,
           count(*) AS antecedent_support, count(held.movie_id) AS support
    FROM held_rules JOIN held_holders h ON h.ids = antecedent
    LEFT JOIN viewers v ON v.user_id = h.user_id
    LEFT JOIN held ON held.user_id = h.user_id AND held.movie_id = consequent
    GROUP BY ALL)
SELECT * REPLACE (array_to_string(antecedent, ',') AS antecedent),
       support / antecedent_support AS confidence, confidence > 0.5 AS holds
FROM counted
"""

FREQUENT_SEQUENCES = """
WITH RECURSIVE firsts AS MATERIALIZED (
    SELECT user_id, movie_id, min(rated_at) AS rated_at FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL GROUP BY ALL),
needed AS (SELECT greatest(8, count(DISTINCT user_id) / 200) FROM firsts),
followers(user_id, ids, rated_at, before, support) AS (
    SELECT user_id, [movie_id], rated_at, NULL::BIGINT, count(*) OVER (PARTITION BY movie_id) AS n
    FROM firsts QUALIFY n >= (FROM needed)
    UNION ALL
    SELECT user_id, ids || [movie_id], firsts.rated_at, support,
           count(*) OVER (PARTITION BY ids, movie_id) AS n
    FROM followers JOIN firsts USING (user_id)
    WHERE firsts.rated_at > followers.rated_at QUALIFY n >= (FROM needed))
SELECT DISTINCT array_to_string(ids, ',') AS sequence, len(ids) AS n_movies, support,
       support / before AS confidence
FROM followers WHERE len(ids) > 1"""
