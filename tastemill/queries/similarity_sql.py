"""DuckDB SQL equivalents of the queries in ``similarity``."""

from tastemill.queries.inputs_sql import (
    ADDED_RATINGS_CTE,
    MERGED_RATINGS_CTE,
    CLEAN_RATINGS_CTE,
    USER_MOVIES_CTE,
    TRAIN_TEST_CTE,
    build_lsh_cte,
    baskets,
    build_jaccard_cte,
    predicted,
    build_ranked_neighbors_cte,
)

_PRIME = 2147483647
_POWERS = [pow(950706376, i, _PRIME) for i in range(1, 51)]
_WIDE_HASH = f"({_POWERS}[i] * (movie_id::HUGEINT + 1000003 * i) % {_PRIME} + {_PRIME}) % {_PRIME}"

_USER_JACCARD_CTE = build_jaccard_cte("held", of="user_id", through="movie_id")
_RANK_EXPR = (
    "row_number() OVER (PARTITION BY id ORDER BY jaccard DESC, other_id DESC) AS rank"
)

_FOLLOWS_CTE = f"""{USER_MOVIES_CTE}, {baskets("held")},
follows AS (
    SELECT p.user_id, other_id, len(list_intersect(a.movies, b.movies)) AS n_common,
           len(a.movies) + len(b.movies) - n_common AS n_either, n_common / n_either AS jaccard
    FROM (SELECT DISTINCT * FROM user_pairs) p
    JOIN held_baskets a ON a.user_id = p.user_id JOIN held_baskets b ON b.user_id = other_id)"""

MINHASH_SIGNATURES = f"""
WITH {USER_MOVIES_CTE}, {build_lsh_cte("held")}
SELECT user_id, string_agg(value, ',' ORDER BY i) AS signature FROM held_minima GROUP BY user_id
"""

LSH_BUCKETS = f"""
WITH {USER_MOVIES_CTE}, {build_lsh_cte("held")}
SELECT *, count(*) OVER (PARTITION BY band, bucket) AS bucket_size FROM held_buckets
"""

LSH_CANDIDATES = f"""
WITH {USER_MOVIES_CTE}, {build_ranked_neighbors_cte("held")}
SELECT * FROM held_candidates
"""

BANDING_COST_REPORT = f"""
WITH {USER_MOVIES_CTE}, {build_lsh_cte("held")},
widths AS (SELECT unnest([2, 5, 10, 25])::BIGINT AS band_width),
filed AS (
    SELECT band_width, user_id, (i - 1) // band_width AS band, list(value ORDER BY i) AS bucket
    FROM held_minima, widths GROUP BY ALL),
sized AS (
    SELECT *, count(*) OVER mates AS n, row_number() OVER mates AS place
    FROM filed WINDOW mates AS (PARTITION BY band_width, band, bucket))
SELECT band_width, count(*) FILTER (place = 1) AS n_buckets, coalesce(max(n), 0) AS largest_bucket,
       coalesce(sum(place - 1), 0)::BIGINT AS n_comparisons,
       count(DISTINCT user_id) FILTER (n > 1) AS n_users_matched
FROM widths LEFT JOIN sized USING (band_width) GROUP BY band_width
"""

LSH_RECALL_REPORT = f"""
WITH {USER_MOVIES_CTE}, {_USER_JACCARD_CTE}, {build_ranked_neighbors_cte("held")}
SELECT 10 * n_common // n_either AS tenth, count(*) AS n_pairs, count(shared_bands) AS n_found,
       n_found / n_pairs AS recall
FROM alike a LEFT JOIN held_candidates c ON c.user_id = a.id AND c.other_id = a.other_id
WHERE a.id < a.other_id AND tenth >= 6 GROUP BY tenth
"""

PAIR_JACCARD = f"""
WITH {_FOLLOWS_CTE}
SELECT * FROM follows
"""

PAIR_SIGNATURE_SIMILARITY = f"""
WITH {_FOLLOWS_CTE}, {build_lsh_cte("held")}
SELECT f.user_id, other_id, count(*) FILTER (a.value = b.value) AS n_agree,
       n_agree / 50 AS estimate, estimate - jaccard AS estimate_error
FROM follows f JOIN held_minima a ON a.user_id = f.user_id
JOIN held_minima b ON b.user_id = other_id AND b.i = a.i
GROUP BY f.user_id, other_id, jaccard
"""

TOP_NEIGHBORS = f"""
WITH {USER_MOVIES_CTE}, {build_ranked_neighbors_cte("held")}
SELECT * FROM held_ranked WHERE rank <= 3
"""

WIDE_HASH_NEIGHBORS = f"""
WITH {USER_MOVIES_CTE}, {build_ranked_neighbors_cte("held", _WIDE_HASH)}
SELECT * FROM held_ranked WHERE rank <= 3
"""

EXACT_TOP_NEIGHBORS = f"""
WITH {USER_MOVIES_CTE}, {_USER_JACCARD_CTE}
SELECT id AS user_id, {_RANK_EXPR}, other_id, jaccard
FROM alike WHERE id IN (SELECT user_id FROM target_users) QUALIFY rank <= 3
"""

NEIGHBOR_RECALL_REPORT = f"""
WITH {USER_MOVIES_CTE}, {_USER_JACCARD_CTE}, {build_ranked_neighbors_cte("held")}, wide AS (FROM held), {build_ranked_neighbors_cte("wide", _WIDE_HASH)},
nearest AS (
    SELECT id AS user_id, {_RANK_EXPR}, jaccard
    FROM alike WHERE id IN (SELECT user_id FROM target_users) QUALIFY rank <= 3),
truth AS (
    SELECT unnest(['default', 'wide']) AS banding, user_id, count(*) AS n_own, min(jaccard) AS bar,
           sum(jaccard) AS true_sum
    FROM nearest GROUP BY user_id),
listed AS (
    SELECT 'default' AS banding, * FROM held_ranked UNION ALL SELECT 'wide', * FROM wide_ranked),
compared AS (
    SELECT banding, user_id, n_own, true_sum, count(*) FILTER (jaccard >= bar) AS n_reached,
           coalesce(sum(jaccard), 0) AS listed_sum
    FROM truth LEFT JOIN (FROM listed WHERE rank <= 3) USING (banding, user_id) GROUP BY ALL)
SELECT banding, (2 ** floor(log2(len(movies) + 0.5)))::BIGINT AS min_size, count(*) AS n_users,
       sum(n_own)::BIGINT AS n_true, sum(n_reached)::BIGINT AS n_found, n_found / n_true AS recall,
       sum(listed_sum) / sum(true_sum) AS similarity_kept
FROM compared JOIN held_baskets USING (user_id) GROUP BY banding, min_size
"""

_NEW_TO_EXISTING_FILTER = (
    "a.user_id NOT IN (FROM existing) AND b.user_id IN (FROM existing)"
)

NEWCOMER_NEIGHBORS = f"""
WITH {USER_MOVIES_CTE}, {ADDED_RATINGS_CTE},
existing AS (SELECT DISTINCT user_id FROM held),
everyone AS (
    SELECT * FROM held
    UNION SELECT user_id, movie_id FROM added ANTI JOIN existing USING (user_id)),
{build_ranked_neighbors_cte("everyone", where=_NEW_TO_EXISTING_FILTER)}
SELECT * FROM everyone_ranked WHERE rank <= 3
"""

REFRESH_NEIGHBORS = f"""
WITH {MERGED_RATINGS_CTE}, {build_ranked_neighbors_cte("clean")}, {build_ranked_neighbors_cte("changed")}
SELECT user_id, rank, a.other_id AS old_other_id, b.other_id AS new_other_id
FROM clean_ranked a FULL JOIN changed_ranked b USING (user_id, rank)
WHERE rank <= 3 AND a.other_id IS DISTINCT FROM b.other_id
"""

SIMILAR_USER_PAIRS = f"""
WITH {USER_MOVIES_CTE}, {_USER_JACCARD_CTE}
SELECT id AS user_id, other_id, n_common, jaccard
FROM alike WHERE id < other_id AND 5 * n_common >= 4 * n_either
"""

LOOKALIKE_GROUPS = f"""
WITH RECURSIVE {USER_MOVIES_CTE}, {_USER_JACCARD_CTE},
links AS MATERIALIZED (SELECT id, other_id FROM alike WHERE 5 * n_common >= 4 * n_either),
reached(user_id, id) AS (
    SELECT id, id FROM links UNION SELECT user_id, other_id FROM reached JOIN links USING (id))
SELECT user_id, min(id) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id
"""

SIMILAR_MOVIES = f"""
WITH {USER_MOVIES_CTE}, {build_jaccard_cte("held", of="movie_id", through="user_id")}
SELECT id AS movie_id, {_RANK_EXPR}, other_id, n_common, jaccard FROM alike QUALIFY rank <= 10
"""

MOVIE_BASED_PREDICTIONS = f"""
WITH {CLEAN_RATINGS_CTE}, {build_jaccard_cte("clean", of="movie_id", through="user_id")},
requests AS (SELECT DISTINCT request_id, user_id, movie_id FROM score_requests),
used AS (
    SELECT request_id, rating FROM requests r JOIN clean c USING (user_id)
    JOIN alike ON id = r.movie_id AND other_id = c.movie_id
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY jaccard DESC, other_id DESC) <= 3)
SELECT request_id, count(rating) AS n_used, avg(rating) AS prediction
FROM requests LEFT JOIN used USING (request_id) GROUP BY request_id
"""

PREDICTIONS_FROM_GIVEN_NEIGHBORS = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT * FROM (
    SELECT p.user_id, movie_id, avg(rating) AS prediction, count(*) AS n_raters
    FROM (SELECT DISTINCT * FROM user_pairs WHERE user_id != other_id) p
    JOIN clean ON clean.user_id = other_id GROUP BY ALL HAVING sum(rating) != 0)
ANTI JOIN clean USING (user_id, movie_id)
"""

PURCHASE_NEIGHBOR_OFFERS = f"""
WITH bought AS (
    SELECT o_custkey AS user_id, l_partkey AS movie_id, ceil(max(l_quantity) / 5) / 2 AS rating
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND isfinite(l_quantity) GROUP BY ALL),
{predicted("bought")}
SELECT user_id, movie_id AS item_id, prediction FROM bought_predictions
"""

RECOMMENDATIONS_WITH_FALLBACK = f"""
WITH {CLEAN_RATINGS_CTE}, {predicted("clean")},
offers AS (
    SELECT user_id, movie_id, n_raters
    FROM viewers, (SELECT movie_id, count(*) AS n_raters FROM clean GROUP BY ALL))
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id
           ORDER BY prediction DESC NULLS LAST, if(prediction IS NULL, n_raters, 0) DESC, movie_id
       ) AS rank,
       movie_id, prediction
FROM (FROM offers ANTI JOIN clean USING (user_id, movie_id))
LEFT JOIN clean_predictions USING (user_id, movie_id) QUALIFY rank <= 10
"""

NEIGHBOR_HOLDOUT_ERROR = f"""
WITH {TRAIN_TEST_CTE}, {build_ranked_neighbors_cte("train")},
counts AS (SELECT unnest([1, 3, 10])::BIGINT AS k),
errors AS (
    SELECT k, avg(train.rating) - test.rating AS error
    FROM test JOIN train_ranked USING (user_id) JOIN counts ON rank <= k
    JOIN train ON train.user_id = other_id AND train.movie_id = test.movie_id
    GROUP BY k, test.user_id, test.movie_id, test.rating HAVING sum(train.rating) != 0)
SELECT k, (SELECT count(*) FROM test) AS n_test, count(error) AS n_predicted,
       avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM counts LEFT JOIN errors USING (k) GROUP BY k
"""
