"""Shared common table expressions (CTEs) used to build the DuckDB queries.

They implement the definitions directly, without the pruning that the Spark operators use.
"""

from __future__ import annotations

USER_MOVIES_CTE = """
held AS (
    SELECT DISTINCT user_id, movie_id FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)"""

CLEAN_RATINGS_CTE = """
clean AS (
    SELECT user_id, movie_id, max(rating) AS rating FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
    GROUP BY ALL)"""

TRAIN_TEST_CTE = """
periods AS (
    SELECT user_id, movie_id, rated_at < TIMESTAMP '2024-07-01' AS earlier, max(rating) AS rating
    FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
    GROUP BY ALL),
train AS (SELECT user_id, movie_id, rating FROM periods WHERE earlier),
test AS (
    SELECT user_id, movie_id, rating FROM periods ANTI JOIN train USING (user_id, movie_id)
    WHERE NOT earlier)"""

LATEST_CHANGES_CTE = """
latest AS (
    SELECT user_id, movie_id, change_id, removed, if(removed, NULL, rating) AS rating
    FROM rating_changes c
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND (removed OR isfinite(c.rating))
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY changed_at DESC, change_id DESC) = 1)"""

MERGED_RATINGS_CTE = f"""{CLEAN_RATINGS_CTE}, {LATEST_CHANGES_CTE},
changed AS (
    SELECT * FROM clean ANTI JOIN latest USING (user_id, movie_id)
    UNION ALL
    SELECT user_id, movie_id, rating FROM latest WHERE NOT removed)"""

ADDED_RATINGS_CTE = """
added AS (
    SELECT DISTINCT * FROM rating_changes
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND NOT removed)"""

CSV_LINES_CTE = r"""
fields AS (
    SELECT *, [trim(part, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))
               FOR part IN string_split(line, ',')] AS f
    FROM rating_lines),
typed AS (
    SELECT *, line IS NULL OR f = [''] OR f[1] = 'userId' AS skipped,
        if(regexp_full_match(f[1], '[+-]?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS user_id,
        if(regexp_full_match(f[2], '[+-]?[0-9]+'), try_cast(f[2] AS BIGINT), NULL) AS movie_id,
        if(regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
           try_cast(f[3] AS DOUBLE), NULL) AS rating
    FROM fields),
judged AS (
    SELECT *, CASE WHEN skipped THEN NULL
                   WHEN len(f) < 3 THEN 'too_few_fields'
                   WHEN user_id IS NULL THEN 'bad_user'
                   WHEN movie_id IS NULL THEN 'bad_movie'
                   WHEN rating IS NULL OR NOT isfinite(rating) THEN 'bad_rating' END AS reason
    FROM typed),
loaded AS (
    SELECT user_id, movie_id, max(rating) AS rating, count(*) AS n_lines FROM judged
    WHERE NOT skipped AND reason IS NULL GROUP BY ALL)"""

COMPACT_HASH = "((3 * movie_id::HUGEINT + 11 * i) % 100 + 100) % 100 + 1"


def threshold(table: str, at_least: int = 8, one_in: int = 200) -> str:
    """Build a scalar subquery for the minimum support, given a table of user-movie pairs."""
    return f"(SELECT greatest({at_least}, count(DISTINCT user_id) / {one_in}) FROM {table})"


def baskets(table: str) -> str:
    """Build the ``<table>_baskets(user_id, movies)`` CTE."""
    return f"""
{table}_baskets AS (
    SELECT user_id, list(movie_id ORDER BY movie_id) AS movies FROM {table} GROUP BY user_id)"""


def build_mining_cte(table: str, min_support: str | None = None) -> str:
    """Build the frequent itemset and association rule CTEs.

    Defines ``<table>_sets(ids, support)`` and ``<table>_rules``. Requires ``WITH RECURSIVE``.
    """
    min_support = min_support or threshold(table)
    return f"""
{table}_holders(user_id, ids) AS (
    SELECT user_id, [movie_id] FROM {table}
    QUALIFY count(*) OVER (PARTITION BY movie_id) >= {min_support}
    UNION ALL
    SELECT user_id, list_append(ids, movie_id) FROM {table}_holders JOIN {table} USING (user_id)
    WHERE movie_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, movie_id) >= {min_support}),
{table}_sets AS (SELECT ids, count(*) AS support FROM {table}_holders GROUP BY ids),
{table}_splits AS (
    SELECT part.ids AS antecedent, consequent, whole.ids, whole.support,
           part.support AS antecedent_support, whole.support / part.support AS confidence
    FROM (SELECT *, unnest(ids) AS consequent FROM {table}_sets) whole
    JOIN {table}_sets part ON part.ids = [id FOR id IN whole.ids IF id != consequent]),
{table}_rules AS (SELECT * FROM {table}_splits WHERE confidence > 0.5)"""


def build_lsh_cte(table: str, hash_expr: str = COMPACT_HASH) -> str:
    """Build the MinHash signature and LSH bucket CTEs.

    Defines ``<table>_minima(user_id, i, value)`` and ``<table>_buckets(user_id, band, bucket)``.
    """
    return f"""
{table}_minima AS (
    SELECT user_id, i, min({hash_expr}) AS value FROM {table}, range(1, 51) hashes(i)
    GROUP BY ALL),
{table}_buckets AS (
    SELECT user_id, (i + 4) // 5 AS band, string_agg(value, ',' ORDER BY i) AS bucket
    FROM {table}_minima GROUP BY ALL)"""


def build_ranked_neighbors_cte(
    table: str, hash_expr: str = COMPACT_HASH, where: str = "true"
) -> str:
    """Build the CTEs that rank all LSH candidates per user by descending Jaccard similarity.

    Defines ``<table>_ranked(user_id, rank, other_id, jaccard)``.
    """
    return f"""{baskets(table)}, {build_lsh_cte(table, hash_expr)},
{table}_candidates AS (
    SELECT a.user_id, b.user_id AS other_id, count(*) AS shared_bands
    FROM {table}_buckets a JOIN {table}_buckets b USING (band, bucket)
    WHERE a.user_id != b.user_id AND {where} GROUP BY ALL),
{table}_ranked AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY jaccard DESC, other_id DESC) AS rank,
           other_id, jaccard
    FROM (SELECT c.user_id, other_id,
                 len(list_intersect(a.movies, b.movies)) / list_unique(a.movies || b.movies) jaccard
          FROM {table}_candidates c
          JOIN {table}_baskets a ON a.user_id = c.user_id
          JOIN {table}_baskets b ON b.user_id = other_id))"""


def predicted(table: str) -> str:
    """Build the CTEs that predict ratings from each user's top three neighbors.

    Defines ``<table>_predictions(user_id, movie_id, prediction)``.
    """
    return f"""{build_ranked_neighbors_cte(table)},
{table}_predictions AS (
    SELECT * FROM (
        SELECT n.user_id, movie_id, avg(rating) AS prediction
        FROM {table}_ranked n JOIN {table} r ON r.user_id = n.other_id
        WHERE rank <= 3 GROUP BY ALL HAVING sum(rating) != 0)
    ANTI JOIN {table} USING (user_id, movie_id))"""


def build_jaccard_cte(table: str, of: str, through: str) -> str:
    """Build the Jaccard similarity CTEs for all pairs of ``of`` IDs sharing a ``through`` value.

    Defines ``alike(id, other_id, n_common, n_either, jaccard)``.
    """
    return f"""
sized AS (SELECT *, count(*) OVER (PARTITION BY {of}) AS size FROM {table}),
alike AS (
    SELECT a.{of} AS id, b.{of} AS other_id, count(*) AS n_common,
           a.size + b.size - n_common AS n_either, n_common / n_either AS jaccard
    FROM sized a JOIN sized b USING ({through})
    WHERE a.{of} != b.{of} GROUP BY a.{of}, b.{of}, a.size, b.size)"""
