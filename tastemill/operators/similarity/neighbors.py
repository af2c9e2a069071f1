"""Top-k nearest neighbours per user by exact Jaccard similarity, breaking ties by the larger id.

Users with identical baskets are deduplicated into a single query, or *probe*. It keeps ``k + 1``
matches so that each user can then drop their self-match. Only the ``k + 1`` users with the largest
ids per basket can win a tie, so only those are indexed as *members*.

Small buckets use all-pairs comparison. Elsewhere, an inverted index on movies (``audiences``)
limits each probe to the members that could improve on its current matches. The result is always
the same as comparing all candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, size, struct, xxhash64

from tastemill.functions.numbers import total
from tastemill.operators.joins import Lookup, salted_join
from tastemill.operators.ranking import top_k
from tastemill.operators.similarity.audiences import search_inverted_index
from tastemill.operators.similarity.lsh import BUCKET_KEYS, explode_lsh_buckets
from tastemill.operators.similarity.tiles import match_lists, tile_matches
from tastemill.sources.scratch import materialize

# Up to this many users per bucket, all-pairs comparison is cheaper than an inverted index.
SMALL_BUCKET = 1024

# Number of small-bucket rows that count as one full tile of work.
_FILED_PER_TILE = 4096

# Sorting on the hash first resolves almost every basket comparison without comparing arrays.
_BASKET = ["digest", "movies"]


def top_neighbors(
    index: DataFrame, k: int = 3, queries: DataFrame | None = None
) -> DataFrame:
    """Return the ``k`` most similar users among those sharing a bucket, even at similarity 0.

    ``index`` and ``queries`` come from ``build_lsh_index`` and are read more than once. A user in
    both must have the same basket in each. Without ``queries``, every indexed user is queried.
    """
    limit = k + 1
    users = materialize(
        _join_probes_and_members(index, queries, limit, ["movies", "buckets"])
    )
    n_entries = users.agg(total(size("buckets"))).first()[0]
    # Count buckets by a short hash. A collision can only change which search strategy is used.
    entries = explode_lsh_buckets(users).withColumn("tag", F.hash(*BUCKET_KEYS))
    hot_buckets = Lookup.of(
        entries.groupBy("tag").count().filter(col("count") > SMALL_BUCKET)
    )
    small_bucket_entries = hot_buckets.attach(entries, ["tag"], "anti").withColumn(
        "size", size("movies")
    )
    # A probe that is also a member matches itself in every band. Keep a single self-match.
    self_matches = users.filter("is_probe AND is_member").selectExpr(
        "user_id", "user_id AS other_id", "1D"
    )
    bucket_matches = tile_matches(
        small_bucket_entries, BUCKET_KEYS, limit, n_entries // _FILED_PER_TILE
    )
    matches = bucket_matches.filter("user_id != other_id").union(self_matches)
    if hot_buckets.n_rows:
        hot_entries = materialize(
            _prune_redundant_comparisons(hot_buckets.attach(entries, ["tag"], "semi"))
        )
        known_matches = matches.union(_find_zero_overlap_matches(hot_entries, limit))
        top_matches = search_inverted_index(
            hot_entries, limit, BUCKET_KEYS, known_matches, limit * n_entries
        )
    else:
        top_matches = match_lists(matches, limit, limit * n_entries)
    return _expand_neighbors_per_user(
        top_matches, users, index if queries is None else queries, k
    )


def find_exact_top_neighbors(
    baskets: DataFrame, k: int = 3, queries: DataFrame | None = None
) -> DataFrame:
    """For each basket in ``queries``, return the ``k`` most similar users that share a movie."""
    users = materialize(_join_probes_and_members(baskets, queries, k + 1, ["movies"]))
    top_matches = search_inverted_index(users, k + 1)
    return _expand_neighbors_per_user(
        top_matches, users, baskets if queries is None else queries, k
    )


def _join_probes_and_members(
    index: DataFrame, queries: DataFrame | None, limit: int, columns: list[str]
) -> DataFrame:
    def keep_largest_ids(df: DataFrame, n: int) -> DataFrame:
        baskets = _with_digest(df.select("user_id", *columns))
        return top_k(baskets, _BASKET, [desc("user_id")], n)

    members = keep_largest_ids(index, limit).withColumn("is_member", lit(True))
    if queries is None:
        return members.withColumn("is_probe", col("rank") == 1).drop("rank", "digest")
    # Both sides are already partitioned by basket. The first member, if any, is also the probe.
    non_key_columns = [name for name in ("user_id", *columns) if name != "movies"]
    probes = keep_largest_ids(queries, 1).select(
        *_BASKET, struct(*non_key_columns).alias("probe")
    )
    return members.join(probes, _BASKET, "full").selectExpr(
        *(f"coalesce({name}, probe.{name}) AS {name}" for name in non_key_columns),
        "movies",
        "is_member IS NOT NULL AS is_member",
        "probe IS NOT NULL AND coalesce(rank, 1) = 1 AS is_probe",
    )


def _with_digest(baskets: DataFrame) -> DataFrame:
    return baskets.withColumn("digest", xxhash64(col("movies").cast("array<long>")))


def _prune_redundant_comparisons(entries: DataFrame) -> DataFrame:
    """Avoid repeating comparisons for a large group of users that collides in several bands.

    For each bucket, find the earlier bucket it overlaps most. Users in both have already been
    compared with each other, so they only probe the remaining users, under the negated band number.
    """
    earlier_buckets = entries.selectExpr(
        *BUCKET_KEYS, "posexplode(slice(buckets, 1, int(band) - 1)) AS (at, key)"
    )
    overlaps = (
        earlier_buckets.groupBy(earlier_buckets.columns)
        .count()
        .filter(col("count") > SMALL_BUCKET)
    )
    largest_overlaps = Lookup.of(
        top_k(overlaps, BUCKET_KEYS, [desc("count"), "at", "key"], 1)
    )
    assignments = (
        largest_overlaps.attach(entries, BUCKET_KEYS, "left")
        .withColumn("has_met", expr("coalesce(get(buckets, at) = key, false)"))
        .withColumn("sign", expr("explode(if(at IS NULL, array(1), array(1, -1)))"))
        .selectExpr(
            "user_id",
            "movies",
            "sign * band AS band",
            "bucket",
            "is_probe AND has_met = (sign < 0) AS is_probe",
            "is_member AND NOT (has_met AND sign < 0) AS is_member",
        )
        .filter("is_probe OR is_member")
    )
    has_both = expr("bool_or(is_probe) AND bool_or(is_member) AS has_both")
    active_buckets = Lookup.of(
        assignments.groupBy(*BUCKET_KEYS).agg(has_both).filter("has_both")
    )
    return active_buckets.attach(assignments, BUCKET_KEYS, "semi")


def _find_zero_overlap_matches(hot_entries: DataFrame, limit: int) -> DataFrame:
    """Return fallback matches at similarity 0: each bucket's largest member ids, which win ties."""
    member_ids = hot_entries.filter("is_member").selectExpr(
        *BUCKET_KEYS, "user_id AS other_id"
    )
    largest_ids = Lookup.of(top_k(member_ids, BUCKET_KEYS, [desc("other_id")], limit))
    return largest_ids.attach(hot_entries.filter("is_probe"), BUCKET_KEYS).selectExpr(
        "user_id", "other_id", "0D"
    )


def _expand_neighbors_per_user(
    top_matches: DataFrame, probes: DataFrame, users: DataFrame, k: int
) -> DataFrame:
    query_baskets = _with_digest(users.select("user_id", "movies"))
    probe_baskets = _with_digest(
        probes.filter("is_probe").selectExpr("user_id AS probe_id", "movies")
    )
    user_to_probe = materialize(
        salted_join(query_baskets, probe_baskets, _BASKET).select("user_id", "probe_id")
    )
    user_matches = salted_join(
        user_to_probe, top_matches.toDF("probe_id", "matches"), ["probe_id"]
    )
    neighbors_expr = (
        f"slice(filter(matches, match -> match.other_id != user_id), 1, {k})"
    )
    return user_matches.selectExpr(
        "user_id", f"posexplode({neighbors_expr}) AS (position, match)"
    ).selectExpr("user_id", "position + 1L AS rank", "match.other_id", "match.jaccard")
