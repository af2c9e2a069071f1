"""Persist an LSH index and a neighbor table, and refresh them incrementally as baskets change."""

from __future__ import annotations

from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tastemill.functions.minhash import DEFAULT_BANDING, Banding, HashFamily
from tastemill.operators.joins import Lookup
from tastemill.operators.ratings import get_distinct_ids, restrict_to_users
from tastemill.operators.similarity.lsh import (
    BUCKET_KEYS,
    explode_lsh_buckets,
    build_lsh_index,
)
from tastemill.operators.similarity.neighbors import top_neighbors
from tastemill.operators.similarity.pairs import MATCH_COLUMNS
from tastemill.operators.similarity.tiles import get_top_k_matches
from tastemill.sources.scratch import materialize
from tastemill.sources.store import TableStore

_PLACE = ["user_id", "rank"]

# If more than this fraction of baskets changed, almost every user shares a bucket with one of them,
# and one full index search shuffles less data than two searches over most of the index.
BULK_SHARE = 0.25


def store_index(
    store: TableStore, baskets: DataFrame, banding: Banding = DEFAULT_BANDING
) -> None:
    """Write the ``index`` table along with the hash parameters that later lookups must use."""
    with store.transaction(banding=asdict(banding)):
        store.replace("index", build_lsh_index(baskets, banding))
        store.drop("neighbors")


def find_new_user_neighbors(
    store: TableStore, baskets: DataFrame, k: int = 3
) -> DataFrame:
    """Search the stored index for neighbors of the users in ``baskets`` who are not yet indexed."""
    index = store.read("index")
    new_user_baskets = baskets.join(index, "user_id", "anti")
    queries = materialize(build_lsh_index(new_user_baskets, _load_banding(store)))
    return top_neighbors(_filter_by_shared_buckets(index, queries), k, queries)


def store_neighbors(store: TableStore, k: int = 3) -> None:
    """Write the ``neighbors`` table for all users in the stored index."""
    with store.transaction(k=k):
        store.replace("neighbors", top_neighbors(store.read("index"), k))


def find_reverse_neighbors(store: TableStore, users: DataFrame) -> DataFrame:
    """Return the ``neighbors`` rows whose ``other_id`` matches a ``user_id`` in ``users``."""
    neighbors = store.read("neighbors")
    target_ids = get_distinct_ids(users, "user_id").toDF("other_id")
    return (
        Lookup.of(target_ids)
        .attach(neighbors, ["other_id"], "semi")
        .select(neighbors.columns)
    )


def refresh_neighbors(store: TableStore, baskets: DataFrame) -> DataFrame:
    """Update ``index`` and ``neighbors`` from ``baskets``, with the same result as a full rebuild.

    Users whose basket changed get a full search. Users who share a bucket with them are compared
    only with the changed baskets, unless they lose a neighbor that none of those can replace. If
    more than ``BULK_SHARE`` of the baskets changed, all users are searched once instead. In both
    cases only changed rows are written. Returns ``user_id, rank, old_other_id, new_other_id`` for
    each rank whose neighbor changed.
    """
    old_baskets = store.read("index").selectExpr("user_id", "movies AS old_movies")
    joined = baskets.join(old_baskets, "user_id", "full")
    changed_baskets = materialize(
        joined.filter("movies IS DISTINCT FROM old_movies").drop("old_movies")
    )
    if changed_baskets.isEmpty():
        neighbor_changes = (
            store.read("neighbors").limit(0).withColumn("old_other_id", col("other_id"))
        )
    else:
        with store.transaction():
            neighbor_changes = _apply_changed_baskets(store, changed_baskets)
    return neighbor_changes.filter("other_id IS DISTINCT FROM old_other_id").selectExpr(
        *_PLACE, "old_other_id", "other_id AS new_other_id"
    )


def _apply_changed_baskets(store: TableStore, changed_baskets: DataFrame) -> DataFrame:
    """Update ``index`` and ``neighbors``, and return rows whose neighbor or similarity changed."""
    new_baskets = changed_baskets.select("user_id", "movies").dropna()
    index_updates = materialize(build_lsh_index(new_baskets, _load_banding(store)))
    deleted_users = changed_baskets.filter("movies IS NULL").select("user_id")
    store.upsert("index", index_updates, ["user_id"], delete=deleted_users)

    index = materialize(store.read("index"))
    stored_neighbors = store.read("neighbors")
    if changed_baskets.count() > BULK_SHARE * index.count():
        old_neighbors = stored_neighbors
        new_neighbors = top_neighbors(index, store.notes["k"])
    else:
        old_neighbors, new_neighbors = _recompute_affected_neighbors(
            store, index, changed_baskets, index_updates
        )
    joined = new_neighbors.join(
        old_neighbors.toDF(*_PLACE, "old_other_id", "old_jaccard"), _PLACE, "full"
    )
    is_changed_sql = "other_id IS DISTINCT FROM old_other_id OR jaccard != old_jaccard"
    neighbor_changes = materialize(joined.filter(is_changed_sql))
    upserts = neighbor_changes.select(old_neighbors.columns).dropna()
    store.upsert(
        "neighbors", upserts, _PLACE, delete=neighbor_changes.filter("other_id IS NULL")
    )
    return neighbor_changes


def _recompute_affected_neighbors(
    store: TableStore,
    index: DataFrame,
    changed_baskets: DataFrame,
    index_updates: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the old and new neighbors of users who may be affected by ``changed_baskets``."""
    k = store.notes["k"]
    stored_neighbors = store.read("neighbors")
    colliding_users = materialize(
        _filter_by_shared_buckets(index, index_updates).join(
            changed_baskets, "user_id", "anti"
        )
    )
    stale_neighbors = materialize(find_reverse_neighbors(store, changed_baskets))
    affected_ids = (
        df.select("user_id")
        for df in (changed_baskets, colliding_users, stale_neighbors)
    )
    old_neighbors = materialize(
        *restrict_to_users(reduce(DataFrame.union, affected_ids), stored_neighbors)
    )
    unchanged_user_neighbors = old_neighbors.join(changed_baskets, "user_id", "anti")
    candidates = unchanged_user_neighbors.join(stale_neighbors, _PLACE, "anti").union(
        top_neighbors(index_updates, k, colliding_users)
    )
    merged = materialize(
        get_top_k_matches(
            candidates.select(*MATCH_COLUMNS), k, 2 * old_neighbors.count()
        )
    )

    query_users = materialize(
        _find_users_to_recompute(unchanged_user_neighbors, merged, k).union(
            index_updates.select("user_id")
        )
    )
    recomputed = top_neighbors(
        index, k, materialize(index.join(query_users, "user_id", "semi"))
    )
    return old_neighbors, recomputed.unionByName(
        merged.join(query_users, "user_id", "anti")
    )


def _find_users_to_recompute(
    old_neighbors: DataFrame, merged_neighbors: DataFrame, k: int
) -> DataFrame:
    """Return users who had ``k`` neighbors and whose k-th neighbor is now worse or missing.

    Only for these users can a previously unlisted neighbor move into the top ``k``.
    """
    sort_key_sql = "struct(jaccard, other_id)"
    old_cutoffs = old_neighbors.filter(f"rank = {k}").selectExpr(
        "user_id", f"{sort_key_sql} AS before"
    )
    new_cutoffs = merged_neighbors.filter(f"rank = {k}").selectExpr(
        "user_id", f"{sort_key_sql} AS after"
    )
    joined = old_cutoffs.join(new_cutoffs, "user_id", "left")
    return joined.filter("after IS NULL OR after < before").select("user_id")


def _filter_by_shared_buckets(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the rows of ``index`` that share at least one LSH bucket with ``queries``."""
    buckets = Lookup.of(explode_lsh_buckets(queries).select(*BUCKET_KEYS).distinct())
    colliding_users = buckets.attach(
        explode_lsh_buckets(index).select("user_id", *BUCKET_KEYS), BUCKET_KEYS, "semi"
    )
    return index.join(get_distinct_ids(colliding_users, "user_id"), "user_id", "semi")


def _load_banding(store: TableStore) -> Banding:
    family = store.notes["banding"]["family"]
    bands = store.notes["banding"]["bands"]
    coefficients = tuple(map(tuple, family["coefficients"]))
    return Banding(HashFamily(coefficients, family["modulus"], family["offset"]), bands)
