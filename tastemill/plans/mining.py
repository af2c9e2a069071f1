"""Frequent itemset mining jobs that persist their results in a store."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from tastemill.functions.sets import set_size
from tastemill.operators.catalogue import movie_supports
from tastemill.operators.joins import Lookup
from tastemill.operators.mining.border import (
    count_candidate_support,
    find_negative_border,
    update_support_counts,
    build_basket_deltas,
)
from tastemill.operators.mining.containment import count_containing_baskets
from tastemill.operators.mining.itemsets import (
    LevelwiseMiner,
    SupportThreshold,
    generate_candidate_itemsets,
    mine_frequent_itemsets,
    ceil_support,
)
from tastemill.operators.mining.rules import (
    DEFAULT_CONFIDENCE,
    generate_association_rules,
)
from tastemill.sources.scratch import materialize
from tastemill.sources.store import TableStore


def mine_by_level(
    store: TableStore,
    baskets: DataFrame,
    min_support: float,
    stop_after_size: float = math.inf,
) -> None:
    """Append frequent itemsets to the ``levels`` table, committing after each itemset size.

    Later calls resume after the last committed size, until a size yields no frequent itemsets.
    """
    store.pin(min_support=ceil_support(min_support))

    def commit_level(level: DataFrame, **metadata: int) -> Lookup:
        with store.transaction(size=store.notes.get("size", 0) + 1, **metadata):
            stored_level = Lookup.measured(store.append("levels", level))
            store.notes["finished"] = stored_level.n_rows == 0
        return stored_level

    def read_level(size: int) -> Lookup:
        return Lookup.measured(store.read("levels").filter(F.size("itemset") == size))

    def should_continue() -> bool:
        return not store.notes["finished"] and store.notes["size"] < stop_after_size

    if "levels" not in store:
        movies = Lookup.of(movie_supports(baskets))
        frequent = movies.table.filter(col("support") >= ceil_support(min_support))
        singletons = frequent.selectExpr(
            "array(movie_id) AS itemset", "support", "movie_id AS anchor"
        )
        commit_level(singletons, n_movies=movies.n_rows)
    if should_continue():
        frequent_movies = read_level(1).select(
            col("anchor").alias("movie_id"), "support"
        )
        miner, level = LevelwiseMiner(baskets, frequent_movies), read_level(
            store.notes["size"]
        )
        while should_continue():
            level = commit_level(miner.grow(level, min_support))


def build_level_report(store: TableStore) -> DataFrame:
    """Summarize each level completed by ``mine_by_level``.

    Returns ``n_movies, n_candidates, n_frequent, support_sum``. A k-itemset is a candidate if all
    of its (k - 1)-subsets are frequent.
    """
    levels = store.read("levels")
    n_singletons = levels.filter(F.size("itemset") == 1).count()
    itemset_size = set_size("itemset").alias("n_movies")
    frequent_stats = levels.groupBy(itemset_size).agg(
        count("*").alias("n_frequent"), F.sum("support").alias("support_sum")
    )
    candidate_counts = (
        generate_candidate_itemsets(levels.filter(F.size("itemset") > 1))
        .groupBy(itemset_size)
        .count()
    )
    n_candidates = (
        when(col("n_movies") == 1, store.notes["n_movies"])
        .when(col("n_movies") == 2, math.comb(n_singletons, 2))
        .otherwise(col("count"))
    )
    return (
        store.spark.range(1, store.notes["size"] + 1)
        .toDF("n_movies")
        .join(candidate_counts, "n_movies", "left")
        .join(frequent_stats, "n_movies", "left")
        .select(
            "n_movies", n_candidates.alias("n_candidates"), "n_frequent", "support_sum"
        )
        .fillna(0)
    )


def store_itemsets(
    store: TableStore, baskets: DataFrame, support: SupportThreshold
) -> None:
    """Persist the ``baskets``, their frequent ``itemsets`` and the negative ``border``."""
    with store.transaction():
        baskets = store.replace("baskets", baskets.select("user_id", "movies"))
        store.notes["n_baskets"] = baskets.count()
        min_support = store.notes["min_support"] = support.threshold(
            store.notes["n_baskets"]
        )
        frequent_itemsets = store.replace(
            "itemsets", mine_frequent_itemsets(baskets, min_support)
        )
        support_counts = count_candidate_support(
            baskets.withColumn("copies", lit(1)), frequent_itemsets
        )
        store.replace("border", support_counts.filter(col("support") < min_support))


def store_rules(
    store: TableStore,
    baskets: DataFrame,
    support: SupportThreshold,
    min_confidence: float = DEFAULT_CONFIDENCE,
) -> None:
    """Persist the ``baskets`` and ``rules`` tables used for streaming recommendations."""
    with store.transaction():
        baskets = store.replace("baskets", baskets)
        itemsets = mine_frequent_itemsets(baskets, support.threshold(baskets.count()))
        store.replace("rules", generate_association_rules(itemsets, min_confidence))


def refresh_itemsets(
    store: TableStore, baskets: DataFrame, support: SupportThreshold
) -> DataFrame:
    """Diff ``baskets`` against the stored baskets and run ``apply_basket_changes`` on the result."""
    joined = baskets.join(
        store.read("baskets").toDF("user_id", "old_movies"), "user_id", "full"
    )
    return apply_basket_changes(
        store, joined.filter("movies IS DISTINCT FROM old_movies"), support
    )


def apply_basket_changes(
    store: TableStore, changes: DataFrame, support: SupportThreshold
) -> DataFrame:
    """Incrementally update the ``store_itemsets`` tables, with the same result as a full rebuild.

    ``changes`` has each changed user's stored ``old_movies`` and new ``movies``, null if absent.
    ``support`` may differ from the previous run. Unchanged baskets are scanned only if an itemset
    crosses the border.

    Returns ``itemset, old_support, new_support, status``, where the status is ``stayed``,
    ``appeared`` or ``dropped``. Support counts are exact even below the threshold.
    """
    changes = materialize(changes)
    old_itemsets = store.read("itemsets")
    n_changes, basket_count_delta = changes.selectExpr(
        "count(*)", "count(movies) - count(old_movies)"
    ).first()
    n_baskets = store.notes["n_baskets"] + basket_count_delta
    min_support = support.threshold(n_baskets)
    support_counts = old_itemsets
    if n_changes or min_support != store.notes["min_support"]:
        with store.transaction(n_baskets=n_baskets, min_support=min_support):
            upserts = changes.select("user_id", "movies").dropna()
            store.upsert(
                "baskets", upserts, ["user_id"], delete=changes.filter("movies IS NULL")
            )
            border = store.read("border")
            baskets = store.read("baskets")
            support_counts = update_support_counts(
                old_itemsets, border, changes, baskets, min_support
            )
            store.replace(
                "itemsets", support_counts.filter(col("support") >= min_support)
            )
            store.replace("border", find_negative_border(support_counts, min_support))

    was_frequent = col("before").isNotNull()
    is_frequent = col("support") >= min_support
    comparison = support_counts.join(
        old_itemsets.toDF("itemset", "before"), "itemset", "left"
    )
    comparison = materialize(comparison.filter(was_frequent | is_frequent))
    newly_frequent = Lookup.measured(comparison.filter(~was_frequent).select("itemset"))
    support_deltas = count_containing_baskets(
        build_basket_deltas(changes), newly_frequent, copies=col("copies")
    )
    status = (
        when(~was_frequent, "appeared").when(is_frequent, "stayed").otherwise("dropped")
    )
    return comparison.join(
        support_deltas.toDF("itemset", "gain"), "itemset", "left"
    ).select(
        "itemset",
        expr("coalesce(before, support - gain, support) AS old_support"),
        col("support").alias("new_support"),
        status.alias("status"),
    )
