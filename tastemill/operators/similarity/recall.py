"""Measure the recall of LSH neighbor search against exact search."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, lit, size

from tastemill.functions.minhash import Banding
from tastemill.operators.similarity.lsh import build_lsh_index
from tastemill.operators.similarity.neighbors import (
    find_exact_top_neighbors,
    top_neighbors,
)
from tastemill.sources.scratch import materialize


def compute_neighbor_recall(
    baskets: DataFrame, users: DataFrame, bandings: Mapping[str, Banding], k: int = 3
) -> DataFrame:
    """Compute neighbor recall at ``k`` for ``users`` under each named ``banding``.

    Users are grouped by ``min_size``, their basket size rounded down to a power of two. Users who
    share no movie with anyone are excluded. A retrieved neighbor is a hit if it is at least as
    similar as the user's lowest-ranked exact neighbor, so tie-breaking does not affect recall.
    ``similarity_kept`` is the total similarity of the retrieved neighbors divided by that of the
    exact neighbors. ``baskets`` is scanned more than once.
    """
    query_baskets = materialize(baskets.join(users, "user_id", "semi"))
    ground_truth = materialize(
        find_exact_top_neighbors(baskets, k, query_baskets)
        .groupBy("user_id")
        .agg(
            count("*").alias("n_true"),
            F.min("jaccard").alias("bar"),
            F.sum("jaccard").alias("true_sum"),
        )
        .join(query_baskets.select("user_id", size("movies").alias("size")), "user_id")
        .withColumn("min_size", expr("shiftleft(1L, length(bin(size)) - 1)"))
    )

    def search_with_banding(name: str, banding: Banding) -> DataFrame:
        index = materialize(build_lsh_index(baskets, banding))
        neighbors = top_neighbors(
            index, k, materialize(index.join(ground_truth, "user_id", "semi"))
        )
        similarities = neighbors.groupBy("user_id").agg(
            collect_list("jaccard").alias("listed")
        )
        return ground_truth.join(similarities, "user_id", "left").withColumn(
            "banding", lit(name)
        )

    hit_count_sql = "coalesce(array_size(filter(listed, jaccard -> jaccard >= bar)), 0)"
    similarity_sum_sql = (
        "coalesce(aggregate(listed, 0D, (total, jaccard) -> total + jaccard), 0)"
    )
    return (
        reduce(
            DataFrame.union, (search_with_banding(*item) for item in bandings.items())
        )
        .groupBy("banding", "min_size")
        .agg(
            count("*").alias("n_users"),
            F.sum("n_true").alias("n_true"),
            expr(f"sum({hit_count_sql}) AS n_found"),
            expr(f"sum({hit_count_sql}) / sum(n_true) AS recall"),
            expr(f"sum({similarity_sum_sql}) / sum(true_sum) AS similarity_kept"),
        )
    )
