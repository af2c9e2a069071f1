"""Exact incremental updates of frequent itemsets using the negative border (Thomas et al., 1997).

*Candidates* are itemsets whose proper subsets are all frequent. The infrequent candidates form the
negative border. Any newly frequent itemset contains a newly frequent border itemset, so unless one
of those is promoted, it is enough to count the candidates in the changed baskets.

Itemset DataFrames have columns ``itemset, support``. Candidates with zero support are omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, explode, lit

from tastemill.functions.sets import leave_one_out_subsets
from tastemill.operators.joins import Lookup
from tastemill.operators.mining.containment import (
    find_baskets_containing,
    count_containing_baskets,
)
from tastemill.operators.mining.itemsets import (
    generate_candidate_itemsets,
    mine_frequent_itemsets,
)
from tastemill.operators.mining.pairs import pair_supports
from tastemill.sources.scratch import materialize


def build_basket_deltas(changes: DataFrame) -> DataFrame:
    """Return deltas with ``copies`` -1 for ``old_movies`` and 1 for ``movies``, dropping nulls."""
    inserts = changes.selectExpr("user_id", "movies", "1L AS copies")
    return inserts.union(changes.selectExpr("user_id", "old_movies", "-1L")).dropna()


def count_candidate_support(baskets: DataFrame, frequent: DataFrame) -> DataFrame:
    """Count support for the candidates of ``frequent``, weighting each basket by ``copies``."""
    items = baskets.select("user_id", "copies", explode("movies").alias("movie_id"))
    support = F.sum("copies").alias("support")
    singletons = items.groupBy(array("movie_id").alias("itemset")).agg(support)
    movies = frequent.filter("size(itemset) = 1").selectExpr("itemset[0] AS movie_id")
    pruned = (
        Lookup.measured(movies).attach(items, ["movie_id"]).groupBy("user_id", "copies")
    )
    pairs = pair_supports(pruned.agg(collect_list("movie_id").alias("movies")))
    larger_candidates = Lookup.of(
        generate_candidate_itemsets(frequent.filter("size(itemset) > 1"))
    )
    return singletons.union(
        pairs.selectExpr("array(movie_a, movie_b)", "support")
    ).union(count_containing_baskets(baskets, larger_candidates, copies=col("copies")))


def find_negative_border(counts: DataFrame, min_support: int) -> DataFrame:
    """Return the negative border within ``counts``, which must include every frequent itemset."""
    frequent = Lookup.measured(
        counts.filter(col("support") >= min_support).toDF("subset", "n")
    )
    infrequent = counts.filter(col("support").between(1, min_support - 1))
    subsets = infrequent.select(
        "itemset", explode(leave_one_out_subsets("itemset")).alias("subset")
    )
    infrequent_subsets = frequent.attach(
        subsets.filter("size(subset) > 0"), ["subset"], "anti"
    )
    return infrequent.join(infrequent_subsets, "itemset", "anti")


def update_support_counts(
    frequent: DataFrame,
    border: DataFrame,
    changes: DataFrame,
    baskets: DataFrame,
    min_support: int,
) -> DataFrame:
    """Return support counts after ``changes`` for both existing and new candidates.

    ``baskets`` holds all baskets after the changes. It is scanned only if a border itemset becomes
    frequent, to find the baskets containing it. Every new candidate contains such an itemset, so
    those baskets give its full support and never exceed the known support of any other itemset.
    """
    is_frequent = col("support") >= min_support
    support_deltas = count_candidate_support(build_basket_deltas(changes), frequent)
    grouped = frequent.union(border).union(support_deltas).groupBy("itemset")
    counts = materialize(grouped.agg(F.sum("support").alias("support")))
    promoted = materialize(counts.filter(is_frequent).join(frequent, "itemset", "anti"))
    if promoted.isEmpty():
        return counts

    def get_max_support(itemsets: DataFrame) -> DataFrame:
        return materialize(
            itemsets.groupBy("itemset").agg(F.max("support").alias("support"))
        )

    matching_baskets = (
        find_baskets_containing(baskets, promoted)
        .select("user_id", "movies")
        .distinct()
    )
    matching_baskets = materialize(matching_baskets.withColumn("copies", lit(1)))
    all_frequent = get_max_support(
        counts.filter(is_frequent).union(
            mine_frequent_itemsets(matching_baskets, min_support)
        )
    )
    return get_max_support(
        counts.union(count_candidate_support(matching_baskets, all_frequent))
    )
