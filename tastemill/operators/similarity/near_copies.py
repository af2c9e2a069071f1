"""Near-duplicate detection: pairs and groups of users whose baskets meet a Jaccard threshold.

The search runs on deduplicated baskets. They are expanded back to users at the end, and only where
the result needs them, so a large group of identical baskets costs no more to search than one.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    least,
)

from tastemill.functions.fingerprints import FINGERPRINT_COLUMNS, overlap_upper_bound
from tastemill.functions.minhash import DEFAULT_BANDING, Banding, wide_family
from tastemill.functions.numbers import hash_bucket
from tastemill.operators.components import connected_components, relabel
from tastemill.operators.copies import basket_members, deduplicate_baskets
from tastemill.operators.joins import (
    Lookup,
    with_other_prefix,
    salted_join,
    repartition_for_compute,
    tiled_join,
)
from tastemill.operators.ranking import top_k
from tastemill.operators.similarity.lsh import build_lsh_index, count_shared_bands
from tastemill.operators.similarity.pairs import (
    USER_PAIR_KEYS,
    join_baskets,
    with_fingerprints,
    with_jaccard,
)
from tastemill.operators.similarity.signatures import build_partition_keys
from tastemill.sources.scratch import materialize

# When grouping, a key with more baskets than this is hot: only a few are probed in the first pass.
CROWDED_KEY = 1024
FIRST_PARTNERS = 16

# A basket's users are chunked into rows of about this size to spread pair expansion across tasks.
USERS_PER_ROW = 256

_KEY = ["key"]


def find_similar_user_pairs(
    baskets: DataFrame, threshold: Fraction | float
) -> DataFrame:
    """Return ``user_id < other_id, n_common, jaccard`` for every pair at or above ``threshold``."""
    threshold = _to_fraction(threshold)
    distinct_baskets = materialize(deduplicate_baskets(baskets))
    candidates = _find_candidate_pairs(
        *build_partition_keys(distinct_baskets, threshold), threshold
    )
    return _expand_to_user_pairs(
        _verify_candidates(candidates, distinct_baskets, threshold),
        baskets,
        distinct_baskets,
    )


def find_approx_similar_user_pairs(
    baskets: DataFrame,
    threshold: Fraction | float,
    band_width: int = 4,
    miss_rate: float = 0.09,
) -> DataFrame:
    """Approximate ``find_similar_user_pairs`` by comparing only pairs that share a MinHash band.

    The band count is chosen so that a pair exactly at the threshold is missed with probability
    ``miss_rate``. More similar pairs are missed less often, and identical baskets are never missed.
    """
    threshold = _to_fraction(threshold)
    collision_prob = min(float(threshold) ** band_width, 1 - miss_rate)
    bands = math.ceil(math.log(miss_rate) / math.log(1 - collision_prob))
    buckets = Banding(wide_family(bands * band_width), bands).hashed_buckets("movies")
    index = materialize(
        with_fingerprints(deduplicate_baskets(baskets)).withColumn("buckets", buckets)
    )
    entries = index.select(
        "user_id",
        "movies",
        "size",
        *FINGERPRINT_COLUMNS,
        explode("buckets").alias("bucket"),
    )
    # Most buckets hold a single basket. Count on the key alone to filter them out before the join.
    shared_buckets = Lookup.of(
        entries.groupBy("bucket").count().filter("count > 1").drop("count")
    )
    entries = materialize(shared_buckets.attach(entries, ["bucket"], "semi"))
    candidates = tiled_join(entries, with_other_prefix(entries, ["bucket"]), ["bucket"])
    filtered_pairs = candidates.filter(
        expr("user_id < other_id") & _meets_threshold(overlap_upper_bound(), threshold)
    )
    similar_pairs = with_jaccard(filtered_pairs).filter(_is_similar(threshold))
    edges = similar_pairs.select(*USER_PAIR_KEYS, "n_common", "jaccard").distinct()
    return _expand_to_user_pairs(
        edges, baskets, index.select("user_id", "movies", "copies")
    )


def find_lookalike_groups(baskets: DataFrame, threshold: Fraction | float) -> DataFrame:
    """Return ``user_id, group_id, group_size`` for connected components of similar users.

    ``group_id`` is the group's smallest user id. Not every edge is needed: baskets under a hot key
    are first compared with a few seed baskets, and with the rest only if not yet connected. A large
    cluster of near-duplicates thus costs a few edges per basket rather than one per pair, and no
    group is split.
    """
    threshold = _to_fraction(threshold)
    distinct_baskets = materialize(deduplicate_baskets(baskets))
    members = basket_members(baskets, distinct_baskets)
    probes, entries = build_partition_keys(distinct_baskets, threshold)
    hot_keys = Lookup.of(
        entries.groupBy(*_KEY).count().filter(col("count") > CROWDED_KEY)
    )
    if hot_keys.n_rows == 0:
        edges = _verify_candidates(
            _find_candidate_pairs(probes, entries, threshold),
            distinct_baskets,
            threshold,
        )
    else:
        edges = _find_spanning_edges(
            probes, entries, hot_keys, distinct_baskets, threshold
        )
    components = Lookup.measured(connected_components(edges.select(*USER_PAIR_KEYS)))
    members = materialize(relabel(members, "basket_id", components))
    groups = members.groupBy("basket_id").agg(
        F.min("user_id").alias("group_id"), count("*").alias("group_size")
    )
    multi_user_groups = Lookup.of(groups.filter("group_size > 1"))
    return multi_user_groups.attach(members, ["basket_id"]).drop("basket_id")


def compute_lsh_recall(
    baskets: DataFrame, threshold: Fraction | float, banding: Banding = DEFAULT_BANDING
) -> DataFrame:
    """Compute LSH recall of user pairs at or above ``threshold``, per similarity bin ``tenth``."""
    threshold = _to_fraction(threshold)
    index = materialize(build_lsh_index(deduplicate_baskets(baskets), banding))
    candidates = (
        _find_candidate_pairs(*build_partition_keys(index, threshold), threshold)
        .select(*USER_PAIR_KEYS)
        .distinct()
    )
    scored_pairs = with_jaccard(join_baskets(materialize(candidates), index))
    near_duplicates = scored_pairs.filter(_is_similar(threshold)).select(
        expr("10 * n_common DIV n_either AS tenth"),
        expr("copies * other_copies AS n_pairs"),
        (count_shared_bands(banding.bands) > 0).alias("found"),
    )
    exact_duplicates = index.filter("copies > 1").selectExpr(
        "10L", "copies * (copies - 1) DIV 2", "true"
    )
    return (
        near_duplicates.union(exact_duplicates)
        .groupBy("tenth")
        .agg(
            expr("sum(n_pairs) AS n_pairs"),
            expr("sum(if(found, n_pairs, 0)) AS n_found"),
        )
        .withColumn("recall", col("n_found") / col("n_pairs"))
    )


def _to_fraction(threshold: Fraction | float) -> Fraction:
    """Validate the threshold and convert it to a fraction, so that 0.8 means exactly 4/5."""
    if not 0 < threshold <= 1:
        raise ValueError(f"the similarity threshold must be in (0, 1], not {threshold}")
    return Fraction(threshold).limit_denominator(1_000_000)


def _meets_threshold(n_common: Column, threshold: Fraction) -> Column:
    union_size = col("size") + col("other_size") - n_common
    return n_common * threshold.denominator >= union_size * threshold.numerator


def _is_similar(threshold: Fraction) -> Column:
    return expr(
        f"n_common * {threshold.denominator} >= n_either * {threshold.numerator}"
    )


def _find_candidate_pairs(
    probes: DataFrame, entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return basket pairs that share a key and pass the size, position and fingerprint filters."""
    is_smaller = expr("other_size < size OR (other_size = size AND other_id < user_id)")
    return tiled_join(
        probes, with_other_prefix(entries, _KEY), _KEY, ("user_id", "other_id")
    ).filter(
        is_smaller
        & _meets_threshold(least("remaining", "other_remaining"), threshold)
        & _meets_threshold(overlap_upper_bound(), threshold)
    )


def _verify_candidates(
    candidates: DataFrame, distinct_baskets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Filter by exact Jaccard. The larger basket is joined last to avoid copying it per pair."""
    pairs = materialize(candidates.select(*USER_PAIR_KEYS).distinct())
    baskets = distinct_baskets.select("user_id", "movies")
    with_other_basket = salted_join(pairs, with_other_prefix(baskets), ["other_id"])
    scored_pairs = with_jaccard(
        salted_join(with_other_basket, baskets, ["user_id"], keys_from=pairs)
    )
    return scored_pairs.filter(_is_similar(threshold)).select(
        *USER_PAIR_KEYS, "n_common", "jaccard"
    )


def _find_spanning_edges(
    probes: DataFrame,
    entries: DataFrame,
    hot_keys: Lookup,
    distinct_baskets: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Return enough edges to give the same connected components as the full similarity graph."""
    seeds = top_k(
        hot_keys.attach(entries, _KEY, "semi"),
        _KEY,
        ["size", "user_id"],
        FIRST_PARTNERS,
    )
    initial_entries = hot_keys.attach(entries, _KEY, "anti").unionByName(
        seeds.drop("rank")
    )
    initial_edges = _verify_candidates(
        _find_candidate_pairs(probes, initial_entries, threshold),
        distinct_baskets,
        threshold,
    )
    components = Lookup.measured(
        connected_components(initial_edges.select(*USER_PAIR_KEYS))
    )

    def label_hot_rows(df: DataFrame) -> DataFrame:
        hot_rows = hot_keys.attach(df, _KEY, "semi").withColumn("group", col("user_id"))
        return materialize(relabel(hot_rows, "group", components))

    probes, entries = label_hot_rows(probes), label_hot_rows(entries)
    group_sizes = entries.groupBy(*_KEY, "group").count()
    largest_groups = Lookup.of(top_k(group_sizes, _KEY, [desc("count"), "group"], 1))
    largest_group_probes, remaining_probes = (
        largest_groups.attach(probes, [*_KEY, "group"], how) for how in ("semi", "anti")
    )
    remaining_entries = largest_groups.attach(entries, [*_KEY, "group"], "anti")
    candidates = _find_candidate_pairs(
        remaining_probes, entries, threshold
    ).unionByName(
        _find_candidate_pairs(largest_group_probes, remaining_entries, threshold)
    )
    cross_group_edges = _verify_candidates(
        candidates.filter("group != other_group"), distinct_baskets, threshold
    )
    return components.table.toDF(*USER_PAIR_KEYS).union(
        cross_group_edges.select(*USER_PAIR_KEYS)
    )


def _expand_to_user_pairs(
    edges: DataFrame, baskets: DataFrame, distinct_baskets: DataFrame
) -> DataFrame:
    """Expand edges between distinct baskets to user pairs, and add pairs with identical baskets."""
    duplicate_baskets = distinct_baskets.filter("copies > 1")
    self_edges = duplicate_baskets.selectExpr(
        "user_id",
        "user_id AS other_id",
        "bigint(size(movies)) AS n_common",
        "1D AS jaccard",
    )
    pairs = edges.union(self_edges).toDF(
        "basket_id", "other_basket_id", *edges.columns[2:]
    )
    basket_ids = Lookup.measured(
        duplicate_baskets.withColumnRenamed("user_id", "basket_id")
    )
    chunk_id = hash_bucket(ceil(col("copies") / USERS_PER_ROW), "user_id")
    chunks = basket_ids.attach(baskets, ["movies"]).groupBy("basket_id", chunk_id)
    users = Lookup.of(
        chunks.agg(collect_list("user_id").alias("ids")).select("basket_id", "ids")
    )
    for prefix in ("", "other_"):
        prefixed_users = users.select(
            *(col(name).alias(prefix + name) for name in users.table.columns)
        )
        # Materialize before a salted join, which reads its left side twice.
        pairs = pairs if prefixed_users.is_small else materialize(pairs)
        pairs = prefixed_users.attach(pairs, [f"{prefix}basket_id"], "left")
    return (
        repartition_for_compute(pairs)
        .withColumn("user_id", expr("explode(coalesce(ids, array(basket_id)))"))
        .withColumn(
            "other_id", expr("explode(coalesce(other_ids, array(other_basket_id)))")
        )
        .filter("basket_id != other_basket_id OR user_id < other_id")
        .selectExpr(
            "least(user_id, other_id) AS user_id",
            "greatest(user_id, other_id) AS other_id",
            "n_common",
            "jaccard",
        )
    )
