"""Exact and estimated similarity of given pairs of users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, size

from tastemill.functions.fingerprints import fingerprint
from tastemill.functions.sets import intersection_size, set_size
from tastemill.operators.joins import Lookup, with_other_prefix, salted_join

USER_PAIR_KEYS = ["user_id", "other_id"]
MATCH_COLUMNS = [*USER_PAIR_KEYS, "jaccard"]

# Baskets with more movies than this are joined last to avoid shuffling a copy per pair.
LARGE_BASKET_THRESHOLD = 256


def deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Return the distinct ordered pairs in which both user ids are non-null."""
    return pairs.select(*USER_PAIR_KEYS).dropna().distinct()


def with_fingerprints(baskets: DataFrame) -> DataFrame:
    """Add each basket's ``size`` and fingerprint, which together bound its overlap with another."""
    return baskets.select("*", set_size("movies").alias("size"), *fingerprint("movies"))


def join_baskets(pairs: DataFrame, baskets: DataFrame) -> DataFrame:
    """Join pairs to both users' rows in ``baskets``, prefixing one side with ``other_``.

    Either user may get the prefix, so use this for symmetric measures: a large basket is always
    joined last to avoid shuffling it with each of its pairs. ``pairs`` is read more than once, and
    skewed user ids are salted.
    """
    large_baskets = baskets.filter(size("movies") > LARGE_BASKET_THRESHOLD)
    large_basket_flags = Lookup.of(
        large_baskets.selectExpr("user_id", "true AS is_long")
    )
    ordered_pairs = large_basket_flags.attach(pairs, ["user_id"], "left").selectExpr(
        *pairs.columns,
        "if(is_long, other_id, user_id) AS first_id",
        "if(is_long, user_id, other_id) AS last_id",
    )
    first_baskets = baskets.withColumnRenamed("user_id", "first_id")
    last_baskets = with_other_prefix(baskets).withColumnRenamed("other_id", "last_id")
    with_first_basket = salted_join(ordered_pairs, first_baskets, ["first_id"])
    return salted_join(
        with_first_basket, last_baskets, ["last_id"], keys_from=ordered_pairs
    ).drop("first_id", "last_id")


def with_jaccard(pairs: DataFrame) -> DataFrame:
    """Add ``n_common, n_either, jaccard``, computed from ``movies`` and ``other_movies``."""
    return (
        pairs.withColumn("n_common", intersection_size("other_movies", "movies"))
        .withColumn("n_either", expr("size(movies) + size(other_movies) - n_common"))
        .withColumn("jaccard", expr("n_common / n_either"))
    )


def compute_jaccard_similarity(pairs: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add ``n_common, n_either, jaccard`` to the pairs in which both users have a basket."""
    scored_pairs = with_jaccard(
        join_baskets(pairs, baskets.select("user_id", "movies"))
    )
    return scored_pairs.select(*pairs.columns, "n_common", "n_either", "jaccard")


def compute_signature_similarity(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Add the number of matching signature values, the resulting Jaccard estimate and its error.

    ``signatures`` comes from ``with_minhash_signatures``. Signatures of different lengths count as
    having no matching values.
    """
    scored_pairs = with_jaccard(join_baskets(pairs, signatures))
    n_agree = expr("""if(size(signature) = size(other_signature),
              size(filter(signature, (value, i) -> value = other_signature[i])), 0)""")
    return scored_pairs.withColumn("n_agree", n_agree.cast("long")).selectExpr(
        *pairs.columns,
        "n_agree",
        "n_agree / size(signature) AS estimate",
        "n_agree / size(signature) - jaccard AS estimate_error",
    )
