"""Frequent itemset and association rule queries. Itemsets are returned as strings like ``9,10``."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from tastemill.functions.sets import format_ids, set_size
from tastemill.operators.mining import containment, itemsets, pairs, rules, sequences
from tastemill.operators.ratings import (
    get_distinct_ids,
    split_baskets,
    build_user_baskets,
    with_segments,
)
from tastemill.plans import mining as stored
from tastemill.queries import inputs
from tastemill.sources.scratch import materialize
from tastemill.sources.tables import read_table


def frequent_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual movies that meet the minimum support."""
    baskets = inputs.materialize_baskets(spark, data_dir)
    return itemsets.find_frequent_movies(baskets, _compute_min_support(baskets))


def frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-rated movie pairs that meet the minimum support."""
    baskets = inputs.materialize_baskets(spark, data_dir)
    return pairs.mine_frequent_pairs(baskets, _compute_min_support(baskets))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of all sizes with exact support counts."""
    return _format_with_size(
        _mine_itemsets(inputs.materialize_baskets(spark, data_dir))
    )


def candidate_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Apriori candidates: itemsets whose proper subsets are all frequent."""
    return _format_with_size(
        itemsets.generate_candidate_itemsets(
            _mine_itemsets(inputs.materialize_baskets(spark, data_dir))
        )
    )


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed frequent itemsets, which determine all others, and flag maximal ones."""
    return _format_with_size(
        itemsets.find_closed_itemsets(
            _mine_itemsets(inputs.materialize_baskets(spark, data_dir))
        )
    )


def top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent itemsets of sizes 2, 3 and 4, with no minimum support."""
    baskets = inputs.materialize_baskets(spark, data_dir)
    return _format_itemsets(
        itemsets.mine_top_k_itemsets(baskets, k=50, sizes=(2, 3, 4)), "itemset"
    )


def sampled_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets and estimate their support from a random sample of whole baskets."""
    baskets = inputs.materialize_baskets(spark, data_dir)
    min_support = inputs.SUPPORT_THRESHOLD.unrounded(baskets.count())
    return _format_with_size(itemsets.mine_sampled_itemsets(baskets, min_support))


def frequent_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent movie sequences, with the confidence of the last movie given its prefix."""
    first_rating_times = materialize(
        sequences.get_first_rating_times(inputs.read_raw_ratings(spark, data_dir))
    )
    n_users = get_distinct_ids(first_rating_times, "user_id").count()
    patterns = sequences.mine_frequent_sequences(
        first_rating_times, inputs.SUPPORT_THRESHOLD.threshold(n_users)
    )
    n_movies = set_size("sequence").alias("n_movies")
    return _format_itemsets(
        patterns.select("sequence", n_movies, "support", "confidence"), "sequence"
    )


def bundle_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who rated every movie in each bundle and flag frequent bundles."""
    baskets = inputs.materialize_baskets(spark, data_dir)
    return containment.compute_itemset_support(
        baskets, _read_bundles(spark, data_dir)
    ).select(
        "bundle_id",
        set_size("itemset").alias("n_movies"),
        "support",
        (col("support") >= _compute_min_support(baskets)).alias("is_frequent"),
    )


def baskets_containing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who rated every movie in each bundle."""
    baskets = inputs.materialize_baskets(spark, data_dir)
    matches = containment.find_baskets_containing(
        baskets, _read_bundles(spark, data_dir)
    )
    return matches.select(
        "bundle_id", "user_id", set_size("movies").alias("basket_size")
    )


def segment_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets within each user segment."""
    baskets, min_support = _prepare_segment_inputs(spark, data_dir)
    freq_itemsets = _format_with_size(
        itemsets.mine_segment_itemsets(baskets, "segment", min_support)
    )
    return freq_itemsets.select("segment", "itemset", "n_movies", "support")


def two_pass_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets frequent in at least one segment and flag the globally frequent ones."""
    baskets, min_support = _prepare_segment_inputs(spark, data_dir)
    return _format_itemsets(
        itemsets.mine_two_pass_itemsets(baskets, "segment", min_support), "itemset"
    )


def levelwise_itemset_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate and frequent itemsets by size, pausing after size 2 and then resuming."""
    baskets = inputs.materialize_baskets(spark, data_dir)
    min_support = _compute_min_support(baskets)
    store = inputs.create_store(spark, "levels")
    stored.mine_by_level(store, baskets, min_support, stop_after_size=2)
    store.reload()
    stored.mine_by_level(store, baskets, min_support)
    return stored.build_level_report(store)


def refresh_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored frequent itemsets from the change feed and report each one's status."""
    base_ratings = materialize(inputs.read_clean_ratings(spark, data_dir))
    updated_baskets = build_user_baskets(
        inputs.apply_change_feed(spark, data_dir, base_ratings)
    )
    store = inputs.create_store(spark, "itemsets")
    stored.store_itemsets(
        store, build_user_baskets(base_ratings), inputs.SUPPORT_THRESHOLD
    )
    changes = stored.refresh_itemsets(store, updated_baskets, inputs.SUPPORT_THRESHOLD)
    return _format_itemsets(changes, "itemset")


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules between rated movies with confidence above 0.5."""
    return _format_itemsets(
        _mine_rules(inputs.materialize_baskets(spark, data_dir)),
        "antecedent",
        "itemset",
    )


def rule_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's lift and conviction, and flag redundant rules.

    A rule is redundant if a more general rule has equal or higher confidence.
    """
    baskets = inputs.materialize_baskets(spark, data_dir)
    freq_itemsets = _mine_itemsets(baskets)
    scored_rules = rules.with_interest_metrics(
        rules.generate_association_rules(freq_itemsets), freq_itemsets, baskets.count()
    )
    return _format_itemsets(scored_rules, "antecedent")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count itemsets and rules over a grid of four support and three confidence thresholds."""
    baskets = inputs.materialize_baskets(spark, data_dir)
    min_support = inputs.SUPPORT_THRESHOLD.unrounded(baskets.count())
    freq_itemsets = itemsets.mine_frequent_itemsets(baskets, min_support)
    return rules.sweep_thresholds(
        freq_itemsets, min_support, (1, 2, 4, 8), (50, 70, 90)
    )


def rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten movies per user from the highest-confidence matching rules."""
    baskets = inputs.materialize_baskets(spark, data_dir)
    return rules.recommend_from_rules(baskets, _mine_rules(baskets), k=10)


def rule_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout hit rate of each rule mined from the training period."""
    raw_ratings = read_table(spark, data_dir, "ratings")
    baskets = materialize(split_baskets(raw_ratings, inputs.HOLDOUT_START))
    return _format_itemsets(
        rules.compute_rule_hit_rates(baskets, materialize(_mine_rules(baskets))),
        "antecedent",
    )


def rules_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each global rule meets the confidence threshold in each user segment."""
    baskets = _read_segmented_baskets(spark, data_dir)
    return _format_itemsets(
        rules.evaluate_rules_by_segment(baskets, _mine_rules(baskets), "segment"),
        "antecedent",
    )


def _compute_min_support(baskets: DataFrame) -> int:
    return inputs.SUPPORT_THRESHOLD.threshold(baskets.count())


def _mine_itemsets(baskets: DataFrame) -> DataFrame:
    return itemsets.mine_frequent_itemsets(baskets, _compute_min_support(baskets))


def _mine_rules(baskets: DataFrame) -> DataFrame:
    return rules.generate_association_rules(_mine_itemsets(baskets))


def _read_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return containment.build_bundle_itemsets(
        read_table(spark, data_dir, "bundle_movies")
    )


def _read_segmented_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    viewers = read_table(spark, data_dir, "viewers")
    return materialize(with_segments(inputs.baskets(spark, data_dir), viewers))


def _prepare_segment_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Fraction]:
    """Return the segmented baskets and the minimum support.

    The minimum support is the greater of 8 times the number of segments and 1% of all baskets.
    """
    baskets = _read_segmented_baskets(spark, data_dir)
    n_baskets, n_segments = baskets.agg(
        count("*"), count_distinct("segment")
    ).collect()[0]
    support_threshold = itemsets.SupportThreshold(
        8 * max(1, n_segments), Fraction(1, 100)
    )
    return baskets, support_threshold.unrounded(n_baskets)


def _format_itemsets(df: DataFrame, *itemset_cols: str) -> DataFrame:
    return df.withColumns({name: format_ids(name) for name in itemset_cols})


def _format_with_size(df: DataFrame) -> DataFrame:
    other_cols = (name for name in df.columns if name != "itemset")
    with_size = df.select("itemset", set_size("itemset").alias("n_movies"), *other_cols)
    return _format_itemsets(with_size, "itemset")
