"""Generate, evaluate and apply association rules with a single consequent."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    size,
    try_divide,
    when,
)

from tastemill.functions.fingerprints import fingerprint, may_contain_other
from tastemill.functions.numbers import total
from tastemill.functions.sets import (
    contains_all,
    proper_subsets,
    set_size,
    leave_one_out_subsets,
)
from tastemill.operators.catalogue import with_baskets
from tastemill.operators.copies import deduplicate_baskets, propagate_to_duplicates
from tastemill.operators.joins import Lookup, salted_join, repartition_for_compute
from tastemill.operators.mining.containment import find_baskets_containing
from tastemill.operators.mining.itemsets import ceil_support
from tastemill.operators.ranking import top_k
from tastemill.operators.ratings import RATING_KEYS, get_distinct_ids, restrict_to_users
from tastemill.sources.scratch import materialize

RULE_KEYS = ["antecedent", "consequent"]
DEFAULT_CONFIDENCE = 0.5


def generate_association_rules(
    itemsets: DataFrame, min_confidence: float = DEFAULT_CONFIDENCE
) -> DataFrame:
    """Return the rules whose confidence is strictly above ``min_confidence``.

    Columns: ``antecedent, consequent, itemset, support, antecedent_support, confidence``. Every
    support comes from ``itemsets``, so the baskets are not read again.
    """
    candidates = (
        itemsets.filter(size("itemset") > 1)
        .withColumn("consequent", explode("itemset"))
        .withColumn("antecedent", expr("array_remove(itemset, consequent)"))
    )
    antecedents = itemsets.selectExpr(
        "itemset AS antecedent", "support AS antecedent_support"
    )
    return (
        candidates.join(antecedents, "antecedent")
        .select(*RULE_KEYS, "itemset", "support", "antecedent_support")
        .withColumn("confidence", col("support") / col("antecedent_support"))
        .filter(col("confidence") > min_confidence)
    )


def with_interest_metrics(
    rules: DataFrame, itemsets: DataFrame, n_baskets: int
) -> DataFrame:
    """Add each rule's ``lift``, ``conviction`` and ``is_redundant`` flag.

    A rule is redundant if a proper subset of its antecedent predicts the consequent with at least
    the same confidence.
    """
    rules = materialize(rules.select(*RULE_KEYS, "confidence"))
    # Leave-one-out subsets prune most rules; only the rest need every proper subset checked.
    non_redundant = _filter_non_redundant_rules(
        rules.withColumn("parts", leave_one_out_subsets("antecedent")), rules
    )
    non_redundant = _filter_non_redundant_rules(
        non_redundant.withColumn("parts", proper_subsets("antecedent")), rules
    )
    base_rates = itemsets.filter(size("itemset") == 1).select(
        col("itemset")[0].alias("consequent"),
        (col("support") / n_baskets).alias("base_rate"),
    )
    return (
        rules.join(base_rates, "consequent")
        .join(
            non_redundant.select(*RULE_KEYS, lit(True).alias("unbeaten")),
            RULE_KEYS,
            "left",
        )
        .selectExpr(
            *RULE_KEYS,
            "confidence",
            "confidence / base_rate AS lift",
            "try_divide(1 - base_rate, 1 - confidence) AS conviction",
            "unbeaten IS NULL AS is_redundant",
        )
    )


def sweep_thresholds(
    itemsets: DataFrame,
    min_support: float,
    support_factors: Sequence[int],
    confidence_pcts: Sequence[int],
) -> DataFrame:
    """Count the itemsets and rules at each multiple of ``min_support`` and confidence threshold.

    ``itemsets`` is mined once, at ``min_support``; one aggregation then covers the whole grid.
    """
    itemsets_and_rules = itemsets.select(
        "support", set_size("itemset").alias("n_movies")
    ).unionByName(
        generate_association_rules(itemsets, 0).select("support", "antecedent_support"),
        allowMissingColumns=True,
    )
    cells = []
    for factor in support_factors:
        is_frequent = f"support >= {ceil_support(factor * Fraction(min_support))}"
        cells += [
            f"""named_struct(
                'support_factor', {factor}L,
                'confidence_pct', {pct}L,
                'n_itemsets', count_if({is_frequent} AND n_movies IS NOT NULL),
                'largest_size', coalesce(max(if({is_frequent}, n_movies, 0L)), 0L),
                'n_rules', count_if({is_frequent} AND 100 * support > {pct} * antecedent_support))"""
            for pct in confidence_pcts
        ]
    return itemsets_and_rules.selectExpr(f"array({', '.join(cells)}) AS cells").select(
        inline("cells")
    )


def apply_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the movies that the rules recommend for each basket, excluding those already in it.

    Columns: ``user_id, movie_id, confidence, n_rules``. ``confidence`` is the highest among the
    ``n_rules`` rules that fire for the movie.
    """
    matches = find_baskets_containing(
        baskets, rules.select(*RULE_KEYS, "confidence"), "antecedent"
    )
    return (
        matches.filter("NOT array_contains(movies, consequent)")
        .groupBy("user_id", col("consequent").alias("movie_id"))
        .agg(F.max("confidence").alias("confidence"), count("*").alias("n_rules"))
    )


def recommend_from_rules(
    baskets: DataFrame, rules: DataFrame, k: int = 10
) -> DataFrame:
    """Return each user's top ``k`` recommendations by confidence, then by ascending movie id."""
    distinct_baskets = materialize(deduplicate_baskets(baskets))
    ranked = top_k(
        apply_rules(distinct_baskets, rules),
        ["user_id"],
        [desc("confidence"), "movie_id"],
        k,
    )
    recommendations = propagate_to_duplicates(ranked, distinct_baskets, baskets)
    return recommendations.select(
        "user_id", "rank", "movie_id", "confidence", "n_rules"
    )


def index_rules_by_trigger(rules: DataFrame) -> Lookup:
    """Build a rule lookup keyed by each antecedent movie, with the remaining movies in ``rest``."""
    indexed_rules = rules.withColumn("movie_id", explode("antecedent")).selectExpr(
        "movie_id",
        "array_remove(antecedent, movie_id) AS rest",
        "consequent",
        "confidence",
    )
    return Lookup.of(indexed_rules.select("*", *fingerprint("rest", "other_")))


def recommend_for_events(
    events: DataFrame, baskets: DataFrame, rule_index: Lookup
) -> DataFrame:
    """Add the ``consequent`` and ``confidence`` of the best rule that each user-movie event fires.

    A rule fires if the event's movie is in its antecedent, the user's basket contains the rest of
    the antecedent, and the consequent is not in the basket. Events that fire no rule are dropped.
    """
    user_baskets = with_baskets(
        get_distinct_ids(events, "user_id"), *restrict_to_users(events, baskets)
    )
    event_pairs = events.select(*RATING_KEYS).distinct()
    event_pairs = salted_join(
        event_pairs, user_baskets.select("*", *fingerprint("movies")), ["user_id"]
    )
    matches = rule_index.attach(event_pairs, ["movie_id"]).filter(
        may_contain_other()
        & ~array_contains("movies", col("consequent"))
        & contains_all("movies", "rest")
    )
    best_matches = top_k(matches, RATING_KEYS, [desc("confidence"), "consequent"], 1)
    return salted_join(events, best_matches, RATING_KEYS).select(
        *events.columns, "consequent", "confidence"
    )


def compute_rule_hit_rates(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the baskets each rule fires for, and those with its consequent in ``later_movies``.

    ``rules`` must have been mined from ``baskets``.
    """
    active_baskets = repartition_for_compute(
        baskets.filter(size("later_movies") > 0), "user_id"
    )
    hit_counts = (
        find_baskets_containing(active_baskets, rules.select(*RULE_KEYS), "antecedent")
        .filter("array_contains(later_movies, consequent)")
        .filter("NOT array_contains(movies, consequent)")
        .groupBy(*RULE_KEYS)
        .count()
    )
    return (
        rules.join(hit_counts, RULE_KEYS, "left")
        .selectExpr(
            *RULE_KEYS,
            "confidence",
            "antecedent_support - support AS n_offered",
            "coalesce(count, 0) AS n_followed",
        )
        .withColumn("follow_rate", try_divide("n_followed", "n_offered"))
    )


def evaluate_rules_by_segment(
    baskets: DataFrame,
    rules: DataFrame,
    segment: str,
    min_confidence: float = DEFAULT_CONFIDENCE,
) -> DataFrame:
    """Compute each rule's supports and confidence in every segment where its antecedent occurs."""
    distinct_baskets = deduplicate_baskets(baskets, [segment])
    supporting_copies = when(array_contains("movies", col("consequent")), col("copies"))
    return (
        find_baskets_containing(
            distinct_baskets, rules.select(*RULE_KEYS), "antecedent"
        )
        .groupBy(*RULE_KEYS, segment)
        .agg(
            total("copies").alias("antecedent_support"),
            total(supporting_copies).alias("support"),
        )
        .withColumn("confidence", col("support") / col("antecedent_support"))
        .withColumn("holds", col("confidence") > min_confidence)
    )


def _filter_non_redundant_rules(candidates: DataFrame, rules: DataFrame) -> DataFrame:
    """Keep the candidates with higher confidence than every simpler rule.

    A simpler rule has the same consequent and one of the candidate's ``parts`` as its antecedent.
    """
    simpler_rules = rules.toDF("part", "consequent", "simpler_confidence")
    return (
        candidates.withColumn("part", explode_outer("parts"))
        .join(simpler_rules, ["part", "consequent"], "left")
        .groupBy(*RULE_KEYS, "confidence")
        .agg(F.max("simpler_confidence").alias("best_simpler"))
        .filter("coalesce(best_simpler, 0) < confidence")
        .drop("best_simpler")
    )
