"""Tests for frequent itemset and association rule mining."""

import logging
import random
from collections import Counter
from datetime import datetime
from fractions import Fraction
from itertools import combinations, pairwise, permutations, product

import pytest
from pyspark.sql.functions import col, lit

from tastemill.operators.mining import (
    containment,
    itemsets,
    pairs,
    proposals,
    rules,
    sequences,
)
from tastemill.plans.mining import mine_by_level
from tastemill.queries import mining, mining_sql
from tests import brute_force
from tests.helpers import (
    assert_same_table,
    make_baskets_df,
    make_df,
    collect_dict,
    random_baskets,
    run_sql,
    collect_tuples,
)

SIX_BASKETS = dict(
    enumerate([{10, 20, 30}] * 2 + [{10, 20}, {10, 30}, {20, 40}, {10, 20, 30, 40}])
)
SIX_BASKET_SUPPORTS = {
    (10,): 5,
    (20,): 5,
    (30,): 4,
    (10, 20): 4,
    (10, 30): 4,
    (20, 30): 3,
    (10, 20, 30): 3,
}

MIXED_BASKETS = random_baskets(3, 90, [7, -5, 2**40, *range(10, 25)], 4) | {
    500: set(range(-5, 400))
}
MANY_BASKETS = random_baskets(4, 3000, range(60), 5)


def make_supports_df(spark, supports):
    return make_df(spark, list(supports.items()), "itemset array<long>, support long")


@pytest.mark.parametrize("min_support, n_partitions", [(3, 1), (2.5, 7)])
def test_min_support_is_inclusive(spark, min_support, n_partitions):
    baskets_df = make_baskets_df(spark, SIX_BASKETS).repartition(n_partitions)
    assert (
        collect_dict(itemsets.mine_frequent_itemsets(baskets_df, min_support))
        == SIX_BASKET_SUPPORTS
    )


def test_min_support_must_be_positive_and_may_exceed_basket_count(spark):
    assert itemsets.mine_frequent_itemsets(
        make_baskets_df(spark, SIX_BASKETS), 70
    ).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        itemsets.mine_frequent_itemsets(make_baskets_df(spark, SIX_BASKETS), 0)


def test_support_threshold_avoids_intermediate_rounding():
    support_threshold = itemsets.SupportThreshold(2, Fraction(7, 100))
    assert [support_threshold.threshold(n_baskets) for n_baskets in (0, 100, 101)] == [
        2,
        7,
        8,
    ]


def test_itemset_growth_matches_brute_force(spark, any_scale):
    result_df = itemsets.mine_frequent_itemsets(
        make_baskets_df(spark, MIXED_BASKETS), 4
    )
    assert collect_dict(result_df) == brute_force.mine_itemsets(MIXED_BASKETS, 4)


def test_block_mining_matches_brute_force(spark, any_scale, monkeypatch):
    monkeypatch.setattr(proposals, "BLOCK_BASKETS", 150)
    monkeypatch.setattr(proposals, "MIN_BLOCK_SUPPORT", 3)
    baskets_df = make_baskets_df(spark, MANY_BASKETS)
    assert (
        proposals.mine_in_blocks(baskets_df.withColumn("copies", lit(1)), 61)[1] is None
    )
    assert collect_dict(
        itemsets.mine_frequent_itemsets(baskets_df, 61)
    ) == brute_force.mine_itemsets(MANY_BASKETS, 61)


@pytest.mark.parametrize(
    "limit", ["MAX_BLOCK_SETS", "MAX_BLOCK_MOVIES", "BLOCK_BASKETS"]
)
def test_block_mining_fallback_finds_all_itemsets(spark, monkeypatch, limit):
    monkeypatch.setattr(proposals, limit, 5)
    baskets_df = make_baskets_df(spark, MANY_BASKETS)
    assert (
        proposals.mine_in_blocks(baskets_df.withColumn("copies", lit(1)), 200)[0]
        is None
    )
    assert collect_dict(
        itemsets.mine_frequent_itemsets(baskets_df, 200)
    ) == brute_force.mine_itemsets(MANY_BASKETS, 200)


def test_pairs_in_large_baskets_are_counted_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(pairs, "STRIP_MOVIES", 3)
    expected = {
        ids: n
        for ids, n in brute_force.mine_itemsets(MIXED_BASKETS, 2, 2).items()
        if len(ids) == 2
    }
    assert (
        collect_dict(
            pairs.mine_frequent_pairs(make_baskets_df(spark, MIXED_BASKETS), 2), 2
        )
        == expected
    )


def test_itemsets_in_large_baskets_are_extended_in_chunks(spark, store, monkeypatch):
    monkeypatch.setattr(itemsets, "STRIP_MOVIES", 2)
    mine_by_level(store, make_baskets_df(spark, MIXED_BASKETS), 4)
    assert collect_dict(
        store.read("levels").drop("anchor")
    ) == brute_force.mine_itemsets(MIXED_BASKETS, 4)


def test_job_count_does_not_grow_with_itemset_size(spark):
    def count_jobs(size):
        baskets = MIXED_BASKETS | {
            user: set(range(1000, 1000 + size)) for user in range(600, 612)
        }
        spark.sparkContext.setJobGroup(f"sets of {size}", "")
        actual = collect_dict(
            itemsets.mine_frequent_itemsets(make_baskets_df(spark, baskets), 12)
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert actual == brute_force.mine_itemsets(baskets, 12)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"sets of {size}")
        )

    assert count_jobs(13) == count_jobs(3)


def test_grouped_mining_splits_hot_prefixes_with_both_strategies(
    spark, any_scale, monkeypatch, caplog
):
    monkeypatch.setattr(proposals, "BLOCK_BASKETS", 300)
    monkeypatch.setattr(proposals, "MIN_BLOCK_SUPPORT", 5)
    baskets = MANY_BASKETS | {user: {1, 5, 9, 30, 59} for user in range(5000, 6500)}
    groups = {"few": {u: baskets[u] for u in baskets if u < 200}}
    groups["many"] = {u: baskets[u] for u in baskets if u >= 200}
    baskets_df = make_baskets_df(spark, baskets).selectExpr(
        "*", "if(user_id < 200, 'few', 'many') AS kind"
    )
    with caplog.at_level(logging.INFO, "tastemill"):
        actual = collect_dict(
            itemsets.mine_frequent_itemsets(baskets_df, 15, by=["kind"]), 2
        )
    assert "['kind', 'lead_1']" in caplog.text
    assert actual == {
        (kind, ids): support
        for kind in groups
        for ids, support in brute_force.mine_itemsets(groups[kind], 15).items()
    }


def test_hash_buckets_prune_most_pairs_before_shuffle(spark, monkeypatch):
    baskets = random_baskets(6, 4000, range(-500, 500), 10)
    captured_dfs = []
    original_sum_votes = pairs.sum_votes
    monkeypatch.setattr(
        pairs, "sum_votes", lambda df: captured_dfs.append(df) or original_sum_votes(df)
    )
    actual = collect_dict(
        pairs.mine_frequent_pairs(make_baskets_df(spark, baskets), 20), 2
    )
    frequent_movies = {ids[0] for ids in brute_force.mine_itemsets(baskets, 20, 1)}
    pairs_per_basket = (
        combinations(sorted(movies & frequent_movies), 2) for movies in baskets.values()
    )
    supports = Counter(
        pair for basket_pairs in pairs_per_basket for pair in basket_pairs
    )
    assert actual == {
        pair: support for pair, support in supports.items() if support >= 20
    }
    assert 8 * original_sum_votes(*captured_dfs).count() < len(supports)


def test_finds_containing_baskets_and_support_for_given_itemsets(spark, any_scale):
    candidates = dict(
        enumerate([[7], [-5, 7], [-5, 7], [7, 9999], list(range(250)), [10, 11, 2**40]])
    )
    itemsets_df = make_df(
        spark, list(candidates.items()), "id long, itemset array<long>"
    )
    baskets_df = make_baskets_df(spark, MIXED_BASKETS)
    matches = [
        (id_, user)
        for id_ in candidates
        for user in MIXED_BASKETS
        if MIXED_BASKETS[user] >= set(candidates[id_])
    ]
    supports = {id_: sum(id_ == match[0] for match in matches) for id_ in candidates}
    assert (
        collect_tuples(
            containment.find_baskets_containing(baskets_df, itemsets_df).select(
                "id", "user_id"
            )
        )
        == matches
    )
    assert (
        collect_dict(
            containment.compute_itemset_support(baskets_df, itemsets_df).select(
                "id", "support"
            )
        )
        == supports
    )


def test_candidates_require_all_subsets_to_be_frequent(spark, tiny_tiles):
    supports = brute_force.mine_itemsets(MIXED_BASKETS, 5)
    movies = sorted(ids[0] for ids in supports if len(ids) == 1)
    expected = [
        (ids,)
        for size in range(2, 7)
        for ids in combinations(movies, size)
        if all(subset in supports for subset in combinations(ids, size - 1))
    ]
    assert collect_tuples(
        itemsets.generate_candidate_itemsets(make_supports_df(spark, supports))
    ) == sorted(expected)


def test_two_pass_mining_over_segments_matches_brute_force(spark):
    baskets_df = make_baskets_df(spark, MIXED_BASKETS).withColumn(
        "market", col("user_id") < 20
    )
    result_df = itemsets.mine_two_pass_itemsets(baskets_df, "market", 9)
    frequent_df = result_df.filter("is_frequent").select("itemset", "support")
    assert collect_dict(frequent_df) == brute_force.mine_itemsets(MIXED_BASKETS, 9)
    assert not result_df.filter("NOT is_frequent").isEmpty()


TOP_ITEMSET_CASES = {
    "common triples of uncommon movies": {
        user: {user % 5, 5 + user % 2} for user in range(60)
    }
    | {user: {20, 21, 22, 23, 24} for user in range(60, 63)},
    "all tied": {
        user: set(range(user // 2 * 6, user // 2 * 6 + 6)) for user in range(40)
    },
    "one quadruple": {user: {user // 3, user // 3 + 1} for user in range(600)}
    | {user: {900, 901, 902, 903} for user in (-1, -2)},
}


@pytest.mark.parametrize("case", TOP_ITEMSET_CASES)
def test_top_k_itemsets_are_exact_with_limits_bounded_by_beam_width(
    spark, monkeypatch, case
):
    baskets_df = make_baskets_df(spark, TOP_ITEMSET_CASES[case])
    recorded_limits = set()
    original_limit = type(baskets_df).limit
    monkeypatch.setattr(
        type(baskets_df),
        "limit",
        lambda df, n: recorded_limits.add(n) or original_limit(df, n),
    )
    supports = brute_force.mine_itemsets(TOP_ITEMSET_CASES[case], 2)
    ranked_itemsets = sorted(supports, key=lambda ids: (-supports[ids], ids))
    expected = [
        (size, rank, ids, supports[ids])
        for size in (2, 3, 4)
        for rank, ids in enumerate(
            [ids for ids in ranked_itemsets if len(ids) == size][:3], start=1
        )
    ]
    assert (
        collect_tuples(
            itemsets.mine_top_k_itemsets(baskets_df, k=3, sizes=(2, 3, 4), beam=5)
        )
        == expected
    )
    assert max(recorded_limits) == 5


@pytest.mark.parametrize(
    "scale, split", [("sf0.01", "by lead"), ("sf0.1", "by baskets")]
)
def test_itemset_query_matches_sql_with_either_split_strategy(
    spark, data_root, caplog, scale, split
):
    with caplog.at_level(logging.INFO, "tastemill"):
        actual = mining.frequent_itemsets(spark, f"{data_root}/{scale}").toArrow()
    assert split in caplog.text
    assert_same_table(
        actual, run_sql(f"{data_root}/{scale}", mining_sql.FREQUENT_ITEMSETS)
    )


def test_sequences_require_strictly_increasing_first_rating_times(
    spark, any_scale, monkeypatch
):
    monkeypatch.setattr(sequences, "STRIP_MOVIES", 2)
    rng = random.Random(0)
    days = {
        (u, m): m + rng.randrange(3) for u in range(30) for m in rng.sample(range(7), 5)
    }
    rows = [
        (*pair, datetime(2024, month, day + 1))
        for pair, day in days.items()
        for month in (1, 2)
    ]
    raw_df = make_df(
        spark,
        [*rows, (1, 9, None)],
        "user_id long, movie_id long, rated_at timestamp_ntz",
    )
    supports = Counter(
        seq
        for user, movies in brute_force.build_baskets(days).items()
        for length in range(1, 6)
        for seq in permutations(movies, length)
        if all(
            days[user, prev_movie] < days[user, next_movie]
            for prev_movie, next_movie in pairwise(seq)
        )
    )
    expected = {
        seq: (n, n / supports[seq[:-1]])
        for seq, n in supports.items()
        if n >= 2 and len(seq) > 1
    }
    assert (
        collect_dict(
            sequences.mine_frequent_sequences(
                sequences.get_first_rating_times(raw_df), 2
            )
        )
        == expected
    )
    assert max(map(len, expected)) >= 4


def test_sampled_mining_estimates_supports_deterministically(spark):
    baskets = random_baskets(5, 40_000, range(100), 5)
    baskets_df = make_baskets_df(spark, baskets)
    exact_supports = brute_force.mine_itemsets(baskets, 400)
    estimates = collect_dict(itemsets.mine_sampled_itemsets(baskets_df, 1000))
    assert (
        {ids for ids, n in exact_supports.items() if n >= 1500}
        <= estimates.keys()
        <= exact_supports.keys()
    )
    assert all(
        1000 <= n == pytest.approx(exact_supports[ids], rel=0.3)
        for ids, n in estimates.items()
    )
    assert any(n != exact_supports[ids] for ids, n in estimates.items())
    assert (
        collect_dict(itemsets.mine_sampled_itemsets(baskets_df.repartition(3), 1000))
        == estimates
    )


def test_closed_itemsets_match_worked_example(spark):
    closed_itemsets = collect_dict(
        itemsets.find_closed_itemsets(make_supports_df(spark, SIX_BASKET_SUPPORTS))
    )
    # Every basket containing 30 also contains 10, so no itemset with 30 but without 10 is closed.
    assert closed_itemsets == {
        (10,): (5, False),
        (20,): (5, False),
        (10, 20): (4, False),
        (10, 30): (4, False),
        (10, 20, 30): (3, True),
    }


def test_threshold_sweep_matches_mining_at_each_threshold(spark):
    supports_df = make_supports_df(spark, brute_force.mine_itemsets(MIXED_BASKETS, 3))
    expected = {}
    for factor, confidence_pct in product((1, 3, 99), (50, 75)):
        supports = brute_force.mine_itemsets(MIXED_BASKETS, 2.5 * factor)
        n_rules = len(brute_force.mine_rules(supports, confidence_pct / 100))
        expected[factor, confidence_pct] = (
            len(supports),
            max(map(len, supports), default=0),
            n_rules,
        )
    assert (
        collect_dict(rules.sweep_thresholds(supports_df, 2.5, (1, 3, 99), (50, 75)), 2)
        == expected
    )


def test_rule_is_evaluated_in_each_segment_containing_its_antecedent(spark):
    market_col = lit(["a", "a", "b", "c", "b", "b"])[col("user_id")]
    baskets_df = make_baskets_df(spark, SIX_BASKETS).withColumn("market", market_col)
    rules_df = make_df(
        spark, [([20], 30), ([10, 20], 30)], "antecedent array<long>, consequent long"
    )
    assert collect_tuples(
        rules.evaluate_rules_by_segment(baskets_df, rules_df, "market")
    ) == [
        ((10, 20), 30, "a", 2, 2, 1.0, True),
        ((10, 20), 30, "b", 2, 1, 0.5, False),
        ((20,), 30, "a", 2, 2, 1.0, True),
        ((20,), 30, "b", 3, 1, 1 / 3, False),
    ]


def test_confidence_must_be_strictly_above_the_threshold(spark):
    rules_df = rules.generate_association_rules(
        make_supports_df(spark, SIX_BASKET_SUPPORTS), 0.75
    )
    assert collect_dict(rules_df.select(*rules.RULE_KEYS, "confidence"), 2) == {
        ((20,), 10): 0.8,
        ((10,), 20): 0.8,
        ((10,), 30): 0.8,
        ((20, 30), 10): 1.0,
        ((30,), 10): 1.0,
    }


def test_rule_redundancy_considers_all_antecedent_subsets(spark):
    confidences = {(1,): 0.9, (1, 2): 0.6, (1, 2, 3): 0.8, (1, 2, 4): 1.0}
    rows = [
        (antecedent, 9, confidence) for antecedent, confidence in confidences.items()
    ]
    rules_df = make_df(
        spark, rows, "antecedent array<long>, consequent long, confidence double"
    )
    metrics_df = rules.with_interest_metrics(
        rules_df, make_supports_df(spark, {(9,): 5}), n_baskets=10
    )
    assert collect_dict(
        metrics_df.select("antecedent", "lift", "conviction", "is_redundant")
    ) == {
        (1,): (1.8, pytest.approx(5), False),
        (1, 2): (1.2, 1.25, True),
        (1, 2, 3): (1.6, pytest.approx(2.5), True),
        (1, 2, 4): (2.0, None, False),
    }
