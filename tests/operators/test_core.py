"""Tests for k-core filtering, which keeps users and movies with a minimum number of ratings."""

from collections import Counter

import pytest

from tastemill.operators import core
from tastemill.plans.loading import export_core
from tests.helpers import collect_dict, random_ratings, make_ratings_df

RATINGS = random_ratings(5, n_users=60, n_movies=90)


def brute_force_k_core(ratings, min_movies, min_users):
    while True:
        user_counts, movie_counts = (
            Counter(pair[i] for pair in ratings) for i in range(2)
        )
        pairs_to_drop = {
            (u, m)
            for u, m in ratings
            if user_counts[u] < min_movies or movie_counts[m] < min_users
        }
        if not pairs_to_drop:
            return {
                (u, m): (rating, user_counts[u], movie_counts[m])
                for (u, m), rating in ratings.items()
            }
        ratings = {
            pair: rating
            for pair, rating in ratings.items()
            if pair not in pairs_to_drop
        }


def test_k_core_matches_brute_force_across_blocks(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(core, "BLOCK_RATINGS", 40)
    monkeypatch.setattr(core, "FRAGILE_BELOW", 6)
    expected = brute_force_k_core(RATINGS, 4, 3)
    assert (
        collect_dict(core.filter_k_core(make_ratings_df(spark, RATINGS), 4, 3), 2)
        == expected
    )
    assert 0 < len(expected) < len(RATINGS)


def test_cascading_removals_converge_in_few_passes(spark, monkeypatch):
    cycle = {(n, (n + step) % 9): 1 for n in range(9) for step in range(2)}
    chain = {(n, n - step): 1 for n in range(9, 5000) for step in range(2)}
    materialized_dfs = []
    materialize = core.materialize
    monkeypatch.setattr(
        core, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    actual = core.filter_k_core(make_ratings_df(spark, cycle | chain), 2, 2)
    assert (
        collect_dict(actual, 2) == dict.fromkeys(cycle, (1, 2, 2))
        and len(materialized_dfs) == 4
    )
