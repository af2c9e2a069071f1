"""Tests for the NumPy kernels, using generated batches."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.functions.kernels import batches, bitmaps, dense, postings, sets
from tastemill.functions.minhash import LARGEST_MODULUS, HashFamily
from tests import brute_force
from tests.helpers import LARGEST_ID, SMALLEST_ID, random_baskets

IDS = st.integers(SMALLEST_ID, LARGEST_ID)
BASKET_LISTS = st.lists(
    st.sets(st.integers(-2, 6), min_size=1), min_size=1, max_size=80
)
no_deadline = settings(deadline=None, database=None)


def to_arrow_lists(baskets):
    return pa.chunked_array(
        [[sorted(movies) for movies in baskets]], pa.list_(pa.int64())
    )


def to_arrow_batches(values, batch_size):
    return iter(pa.table({"key": pa.array(values, pa.int64())}).to_batches(batch_size))


@no_deadline
@given(st.lists(st.integers(0, 9)), st.integers(1, 7), st.integers(1, 7))
def test_rebatching_preserves_rows_and_group_boundaries(keys, batch_size, n_rows):
    keys.sort()
    rebatched = batches.rebatch_by_key(
        to_arrow_batches(keys, batch_size), ["key"], n_rows
    )
    rebatched = [table["key"].to_pylist() for table in rebatched]
    groups = batches.iter_groups(to_arrow_batches(keys, batch_size), ["key"])
    groups = [table["key"].to_pylist() for table in groups]
    assert sum(rebatched, []) == sum(groups, []) == keys
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))
    assert [set(group) for group in groups] == [{key} for key in sorted(set(keys))]


@no_deadline
@given(st.lists(st.sets(IDS, min_size=1), min_size=1), st.integers(1, LARGEST_MODULUS))
def test_min_hashes_are_exact_for_any_id(baskets, modulus):
    family = HashFamily(
        ((modulus - 1, modulus - 1), (modulus // 3, 0)), modulus, offset=1
    )
    actual = sets.min_hashes(
        to_arrow_lists(baskets), np.array(family.coefficients), modulus, 1
    )
    assert actual.to_pylist() == [
        brute_force.signature(movies, family) for movies in baskets
    ]


@no_deadline
@given(BASKET_LISTS, BASKET_LISTS, st.integers(1, 9), st.integers(1, 3))
def test_bitmap_itemsets_and_supports_match_brute_force(
    baskets, itemsets, min_support, max_weight
):
    weights = 1 + np.arange(len(baskets)) % max_weight
    expanded_baskets = [movies for movies, n in zip(baskets, weights) for _ in range(n)]
    expected = brute_force.mine_itemsets(dict(enumerate(expanded_baskets)), min_support)
    actual = bitmaps.ItemsetMiner(9, 511).frequent_sets(
        to_arrow_lists(baskets), weights, min_support
    )
    assert sorted((tuple(ids), support) for ids, support in actual) == sorted(
        expected.items()
    )
    supports = bitmaps.count_itemset_supports(
        to_arrow_lists(baskets), to_arrow_lists(itemsets), weights
    )
    assert supports.tolist() == [
        sum(ids <= movies for movies in expanded_baskets) for ids in itemsets
    ]


@pytest.mark.parametrize("seed", range(3))
def test_top_jaccard_stays_within_groups(seed):
    rng = np.random.default_rng(seed)
    baskets = list(random_baskets(seed, 700, range(40), 20).values())
    baskets[3:6] = [set(range(5000)), set(range(300)), set(range(10, 400))]
    group_ids = np.repeat(np.arange(102), [20, *[1, 2, 3, 4] * 25, 430])
    is_probe, is_member = rng.random((2, len(baskets))) < 0.8
    table = {
        "user_id": range(700),
        "movies": to_arrow_lists(baskets),
        "size": list(map(len, baskets)),
    }
    table = pa.table(
        {**table, "is_probe": is_probe, "is_member": is_member, "group": group_ids}
    )
    actual = sets.top_jaccard(table, batches.group_starts(table, ["group"]), 3)
    expected = []
    for probe in np.flatnonzero(is_probe):
        members = np.flatnonzero(is_member & (group_ids == group_ids[probe]))
        ranked = sorted(
            (-brute_force.jaccard(baskets[probe], baskets[m]), m) for m in members
        )
        expected += [
            (probe, member, float(-neg_score)) for neg_score, member in ranked[:3]
        ]
    assert sorted(match for columns in actual for match in zip(*columns)) == sorted(
        expected
    )


@no_deadline
@given(
    BASKET_LISTS,
    BASKET_LISTS,
    st.integers(1, 4),
    st.integers(1, 9),
    st.sampled_from([0, 1 / 3, 0.6]),
)
def test_posting_lists_return_top_k_at_or_above_threshold(
    members, probes, k, n_popular, threshold
):
    ids = [SMALLEST_ID, LARGEST_ID, *range(78)][: len(members)]
    probe_columns = {"user_id": range(len(probes)), "movies": to_arrow_lists(probes)}
    with patch.object(postings, "POPULAR_MOVIES", n_popular):
        index = postings.PostingLists(
            pa.table({"user_id": ids, "movies": to_arrow_lists(members)}), k
        )
        actual = index.search(
            pa.table(probe_columns | {"bar": np.full(len(probes), float(threshold))})
        )
    expected = []
    for probe, movies in enumerate(probes):
        scores = (
            float(brute_force.jaccard(movies, member_movies))
            for member_movies in members
        )
        top_matches = sorted(zip(scores, ids), reverse=True)[:k]
        expected += [
            (probe, member, score)
            for score, member in top_matches
            if score and score >= threshold
        ]
    assert list(zip(*actual)) == expected


def test_posting_lists_score_few_pairs_per_near_duplicate():
    near_duplicates = [{*range(12), 100 + user // 2} for user in range(20_000)]
    table = pa.table(
        {
            "user_id": range(20_000),
            "movies": to_arrow_lists(near_duplicates),
            "bar": np.zeros(20_000),
        }
    )
    index = postings.PostingLists(table, 3)
    assert index.search(table)[1][:3].tolist() == [1, 0, 19_999]
    assert index.n_scored < 10 * len(near_duplicates)


@pytest.mark.parametrize("keep_zeros", [False, True])
@pytest.mark.parametrize("n_targets", [2, 700])
def test_top_products_handles_ties_zeros_and_excluded_pairs(n_targets, keep_zeros):
    rng = np.random.default_rng(0)
    queries = rng.integers(-2, 3, (60, 3)) / 2
    targets = rng.integers(-2, 3, (n_targets, 3)) * rng.choice(
        [1e-12, 1, 8], (n_targets, 1)
    )
    is_excluded = rng.random((60, n_targets)) < 0.3
    scores = {
        pair: score
        for pair, score in np.ndenumerate(queries @ targets.T)
        if not is_excluded[pair] and (score or keep_zeros)
    }
    rows, columns, _ = dense.top_products(
        queries, targets, np.nonzero(is_excluded), 5, 9, keep_zeros
    )
    expected = brute_force.top_k_per_group(scores, 5)
    assert sorted(zip(rows, columns)) == sorted(
        (row, column) for (row, _), column in expected.items()
    )


def test_top_products_prunes_most_pairs():
    class CountingArray(np.ndarray):
        n_cells = 0

        def __matmul__(self, other):
            CountingArray.n_cells += len(self) * other.shape[1]
            return np.asarray(self) @ other

    rng = np.random.default_rng(0)
    no_exclusions = np.empty((2, 0), int)
    queries = rng.random((200, 5))
    targets = rng.random((6000, 5))
    targets *= rng.pareto(2, (6000, 1))
    rows, columns, _ = dense.top_products(
        queries.view(CountingArray), targets, no_exclusions, 10, 9, False
    )
    expected = np.sort(np.argsort(-queries @ targets.T)[:, :10])
    assert columns[np.lexsort((columns, rows))].tolist() == expected.ravel().tolist()
    assert 0 < CountingArray.n_cells < 0.05 * len(queries) * len(targets)


def test_z_order_keys_sort_points_by_quadrant():
    points = np.array(
        [[0.1, 0.1], [0.4, 0.4], [0.1, 0.9], [0.9, 0.1], [0.6, 0.6], [1.0, 1.0]]
    )
    keys = dense.z_order_keys(points).to_pylist()
    assert keys == sorted(set(keys))


@pytest.mark.parametrize("n_shared", [1, 300])
def test_baskets_are_compared_only_within_their_own_group(n_shared):
    group_sizes = np.array([3] * 100 + [20, 1])
    group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
    baskets = [
        {*range(n_shared), *range(1000, 1000 + user % 7)}
        for user in range(len(group_ids))
    ]
    data = {"user_id": range(len(group_ids)), "movies": to_arrow_lists(baskets)}
    data |= {
        "size": list(map(len, baskets)),
        "is_probe": group_ids != 0,
        "is_member": group_ids != 1,
    }
    pair_counts = []
    original_overlaps = sets._overlaps

    def overlaps_spy(*args):
        overlaps = original_overlaps(*args)
        pair_counts.append(overlaps.size)
        return overlaps

    with patch.object(sets, "_overlaps", overlaps_spy):
        actual = list(
            sets.top_jaccard(pa.table(data), np.cumsum(group_sizes) - group_sizes, 4)
        )
    expected = []
    for user in np.flatnonzero(group_ids > 1):
        members = np.flatnonzero(group_ids == group_ids[user])
        neg_scores = (
            -float(brute_force.jaccard(baskets[user], baskets[member]))
            for member in members
        )
        expected += [
            (user, member, -neg_score)
            for neg_score, member in sorted(zip(neg_scores, members))[:4]
        ]
    assert sorted(match for columns in actual for match in zip(*columns)) == sorted(
        expected
    )
    assert sum(pair_counts) < 10 * len(group_ids)


def test_search_peak_memory_does_not_scale_with_probe_count():
    def make_baskets(n):
        movies = (np.arange(n)[:, None] * 7 + np.arange(50)) % 5000
        return pa.table({"user_id": range(n), "movies": batches.to_vectors(movies)})

    def measure_peak_bytes(n):
        probes = make_baskets(n).append_column("bar", pa.array(np.zeros(n)))
        tracemalloc.start()
        try:
            assert index.search(probes)[0].tolist() == list(range(n))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    index = postings.PostingLists(make_baskets(715), 1)
    assert measure_peak_bytes(20_000) < 1.5 * measure_peak_bytes(2000)
