"""Tests that store-backed jobs recover from failures and are idempotent."""

from itertools import combinations
from pathlib import Path

import pytest

from tastemill.functions.minhash import Banding, wide_family
from tastemill.operators.factors.als import AlsSettings, fit_als
from tastemill.operators.mining.itemsets import SupportThreshold
from tastemill.plans import loading, lookalikes, mining, models
from tastemill.sources.tables import SCHEMAS
from tests import brute_force
from tests.helpers import (
    LARGEST_ID,
    SMALLEST_ID,
    assert_close,
    make_baskets_df,
    collect_factors,
    make_df,
    collect_dict,
    random_baskets,
    random_ratings,
    make_ratings_df,
    collect_tuples,
)
from tests.jobs.feeds import make_changes_df

RATINGS = random_ratings(4)
BASKETS_BEFORE = random_baskets(8, 70, range(14), 3)
BASKETS_AFTER = {user: BASKETS_BEFORE[user] for user in range(8, 60)} | random_baskets(
    9, 8, range(20), 4
)


def test_matrix_export_round_trip(spark, store, any_scale):
    ratings = RATINGS | {(SMALLEST_ID, LARGEST_ID): 0, (LARGEST_ID, SMALLEST_ID): -1}
    loading.export_matrix(store, make_ratings_df(spark, ratings))
    store.reload()
    assert collect_dict(loading.import_matrix(store), 2) == ratings


def test_load_overwrites_previous_load(store, tmp_path):
    # The second line is intentionally malformed.
    for name, text in (
        ("old.csv", "1,1,1\noops"),
        ("new.csv", "2,2,2.0\n2,x,1\n+2,02,4.0"),
    ):
        (tmp_path / name).write_text(text)
        loaded_df = loading.load_ratings(store, str(tmp_path / name))
    assert collect_tuples(loaded_df) == [(2, 2, 4.0)]
    assert collect_tuples(store.read("quarantine")) == [
        (f"file:{tmp_path}/new.csv", "bad_movie", "2,x,1")
    ]


def test_file_loads_are_atomic_and_idempotent(spark, store, failing_commit):
    def load(files):
        rows = [
            (name, n, line)
            for name in files
            for n, line in enumerate(files[name], start=1)
        ]
        return collect_dict(
            loading.load_valid_files(
                store, make_df(spark, rows, SCHEMAS["rating_lines"])
            )
        )

    # File b is intentionally malformed; a corrected version is loaded below.
    files = {"a": ["userId", "1,1,1", "1,1,1"], "b": ["2,2,2", "2,2"]}
    with failing_commit():
        load(files)
    assert (
        load(files)
        == load(files)
        == {"a": (3, 0, None, True, 2), "b": (2, 1, 2, False, 0)}
    )
    assert store.version == 1
    assert load(files | {"b": ["2,2,2"]})["b"] == (1, 0, None, True, 1)
    loaded_df = store.read("rows").select("file_name", "line_no")
    assert collect_tuples(loaded_df) == [("a", 2), ("a", 3), ("b", 1)]


def test_merge_changes_is_order_independent_and_idempotent(
    spark, store, failing_commit
):
    initial_ratings = {(1, 1): 5, (1, 2): 5, (1, 3): 5}
    older_df = make_changes_df(
        spark, [(1, 1, 1, 4.0, 1), (2, 1, 2, 4.0, 1), (3, None, 1, 1.0, 1)]
    )
    newer_df = make_changes_df(
        spark, [(4, 1, 1, 2.0, 1), (5, 1, 2, "x", 2), (6, 2, 1, 3.0, 2)] * 2
    )
    loading.store_ratings(store, make_ratings_df(spark, initial_ratings))
    with failing_commit():
        loading.merge_changes(store, newer_df)
    assert collect_dict(store.read("ratings"), 2) == initial_ratings

    for changes_df in (newer_df, older_df, older_df.union(newer_df)):
        loading.merge_changes(store, changes_df)
    expected = [(1, 1, 2, "updated"), (1, 3, 5, "kept"), (2, 1, 3, "inserted")]
    assert collect_tuples(loading.read_ratings_with_origin(store)) == expected
    assert collect_tuples(
        store.read("ignored_changes").select("change_id", "reason")
    ) == [(3, "null_id")]


def test_mining_resumes_after_last_completed_level(spark, store, failing_commit):
    baskets_df = make_baskets_df(spark, BASKETS_BEFORE)
    expected = brute_force.mine_itemsets(BASKETS_BEFORE, 3)
    with failing_commit(after=2):
        mining.mine_by_level(store, baskets_df, 3)
    for _ in range(2):
        mining.mine_by_level(store, baskets_df, 3)
    assert collect_dict(store.read("levels").drop("anchor")) == expected
    assert store.version == max(map(len, expected)) + 1


def test_itemset_refresh_matches_full_rebuild(spark, store):
    before_df = make_baskets_df(spark, BASKETS_BEFORE)
    after_df = make_baskets_df(spark, BASKETS_AFTER)
    mining.store_itemsets(store, before_df, SupportThreshold(5))
    for _ in range(2):
        mining.refresh_itemsets(store, after_df, SupportThreshold(5))
        assert store.version == 2
    assert collect_dict(store.read("itemsets")) == brute_force.mine_itemsets(
        BASKETS_AFTER, 5
    )


def compute_negative_border(baskets, min_support):
    """Return the support of each observed infrequent itemset whose proper subsets are all frequent."""
    frequent = {(), *brute_force.mine_itemsets(baskets, min_support)}
    return {
        itemset: support
        for itemset, support in brute_force.mine_itemsets(baskets, 1).items()
        if itemset not in frequent
        and frequent.issuperset(combinations(itemset, len(itemset) - 1))
    }


def test_refresh_with_promoted_and_demoted_itemsets_matches_full_rebuild(spark, store):
    new_baskets = BASKETS_AFTER | {
        user: {0, 9, 50, 51, 52, user} for user in range(100, 105)
    }
    mining.store_itemsets(
        store, make_baskets_df(spark, BASKETS_BEFORE), SupportThreshold(5)
    )
    assert collect_dict(store.read("border")) == compute_negative_border(
        BASKETS_BEFORE, 5
    )
    report = collect_dict(
        mining.refresh_itemsets(
            store, make_baskets_df(spark, new_baskets), SupportThreshold(4)
        )
    )

    old = brute_force.mine_itemsets(BASKETS_BEFORE, 5)
    new = brute_force.mine_itemsets(new_baskets, 4)
    assert collect_dict(store.read("itemsets")) == new and old.keys() - new.keys()
    assert collect_dict(store.read("border")) == compute_negative_border(new_baskets, 4)
    assert {itemset: row[:2] for itemset, row in report.items()} == {
        itemset: tuple(
            sum(movies >= set(itemset) for movies in baskets.values())
            for baskets in (BASKETS_BEFORE, new_baskets)
        )
        for itemset in old | new
    }


def test_changes_within_negative_border_do_not_scan_stored_baskets(spark, store):
    baskets = {
        user + 100 * n: movies
        for user, movies in BASKETS_BEFORE.items()
        for n in range(3)
    }
    mining.store_itemsets(store, make_baskets_df(spark, baskets), SupportThreshold(14))
    # Corrupt the stored basket files so that any attempt to read them fails.
    for file in Path(store.path).glob("data/baskets-*/*.parquet"):
        file.write_bytes(b"emptied")
    rows = [(1, sorted(baskets.pop(1)), None), (999, None, [0, 1, 2, 77])]
    changes_df = make_df(
        spark, rows, "user_id long, old_movies array<long>, movies array<long>"
    )
    mining.apply_basket_changes(store, changes_df, SupportThreshold(14))
    baskets[999] = {0, 1, 2, 77}
    assert collect_dict(store.read("itemsets")) == brute_force.mine_itemsets(
        baskets, 14
    )
    assert collect_dict(store.read("border")) == compute_negative_border(baskets, 14)


def test_full_search_is_limited_to_changed_users_and_reverse_neighbors(
    spark, store, monkeypatch
):
    before = random_baskets(1, 300, range(1, 4000, 100), 4)
    upserts = {5: before[6], 7: {1, 3901}, 900: before[8] | {101}}
    after = {u: m for u, m in (before | upserts).items() if u != 9}
    changed_users = {*upserts, 9}
    lookalikes.store_index(store, make_baskets_df(spark, before))
    lookalikes.store_neighbors(store)
    reverse_neighbors = {
        key[0]
        for key, row in brute_force.neighbors(before).items()
        if row[0] in changed_users
    }
    calls = []
    original_top_neighbors = lookalikes.top_neighbors

    def spy_top_neighbors(index, k, queries):
        calls.append((index.count(), {row.user_id for row in queries.collect()}))
        return original_top_neighbors(index, k, queries)

    monkeypatch.setattr(lookalikes, "top_neighbors", spy_top_neighbors)
    lookalikes.refresh_neighbors(store, make_baskets_df(spark, after))
    assert collect_dict(store.read("neighbors"), 2) == brute_force.neighbors(after)
    (n_changed, incremental_users), (n_total, full_search_users) = calls
    assert (n_changed, incremental_users, n_total) == (
        len(upserts),
        after.keys() - changed_users,
        len(after),
    )
    assert (
        upserts.keys() < full_search_users <= changed_users | reverse_neighbors
        and len(full_search_users) < 30
    )


def test_neighbor_refresh_matches_full_rebuild_with_stored_hashes(spark, store):
    banding = Banding(wide_family(12), bands=4)
    lookalikes.store_index(store, make_baskets_df(spark, BASKETS_BEFORE), banding)
    lookalikes.store_neighbors(store, k=2)
    store.reload()
    assert not lookalikes.refresh_neighbors(
        store, make_baskets_df(spark, BASKETS_AFTER)
    ).isEmpty()
    assert lookalikes.refresh_neighbors(
        store, make_baskets_df(spark, BASKETS_AFTER)
    ).isEmpty()
    assert store.version == 3
    assert collect_dict(store.read("neighbors"), 2) == brute_force.neighbors(
        BASKETS_AFTER, 2, banding
    )


def test_training_resumes_from_last_completed_iteration(spark, store, failing_commit):
    ratings_df = make_ratings_df(spark, RATINGS)
    with failing_commit(after=2):
        models.train_with_checkpoints(store, ratings_df, iterations=4)
    model = models.train_with_checkpoints(store, ratings_df, iterations=4)
    assert store.version == model.iterations == 4
    assert_close(
        collect_factors(model),
        brute_force.DenseAlsModel(RATINGS, iterations=4).components(),
    )
    with pytest.raises(ValueError, match="was begun with"):
        models.train_with_checkpoints(store, ratings_df, AlsSettings(rank=2))


def test_add_new_users_is_idempotent_and_preserves_existing_factors(spark, store):
    models.save_model(
        store, fit_als(make_ratings_df(spark, RATINGS), AlsSettings(rank=2), 1)
    )
    before = collect_factors(models.load_model(store))
    cloned_ratings = {
        (900, movie): rating for (user, movie), rating in RATINGS.items() if user == 0
    }
    new_ratings_df = make_ratings_df(
        spark, cloned_ratings | {(1, 0): 5, (901, 12345): 5}
    )
    assert [models.add_new_users(store, new_ratings_df).count() for _ in range(2)] == [
        1,
        0,
    ]
    expected = before | {("user", 900, k): before["user", 0, k] for k in range(2)}
    assert_close(collect_factors(models.load_model(store)), expected)


@pytest.mark.parametrize(("bulk_share", "n_searches"), [(0, 1), (2, 2)])
def test_bulk_refresh_uses_single_search(
    spark, store, monkeypatch, bulk_share, n_searches
):
    lookalikes.store_index(store, make_baskets_df(spark, BASKETS_BEFORE))
    lookalikes.store_neighbors(store)
    calls = []
    original_top_neighbors = lookalikes.top_neighbors

    def spy_top_neighbors(*args):
        calls.append(args)
        return original_top_neighbors(*args)

    monkeypatch.setattr(lookalikes, "top_neighbors", spy_top_neighbors)
    monkeypatch.setattr(lookalikes, "BULK_SHARE", bulk_share)
    lookalikes.refresh_neighbors(store, make_baskets_df(spark, BASKETS_AFTER))
    assert collect_dict(store.read("neighbors"), 2) == brute_force.neighbors(
        BASKETS_AFTER
    )
    assert len(calls) == n_searches
