"""Tests for MinHash signatures, neighbor search, near-duplicate detection and rating prediction."""

import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, count_if
from tastemill.functions.kernels.batches import flatten, group_starts
from tastemill.functions.kernels.postings import PostingLists
from tastemill.functions.minhash import (
    DEFAULT_BANDING,
    Banding,
    HashFamily,
    wide_family,
)
from tastemill.functions.numbers import total
from tastemill.operators import joins
from tastemill.operators.copies import deduplicate_baskets
from tastemill.operators.ratings import rating_profiles
from tastemill.operators.similarity import (
    audiences,
    lsh,
    movies,
    near_copies,
    neighbors,
    pairs,
    predictions,
    recall,
    signatures,
)
from tastemill.operators.similarity.predictions import (
    NeighborIndex,
    predict_from_neighbors,
)
from tastemill.operators.similarity.tiles import tile_matches
from tastemill.queries import inputs
from tastemill.sources.scratch import materialize
from tests import brute_force
from tests.helpers import (
    LARGEST_ID,
    SMALLEST_ID,
    make_baskets_df,
    make_df,
    collect_dict,
    get_physical_plan,
    random_baskets,
    random_ratings,
    make_ratings_df,
    collect_tuples,
)

# Movie IDs that are equal modulo 100 collide, so users 1 to 6 share all buckets, as do 7 and 8.
NINE_USER_RATINGS = {
    1: {1: 4, 101: 3},
    2: {1: 5, 101: 2, 201: 4},
    3: {1: 3, 201: 2, 301: 5},
    4: {101: 1, 301: 4, 401: 2},
    5: {1: 2, 401: 5, 501: 1},
    6: {601: 4},
    7: {50: 3, 150: 4},
    8: {50: 5, 250: 2},
    9: {77: 1},
}

# One hot bucket with many ties, many duplicates of one basket, users with no overlapping movies,
# and some typical users.
SKEWED_BASKETS = (
    random_baskets(1, 110, range(1, 2500, 100), 3)
    | {user: {1, 201} for user in range(200, 240)}
    | {user: {100 * user + 1} for user in (-50, 300)}
    | {
        400 + user: basket
        for user, basket in random_baskets(2, 40, range(1, 9), 2).items()
    }
)


def make_near_duplicate_baskets():
    rng = random.Random(7)
    baskets = list(random_baskets(7, 60, range(25), 3).values())
    for size in (4, 5, 10, 10, 30, 90):
        base_basket = rng.sample(range(120), size)
        for _ in range(12):
            shared_movies = rng.sample(base_basket, size - rng.randint(0, size // 4))
            baskets.append(
                {*shared_movies, *rng.sample(range(400), rng.randint(0, 1 + size // 8))}
            )
    return dict(enumerate(baskets, start=-5))


NEAR_DUPLICATE_BASKETS = make_near_duplicate_baskets()


@pytest.fixture(params=["small_buckets", "crowds", "tiled_crowds"])
def any_crowding(request, monkeypatch):
    if request.param != "small_buckets":
        monkeypatch.setattr(neighbors, "SMALL_BUCKET", 6)
    if request.param == "tiled_crowds":
        request.getfixturevalue("tiny_tiles")
        monkeypatch.setattr(audiences, "TILE_RATINGS", 15)


@pytest.fixture
def effort(monkeypatch):
    """Count the ``pairs`` scored in a search's tiles and the movie ``ids`` shuffled to them."""
    counts = Counter()
    original_walk_tiles = audiences.walk_tiles

    def spy_tile_matches(df, tile_cols, *args):
        n_pairs = count_if("is_probe") * count_if("is_member")
        counts["pairs"] += (
            df.groupBy(*tile_cols).agg(n_pairs.alias("n")).agg(total("n")).first()[0]
        )
        return tile_matches(df, tile_cols, *args)

    def spy_walk_tiles(df, tile_cols, k, n_tiles):
        table = df.toArrow().sort_by([(name, "ascending") for name in tile_cols])
        counts["ids"] += flatten(table["movies"])[1].sum()
        for start, end in pairwise([*group_starts(table, tile_cols), len(table)]):
            posting_lists = PostingLists(
                table[start:end].filter(~pc.field("is_probe")), k
            )
            posting_lists.search(table[start:end].filter(pc.field("is_probe")))
            counts["pairs"] += posting_lists.n_scored
        return original_walk_tiles(df, tile_cols, k, n_tiles)

    monkeypatch.setattr(neighbors, "tile_matches", spy_tile_matches)
    monkeypatch.setattr(audiences, "walk_tiles", spy_walk_tiles)
    return counts


def make_clustered_baskets(n_clusters):
    """Generate baskets for clusters of 25 users that all hash to the same bucket.

    Each cluster samples from its own movies and from three popular movies shared by all clusters.
    """
    rng, baskets = random.Random(0), {}
    for user in range(25 * n_clusters):
        cluster_movies = range(3 + 60 * (user // 25), 3 + 60 * (user // 25 + 1))
        basket = rng.sample(cluster_movies, 50 if user % 25 == 0 else 6) + rng.sample(
            range(3), 2
        )
        baskets[user] = {100 * movie + 1 for movie in basket}
    return baskets


@pytest.fixture(params=["rare_movies", "common_movies"])
def any_popularity(request, monkeypatch):
    if request.param == "common_movies":
        request.getfixturevalue("tiny_tiles")
        monkeypatch.setattr(signatures, "DIFFERENCES_PER_PART", 1)
        monkeypatch.setattr(near_copies, "CROWDED_KEY", 1)
        monkeypatch.setattr(near_copies, "FIRST_PARTNERS", 1)
        monkeypatch.setattr(near_copies, "USERS_PER_ROW", 1)


def index_of(spark, baskets):
    return materialize(lsh.build_lsh_index(make_baskets_df(spark, baskets)))


def test_minhash_signatures_for_known_and_extreme_ids(spark):
    baskets = {1: {1, 101}, 2: {-7}, 3: {SMALLEST_ID, LARGEST_ID}}
    baskets_df = make_baskets_df(spark, baskets)
    default_signatures = collect_dict(
        lsh.with_minhash_signatures(baskets_df).drop("movies")
    )
    assert (
        default_signatures[1][:5] == (15, 26, 37, 48, 59)
        and default_signatures[2][0] == 91
    )
    assert collect_dict(
        lsh.with_minhash_signatures(baskets_df, wide_family()).drop("movies")
    )[3] == tuple(
        min(950706376**i * (x + 1000003 * i) % (2**31 - 1) for x in baskets[3])
        for i in range(1, 51)
    )


def test_invalid_hash_settings_are_rejected():
    with pytest.raises(ValueError, match="modulus"):
        HashFamily(((1, 1),), modulus=2**61 - 1)
    with pytest.raises(ValueError, match="bands"):
        Banding(wide_family(50), bands=7)


def test_lsh_candidates_include_shared_band_counts(spark, any_scale):
    bucket_keys = {
        user: brute_force.buckets(basket, DEFAULT_BANDING)
        for user, basket in SKEWED_BASKETS.items()
    }
    expected = {
        (a, b): n
        for a, b in permutations(bucket_keys, 2)
        if (n := len(bucket_keys[a] & bucket_keys[b]))
    }
    assert (
        collect_dict(lsh.find_lsh_candidates(index_of(spark, SKEWED_BASKETS)), 2)
        == expected
    )


def test_lsh_candidates_use_one_shuffle_and_no_sort_merge_join(spark, any_scale):
    plan = get_physical_plan(lsh.find_lsh_candidates(index_of(spark, SKEWED_BASKETS)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("key_type", ["string", "long"])
def test_lsh_candidates_are_emitted_once_with_empty_sub_buckets(
    spark, monkeypatch, key_type
):
    monkeypatch.setattr(joins, "TILE_ROWS", 2)
    rng = random.Random(3)
    users = [SMALLEST_ID, LARGEST_ID, None, 5, *range(60)]
    rows = [(user, rng.choices(range(3), k=3)) for user in users]
    expected = [
        (a, b, n)
        for (a, buckets_a), (b, buckets_b) in permutations(rows, 2)
        if None not in (a, b)
        and a != b
        and (n := sum(x == y for x, y in zip(buckets_a, buckets_b)))
    ]
    index_df = make_df(spark, [*rows, (99, None)], "user_id long, buckets array<long>")
    index_df = index_df.withColumn("buckets", col("buckets").cast(f"array<{key_type}>"))
    assert collect_tuples(lsh.find_lsh_candidates(index_df, bands=3)) == sorted(
        expected
    )


@pytest.mark.parametrize("baskets", [{}, {1: {1}, 2: {50}}])
def test_no_shared_bucket_gives_no_candidates(spark, baskets):
    assert collect_tuples(lsh.find_lsh_candidates(index_of(spark, baskets))) == []


def test_neighbors_and_predictions_match_worked_example(spark):
    ratings = {
        (user, movie): rating
        for user in NINE_USER_RATINGS
        for movie, rating in NINE_USER_RATINGS[user].items()
    }
    index = NeighborIndex(make_ratings_df(spark, ratings))
    top_neighbors = collect_dict(index.neighbors(), 2)
    predicted = collect_dict(index.predictions(), 2)
    assert [top_neighbors[1, rank] for rank in (1, 2, 3)] == [
        (2, 2 / 3),
        (5, 1 / 4),
        (4, 1 / 4),
    ]
    assert [top_neighbors[6, rank] for rank in (1, 2, 3)] == [(5, 0), (4, 0), (3, 0)]
    assert [key for key in top_neighbors if key[0] > 6] == [(7, 1), (8, 1)]
    assert [predicted[1, movie] for movie in (201, 301, 401, 501)] == [4, 4, 3.5, 1]
    assert predicted == brute_force.neighbor_predictions(ratings)


def test_neighbors_in_hot_bucket_match_brute_force(spark, any_crowding):
    result_df = neighbors.top_neighbors(index_of(spark, SKEWED_BASKETS))
    assert collect_dict(result_df, 2) == brute_force.neighbors(SKEWED_BASKETS)


def test_neighbors_for_indexed_and_unindexed_users(spark, any_crowding):
    indexed_baskets = {
        user: basket for user, basket in SKEWED_BASKETS.items() if user % 3
    }
    query_baskets = {
        user: basket for user, basket in SKEWED_BASKETS.items() if user % 2 == 0
    }
    result_df = neighbors.top_neighbors(
        index_of(spark, indexed_baskets), 5, index_of(spark, query_baskets)
    )
    assert collect_dict(result_df, 2) == brute_force.neighbors(
        indexed_baskets, 5, queries=query_baskets
    )


def test_exact_neighbors_match_brute_force(spark, any_crowding):
    result_df = neighbors.find_exact_top_neighbors(
        make_baskets_df(spark, SKEWED_BASKETS)
    )
    assert collect_dict(result_df, 2) == brute_force.neighbors(
        SKEWED_BASKETS, banding=None
    )


@pytest.mark.parametrize("search", ["banded", "exact", "exact_for_few"])
def test_scored_pairs_scale_subquadratically_with_users(spark, effort, search):
    def count_scored_pairs(n_clusters):
        effort.clear()
        baskets = make_clustered_baskets(n_clusters)
        index_df = index_of(spark, baskets)
        query_baskets = {u: baskets[u] for u in range(0, len(baskets), 60)}
        if search == "banded":
            result_df = neighbors.top_neighbors(index_df)
        else:
            queries_df = (
                make_baskets_df(spark, query_baskets)
                if search == "exact_for_few"
                else None
            )
            result_df = neighbors.find_exact_top_neighbors(index_df, queries=queries_df)
        expected = brute_force.neighbors(baskets, banding=None, queries=query_baskets)
        assert collect_dict(result_df.filter("user_id % 60 = 0"), 2) == expected
        return effort["pairs"]

    assert count_scored_pairs(200) < 5 * count_scored_pairs(50)


def test_shuffled_ids_scale_linearly_with_ratings_for_fixed_catalog(spark, effort):
    def measure_search_cost(n_users):
        effort.clear()
        baskets = random_baskets(3, n_users, range(6000), 10)
        baskets |= {
            0: set(range(5000)),
            1: set(range(500, 5600)),
            2: set(range(0, 6000, 9)),
        }
        query_baskets = {user: baskets[user] for user in range(20)}
        result_df = neighbors.find_exact_top_neighbors(make_baskets_df(spark, baskets))
        expected = brute_force.neighbors(baskets, banding=None, queries=query_baskets)
        assert (
            collect_dict(result_df.filter(col("user_id").isin(*query_baskets)), 2)
            == expected
        )
        return (
            effort["ids"] / sum(map(len, baskets.values())),
            effort["pairs"] / n_users**2,
        )

    (small_replication, small_pair_ratio), (large_replication, large_pair_ratio) = (
        measure_search_cost(1000),
        measure_search_cost(10_000),
    )
    assert small_replication < 7 and large_replication < 1.2 * small_replication
    assert large_pair_ratio < min(0.8 * small_pair_ratio, 0.1)


def test_jaccard_similarity_with_large_baskets_and_skewed_join_keys(spark, any_scale):
    baskets = random_baskets(1, 20, range(30), 4) | {
        50: set(range(900)),
        51: set(range(9, 500)),
    }
    user_pairs = [(a, b) for a in [*baskets, 99] for b in (0, 50, 51)] + [
        (50, 1),
        (51, 99),
    ]
    result_df = pairs.compute_jaccard_similarity(
        make_df(spark, user_pairs, "user_id long, other_id long"),
        make_baskets_df(spark, baskets),
    )
    assert collect_dict(result_df.drop("n_common", "n_either"), 2) == {
        (a, b): float(brute_force.jaccard(baskets[a], baskets[b]))
        for a, b in user_pairs
        if 99 not in (a, b)
    }


def test_signatures_of_different_lengths_have_zero_similarity(spark):
    signature_rows = [(1, [1], [5, 6]), (2, [1], [5, 7]), (3, [1], [5, 6, 7])]
    result_df = pairs.compute_signature_similarity(
        make_df(spark, [(1, 2), (1, 3), (3, 1)], "user_id long, other_id long"),
        make_df(
            spark,
            signature_rows,
            "user_id long, movies array<long>, signature array<long>",
        ),
    )
    assert collect_tuples(result_df) == [
        (1, 2, 1, 0.5, -0.5),
        (1, 3, 0, 0, -1),
        (3, 1, 0, 0, -1),
    ]


@pytest.mark.parametrize("threshold", ["0.3", "0.6", "0.8", "1"])
def test_similar_user_pairs_match_brute_force(spark, any_popularity, threshold):
    result_df = near_copies.find_similar_user_pairs(
        make_baskets_df(spark, NEAR_DUPLICATE_BASKETS), float(threshold)
    )
    assert collect_dict(result_df, 2) == brute_force.find_similar_pairs(
        NEAR_DUPLICATE_BASKETS, Fraction(threshold)
    )


def test_candidate_pairs_grow_less_than_20x_for_10x_users(spark, data_root):
    def count_candidate_pairs(scale):
        baskets_df = materialize(
            deduplicate_baskets(inputs.baskets(spark, f"{data_root}/{scale}"))
        )
        probe_keys_df, index_keys_df = signatures.build_partition_keys(
            baskets_df, Fraction(3, 5)
        )
        candidates_df = probe_keys_df.join(
            index_keys_df.selectExpr("key", "user_id AS other_id"), "key"
        )
        return candidates_df.filter("user_id != other_id").count()

    assert count_candidate_pairs("sf0.1") < 20 * count_candidate_pairs("sf0.01")


def test_lookalike_groups_are_connected_components(spark, any_popularity):
    groups = brute_force.components(
        brute_force.find_similar_pairs(NEAR_DUPLICATE_BASKETS, Fraction(3, 4))
    )
    expected = {user: (min(group), len(group)) for group in groups for user in group}
    assert (
        collect_dict(
            near_copies.find_lookalike_groups(
                make_baskets_df(spark, NEAR_DUPLICATE_BASKETS), 0.75
            )
        )
        == expected
    )


def test_predictions_skip_zero_sums_and_movies_the_user_rated_zero(spark):
    ratings = {
        (1, 10): 0,
        (2, 10): 5,
        (2, 20): 0,
        (2, 30): 1,
        (3, 30): -1,
        (2, 40): 0,
        (3, 40): 3,
    }
    neighbors_df = make_df(
        spark, [(1, 2), (1, 3), (9, 3)], "user_id long, other_id long"
    )
    result_df = predict_from_neighbors(
        neighbors_df, rating_profiles(make_ratings_df(spark, ratings))
    )
    assert collect_tuples(result_df) == [(1, 40, 1.5, 2), (9, 30, -1, 1), (9, 40, 3, 1)]


def test_similar_movies_are_the_neighbors_of_the_transposed_matrix(spark, any_scale):
    ratings = random_ratings(1)
    users_by_movie = brute_force.build_baskets(pair[::-1] for pair in ratings)
    result_df = movies.find_similar_movies(
        make_baskets_df(spark, brute_force.build_baskets(ratings)), k=4
    )
    assert collect_dict(result_df.drop("n_common"), 2) == brute_force.neighbors(
        users_by_movie, 4, banding=None
    )


def test_item_based_predictions_use_most_similar_rated_movies(spark):
    ratings = random_ratings(3, n_users=15)
    baskets, users_by_movie = (
        brute_force.build_baskets(pair[::step] for pair in ratings) for step in (1, -1)
    )

    def compute_expected(user, movie):
        other_movies = baskets.get(user, set()) - {movie}
        raters = users_by_movie.get(movie, set())
        top_similar = sorted(
            (brute_force.jaccard(raters, users_by_movie[other]), other)
            for other in other_movies
        )[-3:]
        neighbor_ratings = [
            ratings[user, other] for similarity, other in top_similar if similarity
        ]
        return len(neighbor_ratings), (
            pytest.approx(sum(neighbor_ratings) / len(neighbor_ratings))
            if neighbor_ratings
            else None
        )

    request_pairs = [
        (user, movie)
        for user in [*baskets, 99, None]
        for movie in [*users_by_movie, 99]
    ]
    requests_df = make_df(spark, request_pairs, "user_id long, movie_id long")
    result_df = movies.predict_from_similar_movies(
        requests_df, rating_profiles(make_ratings_df(spark, ratings))
    )
    assert collect_dict(result_df, 2) == {
        pair: compute_expected(*pair) for pair in request_pairs
    }


def test_recall_counts_ties_as_hits_and_empty_results_as_misses(spark):
    # The only hash is the movie ID itself, so users with the same minimum movie ID share a bucket.
    banding = Banding(HashFamily(((1, 0),), modulus=100), bands=1)
    baskets = {
        1: {1, 2},
        2: {1, 3},
        3: {2, 4},
        4: {9},
        5: {5, 6, 7, 8},
        6: {6, 7, 8},
        7: {5},
    }
    users_df = make_df(
        spark, [(1,), (3,), (3,), (4,), (5,), (99,), (None,)], "user_id long"
    )
    report_df = recall.compute_neighbor_recall(
        make_baskets_df(spark, baskets), users_df, {"first": banding}, k=1
    )
    assert collect_tuples(report_df) == [
        ("first", 2, 2, 2, 1, 0.5, 0.5),
        ("first", 4, 1, 1, 0, 0, 1 / 3),
    ]


@pytest.mark.parametrize("many_neighbors", [2, 256])
def test_prediction_partition_count_scales_with_neighbor_ratings(
    spark, monkeypatch, many_neighbors
):
    monkeypatch.setattr(joins, "ENTRIES_PER_TASK", 2)
    monkeypatch.setattr(predictions, "MANY_NEIGHBORS", many_neighbors)
    ratings = {
        (user, movie): user + movie
        for user in range(4)
        for movie in range(user, user + 3)
    }
    neighbor_pairs = [(0, 1), (0, 2), (0, 3), (1, 0), (2, 99), (None, 3)]
    profiles_df = materialize(rating_profiles(make_ratings_df(spark, ratings)))
    result_df = predict_from_neighbors(
        make_df(spark, neighbor_pairs, "user_id long, other_id long"), profiles_df
    )
    null_user_rows = [(None, movie, 3 + movie, 1) for movie in (3, 4, 5)]
    assert collect_tuples(result_df) == [
        *null_user_rows,
        (0, 3, 5, 3),
        (0, 4, 6.5, 2),
        (0, 5, 8, 1),
    ]
    assert result_df.rdd.getNumPartitions() == max(15, joins.get_parallelism(spark))


def test_predictions_are_grouped_by_user_without_explode_or_collect_list(spark):
    ratings_df = make_ratings_df(
        spark, {(1, 10): 4, (2, 10): 1, (2, 20): 3, (3, 20): 4}
    )
    neighbors_df = make_df(
        spark, [(1, 2), (1, 3), (2, 3)], "user_id long, other_id long"
    )
    candidates_df = predictions.offers_by_user(neighbors_df, ratings_df)
    assert "Generate" not in get_physical_plan(
        candidates_df
    ) and "collect_list" not in get_physical_plan(candidates_df)
    requests_df = make_df(
        spark, [(1, 10), (1, 20), (2, 30), (3, 10)], "user_id long, movie_id long"
    )
    assert collect_dict(
        predictions.lookup_predictions(requests_df, candidates_df), 2
    ) == {
        (1, 10): ("rated", None, None),
        (1, 20): ("scored", 3.5, 2),
        (2, 30): ("no_votes", None, None),
        (3, 10): ("no_votes", None, None),
    }


def test_ranking_partition_count_scales_with_matches(spark, monkeypatch):
    monkeypatch.setattr(joins, "ENTRIES_PER_TASK", 20)
    partition_counts = []
    original_match_lists = neighbors.match_lists

    def spy_match_lists(*args):
        matches_df = materialize(original_match_lists(*args))
        partition_counts.append(matches_df.rdd.getNumPartitions())
        return matches_df

    monkeypatch.setattr(neighbors, "match_lists", spy_match_lists)
    baskets = {
        user: set(user_ratings) for user, user_ratings in NINE_USER_RATINGS.items()
    } | {SMALLEST_ID: {50}}
    result_df = neighbors.top_neighbors(index_of(spark, baskets))
    assert collect_dict(result_df, 2) == brute_force.neighbors(baskets)
    assert partition_counts == [max(20, joins.get_parallelism(spark))]


def test_top_predictions_include_ties_at_cutoff(spark):
    ratings = {
        (2, movie): rating for movie, rating in enumerate([1, 4, 5, 4, 4 - 1e-12, 3])
    }
    neighbors_df = make_df(
        spark, [(1, 2), (2, 3), (3, 3)], "user_id long, other_id long"
    )
    profiles_df = materialize(
        rating_profiles(make_ratings_df(spark, ratings | {(3, 9): 1}))
    )
    result_df = predict_from_neighbors(neighbors_df, profiles_df, top=2)
    assert list(collect_dict(result_df, 2)) == [(1, 1), (1, 2), (1, 3), (1, 4), (2, 9)]
