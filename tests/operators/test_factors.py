"""Tests for matrix factorization training and inference."""

import logging
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tastemill.operators import blending
from tastemill.operators.factors import algebra, als, blocks, observed, space
from tastemill.operators.factors.als import AlsSettings, FactorModel
from tastemill.operators.factors.spectrum import compute_rating_spectrum
from tastemill.plans.models import load_blend, save_blend
from tests.brute_force import (
    DenseAlsModel,
    build_baskets,
    top_k_per_group,
    neighbors,
    compute_spectrum,
)
from tests.helpers import (
    assert_close,
    collect_factors,
    make_df,
    collect_dict,
    random_ratings,
    make_ratings_df,
    collect_tuples,
)

THREE_USER_RATINGS = {
    (1, 10): 4,
    (1, 20): 2,
    (2, 10): 5,
    (2, 30): 1,
    (3, 20): 3,
    (3, 30): 4,
    (3, 40): 5,
}
RATINGS = random_ratings(2)
USER_FACTORS_SCHEMA = "user_id long, factors array<double>"


def make_model_from_points(spark, points):
    user_factors = make_df(
        spark, list(enumerate(np.asarray(points, float).tolist())), USER_FACTORS_SCHEMA
    )
    return FactorModel(user_factors, None, AlsSettings(rank=len(points[0])), 1)


def test_blocked_als_matches_dense_reference(spark, any_scale, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_RATINGS", 10)
    init_factors = {0: [1.0, -1.0, 0.5], 999: [1.0] * 3}
    init_df = make_df(
        spark,
        [*init_factors.items(), (1, [1.0, None, 2.0]), (2, [1.0])],
        USER_FACTORS_SCHEMA,
    )
    model = als.fit_als(
        make_ratings_df(spark, RATINGS), AlsSettings(3, 0.05), 3, init_df
    )
    assert_close(
        collect_factors(model),
        DenseAlsModel(RATINGS, 3, 0.05, 3, init_factors).components(),
    )


def test_grid_models_are_trained_independently(spark):
    grid = [AlsSettings(2, 0.001), AlsSettings(4, 0.1)]
    trainer = als.AlsTrainer(make_ratings_df(spark, RATINGS), grid)
    for _ in range(2):
        trainer.step()
    for model_idx, settings in enumerate(grid):
        dense_model = DenseAlsModel(RATINGS, settings.rank, settings.reg, iterations=2)
        assert_close(
            collect_factors(trainer.model(model_idx)), dense_model.components()
        )
        assert trainer.progress(model_idx) == pytest.approx((1, *dense_model.log[-1]))


def test_solve_factors_returns_no_rows_without_valid_vectors(spark):
    fixed_factors = make_df(
        spark, [(1, None), (2, [1.0]), (99, [1.0] * 5)], USER_FACTORS_SCHEMA
    )
    assert algebra.solve_factors(
        make_ratings_df(spark, THREE_USER_RATINGS), fixed_factors, "movie_id"
    ).isEmpty()


SPECTRUM_CASES = {
    "close values": np.random.default_rng(0).normal(size=(300, 120)),
    "equal values": np.kron(np.eye(40), [[5, 1], [2, 0]]),
    "rank two": np.outer(range(50), range(30)) + 1.0,
    "one huge rating": np.diag([1e6, *range(1, 30)]) + 0.5,
    "three users": np.arange(60).reshape(3, 20) % 7,
}


@pytest.mark.parametrize("case", SPECTRUM_CASES)
def test_spectrum_matches_dense_svd(spark, case):
    actual = compute_rating_spectrum(
        make_ratings_df(spark, dict(np.ndenumerate(SPECTRUM_CASES[case])))
    )
    np.testing.assert_allclose(
        collect_tuples(actual), compute_spectrum(SPECTRUM_CASES[case]), 1e-5, 1e-5
    )


def test_spectrum_matches_dense_svd_without_broadcast(spark, no_broadcast):
    matrix = np.random.default_rng(0).integers(0, 5, (30, 12))
    actual = compute_rating_spectrum(
        make_ratings_df(spark, dict(np.ndenumerate(matrix))), 2
    )
    np.testing.assert_allclose(
        collect_tuples(actual), compute_spectrum(matrix, 2), 1e-6
    )


def test_spectrum_handles_all_zero_and_empty_ratings(spark):
    assert collect_tuples(
        compute_rating_spectrum(make_ratings_df(spark, {(1, 1): 0, (2, 1): 0}))
    ) == [(1, 0, None, 0)]
    assert compute_rating_spectrum(make_ratings_df(spark, {})).isEmpty()


@pytest.mark.parametrize("n_users", [1, 3, 5])
def test_identical_users_get_all_available_neighbors_up_to_k(spark, n_users):
    actual = space.find_approx_factor_neighbors(
        make_model_from_points(spark, [[1, 2]] * n_users)
    )
    assert actual.filter("user_id != other_id").distinct().count() == n_users * min(
        3, n_users - 1
    )


def test_factor_neighbors_are_robust_to_duplicates_and_outlier(spark):
    points = np.random.default_rng(0).normal(size=(30_000, 5))
    points[:10_000], points[-1] = 0.25, 1000
    actual = space.find_approx_factor_neighbors(
        make_model_from_points(spark, points)
    ).toArrow()
    distances = actual.sort_by("user_id")["distance"].to_numpy().reshape(len(points), 3)
    sampled_users = range(10_000, 30_000, 50)
    kth_distances = [
        np.sort(np.linalg.norm(points - points[user], axis=1))[3]
        for user in sampled_users
    ]
    assert not distances[:10_000].any()
    assert np.mean(distances[sampled_users].T <= np.add(kth_distances, 1e-9)) >= 0.9


def test_factor_neighbors_are_deterministic_across_runs_and_partition_counts(spark):
    points = np.random.default_rng(1).normal(size=(6000, 5))

    def search(n_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        model = make_model_from_points(session, points)
        user_factors = model.users.repartition(n_partitions)
        return collect_tuples(
            space.find_approx_factor_neighbors(replace(model, users=user_factors))
        )

    actual = search(2)
    kth_distances = [
        np.partition(np.linalg.norm(points - point, axis=1), 3)[3] for point in points
    ]
    assert (
        np.mean(
            [distance <= kth_distances[user] + 1e-9 for user, _, _, distance in actual]
        )
        >= 0.9
    )
    assert search(2) == search(13) == actual


def test_blend_round_trip_preserves_all_training_pairs(spark, store):
    ratings = RATINGS | {(user, user): 2 for user in range(100, 160)}
    save_blend(store, blending.fit_blend(make_ratings_df(spark, ratings)))
    loaded = load_blend(store).ingredients
    assert collect_dict(loaded.centred, 2).keys() == ratings.keys()
    assert collect_dict(loaded.user_offsets).keys() == {user for user, _ in ratings}
    assert collect_dict(loaded.movie_offsets.table).keys() == {
        movie for _, movie in ratings
    }
    assert collect_dict(loaded.neighbors, 2) == neighbors(build_baskets(ratings))
    assert_close(collect_factors(loaded.model), DenseAlsModel(ratings).components())


def test_observed_model_learns_interactions_not_explained_by_biases(spark):
    rng = random.Random(0)
    ratings = {(u, m): 3 + 2 * (-1) ** (u + m) for u in range(80) for m in range(60)}
    held_out = set(rng.sample(sorted(ratings), 500))
    train = make_ratings_df(
        spark, {pair: ratings[pair] for pair in ratings.keys() - held_out}
    )
    test = make_ratings_df(
        spark, {pair: ratings[pair] for pair in held_out} | {(-1, -1): 3}
    )
    predictions = observed.fit_observed(train).predict(test)
    assert predictions.agg(F.max(F.abs(expr("rating - prediction")))).first()[0] < 0.5


@pytest.mark.parametrize("fit", [observed.fit_observed, blending.fit_blend])
def test_predictions_are_independent_of_row_order_and_test_ratings(spark, fit):
    train = make_ratings_df(spark, RATINGS)
    test = make_ratings_df(spark, random_ratings(3, 45, 35))

    def fit_predict(ratings, pairs):
        return collect_dict(fit(ratings).predict(pairs).drop("rating"), 2)

    actual = fit_predict(train.repartition(3), test.withColumn("rating", lit(1.0)))
    assert_close(actual, fit_predict(train, test))
