"""Test exact queries that have no DuckDB SQL against dense-matrix and pure Python references."""

import math
from collections import Counter

import numpy as np
import pytest

from tastemill.queries import factors, mining, streams
from tastemill.queries.inputs_sql import (
    MERGED_RATINGS_CTE,
    CLEAN_RATINGS_CTE,
    USER_MOVIES_CTE,
    CSV_LINES_CTE,
    TRAIN_TEST_CTE,
)
from tests import brute_force
from tests.brute_force import (
    DenseAlsModel,
    top_k_per_group,
    to_long_format,
    solve_ridge,
)
from tests.helpers import assert_close, run_sql
from tests.queries.support import (
    parametrize_queries,
    format_schema,
    table_to_dict,
    load_ratings,
)

FACTOR_SCHEMA = "side string, id int64, k int64, value double"


@pytest.fixture(scope="module")
def ratings(data_dir):
    return load_ratings(data_dir, CLEAN_RATINGS_CTE, "clean")


@pytest.fixture(scope="module")
def changed(data_dir):
    return load_ratings(data_dir, MERGED_RATINGS_CTE, "changed")


@pytest.fixture(scope="module")
def train_and_test(data_dir):
    return load_ratings(data_dir, TRAIN_TEST_CTE, "train"), load_ratings(
        data_dir, TRAIN_TEST_CTE, "test"
    )


@pytest.fixture(scope="module")
def model(ratings):
    return DenseAlsModel(ratings)


@pytest.fixture(scope="module")
def csv_scores(data_dir):
    return DenseAlsModel(load_ratings(data_dir, CSV_LINES_CTE, "loaded")).predictions()


def load_valid_vectors(data_dir, table_name):
    return {
        id_: vector
        for id_, vector in table_to_dict(
            run_sql(data_dir, f"FROM {table_name}"), 1
        ).items()
        if vector
        and len(vector) == 5
        and all(x is not None and math.isfinite(x) for x in vector)
    }


def assert_top_k(result, scores, k):
    expected = top_k_per_group(scores, k)
    assert table_to_dict(result, 2, 2) == expected
    assert_close(
        table_to_dict(result, 2),
        {key: scores[key[0], item] for key, item in expected.items()},
    )


@parametrize_queries(factors.als_fit_factors)
def test_als_factors_match_dense_model(result, model):
    assert format_schema(result) == FACTOR_SCHEMA
    assert_close(table_to_dict(result, 3), model.components())


@parametrize_queries(factors.als_fit_from_numpy_start)
def test_numpy_init_draws_movie_factors_before_user_factors(result, ratings, model):
    rng = np.random.RandomState(42)
    rng.rand(len(model.movies), 5)
    init = dict(zip(model.users, rng.rand(len(model.users), 5)))
    assert_close(
        table_to_dict(result, 3), DenseAlsModel(ratings, init=init).components()
    )


@parametrize_queries(factors.rating_matrix_spectrum)
def test_spectrum_matches_dense_svd(result, model):
    expected_schema = "n_factors int64, singular_value double, explained_share double, best_rmse double"
    assert format_schema(result) == expected_schema
    np.testing.assert_allclose(
        np.column_stack(result.columns), brute_force.compute_spectrum(model.r), 1e-6
    )


@parametrize_queries(factors.solve_factors)
def test_als_half_steps_match_ridge_solution(result, model, data_dir):
    def solve_half_step(table_name, fixed_ids, matrix):
        vectors = load_valid_vectors(data_dir, table_name)
        valid_rows = [row for row, id_ in enumerate(fixed_ids) if id_ in vectors]
        return solve_ridge(
            np.array([vectors[fixed_ids[row]] for row in valid_rows]),
            matrix[valid_rows],
        )

    movie_factors = to_long_format(
        "movie", model.movies, solve_half_step("user_vectors", model.users, model.r)
    )
    user_factors = to_long_format(
        "user", model.users, solve_half_step("movie_vectors", model.movies, model.r.T)
    )
    assert format_schema(result) == FACTOR_SCHEMA
    assert_close(table_to_dict(result, 3), movie_factors | user_factors)


@parametrize_queries(factors.als_training_log)
def test_training_stops_when_objective_converges(result, ratings):
    log = DenseAlsModel(ratings, iterations=20).log
    converged_iterations = (
        i for i in range(4, 20) if log[i - 1][1] - log[i][1] <= 1e-4 * log[i - 1][1]
    )
    log = log[: next(converged_iterations, 19) + 1]
    assert format_schema(result) == "iteration int64, rmse double, objective double"
    assert_close(
        table_to_dict(result, 1, "rmse"), {i: rmse for i, (rmse, _) in enumerate(log)}
    )
    assert_close(
        table_to_dict(result, 1, "objective"),
        {i: value for i, (_, value) in enumerate(log)},
    )


@parametrize_queries(factors.als_resume_fit)
def test_resumed_training_matches_uninterrupted_training(
    result, ratings, model, data_dir
):
    init = dict.fromkeys(model.users, [0.0] * 5) | load_valid_vectors(
        data_dir, "user_vectors"
    )
    assert_close(
        table_to_dict(result, 3), DenseAlsModel(ratings, init=init).components()
    )


@parametrize_queries(factors.als_fold_in_newcomers)
def test_new_users_are_folded_in_with_fixed_movie_factors(result, model, changed):
    new_users = sorted(
        {user for user, movie in changed if movie in model.movies} - {*model.users}
    )
    rating_matrix = np.array(
        [[changed.get((u, m), 0.0) for u in new_users] for m in model.movies]
    )
    expected = to_long_format("user", new_users, solve_ridge(model.q, rating_matrix))
    assert format_schema(result) == "user_id int64, k int64, value double"
    assert_close(
        table_to_dict(result, 2), {key[1:]: value for key, value in expected.items()}
    )


@parametrize_queries(factors.als_refit_after_changes)
def test_refit_warm_starts_from_user_factors(result, model, changed):
    refit_model = DenseAlsModel(
        changed, iterations=2, init=dict(zip(model.users, model.p))
    )
    assert_close(table_to_dict(result, 3), refit_model.components())


@parametrize_queries(factors.als_top_picks)
def test_top_k_movies_per_user(result, model):
    assert (
        format_schema(result)
        == "user_id int64, rank int64, movie_id int64, prediction double"
    )
    assert_top_k(result, model.predictions(), 10)


@parametrize_queries(factors.als_pick_reasons)
def test_explanations_are_top_contributions_to_each_prediction(result, model):
    predictions, contributions = model.predictions(), {}
    item_weights = model.q @ solve_ridge(model.q, np.eye(len(model.movies))).T
    for (user, _), movie in top_k_per_group(predictions, 10).items():
        user_ratings = model.r[model.users.index(user)]
        terms = user_ratings * item_weights[model.movies.index(movie)]
        assert terms.sum() == pytest.approx(predictions[user, movie])
        contributions |= {
            ((user, movie), model.movies[i]): terms[i]
            for i in np.flatnonzero(user_ratings)
        }
    reasons = {
        (*pair, rank): reason
        for (pair, rank), reason in top_k_per_group(contributions, 3).items()
    }
    assert table_to_dict(result, 3, "reason_id") == reasons
    top_contributions = {
        key: contributions[key[:2], reason] for key, reason in reasons.items()
    }
    assert_close(table_to_dict(result, 3, "contribution"), top_contributions)
    assert_close(
        table_to_dict(result, 3, "prediction"),
        {key: predictions[key[:2]] for key in reasons},
    )


@parametrize_queries(factors.als_movie_audiences)
def test_top_k_users_per_movie(result, model):
    assert (
        format_schema(result)
        == "movie_id int64, rank int64, user_id int64, prediction double"
    )
    assert_top_k(
        result, {pair[::-1]: score for pair, score in model.predictions().items()}, 20
    )


@parametrize_queries(factors.als_similar_movies)
def test_top_k_movies_by_cosine_similarity(result, model):
    norms = np.linalg.norm(model.q, axis=1)
    movies = [movie for movie, norm in zip(model.movies, norms) if norm >= 1e-9]
    unit_vectors = model.q[norms >= 1e-9] / norms[norms >= 1e-9, None]
    similarities = {
        (movie, other): cosine
        for movie, row in zip(movies, (unit_vectors @ unit_vectors.T).tolist())
        for other, cosine in zip(movies, row)
        if movie != other
    }
    assert (
        format_schema(result)
        == "movie_id int64, rank int64, other_id int64, cosine double"
    )
    assert_top_k(result, similarities, 5)


@parametrize_queries(factors.als_parameter_search)
def test_grid_search_rmse_matches_dense_model(result, train_and_test):
    train, test = train_and_test
    train_rmse, test_rmse = {}, {}
    for params in [
        (rank, reg_thousandths) for rank in (2, 5, 8) for reg_thousandths in (1, 10)
    ]:
        dense = DenseAlsModel(train, rank=params[0], reg=params[1] / 1000)
        unobserved_mask = dense.matrix(dict.fromkeys(train, 1)) == 0
        train_rmse[params] = dense.log[-1][0]
        test_rmse[params] = (
            (dense.matrix(test) - dense.scores)[unobserved_mask] ** 2
        ).mean() ** 0.5
    assert result.column_names == [
        "n_factors",
        "reg_thousandths",
        "train_rmse",
        "test_rmse",
    ]
    assert_close(table_to_dict(result, 2, "train_rmse"), train_rmse)
    assert_close(table_to_dict(result, 2, "test_rmse"), test_rmse)


@parametrize_queries(factors.recommender_comparison)
def test_recommender_comparison(result, train_and_test):
    train, test = train_and_test
    baskets = brute_force.build_baskets(train)
    rating_counts = Counter(movie for _, movie in train)
    test = {(user, movie) for user, movie in test if user in baskets}
    eval_users = {user for user, _ in test}
    rules = brute_force.mine_rules(
        brute_force.mine_itemsets(baskets, max(8, len(baskets) / 200))
    )
    scores_by_method = {
        "popular": {
            (user, movie): n
            for user in eval_users
            for movie, n in rating_counts.items()
        },
        "rules": {
            (user, movie): rules[antecedent, movie]
            for antecedent, movie in sorted(rules, key=rules.get)
            for user in eval_users
            if baskets[user].issuperset(antecedent)
        },
        "neighbors": brute_force.neighbor_predictions(train),
        "als": DenseAlsModel(train).predictions(),
    }
    expected = []
    for method, scores in scores_by_method.items():
        unseen_pairs = scores.keys() - train.keys()
        candidates = {
            pair: scores[pair] for pair in unseen_pairs if pair[0] in eval_users
        }
        recommendations = {
            (user, movie)
            for (user, _), movie in top_k_per_group(candidates, 10).items()
        }
        expected.append(
            {
                "method": method,
                "n_users": len(eval_users),
                "n_listed": len(recommendations),
                "hit_rate": len({user for user, _ in recommendations & test})
                / len(eval_users),
                "recall": len(recommendations & test) / len(test),
            }
        )
    assert result.to_pylist() == expected


@parametrize_queries(mining.top_itemsets)
def test_top_k_itemsets_by_support(result, data_dir):
    baskets = brute_force.build_baskets(
        table_to_dict(run_sql(data_dir, f"WITH {USER_MOVIES_CTE} FROM held"), 2)
    )
    supports = brute_force.mine_itemsets(baskets, 2, max_size=4)
    ranked_itemsets = sorted(supports, key=lambda ids: (-supports[ids], ids))
    expected = {
        (size, rank, ",".join(map(str, ids))): supports[ids]
        for size in (2, 3, 4)
        for rank, ids in enumerate(
            [ids for ids in ranked_itemsets if len(ids) == size][:50], start=1
        )
    }
    assert (
        format_schema(result)
        == "n_movies int64, rank int64, itemset string, support int64"
    )
    assert table_to_dict(result, 3) == expected


@parametrize_queries(streams.stream_score_requests)
def test_each_score_request_gets_exactly_one_response(result, model, ratings, data_dir):
    requests = table_to_dict(
        run_sql(data_dir, "SELECT DISTINCT * FROM score_requests"), 3
    )
    statuses, scores = {}, {}
    for request_id, user, movie in requests:
        if user not in model.users or movie not in model.movies:
            statuses[request_id] = "unknown"
        elif ratings.get((user, movie)):
            statuses[request_id] = "rated"
        else:
            statuses[request_id] = "scored"
            scores[request_id] = model.scores[
                model.users.index(user), model.movies.index(movie)
            ]
    assert format_schema(result) == "request_id int64, status string, prediction double"
    assert table_to_dict(result, 1, "status") == statuses
    assert_close(table_to_dict(result.drop_null(), 1), scores)


@parametrize_queries(streams.stream_top_picks)
def test_streaming_recommendations_reflect_merged_ratings(result, model, changed):
    assert (
        format_schema(result)
        == "user_id int64, rank int64, movie_id int64, prediction double"
    )
    assert_top_k(result, model.folded_in(changed).predictions(), 10)


@parametrize_queries(streams.stream_online_factors)
def test_online_learning_fits_final_movie_factors_to_all_users(result, changed):
    dense = DenseAlsModel(changed)
    actual = table_to_dict(result, 3)
    dense.p = np.array(
        [[actual["user", user, k] for k in range(5)] for user in dense.users]
    )
    dense.q = solve_ridge(dense.p, dense.r)
    assert_close(actual, dense.components())
    assert ((dense.r - dense.p @ dense.q.T) ** 2).mean() ** 0.5 < 1.05 * dense.log[-1][
        0
    ]
