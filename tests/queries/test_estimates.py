"""Test approximate queries and trained models against exact results and held-out ratings."""

from collections import Counter

import numpy as np
import pytest

from tastemill.queries import factors, mining, mining_sql, ratings, similarity
from tastemill.queries.inputs_sql import (
    CLEAN_RATINGS_CTE,
    USER_MOVIES_CTE,
    TRAIN_TEST_CTE,
    build_jaccard_cte,
)
from tests.brute_force import DenseAlsModel, build_baskets
from tests.helpers import assert_close, run_sql
from tests.queries.support import (
    parametrize_queries,
    format_schema,
    table_to_dict,
    load_ratings,
)


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, data_root, odd_dir):
    """Use the edge-case data or sf0.01; the smallest sample has too few rows to test accuracy."""
    return odd_dir if request.param == "odd" else f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def has_signal(data_dir, odd_dir):
    """Return whether the ratings have learnable signal; the edge-case ratings are pure noise."""
    return data_dir != odd_dir


@pytest.fixture(scope="module")
def points(data_dir):
    model = DenseAlsModel(load_ratings(data_dir, CLEAN_RATINGS_CTE, "clean"))
    return dict(zip(model.users, model.p))


@pytest.fixture(scope="module")
def train(data_dir):
    return load_ratings(data_dir, TRAIN_TEST_CTE, "train")


def assert_estimates(estimates, exact_counts):
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - n) <= min(n, max(2, 0.05 * n))
        for key, n in exact_counts.items()
    )


def compute_rmse(result, predictions):
    return np.sqrt(
        np.mean((result["rating"].to_numpy() - np.asarray(predictions)) ** 2)
    )


@parametrize_queries(ratings.approx_matrix_shape)
def test_approx_matrix_shape_by_year(result, data_dir):
    expected = run_sql(
        data_dir,
        """SELECT period, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
                  count(DISTINCT movie_id) AS n_movies,
                  count(DISTINCT (user_id, movie_id)) AS n_pairs
           FROM ratings, unnest(['all', coalesce(year(rated_at)::VARCHAR, 'unknown')]) t(period)
           WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY period""",
    )
    assert format_schema(result) == format_schema(expected)
    assert table_to_dict(result, 1, "n_rows") == table_to_dict(expected, 1, "n_rows")
    for column in ("n_users", "n_movies", "n_pairs"):
        assert_estimates(
            table_to_dict(result, 1, column), table_to_dict(expected, 1, column)
        )


@parametrize_queries(ratings.approx_bundle_reach)
def test_approx_bundle_reach(result, data_dir):
    expected = run_sql(
        data_dir,
        """SELECT bundle_id, count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS reach
           FROM bundle_movies LEFT JOIN ratings USING (movie_id)
           WHERE movie_id IS NOT NULL GROUP BY bundle_id""",
    )
    assert format_schema(result) == format_schema(expected)
    assert_estimates(table_to_dict(result, 2), table_to_dict(expected, 2))


@parametrize_queries(mining.sampled_itemsets)
def test_sampled_itemsets_are_exact_for_small_inputs(result, data_dir):
    assert format_schema(result) == "itemset string, n_movies int64, est_support double"
    assert table_to_dict(result, 2) == table_to_dict(
        run_sql(data_dir, mining_sql.FREQUENT_ITEMSETS), 2
    )


@parametrize_queries(similarity.approx_similar_user_pairs)
def test_lsh_has_high_recall_and_no_false_positives(result, data_dir):
    sql = f"""WITH {USER_MOVIES_CTE}, {build_jaccard_cte("held", of="user_id", through="movie_id")}
                    FROM alike WHERE id < other_id AND 5 * n_common >= 3 * n_either"""
    expected = table_to_dict(run_sql(data_dir, sql), 2)
    actual = table_to_dict(result, 2)
    missed_similarities = [expected[pair] for pair in expected.keys() - actual.keys()]
    assert format_schema(result) == "user_id int64, other_id int64, jaccard double"
    assert actual.items() <= expected.items()
    assert (
        len(missed_similarities) <= max(3, 0.1 * len(expected))
        and 1.0 not in missed_similarities
    )


@parametrize_queries(factors.approx_factor_neighbors)
def test_approx_nearest_neighbors_have_high_recall(result, points):
    user_factors = np.array(list(points.values()))
    kth_distances = {
        user: np.sort(np.linalg.norm(user_factors - p, axis=1))[3]
        for user, p in points.items()
    }
    neighbors = table_to_dict(result, 2, "other_id")
    distances = table_to_dict(result, 2)
    assert (
        format_schema(result)
        == "user_id int64, rank int64, other_id int64, distance double"
    )
    assert len(neighbors) == 3 * len(points)
    for user, point in points.items():
        neighbor_ids = [neighbors[user, rank] for rank in (1, 2, 3)]
        neighbor_distances = [distances[user, rank] for rank in (1, 2, 3)]
        assert len({user, *neighbor_ids}) == 4 and neighbor_distances == sorted(
            neighbor_distances
        )
        assert neighbor_distances == pytest.approx(
            [np.linalg.norm(points[id_] - point) for id_ in neighbor_ids], abs=1e-9
        )
    assert (
        np.mean(
            [
                distance <= kth_distances[user] + 1e-9
                for (user, _), distance in distances.items()
            ]
        )
        >= 0.9
    )


@parametrize_queries(factors.taste_clusters)
def test_user_clusters_are_compact_and_converged(result, points):
    labels = table_to_dict(result, 1, "cluster")
    assert format_schema(result) == "user_id int64, cluster int64, distance double"
    assert labels.keys() == points.keys() and set(labels.values()) <= set(range(8))
    x = np.array([points[user] for user in labels])
    clusters, assignments = np.unique(list(labels.values()), return_inverse=True)
    centroids = np.array(
        [x[assignments == cluster].mean(axis=0) for cluster in range(len(clusters))]
    )
    distances = np.linalg.norm(x[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(x)), assignments]
    assert_close(table_to_dict(result, 1), dict(zip(labels, assigned_distances)))
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert (assigned_distances**2).sum() <= 0.6 * ((x - x.mean(axis=0)) ** 2).sum()


@parametrize_queries(factors.implicit_top_picks)
def test_implicit_feedback_model_beats_popularity_baseline(
    result, data_dir, has_signal
):
    sql = """SELECT user_id, movie_id, min(rated_at) < TIMESTAMP '2024-07-01' FROM ratings
                   WHERE COLUMNS(* EXCLUDE rating) IS NOT NULL GROUP BY ALL"""
    is_train = table_to_dict(run_sql(data_dir, sql), 2)
    baskets = build_baskets(pair for pair in is_train if is_train[pair])
    test_pairs = {pair for pair in is_train if not is_train[pair]}
    rating_counts = Counter(movie for movies in baskets.values() for movie in movies)
    popularity_ranking = sorted(
        rating_counts, key=lambda movie: (-rating_counts[movie], movie)
    )
    recommendations = table_to_dict(result, 2, "movie_id")
    scores = table_to_dict(result, 2)
    assert (
        format_schema(result)
        == "user_id int64, rank int64, movie_id int64, score double"
    )
    assert len(recommendations) == 10 * len(baskets)

    hits = Counter()
    for user, movies in baskets.items():
        recommended = {recommendations[user, rank] for rank in range(1, 11)}
        popular = [
            movie
            for movie in popularity_ranking[: 10 + len(movies)]
            if movie not in movies
        ][:10]
        assert len((recommended - movies) & rating_counts.keys()) == 10
        assert all(
            scores[user, rank] >= scores[user, rank + 1] for rank in range(1, 10)
        )
        hits["model"] += any((user, movie) in test_pairs for movie in recommended)
        hits["popular"] += any((user, movie) in test_pairs for movie in popular)
    assert hits["model"] >= 1.1 * hits["popular"] or not has_signal


@parametrize_queries(factors.observed_rating_model, factors.blended_rating_model)
def test_all_held_out_pairs_are_predicted_within_rating_range(result, train, data_dir):
    min_rating = min(train.values())
    max_rating = max(train.values())
    assert table_to_dict(result, 2, "rating") == load_ratings(
        data_dir, TRAIN_TEST_CTE, "test"
    )
    assert all(
        min_rating <= prediction <= max_rating
        for prediction in result["prediction"].to_pylist()
    )


@parametrize_queries(factors.observed_rating_model)
def test_observed_rating_model_beats_global_mean_baseline(result, train, has_signal):
    assert (
        format_schema(result)
        == "user_id int64, movie_id int64, rating double, prediction double"
    )
    baseline_rmse = compute_rmse(result, np.mean(list(train.values())))
    assert (
        compute_rmse(result, result["prediction"]) <= 0.95 * baseline_rmse
        or not has_signal
    )


@parametrize_queries(factors.blended_rating_model)
def test_blended_model_beats_movie_mean_baseline(result, data_dir, has_signal):
    sql = f"""WITH {TRAIN_TEST_CTE}, means AS (SELECT movie_id, avg(rating) m FROM train GROUP BY ALL)
                    SELECT user_id, movie_id, coalesce(m, (SELECT avg(rating) FROM train))
                    FROM test LEFT JOIN means USING (movie_id)"""
    assert result.column_names == [
        "user_id",
        "movie_id",
        "rating",
        "baseline",
        "prediction",
    ]
    assert_close(
        table_to_dict(result, 2, "baseline"), table_to_dict(run_sql(data_dir, sql), 2)
    )
    baseline_rmse = compute_rmse(result, result["baseline"])
    assert compute_rmse(result, result["prediction"]) < baseline_rmse or not has_signal
