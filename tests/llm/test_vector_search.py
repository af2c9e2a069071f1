import math

import numpy as np
import pytest

from tastemill.llm import vector_search
from tastemill.llm.kernels.vertical import TileSearch
from tastemill.llm.vector_search import quantize, top_inner_products
from tests.helpers import make_df, collect_tuples
from tests.llm.samples import add_conflicting_columns


def brute_force_top_k(queries, candidates, k):
    rows = []
    for query_id, query in queries:
        other_candidates = list(candidates)
        if (query_id, query) in other_candidates:
            other_candidates.remove((query_id, query))
        scores = (
            (-sum(map(int.__mul__, query, vector)), candidate_id)
            for candidate_id, vector in other_candidates
        )
        top_matches = sorted(scores)[:k]
        rows += [
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(top_matches, start=1)
        ]
    return sorted(rows)


def search(spark, queries, candidates, k):
    schema = "vec_id long, vector array<long>"
    input_dfs = (
        add_conflicting_columns(make_df(spark, rows, schema))
        for rows in (queries, candidates)
    )
    return collect_tuples(top_inner_products(*input_dfs, k))


@pytest.mark.parametrize(
    "largest, tile_values", [(1, 3000), (1000, 1 << 20), (2**28, 3000)]
)
def test_matches_brute_force_with_ties_and_large_scores(
    spark, monkeypatch, largest, tile_values
):
    monkeypatch.setattr(vector_search, "TILE_VALUES", tile_values)
    vectors = np.random.default_rng(0).integers(-largest, largest + 1, (700, 19))
    vectors[::3] = vectors[0]
    vectors[::6, -1] -= 1
    rows = list(enumerate(vectors.tolist(), start=-100))
    assert search(spark, rows[::4], rows, 10) == brute_force_top_k(rows[::4], rows, 10)


def test_bounds_prune_most_products_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (64, 50))
    vectors = centroids[:, rng.integers(0, 50, 30_000)] + rng.integers(
        -30, 30, (64, 30_000)
    )
    tile = TileSearch(vectors[:, :64], vectors)
    scores = vectors[:, :64].T @ vectors
    assert tile.best(6)[2].tolist() == (-np.sort(-scores)[:, :6]).ravel().tolist()
    assert tile.n_products < 0.4 * 64 * vectors.size


def test_drops_rows_with_nulls_and_zero_pads_short_vectors(spark):
    valid_rows = [
        (1, [1, 2, 3]),
        (2, [3, 2]),
        (3, []),
        (4, [0, 0, 0]),
        (5, [-1, 0, 0, 9]),
    ]
    invalid_rows = [(6, None), (7, [1, None, 1]), (None, [9, 9, 9])]
    assert search(
        spark, valid_rows + invalid_rows, valid_rows + invalid_rows, 10
    ) == brute_force_top_k(valid_rows, valid_rows, 10)


@pytest.mark.parametrize("k", [3, 200])
def test_keeps_rows_with_duplicate_ids_as_queries_and_candidates(spark, monkeypatch, k):
    monkeypatch.setattr(vector_search, "TILE_VALUES", 90)
    vectors = np.random.default_rng(1).integers(-2, 3, (100, 3)).tolist()
    rows = [(i % 7, vector) for i, vector in enumerate(vectors)] + [(1, [2, 2, 2])] * 6
    assert search(spark, rows, rows, k) == brute_force_top_k(rows, rows, k)


def test_scores_are_exact_within_int64_and_saturate_on_overflow(spark):
    query = [(0, [2**40, 2**40, 1])]
    candidates = [
        (1, [2**40, -(2**40), 7]),
        (2, [2**22, 0, 1]),
        (3, [2**40]),
        (4, [-(2**62)]),
    ]
    scores = [row[2:] for row in search(spark, query, candidates, 4)]
    assert scores == [(3, 2**63 - 1), (2, 2**62 + 1), (1, 7), (4, 1 - 2**63)]


def test_empty_queries_or_candidates_return_no_rows(spark):
    assert search(spark, [], [(1, [1])], 3) == search(spark, [(1, [1])], [], 3) == []


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = make_df(
        spark, [([0.5, -0.0001, math.nan, -math.inf, None],)], "x array<float>"
    )
    assert df.select(quantize("x", 1024)).first()[0] == [512, -1, None, None, None]
