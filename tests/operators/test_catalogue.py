"""Tests for unrated user-movie pairs and popularity-based recommendations."""

from tastemill.operators import catalogue
from tests.helpers import make_baskets_df, collect_dict, make_ratings_df, collect_tuples


def test_unrated_pairs_for_all_users_treat_zero_as_rated(spark, any_scale):
    ratings = make_ratings_df(spark, {(1, 10): 0, (1, 20): 4, (2, 30): 1})
    assert collect_tuples(catalogue.unrated_pairs(ratings)) == [
        (1, 30),
        (2, 10),
        (2, 20),
    ]


def test_recommend_popular_skips_fully_rated_pages(spark, monkeypatch):
    monkeypatch.setattr(catalogue, "PAGE_MOVIES", 2)
    baskets = make_baskets_df(spark, {user: set(range(user)) for user in (0, 5, 8, 9)})
    recommendations = catalogue.recommend_popular(
        baskets, catalogue.movie_supports(baskets), k=2
    )
    assert collect_dict(recommendations, 2) == {
        (0, 1): 0,
        (0, 2): 1,
        (5, 1): 5,
        (5, 2): 6,
        (8, 1): 8,
    }
