"""Tests for evaluating recommenders on a temporal holdout set."""

from fractions import Fraction

from tastemill.operators import evaluation
from tastemill.operators.mining.itemsets import SupportThreshold
from tests.helpers import collect_dict, make_ratings_df


def test_compare_recommenders_prunes_predictions_before_ranking(spark, monkeypatch):
    train = {(1, 1): 5} | {(2, 100 * i + 1): i + 1 for i in range(20)}
    ranked_row_counts, top_k = [], evaluation.top_k

    def top_k_spy(df, *args):
        ranked_row_counts.append(df.count())
        return top_k(df, *args)

    monkeypatch.setattr(evaluation, "top_k", top_k_spy)
    splits = make_ratings_df(spark, train), make_ratings_df(
        spark, {(1, 1901): 4, (1, 101): 4}
    )
    report = evaluation.compare_recommenders(
        *splits, SupportThreshold(2, Fraction(0)), k=2
    )
    assert collect_dict(report)["neighbors"] == (1, 2, 1, 0.5)
    assert ranked_row_counts == [2]
