"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from tastemill.operators.factors.als import fit_als
from tastemill.operators.ratings import build_user_baskets
from tastemill.queries import factors, mining, ratings, similarity
from tastemill.sources.tables import read_table
from tests.helpers import get_physical_plan

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def checkpointed_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed during the test."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def spy_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    return plans


def test_basket_scan_uses_column_pruning_and_predicate_pushdown(spark, data_dir):
    plan = get_physical_plan(build_user_baskets(read_table(spark, data_dir, "ratings")))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(movie_id)]" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [
        ratings.unrated_pairs,
        ratings.dense_id_index,
        mining.candidate_itemsets,
        similarity.exact_top_neighbors,
        similarity.similar_user_pairs,
        factors.score_unrated_from_vectors,
        factors.als_movie_audiences,
    ],
)
def test_plans_avoid_slow_operators_and_global_windows(
    spark, data_dir, checkpointed_plans, query
):
    final_plan = get_physical_plan(query(spark, data_dir))
    for plan in [*checkpointed_plans, final_plan]:
        assert not any(operator in plan for operator in SLOW_OPERATORS)
        assert not re.search(r"Window .*\n.*Sort .*\n.*SinglePartition", plan)
