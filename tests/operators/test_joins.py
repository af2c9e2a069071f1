"""Tests for skew-safe joins, ranking and connected components."""

import random

import pytest
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    spark_partition_id,
    xxhash64,
)

from tastemill.operators import joins
from tastemill.operators.components import connected_components
from tastemill.operators.joins import Lookup, salted_join, tiled_join
from tastemill.operators.ranking import with_row_number, top_k
from tests import brute_force
from tests.helpers import (
    LARGEST_ID,
    SMALLEST_ID,
    make_df,
    collect_dict,
    get_physical_plan,
    collect_tuples,
)


def make_skewed_df(spark, value_col, n_rows):
    keys = [0, 0, 0, None, 1, 2]
    rows = [(keys[i % 6] if i % 7 else i, i) for i in range(n_rows)]
    return make_df(spark, rows, f"k long, {value_col} int")


def max_partition_fraction(df):
    partition_sizes = collect_dict(df.groupBy(spark_partition_id()).count()).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, tiny_tiles, how):
    left = make_skewed_df(spark, "a", 90)
    right = make_df(spark, [(0, 1), (0, 2), (1, 3)], "k int, b int")
    assert collect_tuples(salted_join(left, right, ["k"], how)) == collect_tuples(
        left.join(right, "k", how)
    )


@pytest.mark.parametrize("max_hot_keys", [1, 100])
def test_tiled_join_emits_each_pair_once(spark, tiny_tiles, monkeypatch, max_hot_keys):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", max_hot_keys)
    left = make_skewed_df(spark, "a", 60)
    right = make_skewed_df(spark, "b", 45)
    assert collect_tuples(tiled_join(left, right, ["k"])) == collect_tuples(
        left.join(right, "k")
    )


def test_tiling_assigns_each_matching_pair_to_exactly_one_tile(spark):
    skewed_df = make_skewed_df(spark, "a", 90).withColumn("is_left", col("a") % 5 < 2)
    tiling = joins.Tiling.of(skewed_df, ["k"], "is_left", "NOT is_left", tile_rows=5)

    def collect_joined_pairs(df, join_keys):
        right = df.filter("NOT is_left").withColumnRenamed("a", "b")
        return collect_tuples(
            df.filter("is_left").join(right, join_keys).select("a", "b")
        )

    assert tiling.n_tiles > 10
    assert collect_joined_pairs(
        tiling.deal(skewed_df, "is_left", "a"), ["k", "tile"]
    ) == collect_joined_pairs(skewed_df, ["k"])


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(300_000).selectExpr("if(id % 2 = 0, 0, id) AS k", "id")
    assert (
        max_partition_fraction(
            salted_join(skewed_df, spark.range(300_000).toDF("k"), ["k"])
        )
        < 0.25
    )


def test_detects_hot_keys_without_exploding_every_row(spark):
    n_exploded = spark.sparkContext.accumulator(0)

    def count_rows(ids):
        n_exploded.add(len(ids))
        return ids

    keys = explode(array(lit(-1), arrow_udf(count_rows, "long")("a")))
    left = spark.range(30_000).toDF("a").withColumn("k", keys)
    right = make_df(spark, [(-1, 1), (-1, 2), (5, 3)], "k long, b long")
    joined = tiled_join(left, right, ["k"], owners=("a", "b"))
    assert 0 < n_exploded.value < 1500
    assert joined.count() == 60_001 and max_partition_fraction(joined) < 0.34


def test_lookup_is_broadcast_only_within_size_limit(spark):
    df = spark.range(10).toDF("k")
    small_lookup = Lookup.of(
        spark.range(100).selectExpr("id AS k", "sequence(1L, 10L) AS ids")
    )
    large_lookup = Lookup.of(
        spark.range(100).selectExpr("id AS k", "sequence(1L, 50000L) AS ids")
    )
    assert (small_lookup.n_rows, large_lookup.n_rows) == (100, 100)
    assert "BroadcastHashJoin" in get_physical_plan(small_lookup.attach(df, ["k"]))
    assert "Broadcast" not in get_physical_plan(large_lookup.attach(df, ["k"]))


def test_top_k_limits_groups_before_shuffle(spark):
    top_df = top_k(
        spark.range(100).selectExpr("id % 2 AS k", "id"), ["k"], [desc("id")], 2
    )
    assert "Partial" in get_physical_plan(top_df)
    assert collect_tuples(top_df) == [(0, 96, 2), (0, 98, 1), (1, 97, 2), (1, 99, 1)]


def test_row_numbers_are_contiguous_across_partitions(spark):
    ids = spark.range(400_000).select(xxhash64("id").alias("id"))
    numbered = with_row_number(ids, ["id"], "n", start=1)
    assert max_partition_fraction(numbered) < 1
    assert numbered.toArrow().sort_by("id")["n"].to_pylist() == list(range(1, 400_001))


def test_connected_components_match_brute_force_on_chain_star_and_random_edges(
    spark, any_scale
):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(60)] + [(60, SMALLEST_ID), (5, 5)]
    edges += [(LARGEST_ID, node) for node in range(100, 130)] * 2
    edges += [tuple(rng.sample(range(200, 260), 2)) for _ in range(25)]
    labels = collect_dict(connected_components(make_df(spark, edges, "a long, b long")))
    actual = {
        frozenset(n for n in labels if labels[n] == label) for label in labels.values()
    }
    assert actual == brute_force.components(edges)
    assert all(labels[label] == label for label in labels.values())
