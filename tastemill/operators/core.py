"""K-core filtering of the bipartite user-movie rating graph."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, least

from tastemill.functions.kernels.peeling import core_edge_mask
from tastemill.functions.numbers import hash_bucket
from tastemill.operators.joins import Lookup
from tastemill.operators.ratings import RATING_KEYS
from tastemill.sources.scratch import materialize

# A user or movie is at risk of removal if its slack (rating count minus the minimum) is below this.
FRAGILE_BELOW = 16

BLOCK_RATINGS = 1 << 20


def filter_k_core(
    ratings: DataFrame, min_movies: int = 5, min_users: int = 5
) -> DataFrame:
    """Return the largest subset of clean ``ratings`` where all users and movies meet their minimum.

    Adds ``n_movies`` per user and ``n_users`` per movie, counted within that subset. Rows below
    either minimum are dropped iteratively until convergence. Removals can cascade, so tasks also
    peel blocks of the ratings between at-risk users and at-risk movies locally. Each task assumes
    that all ratings outside its block are retained, so it never over-prunes.
    """
    slack_exprs = {
        "user_spare": col("n_movies") - min_movies,
        "movie_spare": col("n_users") - min_users,
    }
    is_below_min = least(*slack_exprs.values()) < 0
    is_at_risk = greatest(*slack_exprs.values()) < FRAGILE_BELOW
    columns = ratings.columns
    slack_columns = list(slack_exprs)

    def peel_block(block: pa.Table) -> pa.Table:
        arrays = (
            np.stack([block[name] for name in names])
            for names in (RATING_KEYS, slack_columns)
        )
        return block.select(columns).filter(core_edge_mask(*arrays))

    while True:
        with_counts = ratings = materialize(ratings)
        for id_col, count_col in zip(RATING_KEYS, ("n_movies", "n_users"), strict=True):
            counts = Lookup.of(ratings.groupBy(id_col).agg(count("*").alias(count_col)))
            with_counts = counts.attach(with_counts, [id_col])
        with_counts = materialize(with_counts.select(*columns, "n_movies", "n_users"))
        n_below_min, n_at_risk = with_counts.agg(
            count_if(is_below_min), count_if(is_at_risk)
        ).first()
        if n_below_min == 0:
            return with_counts
        block_id = hash_bucket(max(1, math.ceil(n_at_risk / BLOCK_RATINGS)), "user_id")
        blocks = (
            with_counts.filter(is_at_risk)
            .withColumns(slack_exprs | {"block": block_id})
            .groupBy("block")
        )
        retained = with_counts.filter(~is_at_risk & ~is_below_min).select(columns)
        ratings = retained.union(blocks.applyInArrow(peel_block, ratings.schema))
