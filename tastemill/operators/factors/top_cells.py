"""The highest cells of each row or column of the score matrix, most of which is never computed.

One side *asks* for its best *targets*. No score exceeds the product of the two vectors' lengths, so
targets are shelved from the longest down, and an asker stops where that product falls below the
last place of its list (Teflioudi, Gemulla and Mykytiuk, 2015). That holds within a tile, and across
them: everybody visits the first shelf, and then only those further shelves that could still matter.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sqrt,
    try_divide,
    xxhash64,
)

from tastemill.functions.kernels.batches import lookup_cell_indices, to_matrix
from tastemill.functions.kernels.dense import top_products
from tastemill.functions.numbers import SCORE_DECIMALS, array_literal, hash_bucket
from tastemill.operators.factors.algebra import OPPOSITE_SIDE
from tastemill.operators.joins import Lookup, repartition_for_compute
from tastemill.operators.ranking import top_k
from tastemill.operators.ratings import RATING_KEYS
from tastemill.sources.scratch import materialize

# About the most users, and the most movies, that one task multiplies at a time.
BLOCK_ROWS = 16_384

# Lengths are graded from 2**64 down, in this many grades to a halving.
_N_GRADES, _GRADES_PER_HALVING = 1024, 8

_TILE_KEYS = ["group", "shelf"]


def find_top_k_cells(
    users: DataFrame,
    n_users: int,
    movies: Lookup,
    per: str,
    k: int,
    keep_zeros: bool = False,
) -> DataFrame:
    """The ``k`` highest cells per user or per movie, outside each user's ``movies``."""
    sides = {"user_id": (users, n_users), "movie_id": (movies.table, movies.n_rows)}
    (askers, n_askers), (targets, n_targets) = sides[per], sides[OPPOSITE_SIDE[per]]
    cores = users.sparkSession.sparkContext.defaultParallelism
    n_groups = max(cores, math.ceil(n_askers / BLOCK_ROWS))
    askers = askers.withColumns({"group": hash_bucket(n_groups, per), "shelf": lit(0)})
    to_all = {"shelf": lit(0), "group": expr(f"explode(sequence(0, {n_groups - 1}))")}

    def best(cells: DataFrame) -> DataFrame:
        return top_k(cells, [per], [desc("score"), *RATING_KEYS], k)

    if n_targets <= BLOCK_ROWS:
        return best(
            multiply_tiles(askers, targets.withColumns(to_all), per, k, keep_zeros)
        )

    targets = materialize(targets.withColumn("grade", _norm_bucket(_factor_norm())))
    counts = dict(targets.groupBy("grade").count().collect())
    ends = accumulate((counts.get(grade, 0) for grade in range(_N_GRADES)), initial=0)
    before = array_literal(list(ends), "array<long>")
    grade = col("grade")
    place = before[grade] + pmod(
        xxhash64(OPPOSITE_SIDE[per]), before[grade + 1] - before[grade]
    )
    targets = targets.withColumn("shelf", _block_index(place))
    longest = targets.filter("shelf = 0").withColumns(to_all)
    first = materialize(best(multiply_tiles(askers, longest, per, k, keep_zeros)))

    bars = first.filter(col("rank") == k).select(per, col("score").alias("bar"))
    lowest = (col("bar") * (1 - 1e-9) - 1) / 10**SCORE_DECIMALS
    last = _block_index(
        before[_norm_bucket(try_divide(lowest, _factor_norm())) + 1] - 1
    )
    going_on = (
        askers.join(bars, per, "left").withColumn("last", last).filter("last > 0")
    )
    visits = materialize(going_on).withColumn(
        "shelf", expr("explode(sequence(1, last))")
    )
    visited = Lookup.of(visits.select(*_TILE_KEYS).distinct().toDF(*_TILE_KEYS)).attach(
        targets, ["shelf"]
    )
    return best(
        first.drop("rank").union(multiply_tiles(visits, visited, per, k, keep_zeros))
    )


def multiply_tiles(
    askers: DataFrame, targets: DataFrame, per: str, k: int, keep_zeros: bool
) -> DataFrame:
    """Each asker's ``k`` best cells among the targets with the same ``group`` and ``shelf``."""
    in_order = 1 if per == "user_id" else -1

    def best_in_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        user_rows, movie_rows = map(
            pa.Table.sort_by, (left, right)[::in_order], RATING_KEYS
        )
        u = m = np.empty(0, dtype=np.int64)
        scores = products = np.empty(0)
        if len(user_rows) and len(movie_rows):
            p = to_matrix(user_rows["factors"])
            q = to_matrix(movie_rows["factors"])
            seen = lookup_cell_indices(
                user_rows["movies"], movie_rows["movie_id"].to_numpy()
            )
            if per == "user_id":
                u, m, scores = top_products(p, q, seen, k, SCORE_DECIMALS, keep_zeros)
            else:
                m, u, scores = top_products(
                    q, p, seen[::-1], k, SCORE_DECIMALS, keep_zeros
                )
            products = (p[u] * q[m]).sum(axis=1)
        ids = {
            "user_id": user_rows["user_id"].take(u),
            "movie_id": movie_rows["movie_id"].take(m),
        }
        return pa.table({**ids, "score": scores, "prediction": products})

    left, right = (
        repartition_for_compute(side, *_TILE_KEYS).groupBy(*_TILE_KEYS)
        for side in (askers, targets)
    )
    schema = "user_id long, movie_id long, score double, prediction double"
    return left.cogroup(right).applyInArrow(best_in_tile, schema)


def _factor_norm() -> Column:
    return sqrt(aggregate("factors", lit(0.0), lambda squares, x: squares + x * x))


def _norm_bucket(length: Column) -> Column:
    """A number that never falls as the length does. The last takes all that is not positive."""
    grade = least(
        _N_GRADES / 2 - _GRADES_PER_HALVING * log2(length), lit(_N_GRADES - 1)
    )
    return greatest(grade, lit(0)).cast("int")


def _block_index(place: Column) -> Column:
    return floor(place / BLOCK_ROWS).cast("int")
