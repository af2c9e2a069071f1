"""Approximate distinct counts from HyperLogLog sketches, which can be stored and merged later."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
    year,
)

from tastemill.functions.numbers import total
from tastemill.operators.ratings import RATING_KEYS, has_ids

# 2^14 registers give a standard error of 0.8% in at most 16 KB per sketch.
HLL_PRECISION = 14

_SKETCH_COLUMNS = ("users", "movies", "pairs")


def build_yearly_sketches(raw_ratings: DataFrame) -> DataFrame:
    """Build the row count and distinct-id sketches for each ``period`` (a year or ``unknown``)."""
    period = coalesce(year("rated_at").cast("string"), lit("unknown"))
    return (
        raw_ratings.filter(has_ids())
        .groupBy(period.alias("period"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("user_id", HLL_PRECISION).alias("users"),
            hll_sketch_agg("movie_id", HLL_PRECISION).alias("movies"),
            hll_sketch_agg(xxhash64(*RATING_KEYS), HLL_PRECISION).alias("pairs"),
        )
    )


def estimate_counts_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users, movies and pairs per period, plus an ``all`` rollup row."""
    periods = explode(array("period", lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("period")
        .agg(*_count_estimate_columns())
    )


def estimate_counts_across_periods(
    sketches: DataFrame, periods: Sequence[str]
) -> DataFrame:
    """Return one row of estimated counts for the union of the given periods."""
    return sketches.filter(col("period").isin(*periods)).agg(*_count_estimate_columns())


def build_audience_sketches(raw_ratings: DataFrame) -> DataFrame:
    """Return ``movie_id, audience``, with a sketch of each movie's distinct users."""
    audience_sketch = hll_sketch_agg("user_id", HLL_PRECISION).alias("audience")
    return raw_ratings.filter(has_ids()).groupBy("movie_id").agg(audience_sketch)


def estimate_bundle_reach(
    bundle_movies: DataFrame, audience_sketches: DataFrame
) -> DataFrame:
    """Return each bundle's size and the estimated number of users who rated any of its movies."""
    distinct_bundle_movies = bundle_movies.filter(
        col("movie_id").isNotNull()
    ).distinct()
    return (
        distinct_bundle_movies.join(audience_sketches, "movie_id", "left")
        .groupBy("bundle_id")
        .agg(count("*").alias("n_movies"), _estimate_union("audience").alias("reach"))
    )


def _count_estimate_columns() -> list[Column]:
    estimates = [_estimate_union(name).alias(f"n_{name}") for name in _SKETCH_COLUMNS]
    return [total("n_rows").alias("n_rows"), *estimates]


def _estimate_union(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col, allowDifferentLgConfigK=True))
