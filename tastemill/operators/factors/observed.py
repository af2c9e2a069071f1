"""Biased matrix factorization of the observed ratings only, with predictions on the rating scale.

A rating is modelled as the global mean plus a user bias, a movie bias and a dot product
(Koren, Bell and Volinsky, 2009). Component 0 of each ``factors`` vector is the bias (offset).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    avg,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    transform,
)

from tastemill.functions.kernels.dense import solve_systems
from tastemill.functions.vectors import dot, init_random_vector
from tastemill.operators.factors.algebra import join_factors
from tastemill.operators.joins import Lookup, repartition_for_compute
from tastemill.sources.scratch import materialize


class RatingScale(NamedTuple):
    """The minimum, mean and maximum training rating. All are None if there are no ratings."""

    lowest: float | None
    mean: float | None
    highest: float | None

    @classmethod
    def of(cls, ratings: DataFrame) -> RatingScale:
        """Compute the scale of a ratings DataFrame."""
        return cls(
            *ratings.agg(F.min("rating"), avg("rating"), F.max("rating")).collect()[0]
        )

    def clip(self, score: Column) -> Column:
        """Clip ``score`` to the range of the training ratings."""
        return least(greatest(score, lit(self.lowest)), lit(self.highest))


@dataclass(frozen=True)
class ObservedModel:
    """A bias and ``rank`` latent factors for each user and each movie."""

    users: DataFrame
    movies: Lookup
    rank: int
    scale: RatingScale

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` to distinct user-movie pairs. Terms for unseen ids default to zero.

        Returns no rows if the model was trained on empty input.
        """
        terms = [
            expr("user_factors[0]"),
            expr("movie_factors[0]"),
            dot("user_factors", "movie_factors", self.rank, start=1),
        ]
        score = sum((coalesce(term, lit(0.0)) for term in terms), lit(self.scale.mean))
        joined = join_factors(pairs, self.users, self.movies, "left")
        predictions = joined.select(
            *pairs.columns, self.scale.clip(score).alias("prediction")
        )
        return predictions.filter(lit(self.scale.mean is not None))


def fit_observed(
    ratings: DataFrame,
    rank: int = 4,
    iterations: int = 4,
    offset_reg: float = 4.0,
    factor_reg: float = 10.0,
    seed: int = 42,
) -> ObservedModel:
    """Fit the observed ratings with ALS, alternating exact ridge solves for movies and users.

    Each regularization weight acts like that many pseudo-ratings shrinking a bias or factor to 0.
    """
    if rank < 1 or iterations < 1:
        raise ValueError(
            f"rank and iterations must be positive, not {rank} and {iterations}"
        )
    penalties = [offset_reg] + [factor_reg] * rank
    ratings = (
        repartition_for_compute(ratings, "user_id")
        .sortWithinPartitions("user_id")
        .persist()
    )
    try:
        scale = RatingScale.of(ratings)
        centred = ratings.withColumn("rating", col("rating") - lit(scale.mean))
        random_factors = transform(
            init_random_vector("user_id", rank, seed), lambda x: x - 0.5
        )
        initial_factors = array_prepend(random_factors, 0.0)
        users = (
            ratings.select("user_id").distinct().withColumn("factors", initial_factors)
        )
        for _ in range(iterations):
            movies = Lookup.of(
                _solve_normal_equations(
                    centred.join(users.hint("merge"), "user_id"), "movie_id", penalties
                )
            )
            users = _solve_normal_equations(
                movies.attach(centred, ["movie_id"]), "user_id", penalties
            )
        return ObservedModel(materialize(users), movies, rank, scale)
    finally:
        ratings.unpersist()


def _solve_normal_equations(
    ratings_with_factors: DataFrame, id_col: str, penalties: list[float]
) -> DataFrame:
    """Build and solve each id's normal equations. Spark pre-aggregates them before the shuffle."""
    size = len(penalties)
    features = ["1D", *(f"factors[{k}]" for k in range(1, size))]
    entries = []
    for row, penalty in enumerate(penalties):
        for column in range(size):
            # Use identical expressions for symmetric entries so Spark computes each sum once.
            product = (
                f"sum({features[min(row, column)]} * {features[max(row, column)]})"
            )
            entries.append(f"{product} + {penalty}D" if row == column else product)
        entries.append(f"sum({features[row]} * (rating - factors[0]))")

    @arrow_udf("array<double>")
    def solve(equations: pa.Array) -> pa.Array:
        return solve_systems(equations, size)

    sums = ratings_with_factors.groupBy(id_col).agg(
        expr(f"array({', '.join(entries)}) AS equations")
    )
    return sums.select(id_col, solve("equations").alias("factors"))
