"""Rating prediction using a linear blend of baseline, neighbourhood and factor models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, expr, lit

from tastemill.functions.numbers import hash_bucket
from tastemill.functions.vectors import dot
from tastemill.operators.factors.algebra import gram, join_factors
from tastemill.operators.factors.als import FactorModel, fit_als
from tastemill.operators.factors.observed import RatingScale
from tastemill.operators.joins import Lookup
from tastemill.operators.ratings import RATING_KEYS
from tastemill.operators.similarity.predictions import (
    NeighborIndex,
    join_neighbor_ratings,
)
from tastemill.sources.scratch import materialize

BLEND_FEATURES = (
    "constant",
    "movie_offset",
    "user_offset",
    "neighbor_offset",
    "factor_score",
)

# Pseudo-count that shrinks offsets toward zero, as if this many extra ratings matched the baseline.
DAMPING = 3


@dataclass(frozen=True)
class Ingredients:
    """Base predictors fitted to one set of ratings. Each defaults to 0 where it has no data.

    ``centred`` holds those ratings minus the global mean.
    """

    centred: DataFrame
    user_offsets: DataFrame
    neighbors: DataFrame
    movie_offsets: Lookup
    model: FactorModel

    @classmethod
    def fit(cls, ratings: DataFrame, global_mean: float) -> Ingredients:
        """Fit damped offsets from ``global_mean``, the neighbour table and the factor model."""
        centred = ratings.withColumn("rating", col("rating") - global_mean)
        movie_offsets = Lookup.of(
            centred.groupBy("movie_id").agg(_damped_mean("rating", "movie_offset"))
        )
        user_offsets = materialize(
            movie_offsets.attach(centred, ["movie_id"])
            .groupBy("user_id")
            .agg(_damped_mean("rating - movie_offset", "user_offset"))
        )
        neighbors = NeighborIndex(ratings).neighbors()
        return cls(centred, user_offsets, neighbors, movie_offsets, fit_als(ratings))

    def add_to(self, pairs: DataFrame) -> DataFrame:
        """Add the ``BLEND_FEATURES`` columns to distinct user-movie pairs."""
        neighbor_means = (
            join_neighbor_ratings(pairs, self.neighbors, self.centred)
            .groupBy(*RATING_KEYS)
            .agg(avg("vote").alias("vote"))
        )
        joined = pairs.join(neighbor_means, RATING_KEYS, "left").join(
            self.user_offsets, "user_id", "left"
        )
        joined = join_factors(joined, self.model.users, self.model.movies, "left")
        features = self.movie_offsets.attach(joined, ["movie_id"], "left").select(
            *pairs.columns,
            lit(1.0).alias("constant"),
            "movie_offset",
            "user_offset",
            (col("vote") - col("movie_offset")).alias("neighbor_offset"),
            dot("user_factors", "movie_factors", self.model.settings.rank).alias(
                "factor_score"
            ),
        )
        return features.fillna(0.0, BLEND_FEATURES)


@dataclass(frozen=True)
class BlendModel:
    """Fitted base predictors and their blend weights."""

    ingredients: Ingredients
    weights: dict[str, float]
    scale: RatingScale

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, clipped to the rating range.

        Returns no rows if the model was trained on empty data.
        """
        terms = (weight * col(name) for name, weight in self.weights.items())
        prediction = self.scale.clip(sum(terms, lit(self.scale.mean))).alias(
            "prediction"
        )
        predictions = self.ingredients.add_to(pairs).select(*pairs.columns, prediction)
        return predictions.filter(lit(self.scale.mean is not None))


def fit_blend(
    ratings: DataFrame, n_folds: int = 10, penalty: float = 1.0
) -> BlendModel:
    """Fit the blend weights on a holdout fold, then refit the base predictors on all ratings.

    While learning the weights, the base predictors are trained on the other folds only. Otherwise
    target leakage would make the blend overweight them.
    """
    scale = RatingScale.of(ratings)
    global_mean = scale.mean or 0.0
    is_holdout = hash_bucket(n_folds, *RATING_KEYS) == 0
    base_predictors = Ingredients.fit(ratings.filter(~is_holdout), global_mean)
    examples = base_predictors.add_to(ratings.filter(is_holdout)).select(
        array(*BLEND_FEATURES, col("rating") - global_mean).alias("example")
    )
    moments, _ = gram(examples, len(BLEND_FEATURES) + 1, "example")
    ridge_gram = moments[:-1, :-1] + penalty * np.eye(len(BLEND_FEATURES))
    weights = np.linalg.solve(ridge_gram, moments[:-1, -1])
    return BlendModel(
        Ingredients.fit(ratings, global_mean),
        dict(zip(BLEND_FEATURES, weights.tolist())),
        scale,
    )


def _damped_mean(residual_expr: str, alias: str) -> Column:
    return expr(f"sum({residual_expr}) / (count(*) + {DAMPING}) AS {alias}")
