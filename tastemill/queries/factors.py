"""Queries that train, maintain, apply and evaluate matrix factorization models.

Factor tables are returned with one row per ID and component ``k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, inline, lit, posexplode

from tastemill.functions.numbers import array_literal, ranking_score
from tastemill.operators import blending, evaluation
from tastemill.operators.changes import latest_changes
from tastemill.operators.factors import algebra, als, observed, scoring, space, spectrum
from tastemill.operators.joins import Lookup
from tastemill.operators.ratings import (
    RATING_KEYS,
    is_rated_before,
    partition_ratings_by_user,
    filter_valid_ratings,
    build_user_baskets,
)
from tastemill.plans import models
from tastemill.queries import inputs
from tastemill.sources.scratch import materialize
from tastemill.sources.store import save_table
from tastemill.sources.tables import read_table

RANK = als.DEFAULT_SETTINGS.rank

# Binary feedback carries less signal than ratings, so use a higher rank and less regularization.
IMPLICIT_SETTINGS = als.AlsSettings(rank=12, reg=0.0005)


def als_start_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic initial factors for each user."""
    return _explode_factors(
        als.init_factors(filter_valid_ratings(read_table(spark, data_dir, "ratings")))
    )


def solve_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for movie factors given the supplied user vectors, and vice versa."""
    ratings = materialize(inputs.read_clean_ratings(spark, data_dir))
    user_vectors, movie_vectors = _read_supplied_vectors(spark, data_dir)
    return union_factor_tables(
        algebra.solve_factors(ratings, movie_vectors, "user_id"),
        algebra.solve_factors(ratings, user_vectors, "movie_id"),
    )


def reconstruction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the supplied vectors' reconstruction RMSE over all cells and over rated cells."""
    ratings = materialize(inputs.read_clean_ratings(spark, data_dir))
    return algebra.reconstruction_rmse(
        ratings, *_read_supplied_vectors(spark, data_dir)
    )


def rating_matrix_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the explained share and residual error of the best approximations at ranks 1-10."""
    return spectrum.compute_rating_spectrum(
        inputs.read_raw_ratings(spark, data_dir), n_factors=10
    )


def score_unrated_from_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each target user's unrated movies using the supplied vectors."""
    users, movies = (
        algebra.filter_valid_vectors(v, RANK)
        for v in _read_supplied_vectors(spark, data_dir)
    )
    target_users = inputs.target_users(spark, data_dir)
    baskets = scoring.nonzero_baskets(
        inputs.read_clean_ratings(spark, data_dir).join(target_users, "user_id", "semi")
    )
    return scoring.score_unrated(
        users.join(target_users, "user_id"), Lookup.of(movies), baskets, RANK
    )


def als_fit_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a rank-5 ALS model for five iterations, save it and return the stored factors."""
    store = inputs.create_store(spark, "model")
    models.save_model(store, als.fit_als(inputs.read_raw_ratings(spark, data_dir)))
    return model_to_rows(models.load_model(store))


def als_fit_from_numpy_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the default ALS model with seeded NumPy initialization to match a single-node fit."""
    ratings = materialize(inputs.read_clean_ratings(spark, data_dir))
    return model_to_rows(als.fit_als(ratings, init=als.init_factors_numpy(ratings)))


def als_training_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE and objective for each ALS iteration until convergence."""
    _, history = als.fit_until_converged(inputs.read_raw_ratings(spark, data_dir))
    schema = "array<struct<iteration long, rmse double, objective double>>"
    return spark.range(1).select(
        inline(array_literal([metrics._asdict() for metrics in history], schema))
    )


def als_resume_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train from the supplied user vectors for two iterations, then resume from the checkpoint."""
    ratings = inputs.read_raw_ratings(spark, data_dir)
    store = inputs.create_store(spark, "model")
    initial_factors = read_table(spark, data_dir, "user_vectors")
    models.train_with_checkpoints(store, ratings, iterations=2, init=initial_factors)
    store.reload()
    return model_to_rows(
        models.train_with_checkpoints(store, ratings, init=initial_factors)
    )


def als_fold_in_newcomers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold new users from the change feed into the stored model without retraining."""
    store = inputs.create_store(spark, "model")
    models.save_model(store, als.fit_als(inputs.read_raw_ratings(spark, data_dir)))
    changes = latest_changes(read_table(spark, data_dir, "rating_changes"))
    return _explode_factors(
        models.add_new_users(store, changes.filter(~col("removed")))
    )


def als_refit_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from the stored model and run two more iterations on the updated ratings."""
    base_ratings = inputs.read_clean_ratings(spark, data_dir)
    store = inputs.create_store(spark, "model")
    models.save_model(store, als.fit_als(base_ratings))
    updated_ratings = inputs.apply_change_feed(spark, data_dir, base_ratings)
    return model_to_rows(models.refit_model(store, updated_ratings, iterations=2))


def als_top_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each user's ten highest-scoring unrated movies."""
    model = als.fit_als(inputs.read_raw_ratings(spark, data_dir), keep_baskets=True)
    recommendations = scoring.top_picks(model.users, model.movies, k=10)
    return save_table(inputs.create_store(spark, "picks"), "picks", recommendations)


def als_pick_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three rated movies that contribute most to each top-10 recommendation's score."""
    raw_ratings = inputs.read_raw_ratings(spark, data_dir)
    model = als.fit_als(raw_ratings, keep_baskets=True)
    recommendations = materialize(scoring.top_picks(model.users, model.movies, k=10))
    return scoring.pick_reasons(
        model, recommendations, partition_ratings_by_user(raw_ratings), k=3
    )


def als_movie_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's twenty highest-scoring users who have not rated it."""
    model = als.fit_als(inputs.read_raw_ratings(spark, data_dir), keep_baskets=True)
    return scoring.top_audiences(model.users, model.movies, k=20)


def als_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's five nearest neighbors in factor space, even without common raters."""
    return scoring.closest_movies(
        als.fit_als(inputs.read_raw_ratings(spark, data_dir)), k=5
    )


def approx_factor_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three approximate nearest neighbors in factor space for each user."""
    return space.find_approx_factor_neighbors(
        als.fit_als(inputs.read_raw_ratings(spark, data_dir)), k=3
    )


def taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to eight clusters based on their fitted factors."""
    return space.cluster_users(
        als.fit_als(inputs.read_raw_ratings(spark, data_dir)), n_clusters=8
    )


def als_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test RMSE over a grid of three ranks and two regularization values."""
    param_grid = [
        als.AlsSettings(rank, reg) for rank in (2, 5, 8) for reg in (0.001, 0.01)
    ]
    metrics = evaluation.factor_errors(
        *inputs.read_train_test_split(spark, data_dir), param_grid
    )
    reg_expr = "bigint(round(reg * 1000)) AS reg_thousandths"
    return metrics.selectExpr("rank AS n_factors", reg_expr, "train_rmse", "test_rmse")


def recommender_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare top-10 holdout hits for the popularity, rule, neighbor and factor recommenders."""
    return evaluation.compare_recommenders(
        *inputs.read_train_test_split(spark, data_dir), inputs.SUPPORT_THRESHOLD
    )


def implicit_top_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten movies per user with implicit ALS trained on binary pre-holdout feedback."""
    train = read_table(spark, data_dir, "ratings").filter(
        is_rated_before(inputs.HOLDOUT_START)
    )
    baskets = materialize(build_user_baskets(train))
    model = als.fit_implicit_als(baskets, IMPLICIT_SETTINGS)
    recommendations = scoring.top_picks(
        model.users, model.movies, baskets, k=10, keep_zeros=True
    )
    return recommendations.withColumn("score", ranking_score("prediction")).drop(
        "prediction"
    )


def observed_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on observed training ratings only, then predict the holdout ratings."""
    (train, test), store = inputs.read_train_test_split(
        spark, data_dir
    ), inputs.create_store(spark, "model")
    models.save_observed_model(store, observed.fit_observed(train))
    return models.load_observed_model(store).predict(test)


def blended_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout ratings with a movie-mean baseline and a blended prediction.

    The blend combines mean, neighbor and factor predictions.
    """
    train, test = inputs.read_train_test_split(spark, data_dir)
    store = inputs.create_store(spark, "blend")
    models.save_blend(store, blending.fit_blend(train))
    blend = models.load_blend(store)
    movie_means = Lookup.of(
        train.groupBy("movie_id").agg(avg("rating").alias("movie_mean"))
    )
    baseline = coalesce("movie_mean", lit(blend.scale.mean)).alias("baseline")
    predictions = movie_means.attach(blend.predict(test), ["movie_id"], "left")
    return predictions.select(*RATING_KEYS, "rating", baseline, "prediction")


def model_to_rows(model: als.FactorModel) -> DataFrame:
    """Convert a model's user and movie factors to ``side, id, k, value`` rows."""
    return union_factor_tables(model.users, model.movies.table)


def union_factor_tables(user_factors: DataFrame, movie_factors: DataFrame) -> DataFrame:
    """Union user and movie factors and explode them into ``side, id, k, value`` rows."""
    user_rows = user_factors.selectExpr("'user' AS side", "user_id AS id", "factors")
    return _explode_factors(
        user_rows.union(movie_factors.selectExpr("'movie'", "movie_id", "factors"))
    )


def _explode_factors(factors: DataFrame) -> DataFrame:
    exploded = factors.select("*", posexplode("factors").alias("k", "value"))
    return exploded.withColumn("k", col("k").cast("long")).drop("factors")


def _read_supplied_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "user_vectors"), read_table(
        spark, data_dir, "movie_vectors"
    )
