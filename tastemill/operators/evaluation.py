"""Evaluate recommenders on a temporal holdout, using the train/test split from ``split_ratings``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from tastemill.functions.numbers import ranking_score, total
from tastemill.functions.vectors import dot
from tastemill.operators.catalogue import movie_supports, recommend_popular
from tastemill.operators.factors.algebra import join_factors
from tastemill.operators.factors.als import (
    DEFAULT_ITERATIONS,
    AlsSettings,
    AlsTrainer,
    fit_als,
)
from tastemill.operators.factors.scoring import top_picks
from tastemill.operators.mining.itemsets import SupportThreshold, mine_frequent_itemsets
from tastemill.operators.mining.rules import (
    generate_association_rules,
    recommend_from_rules,
)
from tastemill.operators.ranking import top_k
from tastemill.operators.ratings import RATING_KEYS, get_distinct_ids
from tastemill.operators.similarity.predictions import (
    NeighborIndex,
    join_neighbor_ratings,
)
from tastemill.sources.scratch import materialize


def neighbor_errors(
    train: DataFrame, test: DataFrame, neighbor_counts: Sequence[int]
) -> DataFrame:
    """Return ``k, n_test, n_predicted, mae, rmse`` per neighbour count, using one k-NN search."""
    neighbors = NeighborIndex(train).neighbors(
        max(neighbor_counts), get_distinct_ids(test, "user_id")
    )
    errors = (
        join_neighbor_ratings(test, neighbors, train)
        .groupBy(*RATING_KEYS, "rating")
        .agg(*(_prediction_error(k).alias(f"error_{k}") for k in neighbor_counts))
    )
    n_test = test.count()
    metrics = [
        struct(
            lit(k).cast("long").alias("k"),
            lit(n_test).cast("long").alias("n_test"),
            count(f"error_{k}").alias("n_predicted"),
            avg(F.abs(f"error_{k}")).alias("mae"),
            sqrt(avg(F.pow(f"error_{k}", 2))).alias("rmse"),
        )
        for k in neighbor_counts
    ]
    return _aggregate_metrics(errors, metrics)


def factor_errors(
    train: DataFrame,
    test: DataFrame,
    grid: Sequence[AlsSettings],
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Return ``rank, reg, train_rmse, test_rmse`` for each model in ``grid``, trained together.

    Test RMSE covers every cell without a training rating, treating missing test ratings as 0.
    """
    trainer = AlsTrainer(train, grid)
    for _ in range(iterations):
        trainer.step()
    observed = train.selectExpr("*", "false AS is_test").union(
        test.selectExpr("*", "true")
    )
    scores = (
        dot("user_factors", "movie_factors", settings.rank, dims.start).alias(
            f"score_{model_idx}"
        )
        for model_idx, (settings, dims) in enumerate(zip(grid, trainer.components))
    )
    scored = join_factors(observed, *trainer.factors()).select(
        "is_test", "rating", *scores
    )
    n_cells = float(trainer.n_users * trainer.n_movies)
    n_test_cells = n_cells - count_if(~col("is_test"))

    def build_metrics(model_idx: int, settings: AlsSettings) -> Column:
        # Start by treating every cell as a test cell rated 0, then correct for the observed cells.
        score_col = f"score_{model_idx}"
        correction = expr(
            f"if(is_test, pow(rating - {score_col}, 2), 0) - pow({score_col}, 2)"
        )
        test_sse = greatest(
            trainer.squared_scores(model_idx) + total(correction), lit(0.0)
        )
        train_rmse = trainer.progress(model_idx).rmse if n_cells else None
        return struct(
            lit(settings.rank).cast("long").alias("rank"),
            lit(settings.reg).alias("reg"),
            lit(train_rmse).cast("double").alias("train_rmse"),
            sqrt(try_divide(test_sse, n_test_cells)).alias("test_rmse"),
        )

    return _aggregate_metrics(
        scored, [build_metrics(i, settings) for i, settings in enumerate(grid)]
    )


def compare_recommenders(
    train: DataFrame, test: DataFrame, support: SupportThreshold, k: int = 10
) -> DataFrame:
    """Run ``evaluate_recommendations`` on the top ``k`` by popularity, rules, k-NN and ALS."""
    neighbor_index = NeighborIndex(train)
    baskets = neighbor_index.baskets
    eval_baskets = materialize(
        baskets.join(get_distinct_ids(test, "user_id"), "user_id", "semi")
    )
    rules = generate_association_rules(
        mine_frequent_itemsets(baskets, support.threshold(baskets.count()))
    )
    model = fit_als(train)
    predictions = neighbor_index.predictions(users=eval_baskets, top=k)
    prediction_order = [ranking_score("prediction").desc(), "movie_id"]
    recommendations = {
        "popular": recommend_popular(eval_baskets, movie_supports(baskets), k),
        "rules": recommend_from_rules(
            eval_baskets, rules.withColumn("confidence", ranking_score("confidence")), k
        ),
        "neighbors": top_k(predictions, ["user_id"], prediction_order, k),
        "als": top_picks(
            model.users.join(eval_baskets, "user_id", "semi"),
            model.movies,
            eval_baskets,
            k,
        ),
    }
    return evaluate_recommendations(
        recommendations, test.join(eval_baskets, "user_id", "semi")
    )


def evaluate_recommendations(
    recommendations: Mapping[str, DataFrame], test: DataFrame
) -> DataFrame:
    """Return ``method, n_users, n_listed, hit_rate, recall`` for the test users' recommendations.

    Hit rate is the fraction of users with at least one test pair among their recommendations.
    Recall is the fraction of test pairs that were recommended.
    """
    n_users, n_test = test.agg(count_distinct("user_id"), count("*")).collect()[0]
    combined = reduce(
        DataFrame.union,
        (
            df.select(lit(method).alias("method"), *RATING_KEYS)
            for method, df in recommendations.items()
        ),
    )
    per_user = (
        combined.join(
            test.selectExpr(*RATING_KEYS, "true AS is_hit"), RATING_KEYS, "left"
        )
        .groupBy("method", "user_id")
        .agg(count("*").alias("n_listed"), count("is_hit").alias("n_hits"))
    )
    metrics = []
    for method in recommendations:
        is_method = col("method") == method
        n_hit_users = count_if(is_method & (col("n_hits") > 0))
        metrics.append(
            struct(
                lit(method).alias("method"),
                lit(n_users).cast("long").alias("n_users"),
                total(when(is_method, col("n_listed"))).alias("n_listed"),
                try_divide(n_hit_users, lit(n_users)).alias("hit_rate"),
                try_divide(total(when(is_method, col("n_hits"))), lit(n_test)).alias(
                    "recall"
                ),
            )
        )
    return _aggregate_metrics(per_user, metrics)


def _prediction_error(k: int) -> Column:
    neighbor_rating = when(col("rank") <= k, col("vote"))
    return when(F.sum(neighbor_rating) != 0, avg(neighbor_rating) - col("rating"))


def _aggregate_metrics(df: DataFrame, metrics: Sequence[Column]) -> DataFrame:
    """Compute one row per struct of aggregates in a single pass, even if ``df`` is empty."""
    return df.agg(array(*metrics).alias("lines")).select(inline("lines"))
