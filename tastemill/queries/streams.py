"""Queries that backfill a streaming job from a table across restarts and return its stored output."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators.factors.als import fit_als
from tastemill.operators.mining.itemsets import SupportThreshold
from tastemill.operators.ratings import RATING_KEYS, build_user_baskets
from tastemill.operators.similarity.lsh import BUCKET_KEYS, explode_lsh_buckets
from tastemill.plans.lookalikes import store_index, store_neighbors
from tastemill.plans.mining import store_rules
from tastemill.plans.models import load_model, save_model
from tastemill.queries import inputs
from tastemill.queries.factors import model_to_rows
from tastemill.sources.store import TableStore
from tastemill.sources.tables import read_table
from tastemill.streaming import factors, lookalikes, picks, ratings, serving, supports
from tastemill.streaming.backfill import backfill, backfill_files

# A movie is frequent in a week if rated by at least 2 users and at least 0.5% of that week's raters.
WEEKLY_SUPPORT_THRESHOLD = SupportThreshold(2, Fraction(1, 200))


def stream_load_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load CSV files from a watched directory into the typed ratings table."""
    store = inputs.create_store(spark, "ratings")
    lines = read_table(spark, data_dir, "rating_lines")
    backfill_files(lines, lambda input_dir: ratings.watch_csv_folder(input_dir, store))
    return store.read("ratings")


def stream_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each changed rating, handling late and duplicate events."""
    store = inputs.create_store(spark, "changes")
    backfill(
        _read_rating_changes(spark, data_dir),
        lambda stream: ratings.track_latest_changes(stream, store),
    )
    return store.read("latest_changes").select(
        *RATING_KEYS, "change_id", "removed", "rating"
    )


def stream_weekly_frequent_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent movies for each week of the change feed."""
    store = inputs.create_store(spark, "weeks")
    backfill(
        _read_rating_changes(spark, data_dir),
        lambda stream: supports.track_weekly_supports(stream, store),
    )
    return supports.get_weekly_frequent_movies(store, WEEKLY_SUPPORT_THRESHOLD)


def stream_pair_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent movie pairs, with support counted incrementally from the ratings stream."""
    store = inputs.create_store(spark, "pairs")
    history = read_table(spark, data_dir, "ratings")
    backfill(
        history,
        lambda stream: supports.track_pair_supports(
            stream, store, inputs.SUPPORT_THRESHOLD
        ),
    )
    return supports.get_current_frequent_pairs(store, inputs.SUPPORT_THRESHOLD)


def stream_lsh_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten LSH buckets, updated incrementally from the ratings stream."""
    store = inputs.create_store(spark, "index")
    history = read_table(spark, data_dir, "ratings")
    backfill(history, lambda stream: lookalikes.track_signatures(stream, store))
    return explode_lsh_buckets(store.read("signatures")).select("user_id", *BUCKET_KEYS)


def stream_rule_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a next movie for each incoming rating using precomputed association rules."""
    store = inputs.create_store(spark, "rules")
    store_rules(store, inputs.baskets(spark, data_dir), inputs.SUPPORT_THRESHOLD)
    backfill(
        _read_rating_changes(spark, data_dir),
        lambda stream: serving.suggest_next_movies(stream, store),
    )
    return store.read("suggestions")


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming user-movie request with the stored factor model."""
    store = _build_trained_store(spark, data_dir)
    history = read_table(spark, data_dir, "score_requests")
    backfill(history, lambda requests: serving.answer_requests(requests, store))
    return store.read("answers")


def stream_neighbor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming user-movie request using the user's three stored neighbours."""
    store = inputs.create_store(spark, "index")
    history = read_table(spark, data_dir, "score_requests")
    store_index(
        store,
        build_user_baskets(
            store.replace("ratings", inputs.read_clean_ratings(spark, data_dir))
        ),
    )
    store_neighbors(store, k=3)
    backfill(history, lambda requests: serving.answer_from_neighbors(requests, store))
    return store.read("answers")


def stream_top_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten unrated movies by model score, updated from the change feed."""
    store = _build_trained_store(spark, data_dir)
    backfill(
        _read_rating_changes(spark, data_dir),
        lambda stream: picks.track_top_picks(stream, store, k=10),
    )
    return picks.read_recommendations(store)


def stream_online_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user and movie factors after micro-batch updates from the change feed."""
    store = _build_trained_store(spark, data_dir)
    backfill(
        _read_rating_changes(spark, data_dir),
        lambda stream: factors.learn_from_changes(stream, store),
    )
    return model_to_rows(load_model(store))


def _read_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_changes")


def _build_trained_store(spark: SparkSession, data_dir: str) -> TableStore:
    store = inputs.create_store(spark, "model")
    save_model(
        store,
        fit_als(store.replace("ratings", inputs.read_clean_ratings(spark, data_dir))),
    )
    return store
