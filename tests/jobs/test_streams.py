"""Tests for streaming jobs with late data, duplicate rows and mid-batch failures."""

from collections import Counter
from datetime import date
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from tastemill.functions.minhash import COMPACT_FAMILY
from tastemill.operators.factors.als import AlsSettings, fit_als
from tastemill.operators.mining.itemsets import SupportThreshold
from tastemill.plans.mining import store_rules
from tastemill.plans.models import load_model, save_model
from tastemill.streaming import factors, lookalikes, picks, ratings, serving, supports
from tastemill.streaming.backfill import backfill, assign_batches
from tastemill.streaming.sink import STATE_STORE_CONFIG, start_stream
from tests import brute_force
from tests.helpers import (
    assert_close,
    make_baskets_df,
    collect_factors,
    make_df,
    collect_dict,
    random_baskets,
    random_ratings,
    make_ratings_df,
    collect_tuples,
)
from tests.jobs.feeds import make_changes_df

RATINGS = random_ratings(6, n_users=25, n_movies=12)
REQUEST_SCHEMA = "request_id long, user_id long, movie_id long"


@pytest.fixture
def deliver(spark, store, tmp_path, failing_commit):
    """Run a job after each batch arrives. The second batch fails once, after writing its data."""

    def run(start_job, batches):
        input_dir = str(tmp_path / "inbox")
        for batch_index, batch_df in enumerate(batches):
            batch_df.coalesce(1).write.mode("append").parquet(input_dir)
            stream_df = spark.readStream.schema(batch_df.schema).parquet(input_dir)
            if batch_index == 1:
                with failing_commit():
                    start_job(stream_df, store).awaitTermination()
            start_job(stream_df, store).awaitTermination()
        store.reload()

    return run


@pytest.fixture
def deliver_in_one_run(spark, store, tmp_path):
    """Write all batches up front, then process them in a single run, one per trigger."""

    def run(start_job, batches):
        input_dir = str(tmp_path / "inbox")
        for batch_df in batches:
            batch_df.coalesce(1).write.mode("append").parquet(input_dir)
        stream_df = (
            spark.readStream.schema(batch_df.schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(input_dir)
        )
        query = start_job(stream_df, store)
        query.awaitTermination()
        return query.lastProgress

    return run


@pytest.fixture
def trained(spark, store):
    ratings_df = store.replace("ratings", make_ratings_df(spark, RATINGS))
    save_model(store, fit_als(ratings_df, AlsSettings(rank=2), iterations=2))
    return brute_force.DenseAlsModel(RATINGS, rank=2, iterations=2)


def make_overlapping_batches(spark):
    pairs = sorted(RATINGS, key=lambda pair: (pair[0] * 7 + pair[1] * 3) % 11)
    batches = (pairs[:40], pairs[30:90], pairs[90:] + pairs[:10])
    return [make_ratings_df(spark, dict.fromkeys(batch, 1)) for batch in batches]


def test_stale_change_does_not_restore_deleted_rating(spark, store, deliver):
    batches = [
        [(5, 1, 1, "x", 9), (6, 1, 2, 1.0, 3)],
        [(7, 1, 1, 4.0, 8), (8, 1, 2, 2.0, 3)],
    ]
    deliver(
        ratings.track_latest_changes,
        [make_changes_df(spark, b) for b in [*batches, batches[0]]],
    )
    latest_df = store.read("latest_changes").drop("changed_at")
    assert collect_tuples(latest_df) == [(1, 1, 5, True, None), (1, 2, 8, False, 2.0)]
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_CONFIG)


def test_batch_replayed_after_commit_is_applied_once(store, tmp_path):
    # The last line of each file is intentionally malformed.
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("userId,movieId,rating\n1,1,4\n\n1,x,1")
    ratings.watch_csv_folder(str(input_dir), store).awaitTermination()
    for commit_file in (tmp_path / "store" / "stream" / "commits").iterdir():
        commit_file.unlink()
    (input_dir / "b.csv").write_text("1,1,2\n1,2,3\n1,1,x")
    query = ratings.watch_csv_folder(str(input_dir), store, every="1 second")
    query.processAllAvailable()
    query.stop()
    assert store.version == 2
    assert collect_tuples(store.read("ratings")) == [(1, 1, 4.0, 2), (1, 2, 3.0, 1)]
    quarantine_df = store.read("quarantine").drop("file_name")
    assert collect_tuples(quarantine_df) == [
        ("1,1,x", "bad_rating", 1),
        ("1,x,1", "bad_movie", 1),
    ]


def test_late_ratings_are_counted_by_event_time_week(spark, store, deliver):
    first = [(1, 1, 7, 1.0, 5), (2, 1, 7, 1.0, 6), (3, 3, 8, None, 5)]
    second = [(4, 2, 7, 1.0, 1), (5, 1, 7, 2.0, 12), (6, 2, 7, "x", 6), first[0]]
    deliver(
        supports.track_weekly_supports,
        [make_changes_df(spark, b) for b in (first, second)],
    )
    frequent_df = supports.get_weekly_frequent_movies(store, SupportThreshold(2))
    assert collect_tuples(frequent_df) == [(date(2024, 12, 30), 7, 2, 3)]


@pytest.mark.parametrize("head_start, n_recounts", [(0, 3), (0.5, 2)])
def test_pair_supports_are_backfilled_for_newly_frequent_movies(
    spark, store, deliver, monkeypatch, head_start, n_recounts
):
    monkeypatch.setattr(supports, "ADDENDS_PER_PAIR", 1)
    threshold = SupportThreshold(4)
    job = partial(supports.track_pair_supports, rule=threshold, head_start=head_start)
    deliver(job, make_overlapping_batches(spark))
    itemsets = brute_force.mine_itemsets(
        brute_force.build_baskets(RATINGS), 4, max_size=2
    )
    expected = {
        itemset: support for itemset, support in itemsets.items() if len(itemset) == 2
    }
    assert (
        store.read("movies").select("tracked_since").dropna().distinct().count()
        == n_recounts
    )
    assert (
        collect_dict(supports.get_current_frequent_pairs(store, threshold), 2)
        == expected
    )


def test_signatures_update_as_baskets_grow(spark, store, deliver):
    deliver(lookalikes.track_signatures, make_overlapping_batches(spark))
    assert collect_dict(store.read("signatures").drop("buckets")) == {
        user: tuple(brute_force.signature(movies, COMPACT_FAMILY))
        for user, movies in brute_force.build_baskets(RATINGS).items()
    }


def test_redelivered_rating_produces_one_suggestion(spark, store, deliver):
    baskets = {1: {1, 2, 3}, 2: {1, 2, 3}, 3: {1}, 4: {1}, 5: {2}, 6: {2}}
    store_rules(store, make_baskets_df(spark, baskets), SupportThreshold(2))
    first = [(1, 3, 2, 1.0, 1), (2, 9, 1, 1.0, 1), (3, 1, 3, 1.0, 1)]
    second = [first[0], (4, 9, 3, None, 1), (5, 4, 2, "x", 1)]
    deliver(
        serving.suggest_next_movies,
        [make_changes_df(spark, b) for b in (first, second)],
    )
    assert collect_tuples(store.read("suggestions")) == [(1, 3, 3, 1.0), (4, 9, 1, 1.0)]


def test_redelivered_request_produces_one_response(spark, store, deliver, trained):
    (unrated, score), rated = trained.predictions().popitem(), max(
        RATINGS, key=RATINGS.get
    )
    batches = [[(1, *unrated), (2, None, 0)], [(1, *unrated), (3, *rated), (3, *rated)]]
    deliver(
        serving.answer_requests,
        [make_df(spark, batch, REQUEST_SCHEMA) for batch in batches],
    )
    expected = [
        (1, "scored", pytest.approx(score)),
        (2, "unknown", None),
        (3, "rated", None),
    ]
    assert collect_tuples(store.read("answers")) == expected


@pytest.mark.parametrize("feeding", ["deliver", "deliver_in_one_run"])
def test_online_learning_matches_dense_als_half_steps(
    spark, store, trained, request, feeding
):
    deliver = request.getfixturevalue(feeding)
    deletes = [
        (100 + n, *pair, "x", 5) for n, pair in enumerate(RATINGS) if pair[0] == 2
    ]
    first = [
        (1, 0, 0, 1.5, 5),
        (2, 90, 1, 4.0, 5),
        (3, 91, 77, 4.0, 5),
        (4, 1, 78, 2.0, 5),
    ]
    second = [(5, 90, 77, 5.0, 6), (6, 1, 78, "x", 6), *deletes]
    deliver(
        factors.learn_from_changes, [make_changes_df(spark, b) for b in (first, second)]
    )

    current_ratings, model = dict(RATINGS), trained
    for batch in (first, second):
        current_ratings |= {
            (user, movie): rating for _, user, movie, rating, _ in batch
        }
        current_ratings = {
            pair: rating for pair, rating in current_ratings.items() if rating != "x"
        }
        user_factors = dict(zip(model.users, model.p))
        for _, user, *_ in batch:
            user_ratings = np.array(
                [current_ratings.get((user, movie), 0.0) for movie in model.movies]
            )
            user_factors[user] = brute_force.solve_ridge(model.q, user_ratings)
        model = brute_force.DenseAlsModel(
            current_ratings, rank=2, iterations=0, init=user_factors
        )
        model.q = brute_force.solve_ridge(model.p, model.r)
    assert collect_dict(store.read("ratings"), 2) == current_ratings
    assert_close(collect_factors(load_model(store)), model.components())


def test_redelivered_and_stale_changes_leave_factors_unchanged(
    spark, store, deliver, trained
):
    first = [(1, 0, 0, 1.5, 5), (2, 90, 1, 4.0, 5), (3, *max(RATINGS), "x", 5)]
    deliver(factors.learn_from_changes, [make_changes_df(spark, first)])
    factors_before = collect_factors(load_model(store))
    stale = [(4, 0, 0, 5.0, 2), (5, 77, 77, "x", 9)]
    deliver(
        factors.learn_from_changes, [make_changes_df(spark, b) for b in (first, stale)]
    )
    assert collect_factors(load_model(store)) == factors_before


def test_requests_use_latest_neighbors(spark, store, deliver):
    initial_ratings = {
        (1, 1): 1,
        (1, 101): 1,
        (2, 1): 2,
        (2, 101): 2,
        (2, 201): 4,
        (3, 1): 3,
        (3, 301): 5,
    }
    store.replace("ratings", make_ratings_df(spark, initial_ratings))
    store.replace("neighbors", make_df(spark, [(1, 2)], "user_id long, other_id long"))
    batches = [
        [(1, 1, 201), (2, 1, 301)],
        [(1, 1, 201), (3, 1, 1), (4, 9, 1), (5, 1, None)],
    ]
    deliver(
        serving.answer_from_neighbors,
        [make_df(spark, batch, REQUEST_SCHEMA) for batch in batches],
    )

    store.replace("ratings", store.read("ratings").filter("user_id != 2"))
    store.upsert(
        "neighbors",
        make_df(spark, [(1, 3)], "user_id long, other_id long"),
        ["user_id"],
    )
    new_requests_df = make_df(
        spark, [(6, 1, 201), (7, 1, 301), (8, 2, 1)], REQUEST_SCHEMA
    )
    deliver(serving.answer_from_neighbors, [new_requests_df])
    assert collect_tuples(store.read("answers").dropna()) == [
        (1, "scored", 4, 1),
        (7, "scored", 5, 1),
    ]
    statuses = "scored no_votes rated unknown unknown no_votes scored unknown".split()
    assert collect_tuples(store.read("answers")["request_id", "status"]) == list(
        enumerate(statuses, 1)
    )


def test_recommendations_update_after_changes_and_retraining(
    spark, store, deliver, trained
):
    def assert_recommendations(model):
        scores = model.predictions()
        actual_df = picks.read_recommendations(store)
        assert collect_dict(
            actual_df.drop("prediction"), 2
        ) == brute_force.top_k_per_group(scores, 3)

    # User 0 rates their top recommendation, 90 is new, 91 rates an unknown movie, 2 deletes all ratings.
    top_movie = brute_force.top_k_per_group(trained.predictions(), 1)[0, 1]
    first = [(1, 0, top_movie, 1.5, 5), (2, 90, 1, 4.0, 5), (3, 91, 77, 4.0, 5)]
    deletes = [
        (100 + n, *pair, "x", 5) for n, pair in enumerate(RATINGS) if pair[0] == 2
    ]
    second = [first[0], (4, 90, 1, "x", 2), (5, 90, 3, 2.0, 6), *deletes]
    job = partial(picks.track_top_picks, k=3)
    deliver(job, [make_changes_df(spark, batch) for batch in (first, second)])
    current_ratings = {pair: rating for pair, rating in RATINGS.items() if pair[0] != 2}
    current_ratings |= {(0, top_movie): 1.5, (90, 1): 4.0, (90, 3): 2.0, (91, 77): 4.0}
    assert collect_dict(store.read("ratings"), 2) == current_ratings
    assert_recommendations(trained.folded_in(current_ratings))

    save_model(store, fit_als(store.read("ratings"), AlsSettings(rank=3), iterations=1))
    deliver(job, [make_changes_df(spark, first)])
    assert_recommendations(
        brute_force.DenseAlsModel(current_ratings, rank=3, iterations=1)
    )


@pytest.mark.parametrize(
    "job", ["pairs", "suggestions", "answers", "votes", "picks", "learning"]
)
def test_batch_reads_history_only_for_its_users(spark, store, deliver_in_one_run, job):
    baskets = random_baskets(0, 10_000, range(300), 4)
    threshold = SupportThreshold(200)
    history_df = make_ratings_df(
        spark, {(user, m): 3 for user in baskets for m in baskets[user]}
    )
    events = [(user, user, user // 20 % 300) for user in range(0, 10_000, 20)]
    changes_df = make_changes_df(spark, [(*event, 1.5, 1) for event in events])
    start_job, batch_df = {
        "pairs": (
            partial(supports.track_pair_supports, rule=threshold),
            changes_df[history_df.columns],
        ),
        "suggestions": (serving.suggest_next_movies, changes_df),
        "answers": (serving.answer_requests, make_df(spark, events, REQUEST_SCHEMA)),
        "votes": (
            serving.answer_from_neighbors,
            make_df(spark, events, REQUEST_SCHEMA),
        ),
        "picks": (picks.track_top_picks, changes_df),
        "learning": (factors.learn_from_changes, changes_df),
    }[job]
    if job == "suggestions":
        store_rules(store, make_baskets_df(spark, baskets), threshold)
    elif job == "votes":
        store.replace("ratings", history_df)
        store.replace(
            "neighbors", spark.range(10_000).selectExpr("id user_id", "id % 7 other_id")
        )
    elif job != "pairs":
        save_model(store, fit_als(store.replace("ratings", history_df), iterations=1))
    deliver_in_one_run(start_job, [history_df if job == "pairs" else batch_df.limit(0)])

    # Corrupt the history files so that any later attempt to read them fails.
    tables = ("baskets", "ratings", "user_factors", "neighbors", "picks")
    for prefix in (*(f"data/{table}-" for table in tables), "user_records/"):
        for file in Path(store.path).glob(f"{prefix}*/*.parquet"):
            file.write_bytes(b"emptied")
    version = store.version
    progress = deliver_in_one_run(start_job, [batch_df])
    assert store.version == version + 1
    assert max(state.numRowsTotal for state in progress.stateOperators) >= len(baskets)
    assert (
        max(state.numRowsUpdated for state in progress.stateOperators)
        == len(events)
        == 500
    )


def test_requests_use_latest_saved_model(
    spark, store, deliver_in_one_run, trained, failing_commit
):
    deleted_user = trained.users[0]
    remaining = {
        pair: rating for pair, rating in RATINGS.items() if pair[0] != deleted_user
    }
    unrated, score = (
        brute_force.DenseAlsModel(remaining, rank=3, iterations=1)
        .predictions()
        .popitem()
    )
    first, second = ([(n, *unrated), (n + 1, deleted_user, 0)] for n in (1, 3))
    deliver_in_one_run(serving.answer_requests, [make_df(spark, first, REQUEST_SCHEMA)])
    with failing_commit():
        deliver_in_one_run(
            serving.answer_requests, [make_df(spark, second, REQUEST_SCHEMA)]
        )

    ratings_df = store.replace("ratings", make_ratings_df(spark, remaining))
    save_model(store, fit_als(ratings_df, AlsSettings(rank=3), iterations=1))
    third = [(5, *unrated), (6, deleted_user, 0)]
    deliver_in_one_run(serving.answer_requests, [make_df(spark, third, REQUEST_SCHEMA)])
    new_responses = [
        response[1:] for response in collect_tuples(store.read("answers"))[2:]
    ]
    assert new_responses == [("scored", pytest.approx(score)), ("unknown", None)] * 2


def test_backfill_assigns_duplicate_rows_to_different_batches(spark, store):
    rows = [(1, "a")] * 3 + [(None, "b")] * 2 + [(2, None)]
    batches = []

    def start_job(stream_df):
        return start_stream(
            stream_df, store, lambda batch_df: batches.append(collect_tuples(batch_df))
        )

    backfill(make_df(spark, rows, "key long, value string"), start_job)
    assert Counter(sum(batches, [])) == Counter(rows)
    assert all(len(set(batch)) == len(batch) for batch in batches)


def test_backfill_distributes_hot_row_across_batches_and_partitions(spark, monkeypatch):
    monkeypatch.setattr("tastemill.streaming.backfill.PARTITIONS_PER_COUNT", 2)
    monkeypatch.setattr("tastemill.streaming.backfill.COPIES_PER_LOT", 7)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assigned_df = assign_batches(
        session.range(0, 2400, 1, 40).selectExpr("7L AS key"), 3
    )
    rows = assigned_df.selectExpr(
        "row.key", "delivery", "spark_partition_id() AS task"
    ).collect()
    assert Counter(row[:2] for row in rows) == {
        (7, batch_id): 800 for batch_id in range(3)
    }
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3


def test_online_learning_continues_from_retrained_model(spark, store, deliver, trained):
    deliver(factors.learn_from_changes, [make_changes_df(spark, [(1, 0, 0, 1.5, 5)])])
    save_model(
        store, fit_als(store.read("ratings"), AlsSettings(rank=2, seed=7), iterations=1)
    )
    deliver(factors.learn_from_changes, [make_changes_df(spark, [(2, 1, 1, 2.5, 6)])])

    model = load_model(store)
    current_ratings = collect_dict(store.read("ratings"), 2)
    dense_model = brute_force.DenseAlsModel(
        current_ratings, rank=2, iterations=0, init=collect_dict(model.users)
    )
    dense_model.q = brute_force.solve_ridge(dense_model.p, dense_model.r)
    assert_close(collect_factors(model), dense_model.components())
