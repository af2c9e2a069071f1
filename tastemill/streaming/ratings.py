"""Streaming jobs that incrementally update the rating tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from tastemill.operators.changes import latest_changes
from tastemill.operators.ratings import RATING_KEYS
from tastemill.sources.outputs import check_apart
from tastemill.sources.rating_csv import (
    is_readable,
    is_unreadable,
    parse_lines,
    read_lines,
)
from tastemill.sources.scratch import materialize
from tastemill.sources.store import TableStore
from tastemill.streaming.sink import start_stream, start_upserts


def watch_csv_folder(
    input_dir: str, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Ingest CSV files into ``ratings`` (max rating and ``n_lines`` per key) and ``quarantine``."""
    check_apart(store.spark, input_dir, store.path)
    quarantine_keys = ["file_name", "line"]
    # Group valid lines by user and movie, and malformed lines by file name and raw text.
    aggregated = (
        parse_lines(read_lines(store.spark.readStream, input_dir))
        .filter(is_readable() | is_unreadable())
        .withColumns(
            {name: when(is_unreadable(), col(name)) for name in quarantine_keys}
        )
        .groupBy(*RATING_KEYS, "reason", *quarantine_keys)
        .agg(F.max("rating").alias("rating"), count("*").alias("n_lines"))
    )

    def select_valid_ratings(df: DataFrame) -> DataFrame:
        return df.filter(is_readable()).select(*RATING_KEYS, "rating", "n_lines")

    def write_batch(batch: DataFrame) -> None:
        batch = materialize(batch)
        store.upsert("ratings", select_valid_ratings(batch), RATING_KEYS)
        malformed = batch.filter(is_unreadable()).select(
            *quarantine_keys, "reason", "n_lines"
        )
        store.upsert("quarantine", malformed, quarantine_keys)

    store.declare("ratings", select_valid_ratings(aggregated).schema)
    return start_stream(aggregated, store, write_batch, every)


def track_latest_changes(
    changes: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert each key's latest change into ``latest_changes``, allowing late or duplicate rows."""
    return start_upserts(
        latest_changes(changes), store, "latest_changes", RATING_KEYS, every
    )
