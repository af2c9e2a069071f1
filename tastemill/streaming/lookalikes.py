"""Incremental updates to the user LSH index from a ratings stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tastemill.functions.minhash import DEFAULT_BANDING, Banding
from tastemill.operators.ratings import has_ids
from tastemill.sources.store import TableStore
from tastemill.streaming.sink import start_upserts


def track_signatures(
    ratings: DataFrame,
    store: TableStore,
    banding: Banding = DEFAULT_BANDING,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts ``user_id, signature, buckets`` into the ``signatures`` table.

    A MinHash signature is an array of running minima, so per-user state has a fixed size. Each
    user has a single row, so overwriting it also removes their stale bucket assignments.
    """
    signatures = (
        ratings.filter(has_ids())
        .withColumn("residue", banding.family.residue("movie_id"))
        .groupBy("user_id")
        .agg(banding.family.group_signature("residue").alias("signature"))
        .withColumn("buckets", banding.buckets("signature"))
    )
    return start_upserts(signatures, store, "signatures", ["user_id"], every)
