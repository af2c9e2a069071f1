"""Exactly-once streaming sink that writes micro-batches to a ``TableStore``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tastemill.operators.joins import get_parallelism
from tastemill.session import default_settings
from tastemill.sources.store import TableStore

# These jobs have no watermark, so state grows with the number of keys. Store it on disk in RocksDB.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    updates: DataFrame,
    store: TableStore,
    write_batch: Callable[[DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch's updated rows to ``write_batch``.

    Writes to ``store`` are committed atomically with the batch ID, so replaying a batch after a
    failure is idempotent. The streaming checkpoint is saved under the store's directory.
    ``every`` is a trigger interval such as ``"1 minute"``. If omitted, the query processes all
    available data and stops.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get("batch", -1):
            # Force evaluation: Spark only commits a batch's state when its rows are computed.
            batch.write.format("noop").mode("append").save()
            return
        with store.transaction(batch=batch_id):
            write_batch(batch)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    partition_config = {
        "spark.sql.shuffle.partitions": str(get_parallelism(updates.sparkSession))
    }
    with default_settings(updates.sparkSession, STATE_STORE_CONFIG | partition_config):
        return writer.option("checkpointLocation", f"{store.path}/stream").start()


def start_upserts(
    updates: DataFrame,
    store: TableStore,
    table: str,
    keys: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into ``table``, writing only each batch's updated rows."""
    store.declare(table, updates.schema)
    return start_stream(
        updates, store, lambda batch: store.upsert(table, batch, keys), every
    )
