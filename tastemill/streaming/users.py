"""Per-user keyed state that lets a micro-batch load history for only the users it contains.

The state is a streaming aggregation by user. Spark looks up only the keys in each batch and emits
their full values. Partial aggregation combines a hot key's rows in each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tastemill.sources.files import list_names
from tastemill.sources.scratch import materialize
from tastemill.sources.store import TableStore
from tastemill.streaming.sink import start_stream

# Receives a batch's events and the state for at least every user in those events.
BatchWriter = Callable[[DataFrame, DataFrame], object]


def start_stream_with_user_state(
    events: DataFrame,
    user_state: DataFrame,
    store: TableStore,
    write_batch: BatchWriter,
    every: str | None = None,
) -> StreamingQuery:
    """Like ``start_stream``, but pass the writer ``events`` and the ``user_state`` aggregation."""
    combined = events.select(struct("*").alias("event")).unionByName(
        user_state.select(struct("*").alias("state")), allowMissingColumns=True
    )

    def split_and_write(batch: DataFrame) -> None:
        batch = materialize(batch)
        write_batch(
            *(
                batch.filter(isnotnull(name)).select(f"{name}.*")
                for name in combined.columns
            )
        )

    return start_stream(combined, store, split_and_write, every)


class UserRecords:
    """Replicate stored per-user ``tables`` into streaming state, with one record per user.

    Records are loaded through versioned staging directories that the stream reads as a file source.
    ``build_records`` takes the tables and returns records for all users. It runs on the initial
    load, and again only if another job has modified the tables. Versions that the stream has not
    ingested yet, such as during a batch replay, are read directly.
    """

    def __init__(
        self,
        store: TableStore,
        tables: Sequence[str],
        build_records: Callable[..., DataFrame],
    ) -> None:
        self._store = store
        self._tables = tables
        self._inbox = f"{store.path}/user_records"
        is_loaded = "record_schema" in store.notes
        if not is_loaded or store.notes["records_of"] != store.revision(tables):
            records = build_records(*map(store.read, tables))
            with store.transaction(record_schema=records.schema.jsonValue()):
                store.notes["waiting_editions"] = []
                store.notes["first_edition"] = self.update(records)
        self._schema = StructType.fromJson(store.notes["record_schema"]).add(
            "edition", "integer"
        )

    def update(self, records: DataFrame) -> int:
        """Upsert user records. Call after the matching table writes, in the same transaction."""
        store = self._store
        version = 1 + max(map(int, list_names(store.spark, self._inbox)), default=0)
        records.withColumn("edition", lit(version)).write.parquet(
            f"{self._inbox}/{version}"
        )
        store.notes["waiting_editions"].append(version)
        store.notes["records_of"] = store.revision(self._tables)
        return version

    def start(
        self,
        source: DataFrame,
        events: DataFrame,
        write_batch: BatchWriter,
        every: str | None,
    ) -> StreamingQuery:
        """Start a query over ``events`` derived from ``source``, which must have a ``user_id``."""
        staged_records = self._store.spark.readStream.schema(self._schema).parquet(
            f"{self._inbox}/*"
        )
        lookup_keys = source.select("user_id").dropna()
        state = _get_latest_records(
            staged_records.unionByName(lookup_keys, allowMissingColumns=True)
        )

        def write_with_records(batch: DataFrame, batch_state: DataFrame) -> None:
            write_batch(batch, self._current(batch_state))

        return start_stream_with_user_state(
            events, state, self._store, write_with_records, every
        )

    def _current(self, records: DataFrame) -> DataFrame:
        metadata = self._store.notes
        if metadata["waiting_editions"]:
            ingested_version = records.agg(F.max("edition")).first()[0] or 0
            metadata["waiting_editions"] = [
                v for v in metadata["waiting_editions"] if v > ingested_version
            ]
        if pending_paths := [
            f"{self._inbox}/{v}" for v in metadata["waiting_editions"]
        ]:
            pending_records = records.sparkSession.read.schema(self._schema).parquet(
                *pending_paths
            )
            records = _get_latest_records(records.unionByName(pending_records))
        return records.filter(col("edition") >= metadata["first_edition"]).drop(
            "edition"
        )


def _get_latest_records(records: DataFrame) -> DataFrame:
    record = struct(*records.drop("user_id").columns)
    latest = records.groupBy("user_id").agg(max_by(record, "edition").alias("record"))
    return latest.select("user_id", "record.*")
