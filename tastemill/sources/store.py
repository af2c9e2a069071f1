"""A Parquet table store with atomic multi-table commits."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from tastemill.sources.files import list_names, write_text_atomically, read_text

# Number of same-generation appends or upserts compacted into one part of the next generation. A
# table's part count grows logarithmically with its writes, and ``replace`` output is never rewritten.
PARTS_PER_MERGE = 8


class TableStore:
    """A directory of named tables, with metadata (``notes``) such as parameters or job progress.

    Every write creates a new part directory under ``data/``. An instance sees its own writes
    immediately; other readers see them after ``commit`` publishes a manifest of the current parts.
    A job that stops before committing leaves the tables unchanged. Only one writer at a time is
    supported. Files are never deleted: ``unused_paths`` lists what a retention job may remove.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.reload()

    def reload(self) -> None:
        """Load the latest commit, discarding this instance's uncommitted writes."""
        commits_dir = f"{self.path}/commits"
        commits = [
            name
            for name in list_names(self.spark, commits_dir)
            if name.endswith(".json")
        ]
        manifest = (
            json.loads(read_text(self.spark, f"{commits_dir}/{commits[-1]}"))
            if commits
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of the table. Later writes do not change the returned DataFrame."""
        if name not in self:
            raise KeyError(f"{self.path} has no table {name!r}")
        table = self._tables[name]
        schema = StructType.fromJson(table["schema"])
        keys = table["keys"]
        base_df = self._scan(table["parts"], schema)
        if not table["upserts"]:
            return base_df
        upsert_schema = schema.add("_gone", "boolean").add("_turn", "integer")
        upserts = self._scan(table["upserts"], upsert_schema)
        unchanged_df = base_df.join(
            upserts, [base_df[key].eqNullSafe(upserts[key]) for key in keys], "anti"
        )
        return unchanged_df.union(
            _get_latest_by_key(upserts, keys)
            .filter("NOT _gone")
            .select(base_df.columns)
        )

    def revision(self, table_names: Sequence[str]) -> list[str]:
        """Return a revision token that changes with every write to any of the given tables."""
        tables = (self._tables[name] for name in table_names)
        return [
            part
            for table in tables
            for part in table["parts"][-1:] + table["upserts"][-1:]
        ]

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        empty_table = {
            "schema": schema.jsonValue(),
            "parts": [],
            "upserts": [],
            "keys": [],
        }
        self._tables.setdefault(name, empty_table)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return it as read back from storage."""
        part = self._write(name, df)
        self.declare(name, df.schema)
        self._tables[name].update(
            schema=df.schema.jsonValue(), parts=[part], upserts=[]
        )
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table, creating it if needed, and read back only the new rows."""
        self.declare(name, df.schema)
        if self._tables[name]["upserts"]:
            self.compact(name)
        return self._scan([self._add(name, "parts", df)], df.schema)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        delete: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` by key and delete the rows whose keys are in ``delete``.

        Keys must be unique across both DataFrames. Only the changes are written (merge-on-read).
        """
        self.declare(name, df.schema)
        self._tables[name]["keys"] = list(keys)
        changes = df.withColumn("_gone", lit(False))
        if delete is not None:
            tombstones = delete.select(*keys, lit(True).alias("_gone"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._add(name, "upserts", changes)

    def compact(self, name: str) -> None:
        """Rewrite a table, including its appends and upserts, as a single part."""
        self.replace(name, self.read(name))

    def drop(self, name: str) -> None:
        """Drop a table if it exists, without deleting its data files."""
        self._tables.pop(name, None)

    @contextmanager
    def transaction(self, **notes: Any) -> Iterator[None]:
        """Commit at the end of a ``with`` block, or roll back if it fails."""
        try:
            yield
            self.commit(**notes)
        except BaseException:
            self.reload()
            raise

    def commit(self, **notes: Any) -> None:
        """Commit pending writes and merge ``notes`` into the store's metadata."""
        version = self.version + 1
        notes = {**self.notes, **notes}
        manifest = dict(version=version, notes=notes, tables=self._tables)
        write_text_atomically(
            self.spark, f"{self.path}/commits/{version:012d}.json", json.dumps(manifest)
        )
        self.version, self.notes = version, notes

    def pin(self, **settings: Any) -> None:
        """Record a job's settings in the next commit; raise if they conflict with recorded values."""
        for name, value in settings.items():
            if self.notes.setdefault(name, value) != value:
                raise ValueError(
                    f"{self.path} was begun with {name}={self.notes[name]!r}"
                )

    def unused_paths(self) -> list[str]:
        """List orphaned data directories, such as those of overwritten tables or aborted writes."""
        referenced_parts = {
            part
            for table in self._tables.values()
            for part in table["parts"] + table["upserts"]
        }
        existing_parts = list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{part}"
            for part in existing_parts
            if part not in referenced_parts
        ]

    def _add(self, name: str, kind: str, df: DataFrame, generation: int = 0) -> str:
        """Add a part to the table's "parts" or "upserts", compacting its generation when full."""
        table = self._tables[name]
        if kind == "upserts":
            df = df.withColumn("_turn", lit(len(table[kind])))
        part = self._write(name, df, f".{generation}")
        table[kind].append(part)
        recent_parts = table[kind][-PARTS_PER_MERGE:]
        if (
            sum(recent_part.endswith(f".{generation}") for recent_part in recent_parts)
            == PARTS_PER_MERGE
        ):
            del table[kind][-PARTS_PER_MERGE:]
            merged_df = self._scan(recent_parts, df.schema)
            if kind == "upserts":
                merged_df = _get_latest_by_key(merged_df, table["keys"])
            self._add(name, kind, merged_df.hint("rebalance"), generation + 1)
        return part

    def _write(self, name: str, df: DataFrame, suffix: str = "") -> str:
        part = f"{name}-{uuid.uuid4().hex}{suffix}"
        df.write.parquet(f"{self.path}/data/{part}")
        return part

    def _scan(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        part_paths = [f"{self.path}/data/{part}" for part in parts]
        return self.spark.read.schema(schema).parquet(*part_paths)


def save_table(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a table in its own transaction and return it as read back from storage."""
    with store.transaction():
        return store.replace(name, df)


def _get_latest_by_key(upserts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        upserts.groupBy(*keys)
        .agg(max_by(struct("*"), "_turn").alias("row"))
        .select("row.*")
    )
