"""Exact deduplication using content-defined chunking.

Texts are split into chunks, each distinct chunk gets an id, and a document's *recipe* is its
ordered list of chunk ids. Ids are verified against the chunk bytes, so two texts are equal if and
only if their recipes are, even when hashes collide. Documents are never shuffled. A chunk is
shuffled once for comparison, and only if its hash is duplicated; later stages shuffle only recipes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    explode,
    expr,
    isnull,
    monotonically_increasing_id,
    struct,
)

from tastemill.functions.sets import collect_in_order
from tastemill.llm.kernels.chunks import ChunkingConfig, single_spaced
from tastemill.llm.kernels.words import text_blocks
from tastemill.llm.lots import join_bucketed, bucketed_join_context, stage_bucketed
from tastemill.operators.joins import Lookup, salted_join
from tastemill.operators.ranking import with_row_number

_CHUNKED_SCHEMA = pa.schema(
    {
        "text_sha256": pa.string(),
        "hashes": pa.list_(pa.int64()),
        "contents": pa.list_(pa.binary()),
    }
)


@dataclass(frozen=True)
class ChunkStore:
    """A corpus stored as deduplicated chunks.

    ``recipes`` has ``row, doc_id, text_sha256, recipe`` per input row, uniquely keyed by ``row``.
    ``chunks`` has ``chunk_id, content`` and is evaluated lazily.
    """

    recipes: DataFrame
    chunks: DataFrame


def chunk_documents(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig(), hash_bits: int = 63
) -> ChunkStore:
    """Split each ``text`` into chunks after collapsing runs of ASCII whitespace to one space.

    Texts are never trimmed or truncated. A null text is treated as empty and gets an empty recipe.
    Duplicate rows and rows whose integer ``doc_id`` is null are preserved, other columns are
    ignored, and empty input yields an empty store. A chunk's id is its ``hash_bits``-bit hash, or
    a negative number if that hash collides.
    """
    if not 1 <= hash_bits <= 63:
        raise ValueError("hash_bits must be from 1 to 63")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"]
            for block in text_blocks(batch["text"]):
                texts = list(map(single_spaced, block))
                contents = list(chunking.cut(texts))
                hashes = [
                    [
                        xxhash.xxh3_64_intdigest(chunk) >> 64 - hash_bits
                        for chunk in chunks
                    ]
                    for chunks in contents
                ]
                digests = [hashlib.sha256(text).hexdigest() for text in texts]
                output_batch = pa.record_batch(
                    [digests, hashes, contents], schema=_CHUNKED_SCHEMA
                )
                yield output_batch.add_column(0, "doc_id", ids[: len(block)])
                ids = ids[len(block) :]

    schema = (
        "doc_id long, text_sha256 string, hashes array<long>, contents array<binary>"
    )
    chunked = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        chunk_batches, schema
    )
    return _assign_chunk_ids(
        stage_bucketed(chunked.withColumn("row", monotonically_increasing_id()))
    )


def find_duplicate_groups(store: ChunkStore) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for all rows, including duplicates.

    Exactly one row per distinct text is marked ``kept``: the one with the smallest id, with ties
    broken arbitrarily. A row with a null id is kept only if every id in its group is null.
    """
    sort_key = struct(isnull("doc_id"), "doc_id", "row")
    groups = store.recipes.groupBy("recipe").agg(
        F.min(sort_key).alias("first"), count("*").alias("n_rows")
    )
    duplicate_groups = groups.filter("n_rows > 1").selectExpr(
        "recipe", "first.doc_id AS first_id", "first.row AS first_row", "n_rows"
    )
    return (
        Lookup.of(duplicate_groups)
        .attach(store.recipes, ["recipe"], "left")
        .selectExpr(
            "doc_id",
            "coalesce(first_id, doc_id) AS keep_id",
            "coalesce(n_rows, 1) AS group_size",
            "coalesce(first_row = row, true) AS kept",
            "text_sha256",
        )
    )


def restore_texts(store: ChunkStore) -> DataFrame:
    """Reassemble each recipe's normalized text from its chunks, returning ``doc_id, text``."""
    chunk_refs = store.recipes.selectExpr(
        "row", "doc_id", "posexplode_outer(recipe) AS (at, chunk_id)"
    )
    chunks_by_doc = salted_join(chunk_refs, store.chunks, ["chunk_id"], "left").groupBy(
        "row", "doc_id"
    )
    ordered_chunks = collect_in_order("content", "at").cast("array<string>")
    return chunks_by_doc.agg(array_join(ordered_chunks, "").alias("text")).drop("row")


def find_duplicate_chunks(chunked: DataFrame) -> DataFrame:
    """Return ``hash, content`` for chunks whose hash occurs more than once.

    ``chunked`` has ``row, hashes, contents`` and is bucketed by ``lot``. Only hashes are shuffled,
    once per bucket in which they appear.
    """
    counts = (
        chunked.select("lot", explode("hashes").alias("hash"))
        .groupBy("lot", "hash")
        .count()
    )
    corpus_count = F.sum("count").over(Window.partitionBy("hash"))
    duplicate_hashes = counts.withColumn("count", corpus_count).filter("count > 1")
    return join_bucketed(
        _explode_chunks(chunked), duplicate_hashes, ["hash"], "semi"
    ).select("hash", "content")


def _explode_chunks(chunked: DataFrame) -> DataFrame:
    """Explode each document into one row per chunk position."""
    exploded = chunked.selectExpr(
        "*", "posexplode(arrays_zip(hashes, contents)) AS (at, one)"
    )
    return exploded.selectExpr(
        "lot", "row", "at", "one.hashes AS hash", "one.contents AS content"
    )


def _assign_chunk_ids(chunked: DataFrame) -> ChunkStore:
    """Use hashes as chunk ids, assigning unique negative ids to chunks whose hashes collide."""
    exploded = _explode_chunks(chunked)
    recipes = chunked.drop("contents")
    recipe = col("hashes")
    chunks = exploded.select("hash", "content").distinct()
    chunk_id = col("hash")

    collisions = _find_hash_collisions(chunked)
    if collisions.n_rows:
        colliding_chunks = collisions.attach(exploded, ["hash"], "semi")
        numbered = with_row_number(
            colliding_chunks.select("content").distinct(),
            ["content"],
            "number",
            start=1,
        )
        id_lookup = Lookup.measured(numbered)
        overrides = id_lookup.attach(colliding_chunks, ["content"]).groupBy("row")
        overrides = overrides.agg(
            expr("map_from_entries(collect_list(struct(at, -number))) AS fixes")
        )
        recipes = recipes.join(overrides, "row", "left")
        recipe = expr("transform(hashes, (hash, at) -> coalesce(fixes[at], hash))")
        chunks = id_lookup.attach(chunks, ["content"], "left")
        chunk_id = expr("coalesce(-number, hash)")
    return ChunkStore(
        recipes.select("row", "doc_id", "text_sha256", recipe.alias("recipe")),
        chunks.select(chunk_id.alias("chunk_id"), "content"),
    )


def _find_hash_collisions(chunked: DataFrame) -> Lookup:
    """Find hashes shared by different chunk contents. Each task shuffles a chunk at most once."""
    contents = find_duplicate_chunks(chunked).distinct()
    with bucketed_join_context(chunked.sparkSession):
        return Lookup.of(
            contents.groupBy("hash").count().filter("count > 1").select("hash")
        )
