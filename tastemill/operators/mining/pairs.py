"""Basket co-occurrence counts for movie pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    expr,
    get,
    pmod,
    shiftright,
    size,
    transform,
)

from tastemill.functions.kernels.batches import flatten, to_matrix, to_vectors
from tastemill.functions.kernels.sets import add_pair_counts
from tastemill.functions.numbers import array_literal, total
from tastemill.operators.joins import Lookup, repartition_for_compute
from tastemill.operators.mining.itemsets import (
    STRIP_MOVIES,
    find_frequent_movies,
    trim_baskets,
    ceil_support,
)
from tastemill.sources.scratch import materialize

# Allocate enough hash buckets to keep the mean count below the support threshold by this factor.
BUCKET_HEADROOM = 4

# Bucket counts are aggregated in pages. The page limit caps per-task counters and the bitmap (512 KiB).
_PAGE_BUCKETS, _MAX_PAGES = 1024, 4096


def pair_supports(baskets: DataFrame, n_leading: Column | None = None) -> DataFrame:
    """Return ``movie_a, movie_b, support`` with ``movie_a < movie_b``, weighted by ``copies``.

    Counts are aggregated map-side, so each task emits at most one row per distinct pair. With
    ``n_leading``, a basket contributes only pairs that include one of its first ``n_leading`` movies.
    """
    return sum_votes(
        _explode_pairs(
            _strips(baskets, size("movies") if n_leading is None else n_leading)
        )
    )


def mine_frequent_pairs(baskets: DataFrame, min_support: float) -> DataFrame:
    """Return the pairs in at least ``min_support`` baskets. Only frequent movies are paired.

    The first pass counts pairs in hash buckets. A pair can only be frequent if its bucket is, so
    the second pass shuffles only pairs in frequent buckets (PCY; Park, Chen and Yu, 1995).
    """
    min_support = ceil_support(min_support)
    trimmed = trim_baskets(
        baskets, Lookup.of(find_frequent_movies(baskets, min_support))
    )
    chunks = materialize(_strips(trimmed, size("movies")))
    candidates = _explode_pairs(chunks).filter(_in_frequent_bucket(chunks, min_support))
    return sum_votes(candidates).filter(col("support") >= min_support)


def sum_votes(votes: DataFrame) -> DataFrame:
    """Sum ``copies`` into ``support`` for each ``movie_a, movie_b`` pair."""
    return votes.groupBy("movie_a", "movie_b").agg(F.sum("copies").alias("support"))


def _strips(baskets: DataFrame, n_leading: Column) -> DataFrame:
    """Split baskets into chunks and distribute them across tasks.

    Each chunk pairs the first ``width`` movies of the basket suffix ``rest`` with later movies.
    """
    chunks = (
        baskets.withColumn("n_leading", n_leading)
        .filter("n_leading > 0")
        .withColumn(
            "start", expr(f"explode(sequence(0, n_leading - 1, {STRIP_MOVIES}))")
        )
        .selectExpr(
            "user_id",
            "start",
            "copies",
            "slice(movies, start + 1, size(movies)) AS rest",
            f"least(n_leading - start, {STRIP_MOVIES}) AS width",
        )
    )
    return repartition_for_compute(chunks, "user_id", "start")


def _explode_pairs(chunks: DataFrame) -> DataFrame:
    return (
        chunks.selectExpr(
            "copies", "rest", "posexplode(slice(rest, 1, width)) AS (position, one)"
        )
        .selectExpr(
            "copies", "one", "explode(slice(rest, position + 2, size(rest))) AS two"
        )
        .selectExpr(
            "least(one, two) AS movie_a", "greatest(one, two) AS movie_b", "copies"
        )
    )


def _in_frequent_bucket(chunks: DataFrame, min_support: int) -> Column:
    """Build a predicate for pairs whose hash bucket count meets ``min_support``.

    A pair's bucket is the sum of its movie hashes, modulo the number of buckets.
    """
    pairs_per_chunk = expr("copies * width * (size(rest) - (width + 1) / 2)")
    n_pairs = chunks.agg(total(pairs_per_chunk)).first()[0]
    n_pages = min(
        int(BUCKET_HEADROOM * n_pairs / min_support / _PAGE_BUCKETS) + 1, _MAX_PAGES
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_pages, _PAGE_BUCKETS), np.int64)
        for batch in batches:
            add_pair_counts(counts.ravel(), *batch.columns)
        yield pa.record_batch(
            {"page": np.arange(n_pages), "counts": to_vectors(counts)}
        )

    def build_page_bitmap(page: pa.Table) -> pa.Table:
        bits = np.packbits(
            to_matrix(page["counts"]).sum(axis=0) >= min_support, bitorder="little"
        )
        return pa.table(
            {"page": page["page"][:1], "words": to_vectors(bits.view("<i8")[None])}
        )

    hashed = chunks.select(
        transform("rest", lambda movie: F.hash(movie)), "width", "copies"
    )
    pages = hashed.mapInArrow(count_partition, "page long, counts array<long>").groupBy(
        "page"
    )
    page_bitmaps = (
        pages.applyInArrow(build_page_bitmap, "page long, words array<long>")
        .toArrow()
        .sort_by("page")
    )
    bitmap = array_literal(flatten(page_bitmaps["words"])[0].tolist(), "array<long>")
    bucket = pmod(
        F.hash("movie_a").cast("long") + F.hash("movie_b"), n_pages * _PAGE_BUCKETS
    )
    return bit_get(get(bitmap, shiftright(bucket, 6).cast("int")), bucket % 64) == 1
