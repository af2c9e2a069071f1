"""Locality-sensitive hashing (LSH) index: MinHash signatures, buckets and candidate pairs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)

from tastemill.functions.kernels.bands import bucket_mates
from tastemill.functions.kernels.batches import group_starts, rebatch_by_key
from tastemill.functions.minhash import (
    COMPACT_FAMILY,
    DEFAULT_BANDING,
    Banding,
    HashFamily,
)
from tastemill.operators.joins import assign_self_join_tiles, salted_join
from tastemill.sources.scratch import materialize

BUCKET_KEYS = ["band", "bucket"]

_TILE_KEYS = [*BUCKET_KEYS, "tile"]
_BATCH_ROWS = 16_384


def with_minhash_signatures(
    baskets: DataFrame, family: HashFamily = COMPACT_FAMILY
) -> DataFrame:
    """Add each basket's MinHash ``signature``."""
    return baskets.withColumn("signature", family.signature("movies"))


def build_lsh_index(
    baskets: DataFrame, banding: Banding = DEFAULT_BANDING
) -> DataFrame:
    """Add each basket's ``buckets``, one key per band."""
    signatures = with_minhash_signatures(baskets, banding.family)
    return signatures.withColumn("buckets", banding.buckets("signature")).drop(
        "signature"
    )


def explode_lsh_buckets(index: DataFrame) -> DataFrame:
    """Explode each index row into one row per ``band`` (1-based), with that band's ``bucket``."""
    exploded = index.select("*", posexplode("buckets").alias(*BUCKET_KEYS))
    return exploded.withColumn("band", expr("band + 1L"))


def compute_bucket_sizes(index: DataFrame) -> DataFrame:
    """Return ``band, bucket, bucket_size`` for every non-empty bucket."""
    return (
        explode_lsh_buckets(index)
        .groupBy(*BUCKET_KEYS)
        .agg(count("*").alias("bucket_size"))
    )


def explode_buckets_with_sizes(index: DataFrame) -> DataFrame:
    """Explode the index by band into ``user_id, band, bucket, bucket_size``."""
    exploded = explode_lsh_buckets(index).select("user_id", *BUCKET_KEYS)
    return salted_join(exploded, compute_bucket_sizes(index), BUCKET_KEYS).select(
        *exploded.columns, "bucket_size"
    )


def count_shared_bands(bands: int) -> Column:
    """Count the bands in which ``buckets`` and ``other_buckets`` match."""
    return expr(
        " + ".join(f"bigint(buckets[{b}] = other_buckets[{b}])" for b in range(bands))
    )


def find_lsh_candidates(
    index: DataFrame, bands: int = DEFAULT_BANDING.bands
) -> DataFrame:
    """Return ``user_id, other_id, shared_bands`` for all ordered pairs that share a bucket.

    The output is quadratic in bucket size; the neighbour search does not use it. Each pair is
    emitted only in its first shared band, so pairs are never shuffled. Each task encodes the
    bucket keys of its tiles as integers, so a pair costs only a few integer comparisons.
    """

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, _TILE_KEYS, _BATCH_ROWS):
            yield from bucket_mates(batch, group_starts(batch, _TILE_KEYS), bands)

    exploded = explode_lsh_buckets(
        index.selectExpr("bigint(user_id) AS user_id", "buckets")
    ).dropna()
    return (
        assign_self_join_tiles(exploded, BUCKET_KEYS, "user_id")
        .mapInArrow(
            generate_pairs, "user_id long, others array<long>, shared array<int>"
        )
        .selectExpr("user_id", "shared", "posexplode(others) AS (place, other_id)")
        .selectExpr("user_id", "other_id", "bigint(shared[place]) AS shared_bands")
    )


def compute_banding_costs(
    baskets: DataFrame, band_widths: Sequence[int], family: HashFamily = COMPACT_FAMILY
) -> DataFrame:
    """Compute bucket count, largest bucket size, comparisons and matched users per band width."""
    if any(len(family) % width for width in band_widths):
        raise ValueError(f"every band width must divide {len(family)}")
    banding_structs = [
        struct(
            lit(width).cast("long").alias("band_width"),
            Banding(family, len(family) // width).buckets("signature").alias("buckets"),
        )
        for width in band_widths
    ]
    signature_strings = col("signature").cast("array<string>")
    signatures = with_minhash_signatures(baskets, family).withColumn(
        "signature", signature_strings
    )
    indexes = signatures.select("user_id", inline(array(*banding_structs)))
    buckets = materialize(
        explode_lsh_buckets(indexes)
        .groupBy("band_width", *BUCKET_KEYS)
        .agg(count("*").alias("n"), F.min("user_id").alias("user_id"))
        .drop("bucket")
    )
    costs = buckets.groupBy("band_width").agg(
        count("*").alias("n_buckets"),
        F.max("n").alias("largest_bucket"),
        expr("sum(n * (n - 1) DIV 2) AS n_comparisons"),
        expr("sum(n) FILTER (WHERE band = 1) AS n_users"),
    )
    unmatched = (
        buckets.filter("n = 1")
        .groupBy("band_width", "user_id")
        .count()
        .filter(f"count * band_width = {len(family)}")
        .groupBy("band_width")
        .agg(count("*").alias("n_alone"))
    )
    widths = baskets.sparkSession.range(1).select(
        explode(lit(list(band_widths)).cast("array<long>")).alias("band_width")
    )
    return (
        widths.join(costs, "band_width", "left")
        .join(unmatched, "band_width", "left")
        .fillna(0)
        .withColumn("n_users_matched", expr("n_users - n_alone"))
        .drop("n_users", "n_alone")
    )
