"""Partition-based signatures used as join keys in a Jaccard similarity join.

Any two baskets that meet the similarity threshold share a key, and few other pairs do.

The catalogue is hashed into p partitions. By the pigeonhole principle, two of any p + 1 common
movies fall in the same partition, so it is enough to pair movies within partitions (Wang et al.,
2016). Prefix filtering also applies: with movies sorted by ascending support, two baskets with an
overlap of n have their first p + 1 common movies before the last n - p - 1 movies of each.

The partition count grows with the size of the smaller basket, in power-of-two size classes. A
basket of any size therefore has only a few keys per movie, and a key match requires two rare movies.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    sequence,
)

from tastemill.functions.fingerprints import FINGERPRINT_COLUMNS
from tastemill.functions.numbers import array_literal
from tastemill.functions.sets import collect_in_order
from tastemill.operators.catalogue import movie_supports
from tastemill.operators.joins import Lookup, repartition_for_compute
from tastemill.operators.similarity.pairs import with_fingerprints
from tastemill.sources.scratch import materialize

# Use one partition per this many movies by which a basket may differ from a similar one.
DIFFERENCES_PER_PART = 3

_N_SIZE_CLASSES = 31


def build_partition_keys(
    baskets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each basket's probe keys, used to find smaller similar baskets, and its index keys.

    Rows include the basket's size and fingerprint. Every similar pair shares at least one ``key``
    for which their overlap does not exceed ``remaining`` on either side.
    """
    user_movies = baskets.select("user_id", explode("movies").alias("movie_id"))
    with_support = repartition_for_compute(
        Lookup.of(movie_supports(baskets)).attach(user_movies, ["movie_id"]), "user_id"
    )
    sorted_baskets = with_support.groupBy("user_id").agg(
        collect_in_order("movie_id", "support").alias("movies")
    )
    sorted_baskets = materialize(with_fingerprints(sorted_baskets))

    size = col("size")
    size_class = col("size_class")
    min_size = _ceil_multiply(size, threshold)
    probe_classes = explode(sequence(_size_class(min_size), _size_class(size)))
    min_match_size = greatest(min_size, call_function("shiftleft", lit(1), size_class))
    return (
        _keys(
            sorted_baskets.withColumn("size_class", probe_classes),
            min_match_size,
            threshold,
        ),
        _keys(
            sorted_baskets.withColumn("size_class", _size_class(size)), size, threshold
        ),
    )


def _keys(baskets: DataFrame, min_match_size: Column, threshold: Fraction) -> DataFrame:
    """Generate keys per basket and ``size_class`` for matches of at least ``min_match_size``."""
    partition_counts = [
        _count_parts(2**size_class, threshold) for size_class in range(_N_SIZE_CLASSES)
    ]
    min_overlap = _ceil_multiply(
        col("size") + min_match_size, threshold / (1 + threshold)
    )
    entry_sql = (
        "(id, at) -> struct(pmod(hash(id), greatest(n_parts, 1)) AS part, at, id)"
    )
    is_partition_end_sql = "n -> dealt[n - 1].part IS DISTINCT FROM get(dealt, n).part"
    paired_movies_sql = "if(n_parts = 0, array(one), slice(part, place + 2, end))"
    start_sql = "coalesce(get(ends, number - 1), 0)"
    return (
        baskets.withColumn(
            "n_parts", array_literal(partition_counts, "array<int>")[col("size_class")]
        )
        .withColumn(
            "n_first", (col("size") - min_overlap + col("n_parts") + 1).cast("int")
        )
        .withColumn(
            "dealt",
            expr(f"sort_array(transform(slice(movies, 1, n_first), {entry_sql}))"),
        )
        .withColumn(
            "ends", expr(f"filter(sequence(1, size(dealt)), {is_partition_end_sql})")
        )
        .selectExpr("*", "posexplode_outer(ends) AS (number, end)")
        .withColumn("part", expr(f"slice(dealt, {start_sql} + 1, end - {start_sql})"))
        .selectExpr("*", "posexplode_outer(part) AS (place, one)")
        .withColumn("two", explode(expr(paired_movies_sql)))
        .selectExpr(
            "user_id",
            "size",
            *FINGERPRINT_COLUMNS,
            "size - two.at + n_parts AS remaining",
            "xxhash64(size_class, one.id, two.id) AS key",
        )
    )


def _count_parts(min_size: int, threshold: Fraction) -> int:
    """Return the partition count for baskets of at least ``min_size`` movies.

    Returns 0 if one common movie can meet the threshold, in which case single movies are the keys.
    """
    min_overlap = math.ceil(2 * min_size * threshold / (1 + threshold))
    return min(
        min_overlap - 1, max(1, min_size * (1 - threshold) // DIFFERENCES_PER_PART)
    )


def _size_class(size: Column) -> Column:
    return floor(log2(size + 0.5)).cast("int")


def _ceil_multiply(size: Column, share: Fraction) -> Column:
    """Compute ``ceil(size * share)`` using integer arithmetic."""
    dividend = size * share.numerator + (share.denominator - 1)
    return call_function("div", dividend, lit(share.denominator))
