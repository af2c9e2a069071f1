"""Range partitioning by key, and global prefix sums."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    rand,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from tastemill.functions.numbers import array_literal, total
from tastemill.llm.frames import nest_input_columns
from tastemill.operators.joins import get_parallelism
from tastemill.sources.scratch import materialize

# Sample size for estimating range bounds. The bounds only affect partition balance.
SAMPLED_KEYS_PER_RANGE = 64
MAX_SAMPLED_KEYS = 1 << 21


def search_sorted(value: Column, bounds: Sequence, data_type: str = "long") -> Column:
    """Count the sorted ``bounds`` that are <= ``value`` by binary search. Null returns 0."""
    bounds_array = array_literal(list(bounds), f"array<{data_type}>")
    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return aggregate(array_literal(steps, "array<int>"), lit(0), advance)


@dataclass(frozen=True)
class KeyRanges:
    """Range ``bounds`` for ``key``, and the hot keys (``crowded``) that fill at least half a range."""

    key_type: str
    bounds: list
    crowded: list

    @classmethod
    def of(cls, sizes_df: DataFrame, range_size: int) -> KeyRanges:
        """Split ``key, size`` rows into ranges of about ``range_size``, at least one per task.

        A key is an integer or a struct of integers. Size and row count are weighted equally, so a
        range without a hot key holds at most about twice the average of either.
        """
        total_size, n_rows = sizes_df.agg(total("size"), count("*")).first()
        n_ranges = max(get_parallelism(sizes_df.sparkSession), total_size // range_size)
        n_sampled = min(n_ranges * SAMPLED_KEYS_PER_RANGE, MAX_SAMPLED_KEYS)
        weight = (col("size") / max(total_size, 1) + 1 / max(n_rows, 1)) / 2
        sample_df = sizes_df.filter(rand(0) < weight * n_sampled)
        keys_per_range = f"size(keys) / {n_ranges}"
        bounds_sql = f"transform(sequence(1L, {n_ranges}), n -> get(keys, int(n * {keys_per_range})))"
        hot_keys_sql = f"filter(keys, (key, at) -> key = get(keys, at + 1 + int({keys_per_range} / 2)))"
        ranges_df = sample_df.agg(sort_array(collect_list("key")).alias("keys")).select(
            _deduplicate_sorted(array_compact(expr(bounds_sql))).alias("bounds"),
            _deduplicate_sorted(expr(hot_keys_sql)).alias("crowded"),
        )
        key_type = sizes_df.schema["key"].dataType.simpleString()
        return cls(key_type, **ranges_df.first().asDict(recursive=True))

    def number(self) -> Column:
        """Return a row's range index. It depends only on the key, so it is stable across retries."""
        return search_sorted(col("key"), self.bounds, self.key_type)

    def is_crowded(self) -> Column:
        """Return whether a row has a hot key."""
        index = search_sorted(col("key"), self.crowded, self.key_type)
        nearest_hot_key = get(
            array_literal(self.crowded, f"array<{self.key_type}>"), index - 1
        )
        return nearest_hot_key.eqNullSafe(col("key"))

    def deal(self, df: DataFrame) -> DataFrame:
        """Add each row's range index as ``part`` and repartition using it as the partition id."""
        return df.withColumn("part", self.number()).repartitionById(
            len(self.bounds) + 1, "part"
        )


class DocumentOrder(NamedTuple):
    """Nested ``rows`` with ``key, size``, those two columns materialized as ``sizes``, and ranges."""

    rows: DataFrame
    sizes: DataFrame
    ranges: KeyRanges


def order_documents(
    docs_df: DataFrame, range_bytes: int, id_col: str = "doc_id"
) -> DocumentOrder:
    """Add a compact sort key of id (nulls first), text length and CRC-32, and compute its ranges.

    A row's size is the UTF-8 length of its ``text`` plus one. Hot keys are salted with a unique
    serial number, so any large group of duplicates can be split across ranges.
    """
    n_bytes = octet_length("text")
    sort_key = struct(
        col(id_col).cast("long").alias("id"),
        n_bytes.alias("n_bytes"),
        crc32(col("text").cast("binary")).alias("checksum"),
        lit(0).cast("long").alias("serial"),
    )
    keyed_df = nest_input_columns(
        docs_df, key=sort_key, size=coalesce(n_bytes, lit(0)).cast("long") + 1
    )
    sizes_df = materialize(keyed_df.select("key", "size"))
    ranges = KeyRanges.of(sizes_df, range_bytes)
    if not ranges.crowded:
        return DocumentOrder(keyed_df, sizes_df, ranges)

    # Materialize the serial numbers, since a retried task may read its rows in a different order.
    salted_key = col("key").withField("serial", monotonically_increasing_id())
    salted_df = materialize(
        keyed_df.filter(ranges.is_crowded()).withColumn("key", salted_key)
    )
    keyed_df = keyed_df.filter(~ranges.is_crowded()).union(salted_df)
    sizes_df = materialize(
        sizes_df.filter(~ranges.is_crowded()).union(salted_df.select("key", "size"))
    )
    return DocumentOrder(keyed_df, sizes_df, KeyRanges.of(sizes_df, range_bytes))


@dataclass(frozen=True)
class PrefixSums:
    """The cumulative size and row count preceding each key range."""

    ranges: KeyRanges
    sizes_before: list[int]
    rows_before: list[int]

    @classmethod
    def of(cls, sizes_df: DataFrame, ranges: KeyRanges) -> PrefixSums:
        """Compute per-range prefix sums from a materialized ``key, size`` DataFrame."""
        totals_df = sizes_df.groupBy(ranges.number()).agg(F.sum("size"), count("*"))
        totals = {row[0]: row[1:] for row in totals_df.collect()}
        ordered_totals = (
            totals.get(partition_id, (0, 0))
            for partition_id in range(len(ranges.bounds) + 1)
        )
        columns = zip(*ordered_totals, strict=True)
        return cls(ranges, *(list(accumulate(column, initial=0)) for column in columns))

    @property
    def total_size(self) -> int:
        """The sum of all sizes."""
        return self.sizes_before[-1]

    def attach(self, df: DataFrame, *tie_breakers: Column) -> DataFrame:
        """Add the exclusive prefix sums ``size_before`` and ``rows_before`` to each row.

        ``df`` must have the same keys and sizes that the totals were computed from. Rows are
        ordered by key (nulls first), then by size. Each range is one sorted partition.
        """
        partition_id = col("part")
        window = Window.partitionBy(partition_id).orderBy("key", "size", *tie_breakers)
        running_size = F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        size_before = (
            array_literal(self.sizes_before, "array<long>")[partition_id]
            + running_size
            - col("size")
        )
        rows_before = array_literal(self.rows_before, "array<long>")[
            partition_id
        ] + row_number().over(window)
        return (
            self.ranges.deal(df)
            .withColumns({"size_before": size_before, "rows_before": rows_before - 1})
            .drop("part")
        )


def _deduplicate_sorted(keys: Column) -> Column:
    """Deduplicate a sorted array. Avoids ``array_distinct``, which is quadratic on structs."""

    def drop_adjacent_duplicates(sorted_keys: Column) -> Column:
        return F.filter(
            sorted_keys, lambda key, i: ~key.eqNullSafe(get(sorted_keys, i - 1))
        )

    return transform(array(keys), drop_adjacent_duplicates)[0]
