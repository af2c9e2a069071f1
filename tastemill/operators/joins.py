"""Equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from tastemill.functions.numbers import hash_bucket
from tastemill.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.tastemill.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# A join key with more rows than this on one side is split into tiles of about this size.
TILE_ROWS = 2048

# Rows sampled per tile to detect hot keys. Sampling only affects load balancing: all rows are
# joined regardless of which keys are classified as hot.
SAMPLED_ROWS_PER_TILE = 32

# Maximum number of keys to split, at 16 bytes each. Any other key has a tiny fraction of the rows.
MAX_HOT_KEYS = 200_000

# Hot-key tiles per task, used to scale the task count beyond the session's parallelism.
TILES_PER_TASK = 64

# Target number of entries per task when sorting within partitions.
ENTRIES_PER_TASK = 1 << 21

_SINGLE_TILE = {"_row_count": 1, "_column_count": 1}


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the session's shuffle partition count.

    Spark's default of 200 shuffle partitions is meant for clusters, so it is ignored in local mode.
    """
    sc = spark.sparkContext
    conf_key = "spark.sql.shuffle.partitions"
    if sc.master.startswith("local") and spark.conf.get(conf_key, None) is None:
        return sc.defaultParallelism
    return max(sc.defaultParallelism, int(spark.conf.get(conf_key)))


def repartition_for_compute(df: DataFrame, *keys: str, n_tiles: int = 0) -> DataFrame:
    """Repartition small, compute-heavy data across all tasks; Spark would coalesce it by size.

    If the keys are known to span ``n_tiles`` full tiles, the partition count scales accordingly.
    """
    return df.repartition(
        max(get_parallelism(df.sparkSession), n_tiles // TILES_PER_TASK), *keys
    )


def repartition_and_sort(df: DataFrame, key: str, n_entries: int) -> DataFrame:
    """Repartition and sort by ``key``, with enough partitions for about ``n_entries`` in total."""
    n_partitions = max(get_parallelism(df.sparkSession), n_entries // ENTRIES_PER_TASK)
    return df.repartition(n_partitions, key).sortWithinPartitions(key)


def assign_grid_tiles(
    is_left: str, id_col: str, height: Column, width: Column
) -> Column:
    """Return a record's tile ids: one grid row if ``is_left``, otherwise one grid column."""
    width = width.cast("long")
    row_start = hash_bucket(height, id_col) * width
    column = hash_bucket(width, id_col)
    return when(col(is_left), sequence(row_start, row_start + width - 1)).otherwise(
        sequence(column, height * width - 1, width)
    )


def with_other_prefix(df: DataFrame, join_keys: Sequence[str] = ()) -> DataFrame:
    """Rename one side of a self-join: ``user_id`` to ``other_id``, and any ``x`` to ``other_x``.

    Columns in ``join_keys`` keep their names.
    """
    renames = {name: name for name in join_keys} | {"user_id": "other_id"}
    return df.toDF(*(renames.get(name, f"other_{name}") for name in df.columns))


@dataclass(frozen=True)
class Lookup:
    """A table of known size that uses a broadcast join if small and a salted join otherwise."""

    table: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, table: DataFrame) -> Lookup:
        """Materialize ``table`` and measure its size."""
        return cls.measured(materialize(table))

    @classmethod
    def measured(cls, table: DataFrame) -> Lookup:
        """Measure an already materialized table. Array columns must have numeric elements."""
        row_bytes = " + ".join(_field_size_sql(field) for field in table.schema)
        n_rows, n_bytes = table.selectExpr("count(*)", f"sum({row_bytes})").collect()[0]
        return cls(table, n_rows, n_bytes or 0)

    @property
    def is_small(self) -> bool:
        """Whether the table is within the session's broadcast limit."""
        limit = self.table.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, None)
        return self.n_bytes <= (
            DEFAULT_BROADCAST_LIMIT if limit is None else int(limit)
        )

    def select(self, *columns: Column | str) -> Lookup:
        """Select columns and reuse the size estimate, so the row size must stay about the same."""
        return Lookup(self.table.select(*columns), self.n_rows, self.n_bytes)

    def attach(self, df: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``df``, as the left side, to this table."""
        if self.is_small:
            return df.join(broadcast(self.table), list(on), how)
        return salted_join(df, self.table, on, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` with few rows per key.

    A hot key's rows are salted across tasks, and its rows in ``lookup_df`` are replicated to each.
    ``how`` may be inner, left, semi or anti. Hot keys are detected eagerly, from ``df`` or from
    ``keys_from``, a cheaper DataFrame with the same keys.
    """
    keys = df if keys_from is None else keys_from
    return Tiling.of(keys, on, "true", "false", TILE_ROWS).join(df, lookup_df, how)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    owners: tuple[str, str] | None = None,
) -> DataFrame:
    """Inner join two inputs that may both be skewed. Each is scanned twice to detect hot keys.

    If each side explodes distinct keys from parent rows identified by the ``owners`` columns, the
    first scan samples those parents, so the keys of all other rows are only generated once.
    """
    # A tile's cost is the product of its sides, so use fewer rows per side than a salted join.
    tile_rows, samples = math.ceil(TILE_ROWS / 2), [left, right]
    if owners:
        n_buckets = max(1, tile_rows // SAMPLED_ROWS_PER_TILE)
        samples = [
            df.filter(hash_bucket(n_buckets, id_col) == 0)
            for df, id_col in zip(samples, owners)
        ]
        tile_rows //= n_buckets
    keys = (
        samples[0]
        .selectExpr(*on, "true AS _is_left")
        .union(samples[1].selectExpr(*on, "false"))
    )
    return Tiling.of(keys, on, "_is_left", "NOT _is_left", tile_rows).join(
        left, right, "inner"
    )


def assign_self_join_tiles(df: DataFrame, on: Sequence[str], id_col: str) -> DataFrame:
    """Replicate rows so each pair within a key is compared once, sorted by ``tile`` and ``lane``.

    A hot key's rows are hashed by ``id_col`` into buckets (``lane``). A tile holds one bucket,
    paired with itself, or two, paired with each other; ``other_lane`` is the bucket to pair with.
    This needs half the replication of a regular self-join.
    """
    tiling = Tiling.of(df, on, "true", "true", TILE_ROWS)
    replicated = tiling.with_grid(df).select(
        "*",
        hash_bucket(col("_row_count"), id_col).alias("lane"),
        expr("explode(sequence(0L, _row_count - 1L)) AS other_lane"),
    )
    tile_expr = (
        "least(lane, other_lane) * _row_count + greatest(lane, other_lane) AS tile"
    )
    tiles = replicated.select(*df.columns, "lane", "other_lane", expr(tile_expr))
    # A bucket has twice the rows of one side of a join tile, so each tile costs four join tiles.
    partitioned = repartition_for_compute(
        tiles, *on, "tile", n_tiles=4 * tiling.n_tiles
    )
    return partitioned.sortWithinPartitions(xxhash64(*on, "tile"), *on, "tile", "lane")


@dataclass(frozen=True)
class Tiling:
    """A grid of tiles for each hot key, used to spread its join across tasks.

    Each left record is replicated across one row of its key's grid and each right record across one
    column, so every left-right pair is joined in exactly one tile.
    """

    keys: StructType
    grids: pa.Table

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        is_left: str,
        is_right: str,
        tile_rows: int,
    ) -> Tiling:
        """Detect keys with more than ``tile_rows`` rows matching either SQL predicate."""
        samples_per_tile = min(SAMPLED_ROWS_PER_TILE, tile_rows)

        def count_tiles(condition: str) -> Column:
            return expr(
                f"int(greatest(1, ceil(count_if({condition}) / {samples_per_tile})))"
            )

        grid_size = expr("bigint(_row_count) * _column_count")
        grids = (
            df.sample(samples_per_tile / tile_rows, seed=0)
            .groupBy(xxhash64(*keys).alias("_key_hash"))
            .agg(
                count_tiles(is_left).alias("_row_count"),
                count_tiles(is_right).alias("_column_count"),
            )
            .filter(grid_size > 1)
            .orderBy(grid_size.desc())
            .limit(MAX_HOT_KEYS)
        )
        return cls(df.select(*keys).schema, grids.toArrow())

    @property
    def n_tiles(self) -> int:
        """The total number of tiles across all hot keys."""
        heights, widths = (self.grids[name].to_pylist() for name in _SINGLE_TILE)
        return sum(map(math.prod, zip(heights, widths, strict=True)))

    def deal(self, df: DataFrame, is_left: str, id_col: str) -> DataFrame:
        """Replicate the rows of both sides to each assigned ``tile`` in their key's grid."""
        tiles = assign_grid_tiles(is_left, id_col, *map(col, _SINGLE_TILE))
        return self.with_grid(df).select(*df.columns, explode(tiles).alias("tile"))

    def with_grid(self, df: DataFrame) -> DataFrame:
        """Add each key's ``_row_count`` and ``_column_count``, which are 1 unless it is hot."""
        if not len(self.grids):
            return df.withColumns(
                {name: lit(default) for name, default in _SINGLE_TILE.items()}
            )
        keys = (col(key.name).cast(key.dataType.simpleString()) for key in self.keys)
        grids = broadcast(df.sparkSession.createDataFrame(self.grids))
        joined = df.join(grids, xxhash64(*keys) == col("_key_hash"), "left")
        return joined.drop("_key_hash").fillna(_SINGLE_TILE)

    def join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        """Join ``left`` and ``right`` within each tile."""
        keys = self.keys.names
        if len(self.grids):
            left = self._cut(left, "_row", "_column")
            right = self._cut(right, "_column", "_row")
            keys = [*keys, "_row", "_column"]
        # Force a sort-merge join: Spark's size estimates for broadcasting ignore exploded arrays.
        return left.join(right.hint("merge"), keys, how).drop("_row", "_column")

    def _cut(self, df: DataFrame, salt_col: str, every: str) -> DataFrame:
        salted = self.with_grid(df).select(
            *df.columns,
            hash_bucket(col(f"{salt_col}_count"), *df.columns).alias(salt_col),
            expr(f"explode(sequence(0, {every}_count - 1))").alias(every),
        )
        return repartition_for_compute(
            salted, *self.keys.names, "_row", "_column", n_tiles=self.n_tiles
        )


def _field_size_sql(field: StructField) -> str:
    """Return a SQL expression that estimates a field's size in bytes per row."""
    if isinstance(field.dataType, ArrayType):
        return f"24L + 8L * greatest(size({field.name}), 0)"
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({field.name}), 0)"
    return "8L"
