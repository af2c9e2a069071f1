"""Helpers for passing input columns through an operator and staging wide intermediate results."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from tastemill.session import default_settings
from tastemill.sources.scratch import new_scratch_path

# Limit memory use: a Python worker buffers several batches, each up to 64 MiB by default.
BATCH_BYTES = 2 << 20


def nest_input_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``box`` struct to avoid name collisions, and add ``columns``."""
    aliased = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias("box"), *aliased)


def unnest_input_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Unnest the ``box`` struct and append ``results``, replacing columns with the same name."""
    passthrough = (
        name for name in df.schema["box"].dataType.names if name.lower() not in results
    )
    return df.select(
        *(col("box")[name].alias(name) for name in passthrough),
        *(column.alias(name) for name, column in results.items()),
    )


def stage_to_parquet(
    df: DataFrame, options: Mapping[str, int] | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared checkpoint directory and read it back.

    Unlike a checkpoint, the result is compressed and supports column pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "staged")
    df.write.options(compression="zstd", **(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def limit_arrow_batch_size(df: DataFrame) -> AbstractContextManager[None]:
    """Cap Arrow batches at ``BATCH_BYTES`` in a ``with`` block, unless the session sets a limit."""
    settings = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    return default_settings(df.sparkSession, settings)
