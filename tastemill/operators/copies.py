"""Deduplicate baskets so results are computed once and shared by users with identical baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, struct

from tastemill.operators.joins import salted_join, repartition_for_compute


def deduplicate_baskets(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per distinct basket, with its smallest ``user_id`` and a ``copies`` count.

    The ``by`` columns are included in the deduplication key.
    """
    distinct_baskets = baskets.groupBy(*by, "movies").agg(
        F.min("user_id").alias("user_id"), count("*").alias("copies")
    )
    return repartition_for_compute(distinct_baskets, *by, "movies")


def basket_members(baskets: DataFrame, distinct_baskets: DataFrame) -> DataFrame:
    """Map each user to their basket's id in ``distinct_baskets``, as ``user_id, basket_id``."""
    basket_ids = distinct_baskets.select("movies", col("user_id").alias("basket_id"))
    return salted_join(
        baskets.select("user_id", "movies"), basket_ids, ["movies"]
    ).drop("movies")


def propagate_to_duplicates(
    results: DataFrame, distinct_baskets: DataFrame, baskets: DataFrame
) -> DataFrame:
    """Join the results for ``distinct_baskets`` back to every matching user in ``baskets``.

    Assumes only a few result rows per basket.
    """
    result_struct = struct(*(name for name in results.columns if name != "user_id"))
    grouped = results.groupBy("user_id").agg(
        collect_list(result_struct).alias("answers")
    )
    basket_results = grouped.join(distinct_baskets, "user_id").select(
        "movies", "answers"
    )
    user_results = salted_join(
        baskets.select("user_id", "movies"), basket_results, ["movies"]
    )
    return user_results.select("user_id", inline("answers"))
