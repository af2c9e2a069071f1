"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from tastemill.operators.joins import Lookup
from tastemill.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node in a two-column edge table, ignoring self-loops.

    A component is labelled with one of its node ids. Each iteration merges every node into the
    neighbour with the smallest hash. This removes a constant fraction of the nodes regardless of
    topology, so even a long chain takes O(log n) iterations, each on a smaller graph.
    """
    edges = _drop_self_loops(edges.toDF("node", "other"))
    merges: list[Lookup] = []
    while not edges.isEmpty():
        merges.append(_choose_merges(edges, seed=len(merges)))
        edges = _drop_self_loops(
            relabel(relabel(edges, "node", merges[-1]), "other", merges[-1])
        )
    if not merges:
        return edges.toDF("node", "component")
    labels = merges.pop()
    while merges:
        labels = Lookup.of(relabel(merges.pop().table, "component", labels))
    return labels.table


def relabel(df: DataFrame, column: str, labels: Lookup) -> DataFrame:
    """Replace node ids in ``column`` with component labels, leaving unmatched nodes unchanged."""
    renamed = labels.select(col("node").alias(column), col("component").alias("_label"))
    labelled = renamed.attach(df, [column], "left")
    return labelled.withColumn(column, coalesce("_label", column)).select(df.columns)


def _choose_merges(edges: DataFrame, seed: int) -> Lookup:
    hashed_endpoints = [
        struct(xxhash64(endpoint, lit(seed)).alias("lot"), col(endpoint).alias("id"))
        for endpoint in ("node", "other")
    ]
    candidates = edges.select(
        explode(array("node", "other")).alias("node"),
        least(*hashed_endpoints).alias("offer"),
    )
    return Lookup.of(
        candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))
    )


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return materialize(ordered.filter("node < other").distinct())
