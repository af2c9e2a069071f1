"""Set-containment joins between baskets and movie itemsets.

Each itemset is indexed by one of its movies, the anchor, and is checked only against baskets that
contain that movie. Anchoring on the least frequent member avoids extra work for popular movies.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, struct

from tastemill.functions.fingerprints import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    may_contain_other,
)
from tastemill.functions.kernels.batches import split_by_key
from tastemill.functions.kernels.bitmaps import count_itemset_supports
from tastemill.functions.sets import collect_ids, contains_all
from tastemill.operators.catalogue import movie_supports
from tastemill.operators.joins import Lookup, repartition_for_compute


def build_bundle_itemsets(bundle_movies: DataFrame) -> DataFrame:
    """Aggregate membership rows into ``bundle_id, itemset``, dropping empty bundles."""
    members = bundle_movies.filter(col("movie_id").isNotNull())
    return members.groupBy("bundle_id").agg(collect_ids("movie_id").alias("itemset"))


def find_baskets_containing(
    baskets: DataFrame,
    itemsets: DataFrame,
    itemset_col: str = "itemset",
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each basket to the ``itemsets`` rows whose ``itemset_col`` is a non-empty subset of it."""
    supports = Lookup.of(movie_supports(baskets).toDF("anchor", "anchor_support"))
    members = supports.attach(
        itemsets.withColumn("anchor", explode(itemset_col)), ["anchor"]
    )
    anchored = members.groupBy(*itemsets.columns).agg(
        F.min(struct("anchor_support", "anchor"))["anchor"].alias("anchor")
    )
    matches = join_on_anchor(
        baskets.select("*", *fingerprint("movies")),
        Lookup.of(anchored),
        itemset_col,
        by,
    )
    return matches.select(*baskets.columns, *itemsets.drop(*by).columns)


def join_on_anchor(
    baskets: DataFrame,
    itemsets: Lookup,
    itemset_col: str,
    by: Sequence[str] = (),
    anchors: Column | str = "movies",
) -> DataFrame:
    """Join fingerprinted baskets to the itemsets they contain, using ``anchor`` as the join key.

    The ``by`` columns are additional join keys. Each basket row probes only its ``anchors``, so
    the work for a large basket can be split across several rows.
    """
    index = itemsets.select("*", *fingerprint(itemset_col, "other_"))
    candidates = index.attach(
        baskets.withColumn("anchor", explode(anchors)), [*by, "anchor"]
    )
    matches = candidates.filter(
        may_contain_other() & contains_all("movies", itemset_col)
    )
    return matches.drop(
        *FINGERPRINT_COLUMNS, *(f"other_{name}" for name in FINGERPRINT_COLUMNS)
    )


def compute_itemset_support(
    baskets: DataFrame, itemsets: DataFrame, min_support: float = 0
) -> DataFrame:
    """Add the exact ``support`` of each ``itemset`` and drop rows below ``min_support``."""
    supports = count_containing_baskets(
        baskets, Lookup.of(itemsets.select("itemset").distinct())
    )
    with_support = itemsets.join(supports, "itemset", "left").fillna({"support": 0})
    return with_support.filter(col("support") >= float(min_support))


def count_containing_baskets(
    baskets: DataFrame,
    itemsets: Lookup,
    by: Sequence[str] = (),
    copies: Column | None = None,
) -> DataFrame:
    """Return ``itemset, support`` per group for the distinct ``itemsets``, omitting zero counts.

    Each basket is weighted by ``copies`` (default 1). Itemsets within the broadcast limit are
    counted map-side with bitmaps that pack 64 baskets per word.
    """
    baskets = baskets.select(
        *by, "movies", lit(1 if copies is None else copies).alias("n")
    )
    if not itemsets.is_small:
        deduplicated = repartition_for_compute(
            baskets.groupBy(*by, "movies").agg(F.sum("n").alias("n")), "movies"
        )
        partial_counts = find_baskets_containing(deduplicated, itemsets.table, by=by)
        return partial_counts.groupBy(*by, "itemset").agg(F.sum("n").alias("support"))
    broadcast_itemsets = baskets.sparkSession.sparkContext.broadcast(
        itemsets.table.toArrow()
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = split_by_key(broadcast_itemsets.value, by)
        counts = defaultdict(int)
        for batch in batches:
            for key, group in split_by_key(pa.table(batch), by).items():
                if key in candidates:
                    weights = np.asarray(group["n"], np.int64)
                    counts[key] += count_itemset_supports(
                        group["movies"], candidates[key]["itemset"], weights
                    )
        for key, n in counts.items():
            yield from candidates[key].append_column("n", pa.array(n)).filter(
                n != 0
            ).to_batches()

    partial_counts = baskets.mapInArrow(
        count_partition, itemsets.table.withColumn("n", expr("0L")).schema.toNullable()
    )
    return partial_counts.groupBy(*by, "itemset").agg(F.sum("n").alias("support"))
