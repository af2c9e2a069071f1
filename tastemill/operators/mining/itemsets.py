"""Frequent movie itemset mining with exact support counts.

Full mining uses the depth-first miner in ``projections``. Jobs that process one itemset size at a
time, to persist each level or keep only its top itemsets, use ``LevelwiseMiner``: each basket
extends the itemsets it contains with its other movies, and only the aggregated counts are shuffled
(count distribution, Agrawal and Shafer, 1996).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, expr, lit, struct

from tastemill.functions.fingerprints import fingerprint
from tastemill.functions.numbers import array_literal, hash_bucket
from tastemill.functions.sets import collect_in_order, set_size, leave_one_out_subsets
from tastemill.operators.catalogue import movie_supports
from tastemill.operators.copies import deduplicate_baskets
from tastemill.operators.joins import Lookup, repartition_for_compute, tiled_join
from tastemill.operators.mining.containment import (
    compute_itemset_support,
    join_on_anchor,
)
from tastemill.operators.mining.projections import mine_depth_first
from tastemill.operators.ranking import top_k
from tastemill.sources.scratch import materialize

# Large baskets are split into chunks of this many movies, which are spread across tasks.
STRIP_MOVIES = 128


@dataclass(frozen=True)
class SupportThreshold:
    """A minimum support requiring both an absolute count (``baskets``) and a fraction (``share``)."""

    baskets: float
    share: Fraction = Fraction(0)

    def unrounded(self, n_baskets: int) -> Fraction:
        """Return the exact threshold for ``n_baskets`` baskets."""
        return max(Fraction(self.baskets), self.share * n_baskets)

    def threshold(self, n_baskets: int) -> int:
        """Return the minimum integer support count for ``n_baskets`` baskets."""
        return ceil_support(self.unrounded(n_baskets))


def ceil_support(min_support: float) -> int:
    """Round a positive ``min_support`` up to an integer basket count."""
    if not min_support > 0:
        raise ValueError(f"the support threshold must be positive, not {min_support}")
    return math.ceil(min_support)


def find_frequent_movies(
    baskets: DataFrame, min_support: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``movie_id, support`` for movies in at least ``min_support`` baskets."""
    return movie_supports(baskets, by).filter(
        col("support") >= ceil_support(min_support)
    )


def trim_baskets(
    baskets: DataFrame,
    frequent_movies: Lookup,
    by: Sequence[str] = (),
    popular_first: bool = False,
) -> DataFrame:
    """Restrict baskets to ``frequent_movies``, drop those with fewer than two, and deduplicate.

    ``frequent_movies`` has the schema returned by ``find_frequent_movies``. Movies are sorted by
    ascending id, or by descending support if ``popular_first`` is set.
    """
    exploded = baskets.select(*by, "user_id", explode("movies").alias("movie_id"))
    sort_key = -col("support") if popular_first else lit(0)
    movies = collect_in_order("movie_id", sort_key).alias("movies")
    trimmed = (
        frequent_movies.attach(exploded, [*by, "movie_id"])
        .groupBy(*by, "user_id")
        .agg(movies)
    )
    return deduplicate_baskets(trimmed.filter(F.size("movies") > 1), by)


class LevelwiseMiner:
    """Mine itemsets of size k + 1 from those of size k.

    Each level has the columns ``itemset, support, anchor``. The anchor is the itemset's last movie
    in basket order. Itemsets are extended only with later movies, so each is generated once.
    Each basket chunk extends the itemsets whose anchor it contains.
    """

    def __init__(
        self,
        baskets: DataFrame,
        movies: Lookup,
        by: Sequence[str] = (),
        popular_first: bool = True,
    ) -> None:
        self._by = by
        trimmed = trim_baskets(baskets, movies, by, popular_first)
        chunk_starts = expr(f"explode(sequence(1, size(movies), {STRIP_MOVIES}))")
        chunks = trimmed.select("*", *fingerprint("movies")).withColumn(
            "start", chunk_starts
        )
        self._strips = materialize(
            repartition_for_compute(chunks, "user_id", "start").drop("user_id")
        )
        self.singles = movies.select(
            *by,
            array("movie_id").alias("itemset"),
            "support",
            col("movie_id").alias("anchor"),
        )

    def grow(self, level: Lookup, min_support: float) -> DataFrame:
        """Return the one-movie extensions of ``level`` that meet ``min_support``."""
        anchors = F.slice("movies", "start", STRIP_MOVIES)
        matches = join_on_anchor(self._strips, level, "itemset", self._by, anchors)
        extension = expr(
            "explode(slice(movies, array_position(movies, anchor) + 1, size(movies)))"
        )
        return (
            matches.select(*self._by, "itemset", "copies", extension.alias("added"))
            .groupBy(*self._by, "itemset", "added")
            .agg(F.sum("copies").alias("support"))
            .filter(col("support") >= ceil_support(min_support))
            .selectExpr(
                *self._by,
                "sort_array(concat(itemset, array(added))) AS itemset",
                "support",
                "added AS anchor",
            )
        )


def mine_frequent_itemsets(
    baskets: DataFrame, min_support: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``itemset, support`` for all itemsets of any size in at least ``min_support`` baskets.

    With ``by``, each group is mined independently, and all groups share the same passes.
    """
    weighted_baskets = baskets.selectExpr(*by, "user_id", "movies", "1L AS copies")
    return mine_depth_first(weighted_baskets, ceil_support(min_support), by)


def generate_candidate_itemsets(itemsets: DataFrame) -> DataFrame:
    """Generate the Apriori candidates of size k + 1 whose k-subsets are all in ``itemsets``.

    Candidates are unions of itemsets differing only in their last movie (Agrawal and Srikant, 1994).
    """
    prefixes = itemsets.selectExpr(
        "slice(itemset, 1, size(itemset) - 1) AS stem", "element_at(itemset, -1) AS low"
    )
    candidates = (
        tiled_join(prefixes, prefixes.toDF("stem", "high"), ["stem"])
        .filter("low < high")
        .selectExpr("stem", "concat(stem, array(low, high)) AS itemset")
    )
    subsets = candidates.selectExpr(
        "itemset",
        "explode(transform(stem, dropped -> array_remove(itemset, dropped))) AS subset",
    )
    valid_candidates = (
        subsets.join(itemsets.selectExpr("itemset AS subset"), "subset", "semi")
        .groupBy("itemset")
        .count()
        .filter("count = size(itemset) - 2")
    )
    return (
        candidates.filter("size(stem) = 0")
        .select("itemset")
        .union(valid_candidates.select("itemset"))
    )


def find_closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return frequent itemsets with no superset of equal support, adding an ``is_maximal`` flag."""
    supersets = (
        itemsets.select(
            explode(leave_one_out_subsets("itemset")).alias("itemset"), "support"
        )
        .groupBy("itemset")
        .agg(F.max("support").alias("best_superset"))
    )
    return (
        itemsets.join(supersets, "itemset", "left")
        .filter("coalesce(best_superset, 0) < support")
        .selectExpr("itemset", "support", "best_superset IS NULL AS is_maximal")
    )


def mine_segment_itemsets(
    baskets: DataFrame, segment: str, min_support: float
) -> DataFrame:
    """Mine locally frequent itemsets, dividing ``min_support`` equally among the segments.

    A globally frequent itemset must be locally frequent in at least one segment.
    """
    n_segments = max(1, baskets.select(segment).distinct().count())
    return mine_frequent_itemsets(
        baskets, Fraction(min_support) / n_segments, by=(segment,)
    )


def mine_two_pass_itemsets(
    baskets: DataFrame, segment: str, min_support: float
) -> DataFrame:
    """Mine candidates per segment, then count their global support (Savasere et al., 1995)."""
    local_itemsets = mine_segment_itemsets(baskets, segment, min_support)
    candidates = local_itemsets.groupBy("itemset").agg(count("*").alias("n_segments"))
    is_frequent = col("support") >= ceil_support(min_support)
    return compute_itemset_support(baskets, candidates).withColumn(
        "is_frequent", is_frequent
    )


def mine_sampled_itemsets(
    baskets: DataFrame, min_support: float, sample_support: int = 250, seed: int = 42
) -> DataFrame:
    """Return ``itemset, est_support`` from a reproducible random sample of whole baskets.

    The sample is sized so that an itemset at the threshold is expected ``sample_support`` times,
    giving its estimate a relative standard error of ``1 / sqrt(sample_support)``.
    """
    n_buckets = 1 << 30
    n_sampled_buckets = math.ceil(
        n_buckets * min(1, sample_support / ceil_support(min_support))
    )
    sample = materialize(
        baskets.filter(hash_bucket(n_buckets, "user_id", lit(seed)) < n_sampled_buckets)
    )
    scale = Fraction(max(1, baskets.count()), max(1, sample.count()))
    itemsets = mine_frequent_itemsets(sample, Fraction(min_support) / scale)
    return itemsets.select(
        "itemset", (col("support") * float(scale)).alias("est_support")
    )


def mine_top_k_itemsets(
    baskets: DataFrame,
    k: int,
    sizes: Sequence[int],
    min_support: int = 2,
    beam: int = 1024,
) -> DataFrame:
    """Return ``n_movies, rank, itemset, support`` for the top ``k`` itemsets of each of ``sizes``.

    Itemsets rank by descending support, then ascending id list. They are extended in id order, so
    none outranks its prefix. A beam search first extends only the top ``beam`` itemsets per level,
    and its results are exact if they outrank everything it pruned. Otherwise its k-th result is the
    cutoff for a second pass, which extends every itemset meeting it, using only large enough baskets.
    """
    supports = materialize(find_frequent_movies(baskets, min_support))
    beam = max(beam, k)
    movies = Lookup.of(supports.orderBy(desc("support"), "movie_id").limit(beam))
    levels = _beam_search_levels(
        baskets,
        movies,
        max(sizes),
        min_support,
        lambda df: df.orderBy(_itemset_sort_key()).limit(beam),
    )
    beam_bounds = [_get_nth_sort_key(level.table, beam) for level in levels[:-1]]
    if beam_bounds and beam_bounds[0]:
        # Movies outside the beam were removed from the baskets, so results must beat them on support alone.
        beam_bounds[0] = (beam_bounds[0][0], [])

    def get_candidates(size: int) -> DataFrame:
        cutoff = _get_nth_sort_key(levels[size - 1].table, k)
        if all(
            bound is None or cutoff and cutoff <= bound
            for bound in beam_bounds[: size - 1]
        ):
            return levels[size - 1].table
        return _mine_to_cutoff(
            cutoff, baskets.filter(F.size("movies") >= size), size, min_support
        )

    candidates = reduce(DataFrame.union, map(get_candidates, sizes))
    with_size = candidates.withColumn("n_movies", set_size("itemset"))
    top_itemsets = top_k(with_size, ["n_movies"], [_itemset_sort_key()], k)
    return top_itemsets.select("n_movies", "rank", "itemset", "support")


def _itemset_sort_key() -> Column:
    """Return a key that sorts itemsets by descending support, then by ascending ids."""
    return struct((-col("support")).alias("rarity"), "itemset")


def _get_nth_sort_key(itemsets: DataFrame, n: int) -> tuple | None:
    """Return the sort key of the itemset at rank ``n``, or None if there are fewer than ``n``."""
    top_rows = (
        itemsets.select(_itemset_sort_key().alias("standing"))
        .orderBy("standing")
        .limit(n)
        .collect()
    )
    return tuple(top_rows[-1].standing) if len(top_rows) == n else None


def _beam_search_levels(
    baskets: DataFrame,
    movies: Lookup,
    size: int,
    min_support: int,
    prune: Callable[[DataFrame], DataFrame],
) -> list[Lookup]:
    """Build levels up to ``size``, extending by ascending id and pruning each new level."""
    miner = LevelwiseMiner(baskets, movies, popular_first=False)
    levels = [miner.singles]
    while len(levels) < size:
        levels.append(Lookup.of(prune(miner.grow(levels[-1], min_support))))
    return levels


def _mine_to_cutoff(
    cutoff: tuple | None, baskets: DataFrame, size: int, min_support: int
) -> DataFrame:
    """Mine the frequent itemsets of ``size`` ranked at or above ``cutoff``, or all if it is None."""
    meets_cutoff = lit(True)
    if cutoff:
        min_support = -cutoff[0]
        cutoff_ids = array_literal(cutoff[1], "array<long>")
        meets_cutoff = (col("support") > min_support) | (col("itemset") <= cutoff_ids)
    movies = Lookup.of(find_frequent_movies(baskets, min_support))
    return _beam_search_levels(
        baskets, movies, size, min_support, lambda df: df.filter(meets_cutoff)
    )[-1].table
