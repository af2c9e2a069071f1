"""Detect benchmark contamination in training texts by joining on winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    explode_outer,
    expr,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from tastemill.llm.kernels.winnow import extract_item_seeds, extract_matching_seeds
from tastemill.llm.kernels.words import Words, byte_table, text_blocks
from tastemill.operators.joins import Lookup
from tastemill.sources.scratch import materialize

# Word characters after ASCII lowercasing: digits, a-z and any non-ASCII character.
WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

# Maximum number of 64-bit cells in the benchmark fingerprint bitmap (16 MiB).
MAX_BITMAP_CELLS = 1 << 21

_SEED_KEY = ["span", "fingerprint"]
_SEED = pa.struct(
    {
        "span": pa.int32(),
        "fingerprint": pa.int64(),
        "position": pa.int64(),
        "before": pa.binary(),
        "after": pa.binary(),
    }
)
_SCAN = pa.struct({"n_words": pa.int64(), "seeds": pa.list_(_SEED)})
_SCAN_TYPE = (
    "n_words long, "
    "seeds array<struct<span int, fingerprint long, position long, before binary, after binary>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    span_words: int = 10,
    gram_words: int = 5,
    id_col: str = "doc_id",
) -> DataFrame:
    """Find passages of each ``text`` in ``docs`` that occur in ``benchmark`` (``item_id, text``).

    A passage matches if it has ``span_words`` words or is an entire shorter item. Both sides keep
    the minimum hash of the ``gram_words``-word n-grams in each such span, so matching spans always
    share a fingerprint. After joining on fingerprints, each hit is extended in both directions and
    the surrounding spans are compared with the benchmark word for word. There are no false
    negatives, and hash collisions cannot cause false positives. Each hit is extended once,
    regardless of how many items share it.

    Returns one row per input row, including duplicates and null ids, with the id, ``n_words``,
    ``n_hit`` (matched word count), ``spans`` (merged ``start, end`` word ranges, end exclusive),
    sorted ``item_ids`` and ``contaminated``. Null and empty texts have no words in either input.
    Items with the same id count as one. Items with a null id still match but are omitted from
    ``item_ids``. An empty benchmark produces no matches. Texts are never shuffled.
    """
    if not 1 <= gram_words <= span_words:
        raise ValueError("gram_words must be between 1 and span_words")
    passages, group_items = _build_benchmark_index(benchmark, span_words, gram_words)
    index = Lookup.of(passages.table.select(*_SEED_KEY).distinct())
    span_lengths = [row.span for row in index.table.select("span").distinct().collect()]
    bitmap_bc = docs.sparkSession.sparkContext.broadcast(
        _build_fingerprint_bitmap(index)
    )
    scan = _scan(
        lambda words: extract_matching_seeds(
            words, span_lengths, gram_words, bitmap_bc.value
        )
    )
    scanned = materialize(
        docs.select(col(id_col).alias("id"), scan.alias("scan"))
        .select("id", "scan.*")
        .withColumn("row", monotonically_increasing_id())
    )
    hits = index.attach(scanned.select("row", inline("seeds")), _SEED_KEY, "semi")
    matches = passages.attach(_extend_seeds(hits), [*_SEED_KEY, "passage"])
    doc_coverage = scanned.drop("seeds").join(
        covered_words(matches, group_items), "row", "left"
    )
    covered = coalesce("covered", array())
    return doc_coverage.select(
        col("id").alias(id_col),
        "n_words",
        size(covered).cast("long").alias("n_hit"),
        _consecutive_ranges(covered).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        (size(covered) > 0).alias("contaminated"),
    )


def covered_words(matches: DataFrame, holders: Lookup) -> DataFrame:
    """Return the sorted matched word positions and benchmark item ids for each ``row``.

    ``holders`` maps each passage ``group`` to the benchmark items that contain its passages.
    """
    spans = collect_set(struct("start", "span"))
    positions = transform(spans, lambda s: sequence(s.start, s.start + s.span - 1))
    covered = sort_array(array_distinct(flatten(positions))).alias("covered")
    coverage = materialize(
        matches.groupBy("row").agg(covered, collect_set("group").alias("groups"))
    )
    items = holders.attach(
        coverage.select("row", explode("groups").alias("group")), ["group"]
    )
    item_ids = items.groupBy("row").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return coverage.drop("groups").join(item_ids, "row")


def _scan(extract_seeds: Callable[[Words], list]) -> Column:
    """Return the word count and seeds (fingerprints with surrounding words) of ``text``."""
    word_bytes = byte_table(WORD_CHARACTER)

    def scan(texts):
        blocks = (Words.of(block, word_bytes) for block in text_blocks(texts))
        arrays = [
            pa.array(zip(words.counts, extract_seeds(words)), _SCAN) for words in blocks
        ]
        return pa.chunked_array(arrays, _SCAN).combine_chunks()

    return arrow_udf(scan, _SCAN_TYPE)("text")


def _build_benchmark_index(
    benchmark: DataFrame, span_words: int, gram_words: int
) -> tuple[Lookup, Lookup]:
    """Build two lookups: fingerprint to distinct passages and ``group``, and group to items."""
    scan = _scan(lambda words: extract_item_seeds(words, span_words, gram_words))
    groups = materialize(
        _extend_seeds(benchmark.select("item_id", inline(scan["seeds"])))
        .groupBy(*_SEED_KEY, "passage")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .groupBy("item_ids")
        .agg(collect_list(struct(*_SEED_KEY, "passage")).alias("passages"))
        .withColumn("group", monotonically_increasing_id())
    )
    passages = groups.select("group", inline("passages"))
    group_items = groups.select("group", explode_outer("item_ids").alias("item_id"))
    return Lookup.measured(passages), Lookup.measured(group_items)


def _build_fingerprint_bitmap(index: Lookup) -> np.ndarray:
    """Build a bitmap to prefilter the fingerprint join: no false negatives, few false positives."""
    bitmap = np.zeros(min(MAX_BITMAP_CELLS, 64 * (index.n_rows + 1)), np.int64)
    cells = (
        index.table.groupBy(
            expr(f"pmod(shiftright(fingerprint, 6), {len(bitmap)}) AS cell")
        )
        .agg(expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap


def _extend_seeds(seeds: DataFrame) -> DataFrame:
    """Explode each seed into every surrounding ``span``-word ``passage`` and its ``start``."""

    def tokenize(column: str) -> Column:
        return regexp_extract_all(
            col(column).cast("string"), lit(f"{WORD_CHARACTER}+"), 0
        )

    return (
        seeds.withColumn("before", tokenize("before"))
        .withColumn("words", concat("before", tokenize("after")))
        .withColumn("shift", expr("explode(sequence(0, size(words) - span))"))
        .withColumn("start", expr("position - size(before) + shift"))
        .withColumn("passage", expr("array_join(slice(words, shift + 1, span), ' ')"))
    )


def _consecutive_ranges(positions: Column) -> Column:
    """Merge consecutive values of a sorted array into half-open ``start, end`` ranges."""
    next_positions = transform(positions, lambda position: position + 1)
    return zip_with(
        array_except(positions, next_positions),
        array_except(next_positions, positions),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
