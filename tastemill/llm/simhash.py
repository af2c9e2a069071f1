"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    posexplode,
    shiftrightunsigned,
)

from tastemill.functions.kernels.batches import group_starts, rebatch_by_key
from tastemill.functions.numbers import array_literal, hash_bucket
from tastemill.llm.frames import nest_input_columns, unnest_input_columns
from tastemill.llm.kernels.hamming import fingerprints, find_spanning_edges
from tastemill.llm.kernels.words import text_blocks
from tastemill.operators.components import connected_components, relabel
from tastemill.operators.joins import Lookup, Tiling, repartition_for_compute
from tastemill.sources.scratch import materialize

# Buckets with more probes or entries than this are split into tiles and spread across tasks.
TILE_ROWS = 1024

# At or above this many fingerprints, random collisions overload the buckets of a three-segment
# index, so two segments are cheaper despite their larger Hamming balls. Both find the same edges.
TWO_SEGMENTS_FROM = 1 << 30

_BLOCK_ROWS = 1 << 16


class Segment(NamedTuple):
    """A ``width``-bit fingerprint slice at offset ``shift``, searched within Hamming ``radius``."""

    shift: int
    width: int
    radius: int

    def key(self, fingerprint: str) -> Column:
        """Return the bucket key for this segment. The high bits identify the segment."""
        bits = shiftrightunsigned(fingerprint, self.shift).bitwiseAND(
            (1 << self.width) - 1
        )
        return bits.bitwiseOR(self.shift << 32)

    def ball(self) -> list[int]:
        """Return the Hamming ball as XOR masks with at most ``radius`` bits set."""
        bit_combinations = (
            combinations(range(self.width), size) for size in range(self.radius + 1)
        )
        return [
            sum(1 << bit for bit in bits)
            for group in bit_combinations
            for bits in group
        ]


def plan_segments(max_distance: int, n_segments: int) -> list[Segment]:
    """Plan segments so that any pair within ``max_distance`` is within at least one's radius.

    A pair needs ``radius + 1`` differing bits in a segment to fall outside its radius. These
    counts sum to ``max_distance + 1``, so by the pigeonhole principle no matching pair is missed.
    """
    if max_distance < 0 or not 2 <= n_segments <= 64:
        raise ValueError(
            "max_distance must not be negative, and n_segments must be from 2 to 64"
        )
    widths = [len(range(i, 64, n_segments)) for i in range(n_segments)]
    return [
        Segment(sum(widths[:i]), widths[i], (max_distance - i) // n_segments)
        for i in range(min(n_segments, max_distance + 1))
    ]


def simhash(text: Column | str, shingle_words: int = 4, seed: int = 42) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles, including repeats, as a long.

    Text is tokenized on ASCII whitespace, and A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null text or text without words hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint(texts):
        chunks = [
            fingerprints(block, shingle_words, seed) for block in text_blocks(texts)
        ]
        return pa.chunked_array(chunks, pa.int64()).combine_chunks()

    return arrow_udf(fingerprint, "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the id, ``passthrough_cols``, ``fingerprint`` and ``component_id`` of each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is labelled with its smallest id. Null and empty texts have fingerprint
    zero and are matched normally. Duplicate rows are preserved. Rows with a null id are also
    matched; a component containing only such rows has a null label. Empty input returns no rows.
    """
    hashed_docs = docs.select(
        id_col, *passthrough_cols, simhash("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(hashed_docs, max_distance, id_col)


def group_fingerprints(
    df: DataFrame,
    max_distance: int,
    id_col: str = "doc_id",
    n_segments: int | None = None,
) -> DataFrame:
    """Add ``component_id`` to rows with an id and a ``fingerprint``.

    Null fingerprints are treated as zero. Fingerprints are deduplicated before the search.
    """
    rows = materialize(
        nest_input_columns(df, id=col(id_col), node=coalesce("fingerprint", lit(0)))
    )
    nodes = materialize(
        rows.groupBy("node").agg(F.min("id").alias("id"), count("*").alias("n"))
    )
    n_segments = n_segments or (3 if nodes.count() < TWO_SEGMENTS_FROM else 2)
    components = _find_components(
        nodes, plan_segments(max_distance, n_segments), max_distance
    )
    duplicate_nodes = materialize(
        nodes.join(components, "node", "left")
        .filter("component IS NOT NULL OR n > 1")
        .select("node", "id", coalesce("component", "node").alias("component"))
    )
    component_labels = Lookup.of(
        duplicate_nodes.groupBy("component").agg(F.min("id").alias("name"))
    )
    node_labels = Lookup.of(
        component_labels.attach(duplicate_nodes, ["component"]).select("node", "name")
    )
    labelled = node_labels.attach(rows, ["node"], "left")
    return unnest_input_columns(labelled, component_id=coalesce("name", "id"))


def _find_components(
    nodes: DataFrame, segments: Sequence[Segment], max_distance: int
) -> DataFrame:
    """Return ``node, component`` for fingerprints connected by pairs within ``max_distance``.

    The first pass salts skewed buckets and searches each sub-bucket independently, at linear cost.
    This connects most of a large near-duplicate cluster, so the second pass only compares pairs
    that could add a new connection.
    """
    index_rows = _entries_and_probes(nodes, segments)
    skew_tiling = Tiling.of(index_rows, ["key"], "is_probe", "NOT is_probe", TILE_ROWS)
    n_salts = greatest("_row_count", "_column_count")
    salted = skew_tiling.with_grid(index_rows).withColumn(
        "tile", hash_bucket(n_salts, "node", "key")
    )
    components = connected_components(_verified_links(salted, max_distance))
    if not skew_tiling.n_tiles:
        return components

    labels = Lookup.measured(components)
    skewed_rows = salted.filter(n_salts > 1).select(
        *index_rows.columns, col("node").alias("component")
    )
    remaining = _split_by_largest_component(
        materialize(relabel(skewed_rows, "component", labels))
    )
    tiling = Tiling.of(remaining, ["key"], "is_probe", "NOT is_probe", TILE_ROWS)
    edges = _verified_links(
        tiling.deal(remaining, "is_probe", "node"), max_distance, tiling.n_tiles
    )
    component_edges = relabel(
        relabel(materialize(edges), "node", labels), "other", labels
    )
    merged = Lookup.measured(connected_components(component_edges))
    return relabel(components, "component", merged).union(merged.table).distinct()


def _split_by_largest_component(skewed_rows: DataFrame) -> DataFrame:
    """Split each bucket in two, covering all pairs except those within its largest component.

    One sub-bucket pairs probes outside that component with all entries. The other pairs probes
    inside the component with entries outside it.
    """
    sizes = skewed_rows.groupBy("key", "component").count()
    largest = Lookup.of(
        sizes.groupBy("key").agg(max_by("component", "count").alias("largest"))
    )
    buckets_sql = """CASE WHEN is_probe THEN array(int(component = largest))
                      WHEN component = largest THEN array(0) ELSE array(0, 1) END"""
    rebucketed = largest.attach(skewed_rows, ["key"]).withColumn(
        "bucket", explode(expr(buckets_sql))
    )
    return rebucketed.selectExpr("node", "2 * key + bucket AS key", "is_probe")


def _verified_links(tiles: DataFrame, max_distance: int, n_tiles: int = 0) -> DataFrame:
    """Return a sparse edge set with the same connectivity as the matches in each ``key, tile``."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, ["key", "tile"], _BLOCK_ROWS):
            starts = group_starts(block, ["key", "tile"])
            buckets = np.repeat(starts, np.diff(starts, append=len(block)))
            columns = (block[name].to_numpy() for name in ("is_probe", "node"))
            edges = find_spanning_edges(buckets, *columns, max_distance)
            yield pa.record_batch(list(edges), ["node", "other"])

    tiles = repartition_for_compute(
        tiles.select("key", "tile", "is_probe", "node"), "key", "tile", n_tiles=n_tiles
    )
    return tiles.sortWithinPartitions("key", "tile").mapInArrow(
        verify_candidates, "node long, other long"
    )


def _entries_and_probes(nodes: DataFrame, segments: Sequence[Segment]) -> DataFrame:
    """Return ``node, key, is_probe`` for each fingerprint's index entries and Hamming-ball probes."""
    masks = array_literal(
        [segment.ball() for segment in segments], "array<array<long>>"
    )
    keys = array(*(segment.key("node") for segment in segments))
    entries = nodes.select("node", posexplode(keys).alias("segment", "own"))
    # Probe neighbouring buckets only from the lower key to the higher, so each pair is found once.
    probes = entries.withColumn("flip", explode(masks[col("segment")]))
    return entries.selectExpr("node", "own AS key", "false AS is_probe").union(
        probes.filter("own ^ flip >= own").selectExpr("node", "own ^ flip", "true")
    )
