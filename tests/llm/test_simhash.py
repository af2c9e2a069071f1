import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import expr

from tastemill.functions.numbers import total
from tastemill.llm import simhash
from tastemill.llm.kernels.hamming import find_spanning_edges
from tastemill.llm.simhash import group_fingerprints, find_near_duplicate_groups
from tests.helpers import make_df
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def brute_force_components(fingerprints, max_distance):
    """Return a Counter of ``(doc_id, fingerprint, component_id)`` from an all-pairs comparison."""
    values = np.array([value for _, value in fingerprints], np.int64).view(np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(fingerprints))
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    doc_ids = np.array([doc_id for doc_id, _ in fingerprints], object)
    component_ids = (
        min(set(doc_ids[labels == label]) - {None}, default=None) for label in labels
    )
    return Counter(
        (*row, component_id)
        for row, component_id in zip(fingerprints, component_ids, strict=True)
    )


def make_chained_and_clustered_fingerprints(max_distance):
    """Generate random walks with steps at or just above ``max_distance``, plus a dense cluster."""
    rng, values = random.Random(max_distance), []
    for _ in range(60):
        values.append(rng.getrandbits(64))
        for _ in range(8):
            bits = rng.sample(range(64), max_distance + rng.choice([0, 0, 0, 1]))
            values.append(values[-1] ^ sum(1 << bit for bit in bits))
    values += [
        values[0] ^ sum(1 << 4 * b for b in rng.sample(range(16), 5))
        for _ in range(150)
    ]
    rng.shuffle(values)
    return [(doc_id, to_signed_int64(value)) for doc_id, value in enumerate(values)]


@pytest.mark.parametrize("max_distance, n_segments", [(4, 3), (4, 2), (7, 4), (0, 3)])
def test_groups_match_brute_force(spark, max_distance, n_segments):
    fingerprints = make_chained_and_clustered_fingerprints(max_distance)
    df = make_df(spark, fingerprints, "doc_id long, fingerprint long")
    groups_df = group_fingerprints(df, max_distance, n_segments=n_segments)
    assert Counter(map(tuple, groups_df.collect())) == brute_force_components(
        fingerprints, max_distance
    )


def test_tiling_large_buckets_preserves_components(spark, monkeypatch, no_broadcast):
    monkeypatch.setattr(simhash, "TILE_ROWS", 3)
    fingerprints = make_chained_and_clustered_fingerprints(4)
    df = add_conflicting_columns(
        make_df(spark, fingerprints, "doc_id long, value long")
    ).drop("fingerprint")
    groups_df = group_fingerprints(df.withColumnRenamed("value", "fingerprint"), 4)
    result = groups_df.select("doc_id", "fingerprint", "component_id").collect()
    assert Counter(map(tuple, result)) == brute_force_components(fingerprints, 4)


def test_dense_cluster_has_bounded_comparisons_per_fingerprint(spark, monkeypatch):
    original_verified_links = simhash._verified_links
    comparisons = []

    def record_comparisons(tiles_df, *args):
        pair_count = expr("count_if(is_probe) * count_if(NOT is_probe) AS pairs")
        comparisons.append(
            tiles_df.groupBy("key", "tile")
            .agg(pair_count)
            .agg(total("pairs"))
            .first()[0]
        )
        return original_verified_links(tiles_df, *args)

    monkeypatch.setattr(simhash, "_verified_links", record_comparisons)
    cluster_df = spark.range(20_000).selectExpr("id AS doc_id", "id AS fingerprint")
    groups_df = group_fingerprints(cluster_df, 4).groupBy("component_id").count()
    assert groups_df.collect() == [(0, 20_000)]
    assert sum(comparisons) < 3 * simhash.TILE_ROWS * 20_000


def test_dense_cluster_yields_spanning_tree_instead_of_all_pairs():
    fingerprints = np.tile([1 << i | 1 << j for i in range(40) for j in range(i)], 2)
    is_probe = np.arange(len(fingerprints)) < len(fingerprints) // 2
    nodes, roots = find_spanning_edges(
        np.zeros(len(fingerprints)), is_probe, fingerprints, 4
    )
    assert len(nodes) == len(fingerprints) // 2 - 1 and len(set(roots)) == 1


def test_edge_case_texts_and_near_duplicates(spark):
    original = generate_text(0, 2000)
    docs = [
        *EDGE_CASE_DOCS,
        (20, original),
        (21, f"{original.upper()} again"),
        (22, "a b\x0bc d\x1ce"),
    ]
    groups = find_near_duplicate_groups(documents(spark, docs)).collect()
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    assert Counter(map(tuple, groups)) == brute_force_components(fingerprints, 4)
    assert {row.component_id for row in groups if row.doc_id in (20, 21)} == {20}


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
