import hashlib
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastemill.llm.exact_copies import (
    chunk_documents,
    find_duplicate_groups,
    find_duplicate_chunks,
    restore_texts,
)
from tastemill.llm.kernels.chunks import ChunkingConfig, single_spaced
from tastemill.llm.lots import bucketed_join_context, stage_bucketed
from tests.helpers import get_physical_plan
from tests.llm.samples import EDGE_CASE_DOCS, documents, generate_text

SMALL_CHUNKS = ChunkingConfig(shortest=16, spacing=24, longest=100)

FIRST = generate_text(20, 300)
SECOND = generate_text(21, 300, "fr")
DOCS = [
    *EDGE_CASE_DOCS,
    *(
        (100 + n, FIRST.replace(" ", "\t\r\n "[n % 4] * (1 + n % 3), n))
        for n in range(30)
    ),
    *(
        (200, FIRST + SECOND),
        (201, SECOND + FIRST),
        (202, FIRST + FIRST),
        (203, f"{FIRST} "),
    ),
    *((204, FIRST.replace(" ", " ", 1)), (205, FIRST.upper()), (None, FIRST)),
    *((None, "no id"), (None, "no  id"), (206, "x" * 5000), (207, "x" * 5001)),
]


def normalised(text):
    return re.sub("[ \t-\r]+", " ", text or "")


def brute_force_duplicates(docs):
    groups, rows = defaultdict(list), Counter()
    for doc_id, text in docs:
        groups[normalised(text)].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        rows.update(
            (doc_id, ids[0], len(ids), n == 0, digest) for n, doc_id in enumerate(ids)
        )
    return rows


@given(st.lists(st.text(" \t\n\v\f\r\x1c\x85abé東", max_size=400)))
def test_chunking_is_lossless_and_independent_of_batching(texts):
    texts, expected = [single_spaced(text.encode()) for text in texts], map(
        normalised, texts
    )
    for text, expected_text, chunks in zip(
        texts, expected, SMALL_CHUNKS.cut(texts), strict=True
    ):
        assert b"".join(chunks).decode() == expected_text and [chunks] == list(
            SMALL_CHUNKS.cut([text])
        )
        assert all(16 <= len(chunk) <= 100 for chunk in chunks[:-1])


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(1, 200_000).encode()
    before, after = ChunkingConfig().cut(
        [text, b"a new start " + text[:700_000] + b"!" + text[700_000:]]
    )
    assert len(before) > 900 and len(set(after) - set(before)) <= 6


@pytest.mark.parametrize("hash_bits", [63, 9, 1])
def test_duplicate_groups_match_brute_force_despite_hash_collisions(
    spark, any_scale, hash_bits
):
    store = chunk_documents(documents(spark, DOCS), hash_bits=hash_bits)
    assert Counter(
        map(tuple, find_duplicate_groups(store).collect())
    ) == brute_force_duplicates(DOCS)


@pytest.mark.parametrize("hash_bits", [63, 9])
def test_store_deduplicates_chunks_and_restores_texts(spark, hash_bits):
    store = chunk_documents(documents(spark, DOCS), SMALL_CHUNKS, hash_bits)
    ids, contents = zip(*store.chunks.collect())
    assert len(set(ids)) == len(set(map(bytes, contents))) == len(ids)
    restored = Counter(map(tuple, restore_texts(store).collect()))
    assert restored == Counter((doc_id, normalised(text)) for doc_id, text in DOCS)


@pytest.mark.parametrize("n_lots", [2, 6])
def test_find_duplicate_chunks_avoids_content_shuffle_and_broadcast(spark, n_lots):
    # Each row has a unique chunk, one shared by all rows, and one shared with a row in another bucket.
    hashes_expr = "array(id, -1, -2 - id % 300) AS hashes"
    df = spark.range(0, 600, 1, n_lots).selectExpr("id AS row", hashes_expr)
    chunked_df = stage_bucketed(
        df.selectExpr("*", "cast(hashes AS array<string>) AS contents")
    )
    with bucketed_join_context(spark):
        duplicates_df = find_duplicate_chunks(chunked_df)
        plan = get_physical_plan(duplicates_df)
        actual = Counter(map(tuple, duplicates_df.collect()))
    assert actual == {(-1, "-1"): 600} | {(-2 - n, str(-2 - n)): 2 for n in range(300)}
    plan_above_scan, scan = plan.split("FileScan")[:2]
    assert "contents#" in scan.splitlines()[0] and "Exchange" not in plan_above_scan
    assert "Broadcast" not in plan


def test_chunking_leaves_session_config_and_catalog_unchanged(spark):
    before = spark.conf.getAll, spark.catalog.listTables()
    chunk_documents(documents(spark, DOCS[:5]))
    assert (spark.conf.getAll, spark.catalog.listTables()) == before


def test_empty_input_returns_no_rows(spark):
    store = chunk_documents(documents(spark, []))
    assert find_duplicate_groups(store).isEmpty() and restore_texts(store).isEmpty()
