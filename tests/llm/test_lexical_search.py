import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import lexical_search
from tastemill.llm.kernels.descent import TreapSearch
from tastemill.llm.kernels.treap import Treap, encode_treap
from tastemill.llm.lexical_search import build_index, load_index, save_index, search
from tests.helpers import make_df
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    add_conflicting_columns,
)

LANGUAGES = ("de", "en", "fr")


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xFF]+", (text or "").encode().lower())


def brute_force_bm25(docs, queries, k, k1=8, b=90):
    term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    n_docs = len(term_freqs)
    n_terms = sum(counts.total() for _, counts in term_freqs)
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)
    query_terms = defaultdict(set)
    for item_id, text in queries:
        query_terms[item_id].update(tokenize(text))

    def score(terms, counts):
        length_norm = 100 - b + b * counts.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in terms & counts.keys()
        )

    hits = Counter()
    for item_id, terms in query_terms.items():
        scores = [(doc_id, score(terms, counts)) for doc_id, counts in term_freqs]
        scores.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        hits.update(
            (item_id, rank, *hit) for rank, hit in enumerate(scores[:k], 1) if hit[1]
        )
    return hits


def collect_search_hits(spark, docs, queries, k, **options):
    index = build_index(documents(spark, docs), **options)
    queries_df = add_conflicting_columns(
        make_df(spark, queries, "item_id string, text string")
    )
    return Counter(map(tuple, search(index, queries_df, k).collect()))


def make_descent(matrix, query_weights, k):
    rows, columns = np.nonzero(matrix)
    treap = Treap(encode_treap(rows, columns, matrix[rows, columns]))
    queries, terms = np.nonzero(query_weights * matrix.any(axis=1))
    return TreapSearch(
        treap,
        queries,
        terms,
        query_weights[queries, terms],
        np.zeros((len(query_weights), k), int),
    )


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 40), st.integers(0, 5000)),
        st.integers(1, 2**31 - 1),
        min_size=1,
    )
)
def test_treap_round_trips_all_points(points):
    matrix = np.zeros((41, 5001), np.int64)
    matrix[tuple(zip(*points))] = list(points.values())
    actual = make_descent(matrix, np.eye(41, dtype=int), len(points)).run()
    assert sorted(actual.T.tolist()) == sorted(
        [*point, weight] for point, weight in points.items()
    )


def test_treap_search_returns_top_k_with_ties_and_prunes_most_cells():
    rng = np.random.default_rng(0)
    term_probs = 1 / np.arange(300, 0, -1) ** 1.2
    matrix = (rng.random((300, 20_000)) < term_probs[:, None]) * rng.integers(
        1, 5, (300, 20_000)
    )
    query_weights = (rng.random((20, 300)) < np.maximum(term_probs, 0.03)) * np.arange(
        300, 0, -1
    )
    treap_search = make_descent(matrix, query_weights, 10)
    scores = query_weights @ matrix
    top_hits = np.argwhere(scores >= np.sort(scores)[:, [-10]]).tolist()
    assert sorted(treap_search.run().T.tolist()) == [
        [q, c, scores[q, c]] for q, c in top_hits
    ]
    assert (
        4 * treap_search.n_cells
        < ((query_weights > 0) @ (matrix > 0).sum(axis=1)).sum()
    )


def test_treap_encoding_is_compact():
    rows, columns = np.nonzero(np.random.default_rng(0).random((500, 2000)) < 0.1)
    assert len(encode_treap(rows, columns, columns % 100)) < 2.5 * len(rows)


@pytest.mark.parametrize("small_limits", [False, True])
def test_search_matches_brute_force_with_duplicate_documents(
    spark, monkeypatch, request, small_limits
):
    if small_limits:
        request.getfixturevalue("no_broadcast")
        monkeypatch.setattr(lexical_search, "SHARD_BYTES", 6000)
        monkeypatch.setattr(lexical_search, "QUERY_BLOCK_BYTES", 2500)
        monkeypatch.setattr(lexical_search, "CELLS_AT_ONCE", 200)
    docs = [
        (300 - n, generate_text(n, 5 + n % 70, LANGUAGES[n % 3])) for n in range(300)
    ]
    docs += [(7 * n % 150 + 400, generate_text(1, 30)) for n in range(150)]
    queries = [
        (f"item {n}", generate_text(n, 1 + n, LANGUAGES[n % 3]).upper())
        for n in range(30)
    ]
    assert collect_search_hits(spark, docs, queries, 10) == brute_force_bm25(
        docs, queries, 10
    )


def test_edge_case_documents_and_queries(spark):
    queries = [
        *(("null", None), ("empty", ""), ("marks", "?!"), ("unknown", "zzz")),
        *(("twice", "one"), ("twice", "one"), ("twice", "3 東京")),
        *(
            (None, generate_text(9, 30)),
            ("case", "ÉTÉ été IT"),
            ("long", generate_text(10, 90_000)),
        ),
    ]
    docs = [*EDGE_CASE_DOCS, (None, "one")]
    hits = collect_search_hits(spark, docs, queries, 4, k1_tenths=12, b_percent=75)
    assert hits == brute_force_bm25(docs, queries, 4, k1=12, b=75)
    assert {hit[0] for hit in hits} == {"twice", None, "case", "long"}


def test_saved_index_is_searchable_in_new_session(spark, tmp_path):
    docs = [(n, generate_text(n, 5 + n)) for n in range(60)]
    path = str(tmp_path / "index")
    save_index(build_index(documents(spark, docs)), path)
    session = spark.newSession()
    queries = [(f"item {n}", generate_text(n, 6)) for n in range(9)]
    queries_df = make_df(session, queries, "item_id string, text string")
    hits_df = search(load_index(session, path), queries_df, 5)
    assert Counter(map(tuple, hits_df.collect())) == brute_force_bm25(docs, queries, 5)


def test_term_in_every_document_has_zero_weight(spark):
    docs = [(n, f"common word{n % 2}") for n in range(600)]
    hits = collect_search_hits(
        spark, docs, [("useless", "common"), ("tied", "common word1")], 2
    )
    assert sorted(hit[:3] for hit in hits) == [("tied", 1, 1), ("tied", 2, 3)]


@pytest.mark.parametrize(
    "docs, items",
    [([], [("a", "one")]), ([(1, None)], [("a", "one")]), ([(1, "one")], [])],
)
def test_empty_input_returns_no_rows(spark, docs, items):
    assert not collect_search_hits(spark, docs, items, 3)
