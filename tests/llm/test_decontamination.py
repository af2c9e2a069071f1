import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastemill.llm import decontamination
from tastemill.llm.decontamination import WORD_CHARACTER, find_contamination
from tastemill.llm.kernels.winnow import winnow
from tastemill.llm.kernels.words import Words, byte_table
from tests.helpers import make_df
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    add_conflicting_columns,
)

WORD_LISTS = st.lists(st.sampled_from("abcd"), max_size=20)


def tokenize(text):
    return re.findall(f"{WORD_CHARACTER}+", (text or "").encode().lower().decode())


def brute_force_contamination(doc_id, text, items):
    words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        ngram_size = min(10, len(item))
        ngrams = {
            tuple(item[pos : pos + ngram_size])
            for pos in range(len(item) - ngram_size + 1)
        } - {()}
        for pos in range(len(words) - ngram_size + 1):
            if tuple(words[pos : pos + ngram_size]) in ngrams:
                matched_positions.update(range(pos, pos + ngram_size))
                item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        frozenset(matched_positions),
        tuple(sorted(item_ids - {None})),
        bool(matched_positions),
    )


def collect_contamination(spark, docs, items):
    benchmark_df = add_conflicting_columns(
        make_df(spark, items, "item_id long, text string")
    )
    results = Counter()
    for row in find_contamination(documents(spark, docs), benchmark_df).collect():
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:])
        )
        matched_positions = frozenset(pos for span in row.spans for pos in range(*span))
        results[
            row.doc_id,
            row.n_words,
            row.n_hit,
            matched_positions,
            tuple(row.item_ids),
            row.contaminated,
        ] += 1
    return results


@given(
    WORD_LISTS, WORD_LISTS, st.lists(st.sampled_from("abcd"), min_size=10, max_size=10)
)
def test_span_fingerprints_are_preserved_in_any_context(prefix, suffix, span):
    def get_fingerprints(words):
        block = Words.of([" ".join(words).encode()], byte_table(WORD_CHARACTER))
        return set(zip(*winnow(block, 10, 5)))

    span_fingerprints = {
        (pos + len(prefix), value) for pos, value in get_fingerprints(span)
    }
    assert span_fingerprints and span_fingerprints <= get_fingerprints(
        prefix + span + suffix
    )


def test_winnowing_density_is_about_two_sevenths():
    words = Words.of([generate_text(0, 5000).encode()], byte_table(WORD_CHARACTER))
    assert len(winnow(words, 10, 5)[0]) / 5000 == pytest.approx(2 / 7, abs=0.02)


def test_matches_brute_force_on_two_word_vocabulary(spark, any_scale):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("aB", k=rng.randint(0, 60))) for _ in range(150)]
    items = [(size, " ".join(rng.choices("Ab", k=size))) for size in range(6, 24)]
    docs = list(enumerate(texts))
    assert collect_contamination(spark, docs, items) == Counter(
        brute_force_contamination(*doc, items) for doc in docs
    )


def test_partial_match_requires_ten_consecutive_words(spark):
    item = generate_text(1, 30).split()
    docs = [
        (size, f"Before: {', '.join(item[7 : 7 + size]).upper()}. After")
        for size in (9, 10)
    ]
    results = {
        row[0]: row[3]
        for row in collect_contamination(spark, docs, [(1, " ".join(item))])
    }
    assert results == {9: set(), 10: set(range(1, 11))}


def test_prefix_shared_by_many_items_is_matched_once_per_position(spark, monkeypatch):
    match_counts = []
    original_covered_words = decontamination.covered_words

    def spy_covered_words(matches_df, items_df):
        match_counts.append(matches_df.count())
        return original_covered_words(matches_df, items_df)

    monkeypatch.setattr(decontamination, "covered_words", spy_covered_words)
    docs = [
        (
            n,
            f"{generate_text(n, 9)} {generate_text(-99, 20)} {generate_text(n, 9, 'de')}",
        )
        for n in range(20)
    ]
    for n_items in (1, 300):
        items = [
            (n, f"{generate_text(-99, 20)} {generate_text(n, 12, 'fr')}")
            for n in range(n_items)
        ]
        assert collect_contamination(spark, docs, items) == Counter(
            brute_force_contamination(*doc, items) for doc in docs
        )
    assert match_counts[0] <= match_counts[1] < 2 * match_counts[0]


def test_edge_case_documents_and_benchmark_items(spark):
    long_text_suffix = " ".join(EDGE_CASE_DOCS[-1][1].split()[-12:])
    items = [
        (1, None),
        (2, "..."),
        (3, "ONE"),
        (3, "東京 😀"),
        (None, generate_text(9, 15)),
    ]
    items += [(4, long_text_suffix), (4, long_text_suffix), (5, generate_text(5, 11))]
    assert collect_contamination(spark, EDGE_CASE_DOCS, items) == Counter(
        brute_force_contamination(*doc, items) for doc in EDGE_CASE_DOCS
    )


def test_empty_tables(spark):
    assert not collect_contamination(spark, [], [(1, "an item")])
    assert list(collect_contamination(spark, [(1, "a text")], [])) == [
        (1, 2, 0, frozenset(), (), False)
    ]
