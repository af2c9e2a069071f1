import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastemill.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    plan_slots,
)
from tastemill.llm.tokenizer import tokenizer_file
from tests.helpers import make_df
from tests.llm.samples import EDGE_CASE_DOCS, documents, add_conflicting_columns

WORD_BPE = "word_bpe_49k.json"


def best_fit_decreasing(lengths, capacity):
    """Pack pieces one at a time with best-fit decreasing and return sorted sequence lengths."""
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (size for size in bin_sizes if size + length <= capacity), default=0
        )
        if best_fit:
            bin_sizes.remove(best_fit)
        bin_sizes.append(best_fit + length)
    return sorted(bin_sizes)


def get_sequence_lengths(placements):
    """Return sorted sequence lengths, asserting that the placements have no gaps or overlaps."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


@given(st.lists(st.integers(1, 24), max_size=80))
def test_histogram_plan_matches_best_fit_decreasing(lengths):
    placements = [
        (
            run.first_sequence + sequence,
            run.first_offset + slot * run.length,
            run.length,
        )
        for run in plan_slots(Counter(lengths), 24)
        for rank in range(run.end_rank - run.first_rank)
        for sequence, slot in [divmod(rank, run.per_sequence)]
    ]
    assert get_sequence_lengths(placements) == best_fit_decreasing(lengths, 24)


def test_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randint(1, 10**10) for length in range(1, 2049)}
    assert len(plan_slots(histogram, 2048)) < 8 * 2048


def test_packing_matches_best_fit_with_skewed_lengths(spark):
    rng = random.Random(1)
    lengths = [rng.choice([30, rng.randint(1, 100)]) for _ in range(1200)]
    valid_rows = [
        (doc_id // 2 or None, 0, length) for doc_id, length in enumerate(lengths)
    ]
    invalid_rows = [(-1, 0, None), (-2, 0, 0), (-3, 0, 101)]
    pieces_df = add_conflicting_columns(
        make_df(spark, valid_rows + invalid_rows, "doc_id long, piece int, length long")
    )
    packed = pack_pieces(pieces_df, 100).collect()
    assert Counter(row[:3] for row in packed) == Counter(valid_rows + invalid_rows)
    assert {row[:3] for row in packed if row.sequence_id is None} == set(invalid_rows)
    placements = [
        (row.sequence_id, row.offset, row.length)
        for row in packed
        if row[:3] not in invalid_rows
    ]
    assert get_sequence_lengths(placements) == best_fit_decreasing(lengths, 100)


def test_sequences_preserve_all_tokens_of_edge_case_documents(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, EDGE_CASE_DOCS), tokenizer_file(WORD_BPE), 0, 512
    )
    actual = defaultdict(Counter)
    for row in assemble_sequences(pack_pieces(pieces_df, 512)).collect():
        assert len(row.ids) == 4 * sum(row.lengths) <= 4 * 512
        parts = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)[:-1])
        for doc_id, ids in zip(row.doc_ids, parts, strict=True):
            actual[doc_id][tuple(ids.tolist())] += 1

    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_BPE))
    expected = defaultdict(Counter)
    for doc_id, text in EDGE_CASE_DOCS:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        expected[doc_id].update(
            ids[start : start + 512] for start in range(0, len(ids), 512)
        )
    assert actual == expected


def test_splits_only_documents_exceeding_sequence_length(spark):
    docs_df = documents(spark, [(1, "a a a"), (2, "a a a a")])
    pieces = (
        tokenize_into_pieces(docs_df, tokenizer_file(WORD_BPE), 0, 4)
        .drop("ids")
        .collect()
    )
    assert sorted(pieces) == [(1, 0, 0, 4), (2, 0, 0, 4), (2, 1, 4, 1)]


def test_empty_input_returns_no_sequences(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, []), tokenizer_file(WORD_BPE), 0, 8
    )
    assert assemble_sequences(pack_pieces(pieces_df, 8)).isEmpty()
