"""Word-level winnowing fingerprints for a block of texts (Schleimer, Wilkerson and Aiken, 2003)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from tastemill.llm.kernels.runs import positions_in_runs
from tastemill.llm.kernels.words import Words, mix64


def winnow(words: Words, span: int, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word indices and hashes of the minimum-hash n-grams in each ``span``-word window.

    Selection depends only on the window's words, so texts sharing a window select the same n-grams.
    """
    word_hashes = np.pad(words.hashes(), (0, span))
    n_words = len(words.starts)
    window_size = span - ngram_size + 1
    ngram_hashes = np.full(n_words + window_size, span, np.uint64)
    for shift in range(ngram_size):
        ngram_hashes = mix64(
            ngram_hashes + word_hashes[shift : shift + len(ngram_hashes)]
        )
    window = [ngram_hashes[shift : shift + n_words] for shift in range(window_size)]
    min_hashes = np.minimum.reduce(window)
    in_bounds = positions_in_runs(words.counts) + span <= np.repeat(
        words.counts, words.counts
    )
    selected = np.zeros(len(ngram_hashes), bool)
    for shift, shifted in enumerate(window):
        selected[shift : shift + n_words] |= in_bounds & (shifted == min_hashes)
    return np.flatnonzero(selected), ngram_hashes[selected].view(np.int64)


def extract_item_seeds(words: Words, span: int, ngram_size: int) -> list[list[tuple]]:
    """Extract each text's seeds from ``span``-word windows, or the whole text if it is shorter."""
    spans = np.minimum(words.counts, span)
    distinct_spans = np.unique(spans[spans > 0]).tolist()
    return _extract_seeds(
        words,
        distinct_spans,
        ngram_size,
        lambda seed_span, text_ids, _: spans[text_ids] == seed_span,
    )


def extract_matching_seeds(
    words: Words, spans: Sequence[int], ngram_size: int, bitmap: np.ndarray
) -> list[list[tuple]]:
    """Extract each text's seeds for all ``spans``, filtered by a bitmap of low fingerprint bits."""

    def is_in_bitmap(
        _span: int, _text_ids: np.ndarray, fingerprints: np.ndarray
    ) -> np.ndarray:
        return bitmap[(fingerprints >> 6) % len(bitmap)] >> (fingerprints & 63) & 1 == 1

    return _extract_seeds(words, spans, ngram_size, is_in_bitmap)


def _extract_seeds(
    words: Words,
    spans: Sequence[int],
    ngram_size: int,
    predicate: Callable[..., np.ndarray],
) -> list[list[tuple]]:
    """Return each text's seeds as ``(span, fingerprint, word position, left text, right text)``.

    The right text starts at the n-gram. Together, the two texts cover every ``span``-word window
    that contains it.
    """
    seeds: list[list[tuple]] = [[] for _ in words.counts]
    for span in spans:
        length = min(ngram_size, span)
        word_indices, fingerprints = winnow(words, span, length)
        text_ids = np.searchsorted(words.firsts, word_indices, "right") - 1
        mask = predicate(span, text_ids, fingerprints)
        word_indices = word_indices[mask]
        fingerprints = fingerprints[mask]
        text_ids = text_ids[mask]
        text_starts = words.firsts[text_ids]
        text_ends = words.firsts[text_ids + 1]
        context_starts = words.starts[
            np.maximum(word_indices - (span - length), text_starts)
        ]
        context_ends = words.ends[np.minimum(word_indices + span, text_ends) - 1]
        columns = np.stack(
            [
                text_ids,
                fingerprints,
                word_indices - text_starts,
                context_starts,
                words.starts[word_indices],
                context_ends,
            ]
        )
        for (
            text_id,
            fingerprint,
            position,
            start,
            ngram_start,
            end,
        ) in columns.T.tolist():
            left_text = words.data[start:ngram_start]
            right_text = words.data[ngram_start:end]
            seeds[text_id].append((span, fingerprint, position, left_text, right_text))
    return seeds
