"""Count and score hashed word and affix features for language identification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.llm.kernels.words import Words, text_blocks

FEATURE_BITS = 17
AFFIX_BYTES = 3

# Smoothing: the probability mass per language spread uniformly over all features, seen or not.
_UNSEEN_SHARE = 0.05

# A word, its prefix and its suffix are highly correlated, so they count as one observation.
_FEATURES_PER_WORD = 3

# The most frequent words of some languages, for a heuristic that needs no labelled texts.
FUNCTION_WORDS = {
    "de": "der die und den von zu das mit sich auf für ist im dem nicht ein eine",
    "en": "the of and to is that for it with was by this are from",
    "es": "el la de que y los del se las por un para con una su al lo",
    "fr": "le la de et les des un du une que est pour qui dans par pas sur avec",
    "it": "il la di che per un non della una sono gli alla nel più",
    "nl": "de het een van dat op zijn voor met niet aan ook bij",
    "pt": "de que não uma um para com por mais dos foi são ao",
}


def count_features(
    batches: Iterator[pa.RecordBatch], n_languages: int
) -> pa.RecordBatch:
    """Aggregate ``language, text`` batches into a sparse language-by-feature count matrix.

    Return ``cell, count`` rows, where ``cell`` is the flat index into the matrix.
    """
    counts = np.zeros(n_languages << FEATURE_BITS, np.int64)
    for batch in batches:
        languages = batch["language"].to_numpy()
        for texts in text_blocks(batch["text"]):
            words = Words.of_letters(texts)
            row_offsets = np.repeat(
                languages[: len(texts)] << FEATURE_BITS, words.counts
            )
            np.add.at(counts, (row_offsets + _extract_features(words)).ravel(), 1)
            languages = languages[len(texts) :]
    return pa.record_batch(
        {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def weights_from_counts(
    cells: np.ndarray, counts: np.ndarray, n_languages: int
) -> np.ndarray:
    """Compute smoothed log-likelihood ratios per language and feature against a uniform model."""
    table = np.zeros((n_languages, 1 << FEATURE_BITS), np.float32)
    table.flat[cells] = counts
    ratios = table / np.maximum(
        table.mean(axis=1, keepdims=True), np.finfo(np.float32).tiny
    )
    return np.log((1 - _UNSEEN_SHARE) * ratios + _UNSEEN_SHARE) / _FEATURES_PER_WORD


def sum_weights(
    texts: list[bytes], weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language scores with a trailing zero, and a mask of texts with words."""
    words = Words.of_letters(texts)
    features = _extract_features(words)
    has_words = words.counts > 0
    scores = np.zeros((len(texts), len(weights) + 1))
    for language, row in enumerate(weights):
        word_scores = row[features].sum(axis=0, dtype=float)
        scores[has_words, language] = np.add.reduceat(
            word_scores, words.firsts[:-1][has_words]
        )
    return scores, has_words


def guess_languages(words: Words) -> np.ndarray:
    """Return the language with the most function word matches per text, or "other" if none."""
    function_words = Words.of_letters(
        [word_list.encode() for word_list in FUNCTION_WORDS.values()]
    )
    hashes, text_ids = words.hashes(), np.repeat(
        np.arange(len(words.counts)), words.counts
    )
    is_function_word = np.asarray(pc.is_in(hashes, pa.array(function_words.hashes())))
    hashes, text_ids = hashes[is_function_word], text_ids[is_function_word]
    votes = [
        np.bincount(
            text_ids[np.isin(hashes, language_hashes)], minlength=len(words.counts)
        )
        for language_hashes in np.split(
            function_words.hashes(), function_words.firsts[:-1]
        )
    ]
    return np.array(["other", *FUNCTION_WORDS])[np.argmax(votes, axis=0)]


def _extract_features(words: Words) -> np.ndarray:
    return words.features([AFFIX_BYTES], [AFFIX_BYTES], FEATURE_BITS)
