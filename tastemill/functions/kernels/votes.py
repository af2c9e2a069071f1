"""Mean-rating predictions from the neighbor profiles collected for a block of users."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.functions.kernels.batches import flatten
from tastemill.functions.kernels.ragged import run_starts, split_by_weight
from tastemill.functions.numbers import SCORE_DECIMALS

_VOTES_PER_BATCH = 1 << 16


def aggregate_votes(
    table: pa.Table, top_k: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Aggregate ``user_id, movies, sums, n_raters`` rows into ``user_id, offers`` recommendations.

    Each user's rows must be contiguous. Each value in ``sums`` is a total of ``n_raters`` ratings.
    A row with no raters lists the user's own movies, which are excluded, as are movies whose
    ratings sum to zero. If ``top_k`` is set, only that many movies are kept per user, plus ties.
    """
    user_indices = _factorize_ids(table["user_id"].combine_chunks())
    offsets = np.append(run_starts(user_indices), len(table))
    n_votes = np.bincount(
        user_indices, np.asarray(pc.list_value_length(table["movies"]))
    )
    for batch in split_by_weight(n_votes, _VOTES_PER_BATCH):
        batch_rows = slice(offsets[batch.start], offsets[batch.stop])
        yield _build_recommendation_batch(
            table[batch_rows], user_indices[batch_rows] - batch.start, top_k
        )


def _build_recommendation_batch(
    table: pa.Table, user_indices: np.ndarray, top_k: int | None
) -> pa.RecordBatch:
    users = table["user_id"].take(run_starts(user_indices)).combine_chunks()
    movies, lengths = flatten(table["movies"])
    user_movie_keys = np.repeat(user_indices, lengths) << 32 | _factorize_ids(
        pa.array(movies)
    )
    order = np.argsort(user_movie_keys)
    starts = run_starts(user_movie_keys[order])
    rater_counts = np.repeat(table["n_raters"], lengths)[order]
    sums = np.add.reduceat(flatten(table["sums"])[0][order], starts, dtype=float)
    is_candidate = (np.minimum.reduceat(rater_counts, starts) > 0) & (sums != 0)
    n_raters = np.add.reduceat(rater_counts, starts)[is_candidate]
    first_indices = order[starts[is_candidate]]
    user_indices = user_movie_keys[first_indices] >> 32
    predictions = sums[is_candidate] / n_raters
    recommendations = pa.StructArray.from_arrays(
        [movies[first_indices], predictions, n_raters],
        ["movie_id", "prediction", "n_raters"],
    )
    if top_k is not None:
        in_top_k = _top_k_mask(user_indices, predictions, top_k)
        user_indices = user_indices[in_top_k]
        recommendations = recommendations.filter(in_top_k)
    offsets = np.searchsorted(user_indices, np.arange(len(users) + 1)).astype(np.int32)
    return pa.record_batch(
        {"user_id": users, "offers": pa.ListArray.from_arrays(offsets, recommendations)}
    )


def _top_k_mask(
    user_indices: np.ndarray, predictions: np.ndarray, top_k: int
) -> np.ndarray:
    """Return a mask of each user's ``top_k`` predictions, including ties after rounding."""
    scale = 10.0**SCORE_DECIMALS
    scores = np.rint(predictions * scale) / scale
    starts = run_starts(user_indices)
    lengths = np.diff(starts, append=len(user_indices))
    cutoff_indices = np.lexsort((-scores, user_indices))[
        starts + np.minimum(lengths, top_k) - 1
    ]
    return scores >= np.repeat(scores[cutoff_indices], lengths)


def _factorize_ids(ids: pa.Array) -> np.ndarray:
    """Encode ids as zero-based integer codes in order of first appearance."""
    return np.asarray(ids.dictionary_encode(null_encoding="encode").indices, np.int64)
