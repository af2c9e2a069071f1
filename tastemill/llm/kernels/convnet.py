"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tastemill.llm.kernels.runs import offsets_from_lengths, positions_in_runs
from tastemill.llm.kernels.words import Words

FEATURE_BITS = 19
STEM_BYTES = (4, 6)

# Trained weights are quantized to this step. Sums of their products are then exact in any order,
# so a text's score does not depend on the other texts in its batch.
_WEIGHT_STEP = 2.0**-8

# Activations within this tolerance count as one peak, so repeated n-grams are pooled only once.
_MAX_POOL_TOLERANCE = np.float32(1e-4)

# Additive smoothing: the pseudocount added to every feature in each class.
_PRIOR_COUNT = 4.0

# A feature's log-count ratio is zero unless its positive-class count exceeds chance by this factor.
_NOISE_MARGIN = 3.0


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters."""

    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 3
    peaks: int = 3
    dimensions: int = 8
    steps: int = 400
    batch_size: int = 32
    rate: float = 0.05
    embedding_rate: float = 0.003
    seed: int = 0


def word_features(words: Words) -> np.ndarray:
    """Return each word's embedding indices: one for the whole word and one per stem prefix."""
    return words.features(STEM_BYTES, [], FEATURE_BITS)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


@dataclass
class ConvNet:
    """A 1D convolutional network with k-max pooling (Kalchbrenner et al., 2014).

    ``taps[j]`` holds the kernel weights at word offset ``j`` for the filters wider than ``j``.
    Filters are ordered by descending width, and texts are zero-padded at the end. Pooling keeps
    each filter's highest distinct activations (peaks), which distinguishes one isolated match from
    several. ``output`` has a weight for each peak and filter.
    """

    embeddings: np.ndarray
    taps: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    def logits(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the logits of texts with ``lengths`` words each, or ``-inf`` for empty texts."""
        logits = np.full(len(lengths), -np.inf)
        if lengths.any():
            peaks = [
                peak
                for peak, _ in self._peaks(self.embed(features), lengths[lengths > 0])
            ]
            logits[lengths > 0] = self._read_out(peaks)[1]
        return logits

    def embed(self, features: np.ndarray) -> np.ndarray:
        """Sum each word's feature embeddings into one vector."""
        return sum(self.embeddings.take(row, axis=0) for row in features)

    @property
    def dense_weights(self) -> list[np.ndarray]:
        """All trainable weights except the embeddings."""
        return [self.offset, self.output, self.biases, *self.taps]

    def gradients(
        self, vectors: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the mean log loss gradients for the dense weights and the word vectors.

        All texts must be non-empty.
        """
        offsets = offsets_from_lengths(lengths)
        peaks = []
        peak_positions = []
        for peak, is_peak in self._peaks(vectors, lengths):
            peaks.append(peak)
            masked_positions = np.where(is_peak, np.arange(len(vectors)), len(vectors))
            peak_positions.append(
                np.minimum.reduceat(masked_positions, offsets[:-1], axis=1)
            )
        pooled, logits = self._read_out(peaks)
        logit_grads = (sigmoid(logits) - labels) / len(labels)
        peak_grads = logit_grads * self.output[:, :, None] * (pooled > 0)
        dense_grads = [
            logit_grads.sum(keepdims=True),
            pooled @ logit_grads,
            peak_grads.sum(axis=(0, 2)),
        ]
        vector_grads = np.zeros(vectors.shape)
        for shift, tap in enumerate(self.taps):
            positions = np.array(peak_positions)[:, : len(tap)] + shift
            grads = peak_grads[:, : len(tap)] * (positions < offsets[1:])
            positions = np.minimum(positions, len(vectors) - 1)
            dense_grads.append(np.einsum("pft,pftd->fd", grads, vectors[positions]))
            np.add.at(vector_grads, positions, grads[..., None] * tap[:, None])
        return dense_grads, vector_grads

    def _peaks(self, vectors: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Yield the peaks per filter and text, highest first, with a mask of their positions."""
        positions = positions_in_runs(lengths)
        starts = offsets_from_lengths(lengths)[:-1]
        activations = self.taps[0] @ vectors.T
        for shift, tap in enumerate(self.taps[1:], start=1):
            activations[: len(tap), :-shift] += (tap @ vectors[shift:].T) * (
                positions[shift:] >= shift
            )
        for _ in self.output:
            peak = np.maximum.reduceat(activations, starts, axis=1)
            is_peak = activations >= np.repeat(
                peak - _MAX_POOL_TOLERANCE, lengths, axis=1
            )
            yield peak, is_peak
            np.putmask(activations, is_peak, -np.inf)

    def _read_out(self, peaks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(np.array(peaks, float) + self.biases[:, None], 0)
        return pooled, np.einsum("pft,pf->t", pooled, self.output) + self.offset


def train(
    texts: Sequence[np.ndarray], labels: np.ndarray, config: TrainingConfig
) -> ConvNet:
    """Fit a network to the ``word_features`` of non-empty texts using AdaGrad on balanced batches.

    If only one class is present, the network always predicts it. With no data, it predicts 0.
    """
    rng = np.random.default_rng(config.seed)
    log_ratios, self_contributions = _log_count_ratios(texts, labels)
    net = _init_network(log_ratios, config, rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        net.output[:], net.offset[:] = 0, 1 if len(class_indices[1]) else -1
        return net
    dense_optimizers = [_AdaGrad(weights, config.rate) for weights in net.dense_weights]
    embedding_optimizer = _AdaGrad(net.embeddings, config.embedding_rate)
    for _ in range(config.steps):
        batch = np.concatenate(
            [rng.choice(rows, config.batch_size // 2) for rows in class_indices]
        )
        features = np.hstack([texts[row] for row in batch])
        vectors = net.embed(features)
        # Subtract each text's own contribution to the log-count ratios to avoid target leakage.
        vectors[:, 0] -= np.concatenate([self_contributions[row] for row in batch])
        lengths = np.array([texts[row].shape[1] for row in batch])
        dense_grads, vector_grads = net.gradients(vectors, lengths, labels[batch])
        for optimizer, grad in zip(dense_optimizers, dense_grads, strict=True):
            optimizer.step(grad)
        has_grad = vector_grads.any(axis=1)
        rows, inverse = np.unique(features[:, has_grad], return_inverse=True)
        embedding_grads = np.zeros((len(rows), config.dimensions))
        for indices in inverse:
            np.add.at(embedding_grads, indices, vector_grads[has_grad])
        embedding_optimizer.step(embedding_grads, rows)
    for weights in (net.embeddings, *net.dense_weights):
        weights[:] = np.rint(weights / _WEIGHT_STEP) * _WEIGHT_STEP
    return net


class _AdaGrad:
    def __init__(self, weights: np.ndarray, learning_rate: float) -> None:
        self._weights = weights
        self._rate = learning_rate
        self._squares = np.full_like(weights, 1e-4)

    def step(self, grad: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        self._squares[rows] += grad**2
        self._weights[rows] -= self._rate * grad / np.sqrt(self._squares[rows])


def _log_count_ratios(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, list]:
    """Return each feature's positive-to-negative log-count ratio, clipped at zero.

    Also return each text's own contribution to its words' ratios, for leave-one-out correction.
    """

    def compute_sublinear_tf(
        features: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        feature_ids, inverse, counts = np.unique(
            features, return_inverse=True, return_counts=True
        )
        return feature_ids, inverse, 1 + np.log(np.minimum(counts, 4))

    def log_ratio(counts: np.ndarray) -> np.ndarray:
        return np.maximum(
            np.log((counts[1] + _PRIOR_COUNT) / (odds * counts[0] + _PRIOR_COUNT)), 0
        )

    feature_counts = np.zeros((2, 1 << FEATURE_BITS))
    for features, label in zip(texts, labels, strict=True):
        feature_ids, _, weights = compute_sublinear_tf(features)
        feature_counts[label, feature_ids] += weights
    odds = _NOISE_MARGIN * feature_counts[1].sum() / max(feature_counts[0].sum(), 1)
    log_ratios = log_ratio(feature_counts)
    self_contributions = []
    for features, label in zip(texts, labels, strict=True):
        feature_ids, inverse, weights = compute_sublinear_tf(features)
        other_counts = feature_counts[:, feature_ids]
        other_counts[label] -= weights
        self_contributions.append(
            (log_ratios[feature_ids] - log_ratio(other_counts))[inverse].sum(
                axis=0, dtype=np.float32
            )
        )
    return log_ratios, self_contributions


def _init_network(
    log_ratios: np.ndarray, config: TrainingConfig, rng: np.random.Generator
) -> ConvNet:
    """Initialize small random weights, with log-count ratios in the first embedding dimension.

    Max pooling passes no gradient to a word that is never a peak. This initialization (Li et al.,
    2017) makes discriminative words peaks from the first step, so a few dozen examples are enough.
    """

    def sample_normal(*shape: int, scale: float) -> np.ndarray:
        return scale * rng.standard_normal(shape, np.float32)

    widths = np.repeat(sorted(config.widths, reverse=True), config.filters_per_width)
    embeddings = sample_normal(len(log_ratios), config.dimensions, scale=0.01)
    embeddings[:, 0] = log_ratios
    taps = [
        sample_normal((widths > j).sum(), config.dimensions, scale=0.1)
        for j in range(widths[0])
    ]
    taps[0][:, 0] += 0.5
    output = np.full((config.peaks, len(widths)), 1 / config.peaks / len(widths))
    return ConvNet(embeddings, taps, np.zeros(len(widths)), output, np.full(1, -1.0))
