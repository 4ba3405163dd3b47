"""Byte-level text quality classifier: a small convolutional neural network in NumPy.

Each document is split into overlapping chunks that cover the full text. Each chunk passes through
a byte embedding, a convolution, max pooling and a dense layer. The chunk representations are then
mean- and max-pooled over the document to produce a single probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from reelhouse.llm.batches import (
    run_offsets,
    map_text_slices,
    run_ids,
    positions_in_runs,
    iter_text_slices,
    utf8_bytes,
)
from reelhouse.llm.examples import Examples, sample_examples, sigmoid

FILTER_BYTES = 5
# Chunks overlap by FILTER_BYTES - 1 bytes, so the convolution covers each position exactly once.
CHUNK_STRIDE = 64
CHUNK_BYTES = CHUNK_STRIDE + FILTER_BYTES - 1

# Padding for the last chunk of a text. This byte never occurs in UTF-8.
_FILLER = 0xFF
# Chunks per matrix multiplication, kept small so the filter responses fit in the CPU cache.
_BLOCK = 64
_TEXTS_PER_LABEL_AND_STEP = 12
_LEARNING_RATE = 0.01


class Weights(NamedTuple):
    """The network's parameters, or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(
        cls,
        rng: np.random.Generator,
        embed_dim: int = 8,
        filters: int = 32,
        hidden_dim: int = 16,
    ) -> "Weights":
        def init_layer(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        weights = (
            rng.normal(0, 0.5, (256, embed_dim)),
            init_layer(FILTER_BYTES * embed_dim, filters),
            np.zeros(filters),
            init_layer(filters, hidden_dim),
            np.zeros(hidden_dim),
            init_layer(2 * hidden_dim),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in weights))


@dataclass(frozen=True)
class QualityNet:
    """A network trained on balanced classes; `prior_log_odds` corrects for the true class prior."""

    weights: Weights
    prior_log_odds: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that each full text is high quality. Null is scored as empty."""
        return map_text_slices(
            text, lambda texts: pa.array(self.probabilities(texts)), "double"
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        chunks, chunk_counts = split_into_chunks(texts)
        max_responses = np.concatenate(
            [
                block.max(axis=0)
                for block in _iter_filter_responses(self.weights, chunks)
            ]
        )
        log_odds = _Pass.of(self.weights, max_responses, chunk_counts).log_odds
        return sigmoid(log_odds.astype(np.float64) + self.prior_log_odds)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_texts: int = 2_000,
    max_bytes: int = 8 << 20,
    steps: int = 400,
    seed: int = 0,
) -> QualityNet:
    """Fit a classifier on `docs` (doc_id, text) and `labels` (doc_id, quality as 0 or 1).

    The model is fitted on a sample of at most `max_texts` full texts and `max_bytes` per class.
    Texts are never truncated, in either training or scoring.
    Null or conflicting labels, null ids and extra columns are ignored, and texts are deduplicated.
    If either class has no examples, every text is scored with the positive class prior.
    """
    examples = sample_examples(docs, labels, "quality", max_texts, max_bytes, seed)
    return train(examples, steps, seed)


def train(examples: Examples, steps: int, seed: int) -> QualityNet:
    """Minimize cross-entropy with Adam, decaying the learning rate to zero over `steps`."""
    rng = np.random.default_rng(seed)
    weights = Weights.random(rng)
    if not examples.has_both_labels:
        return QualityNet(
            weights._replace(output=0 * weights.output), examples.prior_log_odds
        )

    indices_by_label = [
        np.flatnonzero(examples.labels == label) for label in (False, True)
    ]
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    for step in range(1, steps + 1):
        batch_indices = np.concatenate(
            [
                rng.choice(indices, _TEXTS_PER_LABEL_AND_STEP)
                for indices in indices_by_label
            ]
        )
        grads = _mean_gradients(weights, examples, batch_indices)
        lr = _LEARNING_RATE * (1 - (step - 1) / steps)
        for param, grad, (m, v) in zip(weights, grads, moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return QualityNet(weights, examples.prior_log_odds)


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one row per chunk, and each text's chunk count (at least one)."""
    data, offsets = utf8_bytes(texts)
    chunk_counts = np.maximum(-(-np.diff(offsets) // CHUNK_STRIDE), 1)
    starts = (
        np.repeat(offsets[:-1], chunk_counts)
        + positions_in_runs(chunk_counts) * CHUNK_STRIDE
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    chunks[
        np.arange(CHUNK_BYTES)
        >= (np.repeat(offsets[1:], chunk_counts) - starts)[:, None]
    ] = _FILLER
    return chunks, chunk_counts


def gradients(weights: Weights, texts: pa.Array, labels: np.ndarray) -> Weights:
    """Backpropagate the mean cross-entropy. Each filter gets gradient only at its argmax."""
    chunks, chunk_counts = split_into_chunks(texts)
    positions = np.arange(CHUNK_STRIDE, dtype=np.uint8)[:, None, None]
    max_positions, max_responses = [], []
    for block in _iter_filter_responses(weights, chunks):
        max_responses.append(block.max(axis=0))
        max_positions.append(((block == max_responses[-1]) * positions).max(axis=0))
    forward = _Pass.of(weights, np.concatenate(max_responses), chunk_counts)

    text_indices = run_ids(chunk_counts)
    starts = run_offsets(chunk_counts)[:-1]
    d_log_odds = (sigmoid(forward.log_odds) - labels) / len(labels)
    d_mean, d_max = np.split(np.outer(d_log_odds, weights.output), 2, axis=1)
    is_max = forward.traits == np.split(forward.pooled, 2, axis=1)[1][text_indices]
    d_max /= np.add.reduceat(is_max, starts, dtype=np.int64)
    d_hidden = (d_mean / chunk_counts[:, None])[text_indices] + d_max[
        text_indices
    ] * is_max
    d_hidden *= 1 - forward.traits**2
    d_responses = (d_hidden @ weights.dense.T * (forward.features > 0)).astype(
        weights.filters.dtype
    )

    windows = sliding_window_view(chunks, FILTER_BYTES, axis=1)
    max_windows = windows[
        np.arange(len(chunks))[:, None], np.concatenate(max_positions)
    ]
    # Accumulate the gradient by (filter, offset within the filter, byte value).
    flat_indices = (
        np.arange(max_windows[0].size).reshape(max_windows[0].shape) * 256 + max_windows
    )
    byte_grads = np.bincount(
        flat_indices.ravel(),
        np.repeat(d_responses, FILTER_BYTES),
        max_windows[0].size * 256,
    )
    byte_grads = byte_grads.reshape(-1, 256)
    filters = weights.filters.T.reshape(len(byte_grads), -1)
    return Weights(
        embedding=byte_grads.T @ filters,
        filters=(byte_grads @ weights.embedding).reshape(weights.filters.T.shape).T,
        filter_bias=d_responses.sum(axis=0),
        dense=forward.features.T @ d_hidden,
        dense_bias=d_hidden.sum(axis=0),
        output=forward.pooled.T @ d_log_odds,
        output_bias=d_log_odds.sum(keepdims=True),
    )


def _mean_gradients(
    weights: Weights, examples: Examples, batch_indices: np.ndarray
) -> Weights:
    """Accumulate the mean `gradients` of a mini-batch, one slice of full texts at a time."""
    total = [0] * len(weights)
    for rows, texts in iter_text_slices(examples.texts.take(batch_indices)):
        grads = gradients(weights, texts, examples.labels[batch_indices[rows]])
        total = [
            acc + grad * (len(texts) / len(batch_indices))
            for acc, grad in zip(total, grads)
        ]
    return Weights(*total)


def _iter_filter_responses(
    weights: Weights, chunks: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the convolution output for each block of chunks, shaped (position, chunk, filter)."""
    for start in range(0, len(chunks), _BLOCK):
        windows = sliding_window_view(
            chunks[start : start + _BLOCK].T, FILTER_BYTES, axis=0
        )
        embedded = weights.embedding.take(windows, axis=0).reshape(
            -1, len(weights.filters)
        )
        yield (embedded @ weights.filters).reshape(*windows.shape[:2], -1)


class _Pass(NamedTuple):
    """Forward-pass activations of the layers that follow the max-pooled convolution."""

    features: np.ndarray
    traits: np.ndarray
    pooled: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def of(
        cls, weights: Weights, max_responses: np.ndarray, chunk_counts: np.ndarray
    ) -> "_Pass":
        features = np.maximum(max_responses + weights.filter_bias, 0)
        hidden = np.tanh(features @ weights.dense + weights.dense_bias)
        starts = run_offsets(chunk_counts)[:-1]
        mean = np.add.reduceat(hidden, starts, dtype=np.float64) / chunk_counts[:, None]
        pooled = np.hstack([mean, np.maximum.reduceat(hidden, starts)])
        return cls(
            features, hidden, pooled, pooled @ weights.output + weights.output_bias
        )
