"""A small byte-level convolutional network and its training loop, implemented in NumPy.

Each text is split into overlapping chunks so that every byte window fits entirely within a chunk.
A chunk passes through an embedding, a convolution, max pooling and a hidden layer. The hidden
activations are averaged over the chunks to produce one probability per text. Pooling per chunk lets
the network measure how much of a text is junk and detect repetitive text, where few filters fire.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from aforo.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    to_byte_buffers,
)

STRIDE = 96
WINDOW_SIZE = 5
_EMBEDDING, _FILTERS, _HIDDEN = 6, 32, 16
_PADDING_ID = 256

# Sized so that the windows of one batch fit in the CPU cache.
_CHUNKS_PER_BATCH = 64

_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 48, 4
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 0.01


class Chunks(NamedTuple):
    """Byte chunks, the fraction of its text each one covers, and offsets grouping them by text."""

    symbols: np.ndarray
    shares: np.ndarray
    offsets: np.ndarray


def chunk_texts(texts: pa.Array) -> Chunks:
    """Split texts into chunks without truncation. An empty text yields one chunk of padding."""
    data, byte_offsets = to_byte_buffers(texts)
    lengths = np.diff(byte_offsets)
    chunk_counts = np.maximum(1, -(-lengths // STRIDE))
    offsets = lengths_to_offsets(chunk_counts)
    text_ids = offsets_to_row_indices(offsets)
    width = STRIDE + WINDOW_SIZE - 1
    starts = byte_offsets[text_ids] + concat_ranges(0, chunk_counts) * STRIDE
    remaining = byte_offsets[text_ids + 1] - starts

    symbols = sliding_window_view(np.pad(data, (0, width)), width)[starts].astype(
        np.int16
    )
    symbols[np.arange(width) >= remaining[:, None]] = _PADDING_ID
    return Chunks(
        symbols,
        np.clip(remaining, 1, STRIDE) / np.maximum(lengths, 1)[text_ids],
        offsets,
    )


class ByteNetwork(NamedTuple):
    """The network's weights, about 3,000 parameters in total."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        symbols, chunk_weights, offsets = chunk_texts(texts)
        pooled = np.empty((len(symbols), _FILTERS))
        for start in range(0, len(symbols), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            pooled[batch] = self._convolve(symbols[batch])[1].max(axis=0)
        chunk_logits = self._activations(pooled) @ self.output
        return sigmoid(
            row_sums(chunk_logits * chunk_weights, offsets) + self.output_bias
        )

    def gradient(self, symbols: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean log loss. All texts must have the same chunk count."""
        chunks_per_text = len(symbols) // len(labels)
        windows, feature_maps = self._convolve(symbols)
        max_positions = feature_maps.argmax(axis=0)
        pooled = feature_maps.max(axis=0)
        activations = self._activations(pooled)
        logits = (activations @ self.output).reshape(-1, chunks_per_text).mean(
            axis=1
        ) + self.output_bias

        grad_logits = np.repeat(sigmoid(logits) - labels, chunks_per_text) / len(
            symbols
        )
        grad_hidden = np.outer(grad_logits, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        # With max pooling, the gradient flows only through each filter's argmax window.
        chunk_indices = np.arange(len(symbols))[:, None]
        grad_embedding = np.zeros_like(self.embedding)
        for offset, weights in enumerate(
            self.filters.reshape(WINDOW_SIZE, _EMBEDDING, _FILTERS)
        ):
            bins = symbols[
                chunk_indices, max_positions + offset
            ] * _FILTERS + np.arange(_FILTERS)
            grad_by_symbol = np.bincount(
                bins.ravel(), grad_pooled.ravel(), (_PADDING_ID + 1) * _FILTERS
            )
            grad_embedding += grad_by_symbol.reshape(-1, _FILTERS) @ weights.T
        return ByteNetwork(
            embedding=grad_embedding,
            filters=np.einsum(
                "cfw,cf->wf", windows[max_positions, chunk_indices], grad_pooled
            ),
            filter_bias=grad_pooled.sum(axis=0),
            hidden=(pooled + self.filter_bias).T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=activations.T @ grad_logits,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _convolve(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows and feature maps, indexed by position and then by chunk."""
        embedded = self.embedding.take(symbols, axis=0).reshape(len(symbols), -1)
        views = sliding_window_view(embedded, WINDOW_SIZE * _EMBEDDING, axis=1)[
            :, ::_EMBEDDING
        ]
        windows = np.ascontiguousarray(views.swapaxes(0, 1))
        feature_maps = windows.reshape(-1, WINDOW_SIZE * _EMBEDDING) @ self.filters
        return windows, feature_maps.reshape(STRIDE, len(symbols), _FILTERS)

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(
            0, (pooled + self.filter_bias) @ self.hidden + self.hidden_bias
        )


def train(
    symbols: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train with Adam on random chunks of random texts. ``offsets`` groups ``symbols`` by text.

    If either class is missing, the network predicts the smoothed positive rate for every text.
    """
    rng = np.random.default_rng(seed)
    network = _init_network(
        rng, np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    )
    if len(np.unique(labels)) < 2:
        return network
    sample = symbols[rng.integers(len(symbols), size=512)]
    network.filter_bias[:] = -network._convolve(sample)[1].max(axis=0).mean(axis=0)

    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        text_ids = rng.integers(len(labels), size=_TEXTS_PER_STEP)
        chunk_text_ids = np.repeat(text_ids, _CHUNKS_PER_TEXT)
        batch = symbols[
            rng.integers(offsets[chunk_text_ids], offsets[chunk_text_ids + 1])
        ]
        gradients = network.gradient(batch, labels[text_ids].astype(np.float32))
        learning_rate = _LEARNING_RATE * min(step / 50, 1 - step / (steps + 1))
        for weights, grad, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            scale = np.sqrt(v / (1 - 0.99**step)) + 1e-6
            weights -= learning_rate * (
                m / (1 - 0.9**step) / scale + _WEIGHT_DECAY * weights
            )
    return network


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _init_network(rng: np.random.Generator, log_odds: float) -> ByteNetwork:
    weights = ByteNetwork(
        embedding=rng.normal(0, 0.5, (_PADDING_ID + 1, _EMBEDDING)),
        filters=rng.normal(
            0, (WINDOW_SIZE * _EMBEDDING) ** -0.5, (WINDOW_SIZE * _EMBEDDING, _FILTERS)
        ),
        filter_bias=np.zeros(_FILTERS),
        hidden=rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN)),
        hidden_bias=np.full(_HIDDEN, 0.1),
        output=np.zeros(_HIDDEN),
        output_bias=np.array([log_odds]),
    )
    return ByteNetwork(*(layer.astype(np.float32) for layer in weights))
