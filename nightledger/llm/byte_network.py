"""A small byte-level convolutional network for classifying whole texts.

Each text is split into overlapping chunks, so that every window of `WIDTH` bytes falls within a chunk. Each filter's
activations are max-pooled per chunk, and a dense layer maps them to the chunk's hidden features. These features are
mean- and max-pooled over all chunks to produce one probability per text.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from nightledger.llm.words import counts_to_bounds

WIDTH, FILTERS, TRAITS = 4, 32, 16
CHUNK_BYTES, CHUNK_OVERLAP = 128, 8
# Marks the start and end of a text, and pads texts shorter than a chunk.
_PAD_TOKEN = 256
_WINDOWS_PER_CHUNK = CHUNK_BYTES - WIDTH + 1
# Small enough for a batch's activations to fit in the CPU cache.
_CHUNKS_PER_BATCH = 16


def _chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return one row per chunk, and each text's row bounds. A text's last chunk is aligned to its end."""
    padded_lengths = np.maximum([len(text) + 2 for text in texts], CHUNK_BYTES)
    offsets = counts_to_bounds(padded_lengths)
    tokens = np.full(offsets[-1], _PAD_TOKEN, np.uint16)
    for text, offset in zip(texts, offsets[:-1] + 1, strict=True):
        tokens[offset : offset + len(text)] = np.frombuffer(text, np.uint8)
    stride = CHUNK_BYTES - CHUNK_OVERLAP
    last_starts = padded_lengths - CHUNK_BYTES
    counts = -(-last_starts // stride) + 1
    bounds = counts_to_bounds(counts)
    text_ids = np.repeat(np.arange(len(texts)), counts)
    starts = offsets[text_ids] + np.minimum(
        (np.arange(bounds[-1]) - bounds[text_ids]) * stride, last_starts[text_ids]
    )
    return np.lib.stride_tricks.sliding_window_view(tokens, CHUNK_BYTES)[starts], bounds


class ByteNetwork(NamedTuple):
    """Model weights. `filters[i, token]` holds each filter's weight for that token at position `i` of a window."""

    filters: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize a network that predicts 0.5 for every text."""
        filters = rng.normal(0, 0.25, (WIDTH, _PAD_TOKEN + 1, FILTERS))
        dense = rng.normal(0, 0.2, (FILTERS, TRAITS))
        weights = (
            filters - 0.25,
            dense,
            np.full(TRAITS, 0.1),
            np.zeros(2 * TRAITS),
            np.zeros(1),
        )
        return cls(*(layer.astype(np.float32) for layer in weights))

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield convolution activations of shape (windows, chunks, filters) for each batch of chunks."""
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            tokens = chunks[start : start + _CHUNKS_PER_BATCH].T.astype(
                np.intp, order="C"
            )
            activations = self.filters[0].take(tokens[:_WINDOWS_PER_CHUNK], axis=0)
            for position in range(1, WIDTH):
                activations += self.filters[position].take(
                    tokens[position : position + _WINDOWS_PER_CHUNK], axis=0
                )
            yield activations

    def _combine(
        self, maxima: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden = np.maximum(maxima.astype(np.float64) @ self.dense + self.dense_bias, 0)
        means = np.add.reduceat(hidden, bounds[:-1]) / np.diff(bounds)[:, None]
        pooled = np.hstack([means, np.maximum.reduceat(hidden, bounds[:-1])])
        return (
            hidden,
            pooled,
            0.5 + 0.5 * np.tanh((pooled @ self.output + self.output_bias) / 2),
        )

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        chunks, bounds = _chunk_texts(texts)
        return self._combine(
            np.vstack(
                [activations.max(axis=0) for activations in self._responses(chunks)]
            ),
            bounds,
        )[2]

    def gradient(self, texts: Sequence[bytes], labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss."""
        chunks, bounds = _chunk_texts(texts)
        pooling = [
            (activations.max(axis=0), activations.argmax(axis=0))
            for activations in self._responses(chunks)
        ]
        maxima, argmax_windows = map(np.vstack, zip(*pooling, strict=True))
        hidden, pooled, probabilities = self._combine(maxima, bounds)

        grad_logits = (probabilities - labels) / len(texts)
        text_ids = np.repeat(np.arange(len(texts)), np.diff(bounds))
        is_max = hidden == pooled[text_ids, TRAITS:]
        grad_mean_pool = self.output[:TRAITS] / np.diff(bounds)[text_ids, None]
        grad_max_pool = (
            self.output[TRAITS:]
            * is_max
            / np.add.reduceat(is_max, bounds[:-1], dtype=int)[text_ids]
        )
        grad_hidden = (
            grad_logits[text_ids, None]
            * (grad_mean_pool + grad_max_pool)
            * (hidden > 0)
        )
        grad_maxima = (grad_hidden @ self.dense.T).ravel()
        grad_filters = np.zeros(self.filters.shape)
        for position, grad_slice in enumerate(grad_filters):
            flat_indices = np.take_along_axis(
                chunks, argmax_windows + position, axis=1
            ) * FILTERS + np.arange(FILTERS)
            grad_slice.flat = np.bincount(
                flat_indices.ravel(), grad_maxima, grad_slice.size
            )
        grad_dense = (maxima.T @ grad_hidden, grad_hidden.sum(axis=0))
        return ByteNetwork(
            grad_filters,
            *grad_dense,
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True)
        )


def fit_network(
    texts: Sequence[bytes],
    labels: np.ndarray,
    steps: int,
    batch_size: int = 16,
    learning_rate: float = 0.02,
) -> ByteNetwork:
    """Train with Adam on random mini-batches, with linear learning rate decay. Deterministic for the same input."""
    rng = np.random.default_rng(0)
    network = ByteNetwork.untrained(rng)
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in network] for _ in range(2)
    )
    for step in range(1, steps + 1 if texts else 0):
        batch_indices = rng.integers(len(texts), size=batch_size)
        gradient = network.gradient(
            [texts[i] for i in batch_indices], labels[batch_indices]
        )
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for layer, grad, m, v in zip(
            network, gradient, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            layer -= step_size * m / (np.sqrt(v) + 1e-4)
    return network
