"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks, which pass through a byte embedding, a 1D convolution and max pooling. A
hidden layer turns the pooled features into a chunk representation, and the mean over all chunks yields one
probability. Pooling per chunk lets the network detect both the presence and the absence of features in a passage.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillstone.llm.batches import enumerate_items, flatten, lengths_to_offsets

CHUNK_BYTES = 256
FILTER_WIDTH = 5
EMBEDDING_SIZE = 8
FILTERS = 32
HIDDEN_UNITS = 24

# Chunks overlap just enough for every window of FILTER_WIDTH bytes to fit entirely within one chunk.
_STRIDE = CHUNK_BYTES - FILTER_WIDTH + 1
_PADDING_BYTE = 0xFF  # UTF-8 never uses this byte.
_CHUNKS_IN_CACHE = 16


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return chunks covering every byte of the texts, one per row, and the chunk count per text (at least one)."""
    content, offsets = flatten(texts)
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = -(-last_start // _STRIDE) + 1
    text_idx, chunk_idx = enumerate_items(counts)
    starts = offsets[text_idx] + np.minimum(chunk_idx * _STRIDE, last_start[text_idx])
    chunks = sliding_window_view(np.pad(content, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_idx, None]] = _PADDING_BYTE
    return chunks, counts


class ByteNetwork(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Create a randomly initialized network that predicts 0.5 for every text."""

        def init_weights(fan_in: int, *shape: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

        window_size = FILTER_WIDTH * EMBEDDING_SIZE
        return cls(
            init_weights(4, 256, EMBEDDING_SIZE),
            init_weights(window_size, FILTERS, window_size),
            init_weights(FILTERS, FILTERS, HIDDEN_UNITS),
            *(np.zeros(size, np.float32) for size in (HIDDEN_UNITS, HIDDEN_UNITS, 1)),
        )

    def probabilities(self, chunks: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Predict one probability per text from the output of `chunk_texts`."""
        pooled = np.concatenate(
            [self._responses(batch).max(axis=2).T for batch in _split_for_cache(chunks)]
        )
        return self._combine(pooled, counts)[-1]

    def gradients(
        self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> ByteNetwork:
        """Compute the gradient of the mean cross-entropy loss with respect to every weight."""
        max_idx = np.concatenate(
            [
                self._responses(batch).argmax(axis=2).T
                for batch in _split_for_cache(chunks)
            ]
        )
        window_bytes = sliding_window_view(chunks, FILTER_WIDTH, axis=1)[
            np.arange(len(chunks))[:, None], max_idx
        ]
        window_embeddings = self.embedding[window_bytes].reshape(
            len(chunks), FILTERS, -1
        )
        pooled = (window_embeddings * self.filters).sum(axis=2)
        activations, text_features, probabilities = self._combine(pooled, counts)

        grad_logits = (probabilities - labels) / len(labels)
        grad_hidden = np.repeat(
            np.outer(grad_logits / counts, self.output), counts, axis=0
        ) * (1 - activations**2)
        grad_pooled = (grad_hidden @ self.hidden.T)[:, :, None]
        grad_windows = (grad_pooled * self.filters).reshape(-1, EMBEDDING_SIZE)
        return ByteNetwork(
            np.stack(
                [
                    np.bincount(window_bytes.ravel(), grads, 256)
                    for grads in grad_windows.T
                ],
                axis=1,
            ),
            (grad_pooled * window_embeddings).sum(axis=0),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ text_features,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute the convolution output, indexed by filter, chunk and position."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, self.filters.shape[1], axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        windows = np.ascontiguousarray(windows).reshape(-1, self.filters.shape[1])
        return (self.filters @ windows.T).reshape(FILTERS, len(chunks), -1)

    def _combine(
        self, pooled: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        activations = np.tanh(
            pooled.astype(np.float64) @ self.hidden + self.hidden_bias
        )
        text_features = (
            np.add.reduceat(activations, lengths_to_offsets(counts)[:-1])
            / counts[:, None]
        )
        return (
            activations,
            text_features,
            (1 + np.tanh((text_features @ self.output + self.output_bias) / 2)) / 2,
        )


def train(
    examples: list[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train a network with Adam. An example holds one text's chunks; each step samples 48 texts, up to 3 chunks each."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    exp_avgs, exp_avg_sqs = (
        [np.zeros(weights.shape) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1 if examples else 0):
        batch_idx = rng.integers(len(examples), size=48)
        batch = [rng.permutation(examples[i])[:3] for i in batch_idx]
        grads = network.gradients(
            np.concatenate(batch),
            np.array([len(chunks) for chunks in batch]),
            labels[batch_idx],
        )
        learning_rate = 0.02 * min(step / 20, 1 - step / (steps + 1))
        for weights, grad, exp_avg, exp_avg_sq in zip(
            network, grads, exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            weights -= (
                learning_rate
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6)
            )
    return network


def _split_for_cache(chunks: np.ndarray) -> list[np.ndarray]:
    return np.split(chunks, range(_CHUNKS_IN_CACHE, len(chunks), _CHUNKS_IN_CACHE))
