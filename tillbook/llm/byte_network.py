"""A small convolutional network over byte windows, implemented in NumPy.

The layers are a byte embedding, convolutions of several widths, global max pooling, a ReLU and a
softmax classifier (Kim, "Convolutional Neural Networks for Sentence Classification", 2014).
Narrow filters are zero-padded to the maximum width, so a single matrix multiplication applies
all filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128
PAD_ID = 256


@dataclass(frozen=True)
class NetworkSettings:
    widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    embedding_size: int = 8
    steps: int = 500
    batch_size: int = 96
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ByteNetwork:
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return a row of class log probabilities for each byte window padded with `PAD_ID`."""
        _, feature_maps = self._convolve(windows)
        return self._classify(
            np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in field order."""
        patches, feature_maps = self._convolve(windows)
        row_idx = np.arange(len(windows))
        max_positions = feature_maps.argmax(axis=0)
        hidden = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        d_logits = np.exp(self._classify(hidden))
        d_logits[row_idx, labels] -= 1
        d_logits /= len(windows)
        d_hidden = (d_logits @ self.output.T) * (hidden > 0)

        # Max pooling propagates the gradient only to the bytes at each filter's argmax.
        max_patches = patches[max_positions, row_idx[:, None]]
        inputs = self.embedding[max_patches].reshape(*max_positions.shape, -1)
        d_filters = np.einsum("bfi,bf->if", inputs, d_hidden)
        d_inputs = (d_hidden[:, :, None] * self.filters.T).reshape(
            -1, self.embedding.shape[1]
        )
        sums_by_byte = [
            np.bincount(max_patches.ravel(), column, PAD_ID + 1)
            for column in d_inputs.T
        ]
        d_embedding = np.column_stack(sums_by_byte)
        d_output = hidden.T @ d_logits
        return [
            d_embedding,
            d_filters,
            d_hidden.sum(axis=0),
            d_output,
            d_logits.sum(axis=0),
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input byte patches and the feature maps, indexed by position and window."""
        width = len(self.filters) // self.embedding.shape[1]
        padded = np.pad(windows, ((0, 0), (0, width - 1)), constant_values=PAD_ID)
        patches = sliding_window_view(padded, width, axis=1).transpose(1, 0, 2)
        inputs = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return patches, (inputs @ self.filters).reshape(*patches.shape[:2], -1)

    def _classify(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden @ self.output + self.output_bias
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def extract_windows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Extract `sizes` bytes from each start offset and pad them to `WINDOW_BYTES`."""
    positions = np.arange(WINDOW_BYTES)
    windows = data.take(starts[:, None] + positions, mode="clip").astype(np.int16)
    return np.where(positions < sizes[:, None], windows, PAD_ID)


def fit_network(
    texts: Sequence[bytes],
    labels: np.ndarray,
    num_classes: int,
    settings: NetworkSettings,
) -> ByteNetwork:
    """Train with Adam on random crops of non-empty texts.

    About half of the crops are shorter than a window, so the model also learns short texts.
    """
    rng = np.random.default_rng(settings.seed)
    widths = np.repeat(settings.widths, settings.filters_per_width)
    filter_mask = (
        np.arange(widths.max()).repeat(settings.embedding_size)[:, None] < widths
    )

    def init_normal(rows: int, columns: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, (rows, columns)).astype(np.float32)

    weights = [
        init_normal(PAD_ID + 1, settings.embedding_size, 0.3),
        init_normal(len(filter_mask), len(widths), 0.2) * filter_mask,
        np.zeros(len(widths), np.float32),
        init_normal(len(widths), num_classes, 0.1),
        np.zeros(num_classes, np.float32),
    ]
    network = ByteNetwork(*weights)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )

    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(text) for text in texts])
    offsets = np.cumsum(lengths) - lengths
    for step in range(1, settings.steps + 1):
        batch_idx = rng.integers(len(texts), size=settings.batch_size)
        sizes = np.minimum(
            rng.integers(3, 2 * WINDOW_BYTES, len(batch_idx)), WINDOW_BYTES
        )
        sizes = np.minimum(sizes, lengths[batch_idx])
        starts = offsets[batch_idx] + rng.integers(lengths[batch_idx] - sizes + 1)
        gradients = network.gradients(
            extract_windows(data, starts, sizes), labels[batch_idx]
        )
        gradients[1] *= filter_mask

        step_size = settings.learning_rate * (1 - (step - 1) / settings.steps)
        step_size *= np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for weight, m, v, gradient in zip(
            weights, first_moments, second_moments, gradients
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
    return network
