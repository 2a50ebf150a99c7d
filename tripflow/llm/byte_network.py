"""A small convolutional network for text classification over UTF-8 bytes.

Each text is split into overlapping chunks. A chunk's bytes are embedded, convolved and max-pooled,
then passed through a hidden layer to produce a logit. The text's probability is the sigmoid of its
mean chunk logit. The filters are too narrow to detect repeated words, so bytes that repeat a recent
n-gram are replaced with a marker during preprocessing.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tripflow.llm.batches import sizes_to_offsets, utf8_bytes

CHUNK_BYTES = 192
FILTER_BYTES = 5
EMBEDDING_SIZE, FILTERS, HIDDEN_UNITS = 8, 32, 16
# Chunks overlap just enough that every FILTER_BYTES window fits entirely within one chunk.
_STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
_PADDING, ECHO = 0xFF, 0xFE  # These bytes never occur in valid UTF-8.
ECHO_BYTES, ECHO_REACH = 4, 16
_CHUNKS_PER_MATMUL = 24


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one row per chunk, and each text's chunk count (at least one).

    The last chunk is aligned to the end of its text. Only texts shorter than a chunk are padded.
    """
    data, offsets = utf8_bytes(texts)
    lengths = np.diff(offsets)
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    chunk_counts = -(-last_starts // _STRIDE) + 1
    text_indices = np.repeat(np.arange(len(texts)), chunk_counts)
    chunk_indices = (
        np.arange(len(text_indices)) - sizes_to_offsets(chunk_counts)[text_indices]
    )
    starts = offsets[text_indices] + np.minimum(
        chunk_indices * _STRIDE, last_starts[text_indices]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_indices, None]] = _PADDING
    return chunks, chunk_counts


def mark_repeats(chunks: np.ndarray) -> np.ndarray:
    """Replace the last byte of each repeated n-gram with the ``ECHO`` marker.

    An n-gram of ``ECHO_BYTES`` bytes is a repeat if it also occurs up to ``ECHO_REACH`` bytes
    earlier. Chunks are processed independently, and padding is left unchanged.
    """
    ngrams = (
        sliding_window_view(chunks, ECHO_BYTES, axis=1)
        .view(f"u{ECHO_BYTES}")[:, :, 0]
        .T.copy()
    )
    is_repeat = np.zeros(chunks.T.shape, bool)
    for lag in range(1, ECHO_REACH + 1):
        is_repeat[lag + ECHO_BYTES - 1 :] |= ngrams[lag:] == ngrams[:-lag]
    marked = chunks.copy()
    marked[is_repeat.T & (chunks != _PADDING)] = ECHO
    return marked


def _text_probabilities(logits: np.ndarray, chunk_counts: np.ndarray) -> np.ndarray:
    mean_logits = (
        np.add.reduceat(logits.astype(float), sizes_to_offsets(chunk_counts)[:-1])
        / chunk_counts
    )
    return 0.5 + 0.5 * np.tanh(mean_logits / 2)


class ByteNetwork(NamedTuple):
    """The weights of each layer, or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator, prior: float) -> "ByteNetwork":
        """Initialize a network with random filters that predicts ``prior`` for every text."""
        fan_in = FILTER_BYTES * EMBEDDING_SIZE
        params = (
            rng.normal(size=(256, EMBEDDING_SIZE)),
            rng.normal(size=(fan_in, FILTERS)) / np.sqrt(fan_in),
            np.zeros(FILTERS),
            rng.normal(size=(FILTERS, HIDDEN_UNITS)) / np.sqrt(FILTERS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.log([prior / (1 - prior)]),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield feature maps of shape (position, chunk, filter) in blocks that fit in CPU cache."""
        for start in range(0, len(chunks), _CHUNKS_PER_MATMUL):
            block = chunks[start : start + _CHUNKS_PER_MATMUL]
            embedded = self.embedding.take(block, axis=0).reshape(len(block), -1)
            windows = sliding_window_view(embedded, len(self.filters), axis=1)[
                :, ::EMBEDDING_SIZE
            ]
            yield windows.swapaxes(0, 1) @ self.filters

    def pooled(self, chunks: np.ndarray) -> np.ndarray:
        """Return the max-pooled output of each filter for each chunk."""
        maxima = [feature_maps.max(axis=0) for feature_maps in self._responses(chunks)]
        return np.vstack(maxima) + self.filter_bias

    def _head(
        self, pooled: np.ndarray, chunk_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return activations, _text_probabilities(
            activations @ self.output + self.output_bias, chunk_counts
        )

    def probabilities(self, chunks: np.ndarray, chunk_counts: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each text, given its consecutive chunks."""
        return self._head(self.pooled(chunks).astype(float), chunk_counts)[1]

    def gradients(
        self,
        chunks: np.ndarray,
        chunk_counts: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> "ByteNetwork":
        """Compute the gradients of the mean weighted cross-entropy loss over the texts."""
        max_indices = np.vstack(
            [feature_maps.argmax(axis=0) for feature_maps in self._responses(chunks)]
        )
        # With max pooling, only each filter's argmax window contributes to the loss.
        ngrams = sliding_window_view(chunks, FILTER_BYTES, axis=1)
        max_ngrams = ngrams[np.arange(len(chunks)), max_indices.T]
        windows = self.embedding.take(max_ngrams, axis=0).reshape(
            FILTERS, len(chunks), -1
        )
        pooled = (windows @ self.filters.T[:, :, None])[:, :, 0].T + self.filter_bias
        activations, probabilities = self._head(pooled, chunk_counts)

        errors = (probabilities - labels) * weights / (len(labels) * chunk_counts)
        grad_logits = np.repeat(errors, chunk_counts).astype(self.output.dtype)
        grad_hidden = np.outer(grad_logits, self.output) * (activations > 0)
        grad_pooled = (grad_hidden @ self.hidden.T).T
        # Accumulate gradients by filter, position within the filter and byte value.
        taps = np.arange(FILTERS * FILTER_BYTES).reshape(FILTERS, 1, FILTER_BYTES)
        grad_taps = np.bincount(
            (taps * 256 + max_ngrams).ravel(),
            grad_pooled.repeat(FILTER_BYTES),
            taps.size * 256,
        ).reshape(taps.size, 256)
        return ByteNetwork(
            embedding=grad_taps.T @ self.filters.T.reshape(taps.size, EMBEDDING_SIZE),
            filters=(grad_taps @ self.embedding).reshape(FILTERS, -1).T,
            filter_bias=grad_pooled.sum(axis=1),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=activations.T @ grad_logits,
            output_bias=grad_logits.sum(keepdims=True),
        )


def train_network(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    weights: np.ndarray,
    steps: int,
    seed: int,
    batch_size: int = 32,
    learning_rate: float = 0.02,
) -> ByteNetwork:
    """Train all layers with Adam on chunked examples labeled 0 or 1.

    Unless both classes are present, the network always predicts the smoothed positive rate.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng, (labels @ weights + 0.5) / (weights.sum() + 1))
    if len(np.unique(labels)) < 2:
        return network
    # Max-pooled outputs are well above 0 for any input; center them to avoid dead hidden units.
    network.filter_bias[:] = -network.pooled(np.vstack(examples[:100])).mean(axis=0)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in network]
    for step in range(1, steps + 1):
        batch = rng.integers(len(examples), size=batch_size)
        chunks = [examples[index] for index in batch]
        chunk_counts = np.array([len(text_chunks) for text_chunks in chunks])
        gradients = network.gradients(
            np.vstack(chunks), chunk_counts, labels[batch], weights[batch]
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
