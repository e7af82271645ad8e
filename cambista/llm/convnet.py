"""A convolutional text classifier: embeddings, filters of several widths and max pooling."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cambista.llm.arrays import (
    value_counts,
    find_indices,
    lengths_to_offsets,
    concat_ranges,
)
from cambista.llm.descent import AdaGrad
from cambista.llm.words import Words

_DIMENSIONS, _FILTERS_PER_WIDTH = 8, 8
_TEXTS_PER_CLASS = 16
_MIN_TEXTS = 3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ConvNet:
    """A text CNN in which each word vector is the sum of the embeddings of the word's hashes.

    With max pooling, a single collision with a predictive word could determine a text's label.
    Hashes therefore keep all 64 bits, and only learned hashes get an embedding row, their *bucket*.
    """

    hashes: np.ndarray
    embeddings: np.ndarray
    """A row for each of `hashes`, and a last one of zeros for all others."""
    filters: list[np.ndarray]
    """For each width, an array by place in the window, filter and dimension."""
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row index in `embeddings` for each hash."""
        return find_indices(hashes.ravel(), self.hashes).reshape(hashes.shape)

    def logits(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Return each text's logit for label 1. `hashes` has one row per vocabulary entry."""
        codes, starts = self._line_up(words)
        vectors = np.ascontiguousarray(self._embed(self.buckets(hashes)).T).take(
            codes, axis=1
        )
        pooled = [
            np.maximum.reduceat(_convolve(vectors, f), starts, axis=1)
            for f in self.filters
        ]
        return self._head(np.concatenate(pooled).T)[1]

    def gradients(
        self, words: Words, buckets: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return the buckets used, a log loss gradient per use, and the gradients for `dense`."""
        codes, starts = self._line_up(words)
        vectors = self._embed(buckets[codes])[:-1] * (codes >= 0)[:, None]
        responses = np.concatenate(
            [_convolve(vectors.T, kernel) for kernel in self.filters]
        )
        peaks = np.stack(
            [text.argmax(axis=1) for text in np.split(responses, starts[1:], axis=1)]
        )
        peaks += starts[:, None]
        hidden, logits = self._head(np.take_along_axis(responses.T, peaks, axis=0))
        errors = sigmoid(logits) - labels
        grad_hidden = errors[:, None] * self.weights * (hidden > 0)

        # Max pooling backpropagates to only one window per text and filter.
        used_buckets = []
        grad_vectors = []
        grad_filters = []
        by_width = (
            np.split(arr, len(self.filters), axis=1) for arr in (peaks, grad_hidden)
        )
        for filters, peak, grad_pooled in zip(self.filters, *by_width):
            windows = np.minimum(
                peak + np.arange(len(filters))[:, None, None], len(codes) - 1
            )
            grad_filters.append(
                np.einsum("tf,wtfd->wfd", grad_pooled, vectors[windows])
            )
            is_word = codes[windows] >= 0
            used_buckets.append(buckets[codes[windows][is_word]].ravel())
            grad_vectors.append(
                np.einsum("tf,wfd->wtfd", grad_pooled, filters)[is_word]
            )
        grad_dense = [
            *grad_filters,
            grad_hidden.sum(axis=0),
            errors @ hidden,
            errors.sum(keepdims=True),
        ]
        grad_buckets = np.repeat(np.concatenate(grad_vectors), buckets.shape[1], axis=0)
        return np.concatenate(used_buckets), grad_buckets, grad_dense

    @property
    def dense(self) -> list[np.ndarray]:
        """All trainable parameters except the embeddings."""
        return [*self.filters, self.biases, self.weights, self.intercept]

    def _line_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate all codes, padding each text with -1 so that no window spans two texts."""
        padding = max(map(len, self.filters))
        offsets = lengths_to_offsets(words.lengths + padding)
        codes = np.full(offsets[-1] + padding, -1)
        codes[concat_ranges(offsets[:-1] + padding, words.lengths)] = words.codes
        return codes, offsets[:-1]

    def _embed(self, buckets: np.ndarray) -> np.ndarray:
        """Sum the embeddings for each row of buckets and append a zero vector for padding."""
        return np.pad(
            sum(self.embeddings[column] for column in buckets.T), ((0, 1), (0, 0))
        )

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.biases, 0).astype(float)
        return hidden, (hidden * self.weights).sum(axis=1) + self.intercept


def _convolve(vectors: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Return each filter's response to the window starting at each column of `vectors`."""
    responses = filters[0] @ vectors
    for offset in range(1, len(filters)):
        responses[:, :-offset] += filters[offset] @ vectors[:, offset:]
    return responses


def train_convnet(
    words: Words,
    hashes: np.ndarray,
    labels: np.ndarray,
    widths: Sequence[int],
    n_steps: int,
    rng: np.random.Generator,
) -> ConvNet:
    """Train a network by gradient descent on class-balanced mini-batches.

    Max pooling learns only from the highest-scoring windows, which in a long text are rarely the
    predictive ones at first. The first embedding dimension is therefore initialized from each
    bucket's association with label 1. Hashes with a very low document frequency are excluded to
    avoid overfitting.
    """
    classes = [np.flatnonzero(labels == label) for label in (0, 1)]
    unique_hashes, hash_ids = np.unique(hashes, return_inverse=True)
    doc_freqs = np.stack(
        [
            _document_frequencies(words.take(texts), hash_ids, len(unique_hashes))
            for texts in classes
        ]
    )
    is_frequent = doc_freqs.sum(axis=0) >= _MIN_TEXTS
    n_negative, n_positive = doc_freqs[:, is_frequent]
    embeddings = rng.normal(0, 0.01, (len(n_negative), _DIMENSIONS))
    expected = n_negative * (len(classes[1]) + 1) / (len(classes[0]) + 1)
    lower_bound = n_positive - 1.5 * np.sqrt(n_positive)
    embeddings[:, 0] = np.log(np.maximum((lower_bound + 1) / (expected + 1), 1))

    filters = [
        rng.normal(0, 0.1, (width, _FILTERS_PER_WIDTH, _DIMENSIONS)) for width in widths
    ]
    for kernel in filters:
        kernel[:, :, 0] += 0.5 / len(kernel)
    n_hidden = len(widths) * _FILTERS_PER_WIDTH
    network = ConvNet(
        unique_hashes[is_frequent],
        np.pad(embeddings, ((0, 1), (0, 0))).astype(np.float32),
        [kernel.astype(np.float32) for kernel in filters],
        biases=np.zeros(n_hidden, np.float32),
        weights=np.full(n_hidden, 4 / n_hidden),
        intercept=np.array([-2.0]),
    )
    buckets = network.buckets(hashes)
    sparse_optimizer = AdaGrad(network.embeddings, 0.05, damping=1.0)
    dense_optimizers = [AdaGrad(params, 0.05) for params in network.dense[:-1]]
    dense_optimizers.append(AdaGrad(network.intercept, 0.5))
    for _ in range(n_steps if len(labels) else 0):
        texts = np.concatenate(
            [rng.choice(c, _TEXTS_PER_CLASS) for c in classes if len(c)]
        )
        used_buckets, grad_buckets, grad_dense = network.gradients(
            words.take(texts), buckets, labels[texts]
        )
        sparse_optimizer.sparse_step(
            grad_buckets[used_buckets >= 0], used_buckets[used_buckets >= 0]
        )
        for optimizer, gradient in zip(dense_optimizers, grad_dense, strict=True):
            optimizer.step(gradient)
    return network


def _document_frequencies(
    words: Words, hash_ids: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Count the texts that contain each hash ID. `hash_ids` has one row per vocabulary entry."""
    texts, codes, _ = words.counts()
    pairs, _ = value_counts((hash_ids[codes] << 32 | texts[:, None]).ravel())
    return np.bincount(pairs >> 32, minlength=n_hashes)
