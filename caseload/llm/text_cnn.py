"""A small NumPy CNN text classifier (Kim, 2014) over hashed word embeddings.

A word's embedding is the sum of the embeddings of its own hash bucket and of its prefix buckets, so
words with the same stem share parameters. Filters of several widths are convolved over the full
text, followed by global max pooling and a logistic output layer.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from caseload.llm.arrays import RaggedArray, iter_batch_slices
from caseload.llm.words import hash_words_and_stems

BUCKET_BITS = 22
STEM_LENGTHS = (4, 5, 6, 7)
EMBEDDING_DIM = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_BATCH_SIZE = 32
_MIN_STEPS = 300
_DENSE_RATE, _VECTOR_RATE = 0.02, 0.05
# Minimum document frequency for a bucket to get an embedding. Rarer buckets share the zero vector.
_MIN_TEXTS = 3


def hash_buckets(texts: pa.Array) -> RaggedArray:
    """Return, for each text, one row per word holding the word's bucket and its stem buckets."""
    hashes = hash_words_and_stems(texts, STEM_LENGTHS)
    top_bits = [
        (part.values >> np.uint64(64 - BUCKET_BITS)).astype(np.int32) for part in hashes
    ]
    buckets = np.stack([bits ^ salt for salt, bits in enumerate(top_bits)], axis=1)
    return RaggedArray(buckets, hashes[0].bounds)


class TextCnn:
    """Binary text classifier. The bucket count bounds its size, so it can be broadcast."""

    def __init__(
        self,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        epochs: int = 2,
        seed: int = 0,
    ) -> None:
        """Train on labelled texts, each given as its row of ``hash_buckets``."""
        rng = np.random.default_rng(seed)
        self._initialise(texts, labels, rng)
        if 0 < labels.sum() < len(labels):
            self._train(texts, labels, epochs, rng)
        else:
            self.head[:] = 0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        outputs = (
            self._forward(hash_buckets(texts[rows]))
            for rows in iter_batch_slices(texts)
        )
        pooled = np.concatenate(
            [_max_pool_relu(conv_out, offsets) for _, _, conv_out, offsets in outputs]
        )
        return _sigmoid((pooled.astype(float) * self.head).sum(axis=1) + self.head_bias)

    def _initialise(
        self, texts: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Initialise weights, setting embedding dimension 0 to each bucket's evidence for label 1.

        Max pooling propagates gradients to only a few words per text, so with purely random
        initialisation a rare but predictive word might never be updated.
        """
        doc_freq = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for text, label in zip(texts, labels):
            doc_freq[label, text] += 1
        self.buckets = np.flatnonzero(doc_freq[0] + doc_freq[1] >= _MIN_TEXTS).astype(
            np.int32
        )
        self.vectors = rng.normal(
            0, 0.01, (len(self.buckets) + 1, EMBEDDING_DIM)
        ).astype("f4")
        self.vectors[0] = 0
        self.vectors[1:, 0] = _compute_bucket_evidence(*doc_freq[:, self.buckets])
        self._rows = None

        widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
        self._in_filter = (np.arange(_MAX_FILTER_WIDTH)[:, None] < widths)[:, :, None]
        weights = rng.normal(0, 0.1, (_MAX_FILTER_WIDTH, len(widths), EMBEDDING_DIM))
        weights[:, :, 0] += 1 / widths
        self.filters = (weights * self._in_filter).astype("f4")
        self.filter_bias = -rng.uniform(0, 1, len(widths)).astype("f4")
        self.head = np.full(len(widths), 0.1, "f4")
        self.head_bias = np.log(
            [(labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9)]
        )

    def _forward(
        self, texts: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Concatenate the texts with padding between them and apply all convolution filters.

        Returns per-position embedding indices and embeddings, convolution output and text offsets.
        """
        if self._rows is None:
            self._rows = np.zeros(1 << BUCKET_BITS, np.int32)
            self._rows[self.buckets] = np.arange(1, len(self.buckets) + 1)
        offsets = texts.bounds + np.arange(len(texts.bounds)) * _MAX_FILTER_WIDTH
        rows = np.zeros(
            (texts.values.shape[1], offsets[-1] + _MAX_FILTER_WIDTH), np.int32
        )
        positions = np.arange(len(texts.values)) + texts.owners() * _MAX_FILTER_WIDTH
        rows[:, positions] = self._rows.take(texts.values.T)
        embedded = sum(self.vectors.take(indices, axis=0) for indices in rows)
        taps = enumerate(self.filters)
        conv_out = sum(
            weights @ embedded[tap : tap + offsets[-1]].T for tap, weights in taps
        )
        conv_out += self.filter_bias[:, None]
        # Mask the last padding positions, where a filter window would overlap the next text.
        conv_out[:, offsets[1:, None] - np.arange(1, _MAX_FILTER_WIDTH)] = -np.inf
        return rows, embedded, conv_out, offsets

    def _train(
        self,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        epochs: int,
        rng: np.random.Generator,
    ) -> None:
        """Minimise cross-entropy with Adam for the filters and head, and SGD for the embeddings."""
        n_batches = -(-len(labels) // _BATCH_SIZE)
        epochs = max(epochs, -(-_MIN_STEPS // n_batches))
        schedule = [
            np.array_split(rng.permutation(len(labels)), n_batches)
            for _ in range(epochs)
        ]
        params = [self.filters, self.filter_bias, self.head, self.head_bias]
        moments1, moments2 = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step, batch in enumerate(
            (batch for epoch in schedule for batch in epoch), 1
        ):
            lr_decay = 1 - step / (epochs * n_batches + 1)
            batch_texts = RaggedArray.of_rows([texts[i] for i in batch])
            *grads, rows, row_grads = self.gradients(batch_texts, labels[batch])
            for param, grad, moment1, moment2 in zip(params, grads, moments1, moments2):
                moment1 += 0.1 * (grad - moment1)
                moment2 += 0.01 * (grad**2 - moment2)
                denom = np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8
                param -= _DENSE_RATE * lr_decay * moment1 / (1 - 0.9**step) / denom
            self.vectors[rows] -= _VECTOR_RATE * lr_decay * row_grads
            self.vectors[0] = 0
        self._rows = None

    def gradients(
        self, texts: RaggedArray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the mean loss's dense gradients, then the embedding rows and their gradients."""
        rows, embedded, conv_out, offsets = self._forward(texts)
        spans = zip(offsets, offsets[1:])
        max_idx = np.stack(
            [start + conv_out[:, start:end].argmax(axis=1) for start, end in spans]
        )
        pooled = np.maximum(conv_out[np.arange(len(self.head)), max_idx], 0)
        logit_grads = (_sigmoid(pooled @ self.head + self.head_bias) - labels) / len(
            labels
        )
        conv_grads = (logit_grads[:, None] * self.head * (pooled > 0)).astype("f4")
        window_idx = max_idx + np.arange(_MAX_FILTER_WIDTH)[:, None, None]
        unique_rows, inverse = np.unique(rows[:, window_idx], return_inverse=True)
        row_grads = np.zeros((len(unique_rows), EMBEDDING_DIM), "f4")
        word_grads = np.einsum("bf,tfd->tbfd", conv_grads, self.filters)
        np.add.at(row_grads, inverse.reshape(-1, *window_idx.shape), word_grads)
        return (
            np.einsum("bf,tbfd->tfd", conv_grads, embedded[window_idx])
            * self._in_filter,
            conv_grads.sum(axis=0),
            logit_grads @ pooled,
            logit_grads.sum(keepdims=True),
            unique_rows,
            row_grads,
        )


def _compute_bucket_evidence(negative: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Score how far the Wilson lower bound of each bucket's positive rate exceeds the base rate."""
    total, z = negative + positive, 3.0
    margin = z * np.sqrt(positive * (negative / total) + z * z / 4)
    lower_bound = (positive + z * z / 2 - margin) / (total + z * z)
    base_rate = positive.sum() / max(total.sum(), 1)
    return 4 * np.maximum(lower_bound - base_rate, 0) / max(1 - base_rate, 0.1)


def _max_pool_relu(conv_out: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.maximum(np.maximum.reduceat(conv_out, offsets[:-1], axis=1), 0).T


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
