"""A small convolutional text classifier in numpy (Kim, 2014), over hashed word embeddings.

A word's embedding is the sum of several rows of one table. Two are selected by hashes of the word, so a single
collision cannot make two words identical, and the rest by its prefixes, so words with the same stem share parameters.
Filters of several widths are convolved over the text, and k-max pooling (Kalchbrenner et al., 2014) keeps each filter's
top responses, which distinguishes a repeated signal from an isolated one. A logistic output layer combines them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lakemart.llm.batches import iter_text_batches
from lakemart.llm.word_hashes import HashedWords, splitmix64

_PREFIX_BYTES = (4, 6, 8)
# Embedding row 0 is always zero. It pads each text so that even an empty one has a valid position for every filter.
_PADDING = 0
_WORDS_PER_BATCH = 2**13
# Smoothing pseudo-count, split by the class prior and added to each row's counts before computing its log odds ratio.
_PRIOR_TEXTS = 20
_INIT_NOISE_SCALE = 0.01


@dataclass(frozen=True)
class CnnSettings:
    """Model and training hyperparameters. ``filters`` is the count per width; ``maxima`` is the k in k-max pooling."""

    buckets: int = 2**20
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    maxima: int = 3
    steps: int = 1500
    batch_texts: int = 16
    learning_rate: float = 0.005
    embedding_rate: float = 0.3
    seed: int = 0

    def taps(self) -> np.ndarray:
        """Return a boolean mask, indexed by tap and filter, of the taps within each filter's width."""
        return (
            np.arange(max(self.widths))[:, None] < np.repeat(self.widths, self.filters)
        )[:, :, None]

    def table_rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return embedding row indices, one column per position in the padded texts, and each text's start offset."""
        words = HashedWords.of(texts)
        features = [words.hashes, words.hashes, *map(words.prefixes, _PREFIX_BYTES)]
        padding = max(self.widths) * np.arange(len(words.offsets))
        positions = np.arange(len(words.hashes)) + np.repeat(
            padding[:-1], np.diff(words.offsets)
        )
        rows = np.full(
            (len(features), len(positions) + padding[-1]), _PADDING, np.int32
        )
        for seed, feature in enumerate(features):
            rows[seed, positions] = 1 + splitmix64(feature, seed) % np.uint64(
                self.buckets - 1
            )
        return rows, words.offsets + padding


@dataclass(eq=False)
class TextCnn:
    """A text CNN. ``kernels`` is indexed by tap, filter and dimension, and ``weights`` by pooling rank and filter."""

    settings: CnnSettings
    embeddings: np.ndarray
    kernels: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    @classmethod
    def blank(cls, settings: CnnSettings) -> TextCnn:
        """Create an untrained model whose filters average dimension 0 (log odds ratios) with different thresholds."""
        tap_mask = settings.taps()
        widths = tap_mask.sum(axis=0).ravel()
        kernels = np.random.default_rng(settings.seed).normal(
            0, 0.1, (*tap_mask.shape[:2], settings.dimensions)
        )
        kernels[:, :, 0] = 1 / widths
        return cls(
            settings,
            embeddings=np.zeros((settings.buckets, settings.dimensions), np.float32),
            kernels=(kernels * tap_mask).astype(np.float32),
            biases=(
                np.resize(np.linspace(0.1, -2, settings.filters), len(widths)) / widths
            ).astype(np.float32),
            weights=np.full(
                (settings.maxima, len(widths)), 1 / len(widths), np.float32
            ),
            intercept=np.full(1, -3, np.float32),
        )

    def parameters(self) -> dict[str, np.ndarray]:
        """Return the trainable parameters by name."""
        return {
            name: weights for name, weights in vars(self).items() if name != "settings"
        }

    def fit(self, texts: pa.Array, labels: np.ndarray) -> TextCnn:
        """Minimise the log loss, using Adam for the dense weights and plain SGD for the embeddings."""
        if not len(texts):
            return self
        rng = np.random.default_rng(self.settings.seed)
        rng.standard_normal(dtype=np.float32, out=self.embeddings[1:])
        self.embeddings *= _INIT_NOISE_SCALE
        self.embeddings[:, 0] = _compute_log_odds_ratios(texts, labels, self.settings)
        adam = _Adam([self.kernels, self.biases, self.weights, self.intercept])
        for step in range(self.settings.steps):
            batch = rng.integers(len(texts), size=self.settings.batch_texts)
            dense_grads, rows, word_grad = self.gradients(
                *self.settings.table_rows(texts.take(batch)), labels[batch]
            )
            lr_decay = 1 - step / self.settings.steps
            adam.step(dense_grads, lr_decay * self.settings.learning_rate)
            has_grad = word_grad.any(axis=-1)
            embedding_lr = lr_decay * self.settings.embedding_rate
            np.subtract.at(
                self.embeddings,
                rows[:, has_grad],
                embedding_lr * word_grad[None, has_grad],
            )
            self.embeddings[_PADDING] = 0
        # Most rows still hold only their initial noise. Zeroing it and using float16 makes the table compress well.
        self.embeddings = self.embeddings.astype(np.float16)
        self.embeddings[np.abs(self.embeddings) < 4 * _INIT_NOISE_SCALE] = 0
        return self

    def probabilities(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return self._output(self._pooled(rows, offsets)[0])[1]

    def gradients(
        self, rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute the gradients of the mean log loss.

        Returns the dense weight gradients, the embedding row indices at the pooled positions, and their gradients.
        """
        pooled, positions = self._pooled(rows, offsets)
        activations, probabilities = self._output(pooled)
        logit_grad = (probabilities - labels) / len(labels)
        pool_grad = logit_grad[:, None, None] * self.weights * (activations > 0)
        row_ids = rows[:, np.add.outer(np.arange(len(self.kernels)), positions)]
        kernel_grad = (
            np.einsum("bmf,tbmfd->tfd", pool_grad, self._embedded(row_ids))
            * self.settings.taps()
        )
        word_grad = np.einsum(
            "bmf,tfd->tbmfd", pool_grad.astype(np.float32), self.kernels
        )
        weight_grad = np.einsum("b,bmf->mf", logit_grad, activations)
        return (
            [
                kernel_grad,
                pool_grad.sum(axis=(0, 1)),
                weight_grad,
                logit_grad.sum(keepdims=True),
            ],
            row_ids,
            word_grad,
        )

    def _embedded(self, rows: np.ndarray) -> np.ndarray:
        return (
            self.embeddings.take(rows, axis=0)
            .astype(np.float32, copy=False)
            .sum(axis=0)
        )

    def _output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(pooled + self.biases, 0).astype(np.float64)
        logits = (activations * self.weights).sum(axis=(1, 2)) + self.intercept
        return activations, 1 / (1 + np.exp(-logits.clip(-30, 30)))

    def _pooled(
        self, rows: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k responses and their positions by text, rank and filter. Long texts are processed in chunks."""
        overlap = len(self.kernels) - 1
        filters = np.arange(len(self.biases))
        pooled = np.full((len(offsets) - 1, *self.weights.shape), -np.inf, np.float32)
        positions = np.zeros(pooled.shape, np.int64)
        for text_idx, (start, stop) in enumerate(pairwise(offsets.tolist())):
            for chunk_start in range(start, stop - overlap, _WORDS_PER_BATCH):
                chunk_size = min(_WORDS_PER_BATCH, stop - overlap - chunk_start)
                embedded = self._embedded(
                    rows[:, chunk_start : chunk_start + chunk_size + overlap]
                )
                conv_out = sum(
                    kernel @ embedded[tap : tap + chunk_size].T
                    for tap, kernel in enumerate(self.kernels)
                )
                responses = np.hstack([conv_out, pooled[text_idx].T])
                prev_positions = positions[text_idx].copy()
                for rank in range(len(self.weights)):
                    best = responses.argmax(axis=1)
                    prev_best = prev_positions[
                        np.maximum(best - chunk_size, 0), filters
                    ]
                    positions[text_idx, rank] = np.where(
                        best < chunk_size, chunk_start + best, prev_best
                    )
                    pooled[text_idx, rank], responses[filters, best] = (
                        responses[filters, best],
                        -np.inf,
                    )
        return pooled, positions


def _compute_log_odds_ratios(
    texts: pa.Array, labels: np.ndarray, settings: CnnSettings
) -> np.ndarray:
    """Compute how much each row's presence raises the log odds of label 1, to initialise the embeddings.

    Max pooling propagates gradients to only a few words per text, so without this a network with few examples overfits
    before it finds the predictive words. One positive text is subtracted from each count to avoid target leakage.
    """
    doc_counts = np.zeros((2, settings.buckets), np.float32)
    label_iter = iter(labels)
    for rows, offsets in map(settings.table_rows, iter_text_batches(texts)):
        for start, stop in pairwise(offsets):
            doc_counts[next(label_iter), rows[:, start:stop]] += 1
    positive_rate = (labels.sum() + 1) / (len(labels) + 2)
    log_positive = np.log1p(
        np.maximum(doc_counts[1] - 1, 0) / (_PRIOR_TEXTS * positive_rate)
    )
    log_negative = np.log1p(doc_counts[0] / (_PRIOR_TEXTS * (1 - positive_rate)))
    log_odds_ratios = np.maximum(log_positive - log_negative, 0) / len(rows)
    log_odds_ratios[_PADDING] = 0
    return log_odds_ratios


class _Adam:
    """The Adam optimiser (Kingma and Ba, 2015) with the default decay rates. Updates the weights in place."""

    def __init__(self, weights: Sequence[np.ndarray]):
        self._state = [
            (weight, np.zeros_like(weight), np.zeros_like(weight)) for weight in weights
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], lr: float) -> None:
        self._steps += 1
        for (weight, mean, mean_sq), gradient in zip(
            self._state, gradients, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.001 * (gradient**2 - mean_sq)
            weight -= (
                lr
                * (mean / (1 - 0.9**self._steps))
                / (np.sqrt(mean_sq / (1 - 0.999**self._steps)) + 1e-8)
            )
