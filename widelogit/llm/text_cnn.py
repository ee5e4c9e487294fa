"""A convolutional text classifier (Kim, 2014), trained with NumPy.

Each word vector is the sum of three hashed embeddings: two for the word, so a single hash collision
cannot make two words indistinguishable, and one for its prefix, which inflected forms share.
Filters of several widths are convolved over the full text, followed by global max pooling and a
logistic output layer.
"""

from collections.abc import Sequence
from itertools import pairwise
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from widelogit.llm.arrays import (
    hash_words,
    mix64,
    counts_to_offsets,
    concat_ranges,
    iter_text_chunks,
)

KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
EMBEDDING_DIM = 8
# Rows per embedding table. The three tables are stored contiguously, followed by a padding row.
TABLE_ROWS = 1 << 17
PADDING = 3 * TABLE_ROWS
STEM_BYTES = 4

MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
# Bytes of text hashed per batch, and windows convolved per block.
BATCH_BYTES = 512 << 10
BLOCK_WINDOWS = 4096
# Minimum document frequency for an embedding to be trained; rarer ones would overfit.
MIN_TEXTS = 8

_WORD_BYTES = set((ascii_letters + digits).encode()) | set(range(128, 256))
_TRANSLATION = bytes(byte if byte in _WORD_BYTES else ord(" ") for byte in range(256))


def embedding_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the three embedding row indices of each word and the window offsets of each text.

    Texts are padded on both sides, so no window spans two texts.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    words = hash_words(normalized, _TRANSLATION)
    counts = np.diff(words.offsets)
    offsets = counts_to_offsets(counts + MAX_KERNEL_WIDTH - 1)
    positions = concat_ranges(offsets[:-1] + MAX_KERNEL_WIDTH - 1, counts)
    stems = mix64(words.heads & np.uint64((1 << 8 * STEM_BYTES) - 1))
    rows = np.full((3, offsets[-1] + MAX_KERNEL_WIDTH - 1), PADDING, np.int32)
    for table, hashes in enumerate((words.hashes, words.hashes >> 32, stems)):
        rows[table][positions] = (
            hashes.astype(np.int32) & (TABLE_ROWS - 1)
        ) + table * TABLE_ROWS
    return rows, offsets


class TextCnn:
    """A CNN for binary text classification. An untrained model gives every text a low score."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        widths = np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)
        # All filters are zero-padded to the maximum kernel width.
        self.mask = (
            np.arange(MAX_KERNEL_WIDTH * EMBEDDING_DIM)
            < EMBEDDING_DIM * widths[:, None]
        )
        self.embeddings = np.zeros((PADDING + 1, EMBEDDING_DIM), np.float32)
        filters = rng.normal(0, 0.2, (len(widths), MAX_KERNEL_WIDTH, EMBEDDING_DIM))
        filters[:, :, :2] = np.abs(filters[:, :, :2]) / widths[:, None, None]
        self.filters = (filters.reshape(self.mask.shape) * self.mask).astype(np.float32)
        self.filter_biases = np.zeros(len(widths))
        self.output = np.full(len(widths), 0.1)
        self.output_bias = np.array([-2.0])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each non-null text, without truncating it."""
        pooled = np.full((len(texts), len(self.filters)), -np.inf)
        for chunk in iter_text_chunks(texts, BATCH_BYTES):
            rows, offsets = embedding_rows(texts[chunk])
            for start in range(0, offsets[-1], BLOCK_WINDOWS):
                block = rows[:, start : start + BLOCK_WINDOWS + MAX_KERNEL_WIDTH - 1]
                activations = self.filters @ _sliding_windows(self._vectors(block)).T
                first = np.searchsorted(offsets, start, "right") - 1
                last = np.searchsorted(offsets, start + activations.shape[1])
                starts = np.maximum(offsets[first:last] - start, 0)
                running_max = pooled[chunk][first:last]
                np.maximum(
                    running_max,
                    np.maximum.reduceat(activations, starts, axis=1).T,
                    running_max,
                )
        return self._head(pooled)[1]

    def fit(
        self,
        texts: Sequence[str],
        labels: Sequence[int],
        steps: int = 600,
        batch_size: int = 32,
        rate: float = 0.02,
    ) -> "TextCnn":
        """Minimize the log loss on class-balanced mini-batches.

        If the training data has only one label, the model predicts that label for every text.
        """
        labels = np.asarray(labels, float)
        if len(set(labels)) < 2:
            self.output_bias[:] = 2.0 if labels.any() else -2.0
            return self
        examples = _embedding_rows_per_text(pa.array(texts, pa.string()))
        loo_corrections, trainable = self._start_from_counts(examples, labels)
        rng = np.random.default_rng(0)
        indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
        optimizer = Adam(
            [self.filters, self.filter_biases, self.output, self.output_bias]
        )
        for step in range(steps):
            batch = np.concatenate(
                [rng.choice(indices, batch_size // 2) for indices in indices_by_label]
            )
            max_windows = {
                index: self._peaks(examples[index], loo_corrections[index])
                for index in set(batch)
            }
            windows, rows = map(np.stack, zip(*map(max_windows.get, batch)))
            *dense_grads, window_grads = self.gradients(windows, labels[batch])
            step_size = rate * (1 - step / steps)
            optimizer.step(dense_grads, step_size)
            word_grads = window_grads.reshape(
                *windows.shape[:2], MAX_KERNEL_WIDTH, EMBEDDING_DIM
            ).astype(np.float32)
            for table_rows in np.moveaxis(rows, 1, 0):
                update_mask = trainable[table_rows]
                np.subtract.at(
                    self.embeddings,
                    table_rows[update_mask],
                    10 * step_size * word_grads[update_mask],
                )
        return self

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return mean-loss gradients for the filters, their biases, output, its bias and windows.

        ``windows[text, filter]`` is the window that maximizes that filter's activation.
        """
        hidden, probabilities = self._head((windows * self.filters).sum(axis=2))
        logit_grads = (probabilities - labels) / len(labels)
        activation_grads = np.outer(logit_grads, self.output) * (hidden > 0)
        return [
            np.einsum("tf,tfw->fw", activation_grads, windows) * self.mask,
            activation_grads.sum(axis=0),
            logit_grads @ hidden,
            logit_grads.sum(keepdims=True),
            activation_grads[:, :, None] * self.filters,
        ]

    def _vectors(self, rows: np.ndarray) -> np.ndarray:
        return self.embeddings.take(rows, axis=0).sum(axis=0)

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_biases, 0)
        logits = (hidden * self.output).sum(axis=1) + self.output_bias
        return hidden, np.exp(-np.logaddexp(0, -logits))

    def _peaks(
        self, rows: np.ndarray, loo_correction: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-activation window in a training text and its embedding rows."""
        vectors = self._vectors(rows)
        vectors[:, :2] -= loo_correction
        windows = _sliding_windows(vectors)
        max_indices = (self.filters @ windows.T).argmax(axis=1)
        return (
            windows[max_indices],
            rows[:, max_indices[:, None] + np.arange(MAX_KERNEL_WIDTH)],
        )

    def _start_from_counts(
        self, examples: list[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Initialize word dimension 0 and stem dimension 1 to the log odds ratio for label 1.

        Max pooling propagates gradients to only a few words of a long text, so random
        initialization would rarely find the predictive ones. Returns each text's leave-one-out
        (LOO) correction and a mask of trainable embeddings. The correction is the text's own
        contribution to the ratios, which training subtracts to avoid target leakage.
        """
        counts = np.zeros((2, PADDING + 1))
        for rows, label in zip(examples, labels):
            counts[int(label), rows.ravel()] += 1
        counts[:, PADDING] = 0
        prior = 4 * (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)

        def log_odds_ratios(counts: np.ndarray) -> np.ndarray:
            negative, positive = np.log1p(np.maximum(counts, 0) / prior)
            return np.maximum(positive - negative, 0).astype(np.float32)

        ratios = log_odds_ratios(counts)
        self.embeddings[: 2 * TABLE_ROWS, 0] = ratios[: 2 * TABLE_ROWS]
        self.embeddings[2 * TABLE_ROWS :, 1] = ratios[2 * TABLE_ROWS :]
        deltas_by_label = [
            ratios - log_odds_ratios(counts - one_hot[:, None]) for one_hot in np.eye(2)
        ]
        deltas = (
            deltas_by_label[int(label)][rows] for rows, label in zip(examples, labels)
        )
        loo_corrections = [
            np.stack((word_a + word_b, stem), axis=1) for word_a, word_b, stem in deltas
        ]
        return loo_corrections, counts.sum(axis=0) >= MIN_TEXTS


class Adam:
    """An Adam optimizer that updates parameters in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._state = [(p, np.zeros(p.shape), np.zeros(p.shape)) for p in parameters]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], rate: float) -> None:
        """Apply one optimization step to every parameter."""
        self._steps += 1
        rate *= np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def _sliding_windows(vectors: np.ndarray) -> np.ndarray:
    return sliding_window_view(vectors.ravel(), MAX_KERNEL_WIDTH * EMBEDDING_DIM)[
        ::EMBEDDING_DIM
    ].copy()


def _embedding_rows_per_text(texts: pa.Array) -> list[np.ndarray]:
    """Return the padded embedding row indices of each text."""
    examples = []
    for chunk in iter_text_chunks(texts, BATCH_BYTES):
        rows, offsets = embedding_rows(texts[chunk])
        examples.extend(
            rows[:, start : stop + MAX_KERNEL_WIDTH - 1]
            for start, stop in pairwise(offsets)
        )
    return examples
