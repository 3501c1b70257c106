"""A hashed maximum-entropy model for next-symbol prediction, with a class-factored softmax (Goodman 2001).

The base-``CLASS_WIDTH`` digits of a symbol id encode its superclass, its class within that
superclass, and its index within the class. A symbol's probability is the product of one small
softmax per digit. Each softmax starts from a log-frequency bias and adds one row of weights per
context feature. Rows are looked up by hashing the feature together with the classes chosen at
earlier levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, product
from typing import NamedTuple

import numpy as np

CLASS_WIDTH = 16
# Lookback offsets for each feature: bigram, trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))
_TOKEN_BATCH_SIZE = 1 << 13
# Probability 1.0 in fixed point, and how many such values can be summed in 32 bits without overflow.
_CERTAIN, _TOKENS_PER_SUM = (1 << 16) - 1, 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class _SoftmaxLevel(NamedTuple):
    """One level's softmax for a batch of tokens."""

    part: slice
    level: int
    rows: np.ndarray  # Shape: (features, tokens).
    choice: np.ndarray
    odds: np.ndarray  # Shape: (tokens, choices).
    total: np.ndarray


class MaxEnt(NamedTuple):
    bias: list[np.ndarray]  # One (classes, choices) array per level.
    weights: np.ndarray  # Shape: (levels, features, hash buckets, choices).

    @classmethod
    def from_frequencies(
        cls, frequencies: np.ndarray, levels: int, hash_bits: int
    ) -> MaxEnt:
        """Initialize a unigram model from ``frequencies``, which has one entry per symbol."""
        bias = []
        for level in range(levels):
            class_freqs = (
                frequencies.reshape(CLASS_WIDTH**level, CLASS_WIDTH, -1).sum(axis=2)
                + 1e-9
            )
            bias.append(
                np.log(class_freqs / class_freqs.sum(axis=1, keepdims=True)).astype(
                    np.float32
                )
            )
        return cls(
            bias,
            np.zeros((levels, len(FEATURES), 1 << hash_bits, CLASS_WIDTH), np.float32),
        )

    def log10_probabilities(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return each symbol's log10 probability given its context. ``positions`` are offsets within each text."""
        probabilities = np.ones(len(symbols))
        for batch, _, _, targets, exp_logits, normalizer in self._decisions(
            symbols, positions
        ):
            probabilities[batch] *= (
                exp_logits.take(np.arange(0, exp_logits.size, CLASS_WIDTH) + targets)
                / normalizer
            )
        return np.log10(probabilities)

    def empty_counts(self) -> np.ndarray:
        """Return zeroed observed and expected counts for :meth:`add_counts`, each shaped like the weights."""
        return np.zeros((2, *self.weights.shape))

    def add_counts(
        self, counts: np.ndarray, symbols: np.ndarray, positions: np.ndarray
    ) -> None:
        """Accumulate each weight's observed and expected counts in place. Their difference is the gradient.

        Scatter-add has a per-element cost, so probabilities are summed in fixed point, packed two per
        64-bit word, and flushed to ``counts`` before either half can overflow.
        """
        observed, expected = counts
        sums = np.zeros(self.weights.shape[1:], np.uint32)
        softmaxes = self._decisions(symbols, positions)
        for (level, _), group in groupby(
            softmaxes,
            lambda softmax: (softmax.level, softmax.part.start // _TOKENS_PER_SUM),
        ):
            for _, _, rows, targets, exp_logits, normalizer in group:
                exp_logits *= (_CERTAIN / normalizer)[:, None]
                packed_probs = (
                    np.rint(exp_logits, out=exp_logits)
                    .astype(np.int32)
                    .view(np.uint64)
                    .T.copy()
                )
                for feature_counts, packed_sums, row in zip(
                    observed[level], sums.view(np.uint64), rows
                ):
                    np.add.at(
                        feature_counts.reshape(-1), row * CLASS_WIDTH + targets, 1.0
                    )
                    for column, prob_pairs in zip(packed_sums.T, packed_probs):
                        np.add.at(column, row, prob_pairs)
            for table, feature_sums in zip(expected[level], sums):
                table += feature_sums / _CERTAIN
            sums.fill(0)

    def updated(
        self, counts: np.ndarray, learning_rate: float, l2_penalty: float
    ) -> MaxEnt:
        """Return the model after one gradient ascent step on the L2-regularized log-likelihood.

        Each weight's gradient is divided by an estimate of its curvature, so rare and frequent
        features learn at similar rates and no weight changes by much more than twice ``learning_rate``.
        """
        observed, expected = counts
        gradient = observed - expected - l2_penalty * self.weights
        weights = self.weights + learning_rate * gradient / (
            (observed + expected) / 2 + l2_penalty
        )
        return self._replace(weights=np.ascontiguousarray(weights, np.float32))

    def _decisions(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> Iterator[_SoftmaxLevel]:
        """Yield the softmax for each token batch, one level at a time to keep that level's weights in the CPU cache."""
        levels, _, n_rows, _ = self.weights.shape
        context_hashes = _feature_hashes(symbols, positions)
        shift = 33 - n_rows.bit_length()
        for level, start in product(
            range(levels), range(0, len(symbols), _TOKEN_BATCH_SIZE)
        ):
            batch = slice(start, start + _TOKEN_BATCH_SIZE)
            class_ids = symbols[batch] // CLASS_WIDTH ** (levels - 1 - level)
            parent_ids = class_ids // CLASS_WIDTH
            rows = (
                (context_hashes[:, batch] + parent_ids.astype(np.uint32))
                * _HASH_MULTIPLIER
                >> shift
            ).astype(np.intp)
            logits = self.bias[level].take(parent_ids, axis=0)
            for table, row in zip(self.weights[level], rows):
                logits += table.take(row, axis=0)
            exp_logits = np.exp(logits, out=logits)
            yield _SoftmaxLevel(
                batch,
                level,
                rows,
                class_ids - parent_ids * CLASS_WIDTH,
                exp_logits,
                np.einsum("ij->i", exp_logits),
            )


def _feature_hashes(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    symbol_ids = (symbols + 1).astype(np.uint32)
    hashes = np.zeros((len(FEATURES), len(symbols)), np.uint32)
    for feature_hash, offsets in zip(hashes, FEATURES):
        for offset in offsets:
            # Zero is reserved for start-of-text padding.
            feature_hash += np.roll(symbol_ids, offset) * (positions >= offset)
            feature_hash *= _HASH_MULTIPLIER
            feature_hash ^= feature_hash >> 15
    return hashes
