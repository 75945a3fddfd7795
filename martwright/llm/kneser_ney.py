"""An interpolated Kneser-Ney character language model, stored in sorted arrays of n-gram hashes.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
N-grams are represented as matrices of code points, with one row per n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from martwright.llm.arrays import GOLDEN_RATIO_64, find_sorted

DISCOUNT = 0.75

# Approximate number of Unicode letters. The model's base distribution is uniform over this alphabet.
ALPHABET_SIZE = 1 << 17


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= GOLDEN_RATIO_64
    return hashes


@dataclass(frozen=True)
class PrunedNgramStats:
    """Aggregate statistics for the highest-order n-grams pruned from a model.

    ``contexts`` holds their prefixes (last character removed), and ``masses`` the total count per prefix.
    ``endings`` holds their suffixes (first character removed), and ``neighbours`` the distinct n-grams per suffix.
    """

    contexts: np.ndarray
    masses: np.ndarray
    endings: np.ndarray
    neighbours: np.ndarray


@dataclass(frozen=True)
class _Level:
    """Discounted n-gram probabilities and per-context back-off weights for one order.

    Both value arrays have an extra trailing entry, used as the default when a hash is not found.
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


@dataclass(frozen=True)
class KneserNey:
    """A Kneser-Ney model with one level per n-gram order, starting at unigrams."""

    levels: tuple[_Level, ...]

    @classmethod
    def from_counts(
        cls,
        ngrams: np.ndarray,
        counts: np.ndarray,
        pruned: PrunedNgramStats | None = None,
    ) -> KneserNey:
        """Estimate a model from distinct highest-order n-grams. Lower orders use continuation counts.

        The ``pruned`` n-grams contribute to their context totals and to all lower orders, and their
        probability mass goes to the back-off.
        """
        levels = []
        while ngrams.shape[1]:
            ngrams = ngrams[counts > 0]
            counts = counts[counts > 0]
            hashes, first_indices, ngram_ids = np.unique(
                hash_ngrams(ngrams), return_index=True, return_inverse=True
            )
            ngrams = ngrams[first_indices]
            counts = np.bincount(ngram_ids, counts)
            contexts, context_ids = np.unique(
                hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            pruned_mass = np.zeros(len(contexts))
            if pruned:
                # A context with no stored n-grams needs no entry: it backs off entirely to the next lower order.
                indices = find_sorted(contexts, hash_ngrams(pruned.contexts))
                np.add.at(
                    pruned_mass, indices[indices >= 0], pruned.masses[indices >= 0]
                )
            totals = np.bincount(context_ids, counts) + pruned_mass
            discounted_probs = np.append(
                (counts - DISCOUNT) / totals[context_ids], 0
            ).astype(np.float32)
            backoffs = np.append(
                (DISCOUNT * np.bincount(context_ids) + pruned_mass) / totals, 1
            ).astype(np.float32)
            levels.append(_Level(hashes, discounted_probs, contexts, backoffs))
            ngrams, counts = ngrams[:, 1:], np.ones(len(ngrams))
            if pruned:
                ngrams = np.vstack([ngrams, pruned.endings])
                counts = np.append(counts, pruned.neighbours)
                pruned = None
        return cls(tuple(reversed(levels)))

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's last character given its context."""
        result = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for order, level in enumerate(self.levels, 1):
            result *= level.backoffs[
                find_sorted(level.contexts, hash_ngrams(ngrams[:, -order:-1]))
            ]
            result += level.shares[
                find_sorted(level.grams, hash_ngrams(ngrams[:, -order:]))
            ]
        return result
