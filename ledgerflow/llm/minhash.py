"""MinHash signatures of word shingles, and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np

from ledgerflow.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    row_hashes,
    sliding_windows,
)
from ledgerflow.llm.words import Words

# Signatures keep 16 bits of each MinHash value, so the four values of a band fit in one 64-bit integer.
VALUE_TYPE = np.dtype(np.uint16)
VALUES_PER_BAND = 4
BAND_BYTES = VALUES_PER_BAND * VALUE_TYPE.itemsize
_VALUES_PER_STEP = 16


def padded_shingles(
    words: Words, word_values: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad short texts to one shingle and return the padded values, shingle offsets and per-text shingle counts.

    Texts without words have no shingles.
    """
    pad_lengths = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    counts = np.maximum(words.counts + pad_lengths - width + 1, 0)
    padded = np.insert(word_values, np.repeat(words.offsets[1:], pad_lengths), 0)
    return (
        padded,
        concat_ranges(counts_to_offsets(words.counts + pad_lengths)[:-1], counts),
        counts,
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and error tolerance for near-duplicate detection.

    Texts are linked if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least ``threshold``.
    ``tolerance`` bounds both the probability that a pair at the threshold shares no band, which determines the
    number of bands, and the posterior probability that a pruned pair actually meets the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.tolerance < 1
            and self.shingle_words > 0
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def bands(self) -> int:
        miss_probability = 1 - self.threshold**VALUES_PER_BAND
        return (
            math.ceil(math.log(self.tolerance, miss_probability))
            if miss_probability
            else 1
        )

    def signatures(self, words: Words) -> np.ndarray:
        """Compute one row of MinHash values per text. Every text must contain at least one word."""
        padded, starts, counts = padded_shingles(
            words, words.hashes, self.shingle_words
        )
        # Force odd hashes: odd multipliers permute them uniformly, and 0 would be the minimum of every permutation.
        shingles = (
            row_hashes(sliding_windows(padded, self.shingle_words))[starts].astype(
                np.uint32
            )
            | 1
        )
        multipliers = row_hashes(
            np.arange(2 * self.bands * VALUES_PER_BAND, dtype=np.uint64).reshape(-1, 2)
        )
        text_offsets = counts_to_offsets(counts)[:-1]
        permuted = np.empty_like(shingles)
        min_hashes = [
            np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), text_offsets
            )
            for multiplier in multipliers.astype(np.uint32) | 1
        ]
        return np.column_stack(min_hashes).astype(VALUE_TYPE)

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Map the number of values compared to the minimum matches a pair needs to avoid pruning.

        With a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior for the similarity. Its
        probability of reaching the threshold t equals that of at most m successes in n + 1 trials with probability t.
        """
        n_values = self.bands * VALUES_PER_BAND
        t = min(self.threshold, 1 - 1e-12)

        def compute_min_matches(n: int) -> int:
            log_pmf = (
                math.log(math.comb(n + 1, m))
                + m * math.log(t)
                + (n + 1 - m) * math.log1p(-t)
                for m in range(n)
            )
            return sum(
                posterior < self.tolerance
                for posterior in accumulate(map(math.exp, log_pmf))
            )

        return {
            n: compute_min_matches(n)
            for n in [*range(_VALUES_PER_STEP, n_values, _VALUES_PER_STEP), n_values]
        }

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the row pairs that pass pruning. A pruned pair's remaining values are not compared."""
        active = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        n_compared = 0
        for n, min_matches in self.least_matches.items():
            chunk = np.ascontiguousarray(signatures[:, n_compared:n])
            matches += (chunk[left[active]] == chunk[right[active]]).sum(axis=1)
            active = active[matches >= min_matches]
            matches = matches[matches >= min_matches]
            n_compared = n
        return active
