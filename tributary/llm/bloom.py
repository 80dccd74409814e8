"""A log-frequency Bloom filter that stores approximate counts in a few bits per key.

Each count is quantised to a level on a logarithmic scale, and its key is inserted once per level
up to that one. A lookup probes successive levels until the first miss. It never underestimates the
level, and the probability of overestimating by j decays exponentially (Talbot and Osborne, 2007).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tributary.llm.tokens import mix64

# An entry sets five bits of one 64-bit word, so a probe costs a single memory access.
_BIT_FIELD_SHIFTS = np.arange(0, 30, 6, dtype=np.uint64)[:, None]


@dataclass(frozen=True)
class LogFrequencyCode:
    """Builds and queries Bloom filters stored as arrays of unsigned 64-bit words.

    Attributes:
        base: The ratio between the counts of consecutive levels.
        bits_per_entry: Bits allocated per entry. 12 gives a false positive rate of about 1%.
    """

    base: float = 1.5
    bits_per_entry: int = 12

    def build(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a filter from distinct, uniformly distributed keys and their positive counts."""
        levels = np.searchsorted(self._least_counts, counts, "right") - 1
        bitset = np.zeros(1 + levels.sum() * self.bits_per_entry // 64, np.uint64)
        for level in range(levels.max(initial=0)):
            keys = keys[levels > level]
            levels = levels[levels > level]
            np.bitwise_or.at(bitset, *_hash_to_word_and_mask(keys, level, len(bitset)))
        return bitset

    def estimate(self, bitset: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count as its level's midpoint, or 0 if the first probe misses."""
        min_counts = self._least_counts
        levels = np.zeros(len(keys), np.intp)
        active_indices = np.arange(len(keys))
        for level in range(len(min_counts) - 2):
            word_indices, masks = _hash_to_word_and_mask(
                keys[active_indices], level, len(bitset)
            )
            active_indices = active_indices[bitset[word_indices] & masks == masks]
            if not active_indices.size:
                break
            levels[active_indices] = level + 1
        return (min_counts[levels] + min_counts[levels + 1] - 1) / 2

    @cached_property
    def _least_counts(self) -> np.ndarray:
        """The minimum count of each level, starting at 0 and covering the full 64-bit range."""
        exponents = np.arange(math.ceil(math.log(2.0**64, self.base)) + 2.0)
        return np.unique(np.append(0, np.ceil(self.base**exponents)))


def _hash_to_word_and_mask(
    keys: np.ndarray, level: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each key at the given level."""
    hashes = mix64(keys + np.uint64(level))
    word_indices = ((hashes >> 32) * np.uint64(num_words)) >> 32
    masks = np.bitwise_or.reduce(
        np.uint64(1) << ((hashes >> _BIT_FIELD_SHIFTS) & 63), axis=0
    )
    return word_indices.view(np.int64), masks
