"""Vectorized character classification, tokenization and n-gram hashing for a single text."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np

# Character classes. The last four are word characters; the last two are letters.
SPACE, SYMBOL, DIGIT, MARK, LETTER, CAPITAL = range(6)

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

# Higher Unicode planes contain ideographs and variation selectors, but no marks used in spelling.
_SCRIPT_CODE_POINTS = 0x20000


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + _GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def extend(prefixes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the next item to hash the extended sequence."""
    return mix64(prefixes * _GOLDEN_GAMMA + items)


def hash_ngrams_to_buckets(
    items: np.ndarray, order: int, bits: int
) -> Iterator[np.ndarray]:
    """For each n up to ``order``, yield the items' n-grams hashed into ``2**bits`` buckets."""
    multiplier = np.uint32(_GOLDEN_GAMMA >> 32)
    items = items.astype(np.uint32, copy=False)
    hashes = items * multiplier
    yield hashes >> (32 - bits)
    for n in range(1, order):
        hashes = (hashes[:-1] ^ items[n:]) * multiplier
        yield hashes >> (32 - bits)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted unique values. On short arrays, sorting beats ``np.unique``'s hashing."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def classify_characters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercase code point and the class of each character."""
    entries = _character_table().take(np.frombuffer(text.encode("utf-32-le"), "<u4"))
    return entries >> 8, entries.astype(np.uint8)


class Tokens:
    """A text tokenized into words and runs of symbols.

    Attributes:
        starts, ends: Character offsets of each token.
        first_kinds, last_kinds: Classes of each token's first and last character.
    """

    _PLACE_KEYS = mix64(np.arange(256, dtype=np.uint64))

    def __init__(self, text: str):
        code_points, classes = classify_characters(text)
        padded = np.full(len(classes) + 2, 255, np.uint8)
        np.minimum(classes, DIGIT, out=padded[1:-1])
        boundaries = np.flatnonzero(padded[1:] != padded[:-1])
        starts, ends = boundaries[:-1], boundaries[1:]
        offsets = np.arange(len(code_points)) - starts.repeat(ends - starts)
        # Token hashes are additive, so the hash of any prefix is a difference of cumulative sums.
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            code_points * self._PLACE_KEYS.take(offsets & 255), out=self._sums[1:]
        )
        token_indices = np.flatnonzero(classes[starts] != SPACE)
        self.starts = starts[token_indices]
        self.ends = ends[token_indices]
        self.first_kinds, self.last_kinds = classes[self.starts], classes[self.ends - 1]

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, stem_length: int | None = None) -> np.ndarray:
        """Return a case-insensitive hash of each token, or its first ``stem_length`` characters."""
        ends = (
            self.ends
            if stem_length is None
            else np.minimum(self.ends, self.starts + stem_length)
        )
        return mix64(
            self._sums[ends] - self._sums[self.starts] + np.uint64(stem_length or 0)
        )


@cache
def _character_table() -> np.ndarray:
    """Build a lookup table from each code point to ``lowercase << 8 | character_class``."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    chars = code_points.view("U1")
    classes = np.full(len(code_points), SYMBOL, np.uint32)
    classes[np.strings.isspace(chars)] = SPACE
    classes[np.strings.isnumeric(chars)] = DIGIT
    classes[
        [
            p
            for p in range(_SCRIPT_CODE_POINTS)
            if unicodedata.category(chr(p))[0] == "M"
        ]
    ] = MARK
    classes[np.strings.isalpha(chars)] = LETTER
    uppercase = np.flatnonzero(np.strings.isupper(chars) & (classes == LETTER))
    classes[uppercase] = CAPITAL
    code_points[uppercase] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase
    ]
    return code_points << 8 | classes
