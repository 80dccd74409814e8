"""Map-side aggregation of counts by key, to avoid shuffling every occurrence of a frequent key."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

# Parallel arrays of keys and counts, with one count or one row of counts per key.
Counts = tuple[np.ndarray, np.ndarray]

_MAX_KEYS_IN_MEMORY = 1_000_000


def merge_counts(partials: Sequence[Counts]) -> Counts:
    """Sum partial counts by key, returning the distinct keys in ascending order with totals."""
    keys, counts = map(np.concatenate, zip(*partials))
    order = np.argsort(keys)
    keys = keys[order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    return keys[is_first], np.add.reduceat(counts[order], np.flatnonzero(is_first))


def merge_counts_in_batches(partials: Iterable[Counts]) -> Iterator[Counts]:
    """Merge consecutive partial counts, flushing whenever the buffer fills to bound memory use."""
    buffer, size = [], 0
    for partial_counts in partials:
        buffer.append(partial_counts)
        size += len(partial_counts[0]) + 1
        if size >= _MAX_KEYS_IN_MEMORY:
            yield merge_counts(buffer)
            buffer, size = [], 0
    if buffer:
        yield merge_counts(buffer)
