"""Find all maximal-scoring segments of a sequence and estimate their statistical significance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple


class Segment(NamedTuple):
    """A half-open range of items, ``[start, end)``, and its total score."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment with the cumulative scores ``before`` and ``after`` it.

    ``lower`` is the index of the nearest preceding candidate with a smaller ``before``, or -1.
    """

    start: int
    end: int
    before: float
    after: float
    lower: int


def find_maximal_segments(scores: Iterable[float]) -> list[Segment]:
    """Return all maximal-scoring segments, ordered by position.

    These are the highest-scoring segment and, recursively, those to its left and right. They are
    found in a single linear-time pass (Ruzzo and Tompa, 1999).
    """
    candidates: list[_Candidate] = []
    total = 0.0
    for index, score in enumerate(scores):
        start, before, total = index, total, total + score
        if score <= 0:
            continue
        prev_index = len(candidates) - 1
        while prev_index >= 0:
            prev = candidates[prev_index]
            if prev.before < before:
                if prev.after >= total:
                    break
                start, before = prev.start, prev.before
                del candidates[prev_index:]
            prev_index = prev.lower
        candidates.append(_Candidate(start, index + 1, before, total, prev_index))
    return [Segment(c.start, c.end, c.after - c.before) for c in candidates]


@dataclass(frozen=True)
class ExtremeValueModel:
    """Null model for segment scores (Karlin and Altschul, 1990).

    Among n items, ``rate * n * exp(-decay * s)`` segments are expected to exceed the ``floor`` by
    s or more. The maximum score of a sequence therefore follows a Gumbel distribution.
    """

    floor: float
    rate: float
    decay: float

    @classmethod
    def fit(
        cls, floor: float, items: float, segments: float, excess: float
    ) -> ExtremeValueModel:
        """Fit the model from background item and segment counts and total excess over ``floor``.

        A pseudo-count of one segment shrinks the decay towards 1, its value for exact log-odds.
        """
        return cls(floor, (segments + 1) / (items + 1), (segments + 1) / (excess + 1))

    def surprise(self, score: float, items: int) -> float:
        """Return the negative log E-value of ``score`` in a sequence of length ``items``."""
        return self.decay * (score - self.floor) - math.log(self.rate * items)

    def evidence(self, scores: Iterable[float], items: int) -> float:
        """Return the negative log probability of a sequence's segments, or 0 if it has none.

        For each rank r, a Poisson tail bounds the probability of r segments scoring at least as
        high as the r-th best. The most significant rank is used, so many moderate segments can
        provide as much evidence as a single high-scoring one.
        """
        evidence = 0.0
        for rank, score in enumerate(sorted(scores, reverse=True), start=1):
            evidence = max(
                evidence, rank * self.surprise(score, items) + math.lgamma(rank + 1)
            )
        return evidence
