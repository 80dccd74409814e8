"""Range joins over low-dimensional blocks of rotated unit vectors.

If two unit vectors are within a given squared distance, then in at least one block of coordinates
they are within that block's proportional share of it. A random rotation first spreads differences
across all blocks, so distant pairs rarely become candidates in any of them.

Coordinates are quantized to integers small enough for exact double-precision arithmetic. All tasks
therefore agree on the first block in which a pair is a candidate, and only that block emits it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from tributary.llm.vectors import row_norms, random_rotation

BLOCK_DIMENSIONS = 8

_QUANTIZATION_SCALE = 2.0**22

# Grid cell width, in radii. A cell id uses seven bits per axis.
_CELL_RADII = 3
_AXIS_CELLS = 128

_STRIP_ROWS = 256


class Subspaces:
    """Block decomposition for matching equal-dimension vectors with cosine >= ``threshold``."""

    def __init__(self, dimensions: int, threshold: float):
        self._threshold = threshold
        self._rotation = np.rint(
            _QUANTIZATION_SCALE * random_rotation(dimensions, np.random.default_rng(0))
        )
        num_blocks = math.ceil(dimensions / BLOCK_DIMENSIONS)
        self._axes = np.array_split(np.arange(dimensions), num_blocks)
        # Per-coordinate error bound for rounding the vector, the rotation and their product.
        max_error = math.sqrt(dimensions) + 1
        axis_radius = (
            _QUANTIZATION_SCALE * math.sqrt((2 - 2 * threshold) / dimensions)
            + 2 * max_error
        )
        self._radii = [
            math.ceil(axis_radius * math.sqrt(len(axes))) for axes in self._axes
        ]

    @staticmethod
    @lru_cache(maxsize=8)
    def of(dimensions: int, threshold: float) -> Subspaces:
        """Return a cached instance, since building the rotation matrix takes cubic time."""
        return Subspaces(dimensions, threshold)

    def cells(
        self, vectors: np.ndarray, depths: np.ndarray
    ) -> Iterator[dict[str, np.ndarray]]:
        """For each block, assign each ``row`` to its home ``cell`` and to higher cells in range.

        A row's depth is the number of block axes that the grid partitions. ``guest`` is a bitmask
        of the axes along which the row was replicated from its home cell. A close pair shares
        exactly one cell in which their ``guest`` masks are disjoint.
        """
        rotated = self._rotate(vectors)
        for block, (axes, radius) in enumerate(zip(self._axes, self._radii)):
            width = _CELL_RADII * radius
            row = np.arange(len(vectors))
            cell, replica_mask, sq_dist = np.zeros((3, len(vectors)), np.int64)
            for position, axis in enumerate(axes):
                value = rotated[row, axis].astype(np.int64)
                is_partitioned = position < depths[row]
                home = np.clip(value // width, -_AXIS_CELLS // 2, _AXIS_CELLS // 2 - 1)
                cell = cell * _AXIS_CELLS + home * is_partitioned
                next_sq_dist = sq_dist + ((home + 1) * width - value) ** 2
                in_range = (
                    is_partitioned
                    & (home < _AXIS_CELLS // 2 - 1)
                    & (next_sq_dist <= radius**2)
                )
                row = np.append(row, row[in_range])
                cell = np.append(cell, cell[in_range] + 1)
                replica_mask = np.append(
                    replica_mask, replica_mask[in_range] | 1 << position
                )
                sq_dist = np.append(sq_dist, next_sq_dist[in_range])
            yield {
                "row": row,
                "block": np.full(len(row), block),
                "cell": cell,
                "guest": replica_mask,
            }

    def links(
        self,
        vectors: np.ndarray,
        replica_masks: np.ndarray,
        block: int,
        left: np.ndarray,
        right: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the matching pairs of ``left`` and ``right`` rows owned by this block and cell.

        Sweeps along the block's last axis, comparing batches of left rows with the right rows in
        range. In a self-join, where both sides are the same array, each pair is emitted once.
        """
        rotated = self._rotate(vectors)
        norms = row_norms(vectors)
        is_self_join = left is right
        sort_keys = rotated[:, self._axes[block][-1]]
        radius = self._radii[block]
        left, right = (
            rows[np.argsort(sort_keys[rows], kind="stable")] for rows in (left, right)
        )
        right_keys = sort_keys[right]
        for start in range(0, len(left), _STRIP_ROWS):
            left_rows = left[start : start + _STRIP_ROWS]
            low = (
                start
                if is_self_join
                else np.searchsorted(right_keys, sort_keys[left_rows[0]] - radius)
            )
            right_rows = right[
                low : np.searchsorted(
                    right_keys, sort_keys[left_rows[-1]] + radius, "right"
                )
            ]
            candidates = self._are_close(rotated, left_rows, right_rows, block)
            left_rows, right_rows, candidates = _compact_candidates(
                left_rows,
                right_rows,
                np.triu(candidates, 1) if is_self_join else candidates,
            )
            candidates &= (
                replica_masks[left_rows, None] & replica_masks[right_rows]
            ) == 0
            for prev_block in range(block):
                if candidates.any():
                    candidates &= ~self._are_close(
                        rotated, left_rows, right_rows, prev_block
                    )
                    left_rows, right_rows, candidates = _compact_candidates(
                        left_rows, right_rows, candidates
                    )
            cosines = (
                vectors[left_rows]
                @ vectors[right_rows].T
                / np.outer(norms[left_rows], norms[right_rows])
            )
            left_indices, right_indices = np.nonzero(
                candidates & (cosines >= self._threshold)
            )
            if left_indices.size:
                yield left_rows[left_indices], right_rows[right_indices]

    def _rotate(self, vectors: np.ndarray) -> np.ndarray:
        quantized = np.rint(_QUANTIZATION_SCALE * vectors / row_norms(vectors)[:, None])
        return np.rint(quantized @ self._rotation / _QUANTIZATION_SCALE)

    def _are_close(
        self,
        rotated: np.ndarray,
        left_rows: np.ndarray,
        right_rows: np.ndarray,
        block: int,
    ) -> np.ndarray:
        left, right = (
            rotated[np.ix_(rows, self._axes[block])] for rows in (left_rows, right_rows)
        )
        distances = -2 * left @ right.T
        distances += (right * right).sum(axis=1)
        return distances <= self._radii[block] ** 2 - (left * left).sum(
            axis=1, keepdims=True
        )


def _compact_candidates(
    left_rows: np.ndarray, right_rows: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Keep only the rows and columns that still have a candidate."""
    row_mask = candidates.any(axis=1)
    column_mask = candidates.any(axis=0)
    return (
        left_rows[row_mask],
        right_rows[column_mask],
        candidates[row_mask][:, column_mask],
    )
