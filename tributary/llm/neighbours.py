"""Approximate nearest neighbours by query-aware LSH collision counting (Huang et al., 2015).

The index is a set of arrays, each holding the vectors sorted by one random projection. A query
centres a window on its own projection in every array and expands the windows iteratively, which
acts like rehashing with wider buckets. Vectors that fall in enough windows become candidates and
are scored exactly. The search stops when the radius covers the top k.

All vectors are indexed in shards of bounded size, and each block of queries is replicated to every
shard. Nothing is broadcast or collected. Shards are hash-partitioned by id, so duplicate vectors
do not cause skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.folders import materialize
from tributary.llm.vectors import (
    to_scaled_matrix,
    is_valid_vector,
    row_norms,
    deduplicate_by_id,
    random_rotation,
)
from tributary.llm.workers import prepare_workers

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Window half-width in radii, chosen so that a collision is most informative about distance.
_BUCKET_HALF_WIDTH = 1.48
_INITIAL_RADIUS = 0.25


@dataclass(frozen=True)
class CollisionSettings:
    """Settings that trade off recall against compute cost.

    Attributes:
        projections: Number of random projections, each stored as a sorted array.
        growth: Minimum factor by which the radius grows per iteration.
        recall: Minimum probability that a vector at the radius reaches the collision threshold.
        shard_rows, query_block_rows: Approximate number of vectors and queries per task.
    """

    projections: int = 128
    growth: float = 1.15
    recall: float = 0.95
    shard_rows: int = 16_384
    query_block_rows: int = 16_384
    seed: int = 0

    @property
    def threshold(self) -> int:
        """Minimum number of collisions for a vector to become a candidate."""
        collision_prob = 2 * NormalDist().cdf(_BUCKET_HALF_WIDTH) - 1
        mean = self.projections * collision_prob
        collision_dist = NormalDist(mean, math.sqrt(mean * (1 - collision_prob)))
        return min(
            max(1, math.floor(collision_dist.inv_cdf(1 - self.recall))),
            self.projections,
        )


def find_nearest_neighbours(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int,
    settings: CollisionSettings = CollisionSettings(),
) -> DataFrame:
    """Find each query's approximate top ``k`` vectors by cosine similarity, or all if fewer exist.

    Both inputs have ``vec_id`` and ``embedding``; see ``deduplicate_by_id`` for null and duplicate
    ids. A query never matches its own id or a vector of a different dimension. Vectors that are
    null or zero, or have a null or non-finite component, are ignored.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and the exact cosine similarity as ``score``.
        Ties are broken by ascending id.
    """
    prepare_workers(vectors_df.sparkSession)
    queries_df = _prepare_vectors(queries_df)
    vectors_df = _prepare_vectors(vectors_df)
    num_blocks = 1 + queries_df.count() // settings.query_block_rows
    num_shards = 1 + vectors_df.count() // settings.shard_rows
    dimensions = F.size("embedding")
    query_keys = {
        "dimensions": dimensions,
        "block": _hash_bucket(num_blocks),
        "shard": _explode_buckets(num_shards),
    }
    index_keys = {
        "dimensions": dimensions,
        "block": _explode_buckets(num_blocks),
        "shard": _hash_bucket(num_shards),
    }
    candidates_df = (
        queries_df.withColumns(query_keys)
        .groupBy(*query_keys)
        .cogroup(vectors_df.withColumns(index_keys).groupBy(*index_keys))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, settings),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


class CollisionIndex:
    """An index of sorted random projections for one shard."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: CollisionSettings
    ):
        self._ids = ids
        self._vectors = vectors
        self._lengths = row_norms(vectors)
        self._growth = settings.growth
        self._threshold = settings.threshold
        dimensions = vectors.shape[1]
        rng = np.random.default_rng(settings.seed)
        # Orthonormal bases give collision counts a lower variance than independent directions do.
        num_bases = math.ceil(settings.projections / dimensions)
        axes = np.vstack([random_rotation(dimensions, rng) for _ in range(num_bases)])
        self._axes = axes[: settings.projections]
        self._reach = _BUCKET_HALF_WIDTH / math.sqrt(dimensions)
        projected = self._axes @ vectors.T / self._lengths
        self._places = np.empty(projected.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(
            self._places, np.argsort(projected, axis=1), np.arange(len(ids)), axis=1
        )
        self._offsets = np.empty_like(self._places)
        # Concatenate the arrays with gaps no window can span, so one search call covers them all.
        self._origins = 8.0 * np.arange(settings.projections)
        self._values = (np.sort(projected, axis=1) + self._origins[:, None]).ravel()

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of all scored candidates, most similar first."""
        query_norm = math.sqrt((query * query).sum())
        centres = self._axes @ query / query_norm + self._origins
        is_pending = self._ids != query_id
        scored_indices = np.zeros(0, np.intp)
        cosines = np.zeros(0)
        radius = _INITIAL_RADIUS
        while is_pending.any():
            collisions = self._collisions(
                centres, half_width=min(radius * self._reach, 3.0)
            )
            candidates = np.flatnonzero(is_pending & (collisions >= self._threshold))
            is_pending[candidates] = False
            dot_products = (self._vectors[candidates] * query).sum(axis=1)
            scored_indices = np.append(scored_indices, candidates)
            cosines = np.append(
                cosines, dot_products / (self._lengths[candidates] * query_norm)
            )
            kth_distance = _kth_nearest_distance(cosines, k)
            if kth_distance <= radius:
                break
            radius = min(
                radius * self._widening(int((collisions * is_pending).max())),
                kth_distance,
            )
        sort_order = np.lexsort((self._ids[scored_indices], -cosines))
        return self._ids[scored_indices[sort_order]], cosines[sort_order]

    def _collisions(self, centres: np.ndarray, half_width: float) -> np.ndarray:
        """Count the windows that contain each vector."""
        bounds = np.searchsorted(
            self._values, [centres - half_width, centres + half_width]
        )
        bounds -= len(self._ids) * np.arange(len(centres))
        lower, upper = bounds.astype(self._places.dtype)[:, :, None]
        # Unsigned ranks below a window wrap around, so one comparison checks both bounds.
        is_inside = np.subtract(self._places, lower, out=self._offsets) < upper - lower
        return is_inside.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(centres))
        )

    def _widening(self, max_collisions: int) -> float:
        """Return the radius growth factor.

        Skips radii at which even the vector with the most collisions stays below the threshold.
        """
        collision_rate = (max_collisions + 1) / (len(self._axes) + 2)
        return max(
            self._growth,
            _BUCKET_HALF_WIDTH / NormalDist().inv_cdf((1 + collision_rate) / 2),
        )


def _kth_nearest_distance(cosines: np.ndarray, k: int) -> float:
    """Convert the k-th largest cosine similarity to a Euclidean distance between unit vectors."""
    if len(cosines) < k:
        return math.inf
    return math.sqrt(max(2 - 2 * np.partition(cosines, -k)[-k], 0))


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, settings: CollisionSettings
) -> pa.Table:
    if not queries.num_rows or not shard.num_rows:
        return _RESULT_SCHEMA.empty_table()
    index = CollisionIndex(
        shard["vec_id"].to_numpy(), to_scaled_matrix(shard["embedding"]), settings
    )
    results = []
    for query_id, query in zip(
        queries["vec_id"].to_numpy(), to_scaled_matrix(queries["embedding"])
    ):
        ids, cosines = (
            values[:k].copy() for values in index.search(query_id, query, k)
        )
        results.append((np.full(len(ids), query_id), ids, cosines))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    deduplicated_df = deduplicate_by_id(df.select("vec_id", "embedding"))
    return materialize(deduplicated_df.where(is_valid_vector("embedding")))


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), num_buckets).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
