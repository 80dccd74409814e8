"""Test collision-counting nearest neighbour search against brute-force search."""

import numpy as np
import pytest

from tests.llm.corpus import INVALID_VECTORS, cosine_similarity_matrix, embeddings
from tests.samples import values
from tributary.llm.neighbours import (
    CollisionIndex,
    CollisionSettings,
    find_nearest_neighbours,
)
from tributary.llm.queries import embedding_neighbours
from tributary.sources.tables import read_table


def recall(rows: list, vectors: np.ndarray, queries: range) -> float:
    """Validate the result ranks and scores, then return recall@5."""
    exact = cosine_similarity_matrix(vectors) - 3 * np.eye(len(vectors))
    assert [row[:2] for row in rows] == [
        (query, rank) for query in queries for rank in range(1, 6)
    ]
    assert [score for *_, score in rows] == pytest.approx(
        [exact[q, v] for q, _, v, _ in rows]
    )
    return np.mean(
        [vec_id in np.argsort(-exact[query])[:5] for query, _, vec_id, _ in rows]
    )


def test_recall_on_sample_data(spark, data_root):
    df = read_table(spark, data_root / "sf0.1", "embeddings")
    vectors = np.array([vector for _, vector in values(df, "vec_id", "embedding")])
    neighbours = values(embedding_neighbours(spark, data_root / "sf0.1"))
    assert recall(neighbours, vectors, range(0, len(vectors), 50)) >= 0.95


def test_recall_across_shards_and_query_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((600, 20)) * rng.lognormal(0, 3, (600, 1))
    df = embeddings(spark, enumerate(vectors.tolist()))
    settings = CollisionSettings(shard_rows=200, query_block_rows=25)
    neighbours = values(
        find_nearest_neighbours(df.where("vec_id % 10 = 0"), df, 5, settings)
    )
    assert recall(neighbours, vectors, range(0, 600, 10)) >= 0.95


def test_search_scores_only_a_small_fraction_of_vectors():
    vectors = np.random.default_rng(2).standard_normal((8000, 64))
    index = CollisionIndex(np.arange(len(vectors)), vectors, CollisionSettings())
    assert np.mean(
        [len(index.search(n, vectors[n], 5)[0]) for n in range(20)]
    ) < 0.2 * len(vectors)


def test_handles_ties_few_candidates_and_invalid_vectors(spark):
    axis = [1.0] + [0.0] * 19
    orthogonal = [0.0] * 19 + [1.0]
    huge = [1e300 * x for x in axis]
    opposite = [-1e-300 * x for x in axis]
    valid_rows = [
        (0, axis),
        (9, huge),
        (4, axis),
        (4, axis),
        (2, orthogonal),
        (1, opposite),
    ]
    excluded_rows = [(None, axis), (5, [1.0, 0.0]), *enumerate(INVALID_VECTORS, 10)]
    df = embeddings(spark, valid_rows + excluded_rows)
    neighbours = values(find_nearest_neighbours(df, df, 5))
    assert neighbours[:4] == [
        (0, 1, 4, 1.0),
        (0, 2, 9, 1.0),
        (0, 3, 2, 0.0),
        (0, 4, 1, -1.0),
    ]
    assert [query for query, *_ in neighbours] == sorted([0, 1, 2, 4, 9] * 4)
    assert find_nearest_neighbours(df, df.limit(0), 5).isEmpty()
