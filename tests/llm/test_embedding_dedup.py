"""Test the subspace similarity join against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from tests.compare import assert_tables_equal, run_duckdb
from tests.llm.corpus import (
    INVALID_VECTORS,
    cosine_similarity_matrix,
    embeddings,
    reference_connected_components,
)
from tests.samples import values
from tributary.llm.embedding_dedup import find_near_duplicate_vectors
from tributary.llm.queries import embedding_duplicates
from tributary.llm.queries_sql import EMBEDDING_DUPLICATES
from tributary.llm.subspaces import Subspaces


def make_clustered_vectors(count: int, dimensions: int) -> np.ndarray:
    """Generate vectors with a third in one cluster and many pairs above and below the threshold."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.standard_normal((count // 6, dimensions))
    cluster_ids = np.where(
        np.arange(count) % 3, rng.integers(len(centroids), size=count), 0
    )
    return centroids[cluster_ids] + 0.15 * rng.standard_normal((count, dimensions))


@pytest.mark.parametrize(
    ("dimensions", "depth"), [(1, 1), (3, 3), (20, 2), (64, 1), (64, 8)]
)
def test_each_similar_pair_is_emitted_by_exactly_one_block_and_cell(dimensions, depth):
    vectors = make_clustered_vectors(400, dimensions)
    subspaces = Subspaces(dimensions, 0.98)
    pairs = []
    for block, assigned in enumerate(
        subspaces.cells(vectors, np.full(len(vectors), depth))
    ):
        for cell in np.unique(assigned["cell"]):
            rows, is_replica = (
                assigned[name][assigned["cell"] == cell] for name in ("row", "guest")
            )
            indices = np.arange(len(rows))
            for left, right in subspaces.links(
                vectors[rows], is_replica, block, indices, indices
            ):
                pairs += np.sort([rows[left], rows[right]], axis=0).T.tolist()
    assert (
        sorted(pairs)
        == np.argwhere(np.triu(cosine_similarity_matrix(vectors) >= 0.98, 1)).tolist()
        != []
    )


def test_edge_counts_and_components_across_tiles_duplicates_and_labels(spark):
    vectors = make_clustered_vectors(300, 20)
    vectors[200:240] = vectors[3]
    labels = np.arange(300) % 4 // 3
    adjacency = (
        (cosine_similarity_matrix(vectors) >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(300, dtype=bool)
    )
    component_ids = reference_connected_components(
        range(300), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(300)
    ]
    rows = [*zip(range(300), vectors.tolist(), labels.tolist())]
    rows += [rows[3], (None, *rows[3][1:])]
    assert (
        values(find_near_duplicate_vectors(embeddings(spark, rows), 0.98, tile_rows=40))
        == expected
    )


def test_job_matches_sql_on_edge_case_vectors(spark, folder):
    ones = [1.0] * 20
    rows = [
        (ones, 1),
        ([2.0] * 20, 1),
        (ones, 1),
        (ones, 2),
        (ones, None),
        (ones, None),
        (ones[:3], 1),
    ]
    rows += [(vector, 1) for vector in INVALID_VECTORS * 2]
    (folder / "embeddings.parquet").write(
        embeddings(spark, [(n, *r) for n, r in enumerate(rows)])
    )
    result = embedding_duplicates(spark, folder.path)
    assert_tables_equal(result, run_duckdb(EMBEDDING_DUPLICATES, folder.path))
    assert values(result.where("n_links > 0"), "vec_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, []), 0.98).isEmpty()
