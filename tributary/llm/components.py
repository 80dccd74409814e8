"""Connected components of a graph with integer node IDs."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.folders import scratch_space, new_scratch_folder
from tributary.llm.workers import Batches, map_batches
from tributary.operators.keys import join_salted

EDGE_SCHEMA = "child bigint, parent bigint"
EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce each connected component to a star whose ``parent`` is its minimum node ID.

    Each iteration repoints every edge to its minimum grandparent (pointer jumping), which halves
    long paths, then contracts the components within each partition. Edges are partitioned and
    salted by child to avoid skew when one root has many children.

    Args:
        edges_df: Edges with ``parent`` less than ``child``, as returned by ``compute_star_edges``.
    """
    spark = edges_df.sparkSession
    output_folder = new_scratch_folder(spark)
    with scratch_space(spark):
        edges_df, num_edges = _stored(edges_df)
        while not _is_star_forest(edges_df):
            partitioned_df = _link_to_grandparents(edges_df).repartition(
                math.ceil(num_edges / links_per_task), "child"
            )
            edges_df, num_edges = _stored(
                map_batches(partitioned_df, _contract_local_components, EDGE_SCHEMA)
            )
        return output_folder.store(edges_df)


def compute_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the minimum node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def _contract_local_components(batches: Batches) -> Batches:
    if buffered_batches := list(batches):
        edges = pa.Table.from_batches(buffered_batches)
        child, parent = compute_star_edges(
            edges["child"].to_numpy(), edges["parent"].to_numpy()
        )
        yield pa.record_batch({"child": child, "parent": parent})


def _link_to_grandparents(edges_df: DataFrame) -> DataFrame:
    grandparents_df = (
        edges_df.groupBy("child").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    new_parent = F.coalesce("grandparent", "parent").alias("parent")
    return join_salted(edges_df, grandparents_df, ["parent"], ["child"], "left").select(
        "child", new_parent
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that no node has multiple parents or is both a parent and a child."""
    nodes_df = edges_df.select("child").union(edges_df.select("parent").distinct())
    return nodes_df.groupBy("child").count().where("count > 1").isEmpty()


def _stored(edges_df: DataFrame) -> tuple[DataFrame, int]:
    scratch_folder = new_scratch_folder(edges_df.sparkSession)
    num_edges = scratch_folder.write(edges_df)
    return scratch_folder.read(EDGE_SCHEMA), num_edges
