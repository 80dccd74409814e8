"""Track rows across primary key changes by computing connected components of the keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.folders import materialize
from tributary.operators.keys import with_group_totals
from tributary.operators.state import latest_per_key

_EDGE_SCHEMA = "high bigint, low bigint"

# Number of edges a task buffers in memory at a time while contracting its partition.
_MAX_EDGES_PER_CONTRACTION = 2_000_000

_Batches = Iterator[pa.RecordBatch]


def compute_key_lineages(
    events: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Return the lineage ID (minimum key), size and current key for each changed integer key.

    CDC represents a key change as a delete and an insert at the same log position. The current
    key comes from the lineage's latest non-delete event.
    """
    events = events.withColumn("node", F.col(key).cast("bigint"))
    components = connected_components(_key_change_edges(events))
    latest_non_deletes = latest_per_key(
        events.where("cdc_op != 'd'"), ["node"], order
    ).select("node", F.struct(*order, "node").alias("_event"))
    lineages = with_group_totals(
        materialize(components.join(latest_non_deletes, "node", "left")),
        ["component"],
        spread_by=["node"],
        totals={"lineage_size": (F.sum, F.lit(1)), "_latest": (F.max, "_event")},
    )
    return lineages.select(
        F.col("node").alias(key),
        F.col("component").alias("lineage_id"),
        "lineage_size",
        F.col("_latest.node").alias(f"current_{key}"),
    )


def connected_components(
    edges: DataFrame, buffer_size: int = _MAX_EDGES_PER_CONTRACTION
) -> DataFrame:
    """Label each ``node`` of the edges (``high`` > ``low``) with its ``component``'s minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. Before each iteration, every
    task contracts its local edges, which resolves most short chains early.
    """
    while True:
        contracted = edges.hint("rebalance", "low").mapInArrow(
            _make_edge_contractor(buffer_size), _EDGE_SCHEMA
        )
        edges = materialize(contracted.distinct())
        if _is_star_forest(edges):
            roots = edges.select(F.col("low").alias("high"), "low").distinct()
            return edges.unionByName(roots).toDF("node", "component")
        edges = _small_star(materialize(_large_star(edges)))


def _key_change_edges(events: DataFrame) -> DataFrame:
    """Link keys to the minimum key at each log position that has both a delete and an insert."""
    endpoints = events.where("cdc_lsn IS NOT NULL AND cdc_op IN ('c', 'd')")
    grouped = with_group_totals(
        endpoints.select("cdc_lsn", "node", "cdc_op").distinct(),
        ["cdc_lsn"],
        spread_by=["node"],
        totals={
            "low": (F.min, "node"),
            "has_insert": (F.max, F.col("cdc_op") == "c"),
            "has_delete": (F.max, F.col("cdc_op") == "d"),
        },
    )
    key_changes = grouped.where("has_insert AND has_delete AND node != low")
    return key_changes.select(F.col("node").alias("high"), "low")


def _bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return (
        edges.select("high", "low")
        .union(edges.select("low", "high"))
        .toDF("node", "neighbour")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    aggregates = {"low": (F.min, F.least("node", "neighbour"))}
    adjacency = with_group_totals(
        _bidirectional_edges(edges), ["node"], ["neighbour"], aggregates
    )
    return (
        adjacency.where("neighbour > node")
        .select(F.col("neighbour").alias("high"), "low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    edges = with_group_totals(edges, ["high"], ["low"], {"least": (F.min, "low")})
    low, min_neighbour = F.col("low"), F.col("least")
    new_high = F.when(low == min_neighbour, F.col("high")).otherwise(low)
    return edges.select(new_high.alias("high"), min_neighbour.alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    by_node = _bidirectional_edges(edges).groupBy("node")
    degrees = by_node.agg(
        F.count("*").alias("degree"), F.min("neighbour").alias("least")
    )
    return degrees.where("least < node AND degree > 1").isEmpty()


def _make_edge_contractor(buffer_size: int) -> Callable[[_Batches], _Batches]:
    """Build a ``mapInArrow`` function that contracts edges into stars, preserving components.

    The functions are nested so they are pickled by value and executors don't need this package.
    """

    def build_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [c.to_numpy() for c in pa.Table.from_batches(batches).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        high, low = node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[high] != root[low]).any():
            high_root, low_root = root[high], root[low]
            np.minimum.at(
                root, np.maximum(high_root, low_root), np.minimum(high_root, low_root)
            )
            while (root[root] != root).any():
                root = root[root]
        is_leaf = root != np.arange(len(nodes))
        return pa.record_batch({"high": nodes[is_leaf], "low": nodes[root[is_leaf]]})

    def contract_partition(batches: _Batches) -> _Batches:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += batch.num_rows
            if num_edges >= buffer_size:
                yield build_stars(buffer)
                buffer, num_edges = [], 0
        if num_edges:
            yield build_stars(buffer)

    return contract_partition
