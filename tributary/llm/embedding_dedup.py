"""Near-duplicate detection for embeddings, using an exact pigeonhole similarity join on subspaces.

Each block of coordinates is range-joined on a grid, and candidate pairs are verified against the
full vectors; see ``subspaces``. Identical vectors are deduplicated before the join, and skewed
cells are split into tiles. Each task emits only a match count and one edge per vector, never the
full list of pairs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.folders import materialize, scratch_space, new_scratch_folder
from tributary.llm.components import connected_components, compute_star_edges
from tributary.llm.joins import with_chunk_count
from tributary.llm.subspaces import Subspaces
from tributary.llm.vectors import to_scaled_matrix, is_valid_vector, deduplicate_by_id
from tributary.llm.workers import Batches, map_batches
from tributary.operators.keys import join_salted, with_group_totals

# Each additional grid axis shrinks the largest cell by about this factor.
_PRUNING_FACTOR_PER_AXIS = 1.5
_ROWS_PER_BATCH = 2048

_MATCH_SCHEMA = "leader bigint, partners bigint, parent bigint"


def find_near_duplicate_vectors(
    df: DataFrame, threshold: float, tile_rows: int = 4096
) -> DataFrame:
    """Match vectors with the same ``label`` and dimension and cosine similarity >= ``threshold``.

    ``df`` has ``vec_id``, ``embedding`` and ``label``; see ``deduplicate_by_id`` for null and
    duplicate ids. A vector never matches if it is null or zero, has a null label, or contains a
    null or non-finite component.

    Args:
        tile_rows: Approximate number of vectors on each side of a task's pairwise comparison.

    Returns:
        One row per ``vec_id`` with ``n_links`` (number of direct matches), ``component_id``
        (smallest id in its connected component) and ``kept`` (whether it has that smallest id).
    """
    output_folder = new_scratch_folder(df.sparkSession)
    with scratch_space(df.sparkSession):
        vectors_df = materialize(
            deduplicate_by_id(df.select("vec_id", "label", "embedding"))
        )
        valid_df = vectors_df.where(F.isnotnull("label") & is_valid_vector("embedding"))
        group_aggs = {"leader": (F.min, "vec_id"), "copies": (F.sum, F.lit(1))}
        members_df = materialize(
            with_group_totals(valid_df, ["label", "embedding"], ["vec_id"], group_aggs)
        )
        distinct_df = members_df.where("vec_id = leader").drop("vec_id")
        matches_df = materialize(_join_blocks(distinct_df, threshold, tile_rows))
        edges_df = matches_df.where("parent < leader").select(
            F.col("leader").alias("child"), "parent"
        )
        leader_stats_df = (
            matches_df.groupBy("leader")
            .agg(F.sum("partners").alias("partners"))
            .join(
                connected_components(edges_df).toDF("leader", "root"), "leader", "left"
            )
        )
        membership_df = members_df.select("vec_id", *group_aggs)
        member_stats_df = join_salted(
            membership_df, leader_stats_df, ["leader"], ["vec_id"], "left"
        )
        n_links = F.coalesce("partners", F.lit(0)) + F.coalesce(
            F.col("copies") - 1, F.lit(0)
        )
        component_id = F.coalesce("root", "leader", "vec_id")
        return output_folder.store(
            vectors_df.join(member_stats_df, "vec_id", "left").select(
                "vec_id",
                n_links.alias("n_links"),
                component_id.alias("component_id"),
                (component_id == F.col("vec_id")).alias("kept"),
            )
        )


def _join_blocks(distinct_df: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Self-join the vectors on each block and return one row per tile and matched ``leader``.

    ``partners`` is the match count within the tile, and ``parent`` is the smallest connected id.
    """
    group_keys = ["label", "dimensions"]
    cell_keys = ["label", "dimensions", "block", "cell"]
    sized_df = distinct_df.withColumn("dimensions", F.size("embedding"))
    depth = F.greatest(F.floor(F.log(_PRUNING_FACTOR_PER_AXIS, "chunks")), F.lit(1))
    grid_df = (
        with_chunk_count(sized_df, group_keys, tile_rows)
        .withColumn("depth", depth)
        .drop("chunks")
    )
    schema = f"{grid_df.schema.toDDL()}, block bigint, cell bigint, guest bigint"
    cells_df = map_batches(grid_df, partial(_place, threshold=threshold), schema)
    tile_cols = {"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}
    return (
        with_chunk_count(cells_df, cell_keys, tile_rows)
        .withColumn("chunk", F.pmod(F.xxhash64("leader"), "chunks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumns(tile_cols)
        .drop("depth", "chunks", "other")
        .groupBy(*cell_keys, *tile_cols)
        .applyInArrow(lambda tile: _join_tile(tile, threshold), _MATCH_SCHEMA)
    )


def _place(batches: Batches, threshold: float) -> Batches:
    """Replicate each vector to all of its grid cells in every block."""
    for batch in batches:
        for dimensions in pc.unique(batch["dimensions"]).to_pylist():
            same_dim_batch = batch.filter(pc.equal(batch["dimensions"], dimensions))
            subspaces = Subspaces.of(dimensions, threshold)
            for start in range(0, len(same_dim_batch), _ROWS_PER_BATCH):
                rows = same_dim_batch.slice(start, _ROWS_PER_BATCH)
                vectors = to_scaled_matrix(rows["embedding"])
                depths = rows["depth"].to_numpy()
                for cells in subspaces.cells(vectors, depths):
                    replicated = rows.take(cells.pop("row"))
                    yield pa.record_batch(
                        dict(zip(rows.column_names, replicated.columns)) | cells
                    )


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("leader")
    leader_ids, copy_counts, guest_flags, chunk_ids = (
        tile[name].to_numpy() for name in ("leader", "copies", "guest", "chunk")
    )
    dimensions, block, low, high = (
        tile[name][0].as_py() for name in ("dimensions", "block", "low", "high")
    )
    left = np.flatnonzero(chunk_ids == low)
    right = left if low == high else np.flatnonzero(chunk_ids == high)
    match_counts = np.zeros(len(tile), np.int64)
    child = left[:0]
    parent = left[:0]
    subspaces = Subspaces.of(dimensions, threshold)
    for src, dst in subspaces.links(
        to_scaled_matrix(tile["embedding"]), guest_flags, block, left, right
    ):
        np.add.at(match_counts, src, copy_counts[dst])
        np.add.at(match_counts, dst, copy_counts[src])
        child, parent = compute_star_edges(
            np.append(child, src), np.append(parent, dst)
        )
    parent_ids = leader_ids.copy()
    parent_ids[child] = leader_ids[parent]
    matches = pa.table(
        {"leader": leader_ids, "partners": match_counts, "parent": parent_ids}
    )
    return matches.filter(match_counts > 0)
