"""Pack pieces into as few sequences as possible using bulk-synchronous best-fit bin packing.

Each iteration range-sorts the waiting pieces together with the gaps (the remaining capacity of open
sequences), largest first. In a sweep over that order, each gap pushes its slots onto a stack and
each piece pops a slot from its successor, the smallest available gap that fits. Pieces competing
for a gap are assigned by rank, and the rest overflow to the next gaps. Each gap then shrinks by the
size of its assigned pieces, and the process repeats.

The stack is never materialized. A piece is matched to the slot at the same stack height, which each
row computes from its rank and one offset per run of equal sizes. There are at most two runs per
size plus one per range partition, regardless of the number of pieces, so the runs can be broadcast.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.folders import materialize, scratch_space, new_scratch_folder
from tributary.llm.joins import join_lookup
from tributary.llm.ranges import sort_by_range

# Row kinds. For a gap, ``id`` is the sequence id; for a piece, it is the piece id.
_GAP, _WAITING, _PLACED = range(3)
_RUN_KEYS = ["range_no", "size", "kind"]


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset``. ``length`` must be from 1 to ``capacity``.

    Pieces in a sequence are contiguous from offset 0. Duplicate rows are packed independently, and
    existing ``sequence_id`` and ``offset`` columns are replaced.

    Raises:
        ValueError: If a length is null or out of range.
    """
    spark = pieces.sparkSession
    # Materialize to keep ids stable across retries. Ids are even; later sequences get odd ids.
    pieces_with_ids = materialize(
        pieces.drop("sequence_id", "offset").select(
            (2 * F.monotonically_increasing_id()).alias("id"),
            F.col("length").cast("bigint").alias("size"),
            F.struct("*").alias("row"),
        )
    )
    size = F.col("size")
    if not pieces_with_ids.where(size.isNull() | ~size.between(1, capacity)).isEmpty():
        raise ValueError(f"every length must be from 1 to {capacity}")

    # Two pieces over half the capacity cannot share a sequence, so each opens one with its own id.
    gap = _make_state_struct(_GAP, capacity - size, "id")
    waiting = _make_state_struct(_WAITING, size, "id")
    initial_state = F.when(2 * size > capacity, gap).otherwise(waiting)
    output_folder = new_scratch_folder(spark)
    with scratch_space(spark):
        rows = pieces_with_ids.where(size < capacity).select(
            F.inline(F.array(initial_state))
        )
        placements = output_folder.store(_place_pieces(rows, capacity))
    return join_lookup(pieces_with_ids, placements, ["id"], "left").select(
        "row.*",
        F.coalesce("sequence_id", "id").alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids`` and piece start ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    columns = {"ids": ids, "offsets": F.col("pieces.offset")}
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .withColumns(columns)
        .drop("pieces")
    )


def _place_pieces(rows: DataFrame, capacity: int) -> DataFrame:
    spark = rows.sparkSession
    placements = []
    num_opened = 0
    while True:
        state = sort_by_range(rows, [F.desc("size"), "kind", "id"])
        placements.append(
            state.where(F.col("kind") == _PLACED).select("id", "sequence_id", "offset")
        )
        active = state.where(F.col("kind") != _PLACED).select(
            *_RUN_KEYS, "position", "id"
        )
        runs = active.groupBy(*_RUN_KEYS).agg(F.min("position"), F.count("*")).collect()
        if not any(run.kind == _WAITING for run in runs):
            return reduce(DataFrame.unionByName, placements)
        plan, num_new = _plan_sweep(np.array(runs), capacity)
        index = F.col("id")
        new_sequences = spark.range(num_new).select(
            F.lit(-1), F.lit(capacity), F.lit(_GAP), index, 2 * (num_opened + index) + 1
        )
        num_opened += num_new
        sweep_df = active.union(new_sequences).join(
            F.broadcast(spark.createDataFrame(plan)), _RUN_KEYS
        )
        rows = _match_pieces_to_gaps(sweep_df, capacity)


def _plan_sweep(runs: np.ndarray, capacity: int) -> tuple[pa.Table, int]:
    """Return per-run sweep metadata and the number of empty sequences prepended to the sweep.

    Each run gets the position of its ``first`` row, the ``slots`` per row, and the stack ``height``
    before it (pushes minus pops). At or below the run's ``floor``, a piece finds the stack empty
    and a slot is never popped. Gaps too small for any piece are excluded.
    """
    _, size, kind, _, count = runs.T
    gaps, waiting = (
        np.bincount(size, count * (kind == target_kind), capacity + 1).astype(np.int64)
        for target_kind in (_GAP, _WAITING)
    )
    num_new = _estimate_new_sequences(waiting, gaps, capacity)
    runs = np.vstack([[-1, capacity, _GAP, 0, num_new], runs[np.argsort(runs[:, 3])]])
    range_no, size, kind, first, count = runs.T
    # Size slots by the largest waiting piece that fits the gap, so any piece that pops one fits.
    slot_size = np.maximum.accumulate(np.arange(capacity + 1) * (waiting > 0))[size]
    slots = np.where(slot_size > 0, size // np.maximum(slot_size, 1), 0)
    heights = np.cumsum([0, *np.where(kind == _GAP, count * slots, -count)])
    suffix_min = np.minimum.accumulate(heights[::-1])[::-1][1:]
    floors = np.where(kind == _GAP, suffix_min, np.minimum.accumulate(heights)[:-1])
    plan = pa.table(
        [range_no, size, kind, first, slots, heights[:-1], floors],
        names=[*_RUN_KEYS, "first", "slots", "height", "floor"],
    )
    return plan.filter(slots > 0), num_new


def _estimate_new_sequences(
    waiting: np.ndarray, gaps: np.ndarray, capacity: int
) -> int:
    """Return a lower bound, by total size and count, on the new sequences the larger pieces need.

    While large pieces remain, only those near the largest size open sequences, as in sequential
    best fit. Small pieces pack well in any order, so all of them are counted to save iterations.
    """
    sizes = np.arange(capacity + 1)
    piece_sizes = np.flatnonzero(waiting)
    if 8 * piece_sizes[-1] > capacity:
        piece_sizes = piece_sizes[3 * piece_sizes > 2 * piece_sizes[-1]]
    num_new = 0
    for min_size in piece_sizes:
        excess_size = (waiting[min_size:] - gaps[min_size:]) @ sizes[min_size:]
        excess_count = waiting[min_size:].sum() - gaps @ (sizes // min_size)
        num_new = max(
            num_new,
            -(-excess_size // capacity),
            -(-excess_count // (capacity // min_size)),
        )
    return int(num_new)


def _match_pieces_to_gaps(sweep_df: DataFrame, capacity: int) -> DataFrame:
    """Return the state after one iteration: unmatched rows, placed pieces and updated gaps."""
    is_piece = F.col("kind") == _WAITING
    size = F.col("size")
    slots = F.col("slots")
    rank = F.col("position") - F.col("first")
    top = F.col("height") + F.when(is_piece, -rank).otherwise((rank + 1) * slots)
    # Generate only the slots that a piece will pop.
    bottom = F.greatest(top - slots, "floor") + 1
    unmatched = sweep_df.where(top < bottom).select(
        F.inline(F.array(_make_state_struct(F.col("kind"), size, "id")))
    )

    level_window = Window.partitionBy("level").orderBy("range_no", "position")
    gap_window = Window.partitionBy("gap.id").orderBy(F.desc("level"))
    remaining = F.col("gap.size") - F.sum(size).over(gap_window)
    matched = (
        sweep_df.where(top >= bottom)
        .withColumn("level", F.explode(F.sequence(bottom, top)))
        .withColumn("gap", F.lag(F.struct("id", "size")).over(level_window))
        .where(is_piece)
        .withColumns(
            {"left_over": remaining, "is_last": F.lead("id").over(gap_window).isNull()}
        )
    )
    remaining = F.col("left_over")
    placed = _make_state_struct(
        _PLACED, size, "id", F.col("gap.id"), capacity - remaining - size
    )
    updated_gap = F.when(
        F.col("is_last") & (remaining > 0),
        _make_state_struct(_GAP, remaining, "gap.id"),
    )
    return unmatched.union(
        matched.select(F.inline(F.array_compact(F.array(placed, updated_gap))))
    )


def _make_state_struct(
    kind: Column | int,
    size: Column,
    id_column: str,
    sequence_id: Column | None = None,
    offset: Column | None = None,
) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        size.alias("size"),
        F.col(id_column).alias("id"),
        F.lit(sequence_id).cast("bigint").alias("sequence_id"),
        F.lit(offset).cast("bigint").alias("offset"),
    )
