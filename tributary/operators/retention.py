"""Deduplicate and compact stored history without changing downstream results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.envelope import drop_tombstones
from tributary.operators.keys import semi_join, anti_join
from tributary.operators.state import filter_as_of, latest_per_key
from tributary.spec import TableSpec

RECORD_KEY = ("msg_key", "topic", "msg_partition")


def deduplicate_replays(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep the first occurrence of each bronze event, with its occurrence count in ``copies``.

    A restarted connector replays an event with a new timestamp but the same log position. Rows
    without a log position are only treated as duplicates if their timestamps also match.
    """
    dedup_keys = ["cdc_lsn", "cdc_op", *spec.columns]
    order_cols = ["cdc_ts_ms", "bronze_id"]
    other_cols = [
        name for name in events.columns if name not in dedup_keys + order_cols
    ]
    return (
        events.groupBy(*dedup_keys, F.when(F.isnull("cdc_lsn"), F.col("cdc_ts_ms")))
        .agg(
            F.min(F.struct(*order_cols, *other_cols)).alias("_first"),
            F.count("*").alias("copies"),
        )
        .select(*dedup_keys, "_first.*", "copies")
        .select(*events.columns, "copies")
    )


def compact_history(
    history: DataFrame, keys: Sequence[str], cutoff_ms: int
) -> DataFrame:
    """Return distinct rows: all at or after the cutoff, plus each key's latest before it.

    Any number of rows may tie for latest. Joining on key and timestamp distributes a hot key
    across tasks, whereas ranking would send all of its rows to one task.
    """
    recent = history.where(F.col("cdc_ts_ms") >= cutoff_ms)
    older = filter_as_of(history, cutoff_ms - 1)
    latest_times = older.groupBy(*keys).agg(F.max("cdc_ts_ms").alias("cdc_ts_ms"))
    return recent.unionByName(
        semi_join(older, latest_times, latest_times.columns)
    ).distinct()


def compact_topic(records: DataFrame) -> DataFrame:
    """Keep the latest record for each key in each partition, unless it is a tombstone."""
    keyed = records.where("msg_key IS NOT NULL")
    return drop_tombstones(latest_per_key(keyed, RECORD_KEY, ["msg_offset"]))


def find_purgeable_keys(
    state: DataFrame, unmerged_events: DataFrame, keys: Sequence[str], cutoff_ms: int
) -> DataFrame:
    """Return the keys soft-deleted before the cutoff that no unmerged event could restore."""
    deleted_at = F.col("last_synced_at")
    deleted = state.where(
        F.col("is_deleted") & (deleted_at < F.timestamp_millis(F.lit(cutoff_ms)))
    )
    pending_upsert_keys = (
        unmerged_events.where("cdc_op != 'd'").select(*keys).distinct()
    )
    return anti_join(deleted, pending_upsert_keys, keys).select(
        *keys, deleted_at.alias("deleted_at")
    )
