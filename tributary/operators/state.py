"""Reduce change events to the current state of each key, with soft deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Events are ordered by connector timestamp, then by source log position. The topic position or
# bronze ID breaks any remaining ties, so that results are deterministic.
CHANGE_ORDER = ("cdc_ts_ms", "cdc_lsn")
TOPIC_ORDER = (*CHANGE_ORDER, "msg_partition", "msg_offset")
BRONZE_ORDER = (*CHANGE_ORDER, "bronze_id")

# Columns that replace the event's cdc_op in a state row.
STATE_FLAGS = ("is_deleted", "last_cdc_op")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by ``order``, treating nulls as lowest.

    Spark plans this rank filter as a group limit on both sides of the shuffle, so every task
    emits one row per key regardless of skew.
    """
    return _first_per_key(df, keys, [F.desc_nulls_last(name) for name in order])


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key by ``order``, treating nulls as lowest."""
    return _first_per_key(df, keys, [F.asc_nulls_first(name) for name in order])


def as_state(events: DataFrame) -> DataFrame:
    """Convert events to state rows: ``cdc_op`` becomes ``is_deleted`` and ``last_cdc_op``."""
    op = F.col("cdc_op")
    return events.withColumns(
        {"is_deleted": op.eqNullSafe("d"), "last_cdc_op": op}
    ).drop("cdc_op")


def candidates(state: DataFrame, events: DataFrame) -> DataFrame:
    """Union stored state rows with events, filling missing columns with null.

    A stored row has no topic position or bronze ID, so an event wins ties in change order.
    """
    return state.unionByName(as_state(events), allowMissingColumns=True)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns, filling missing ones with null."""
    missing = {
        f.name: F.lit(None).cast(f.dataType) for f in schema if f.name not in df.columns
    }
    return df.withColumns(missing).select(*schema.names)


def filter_as_of(df: DataFrame, as_of_ms: int) -> DataFrame:
    """Return the rows at or before ``as_of_ms``. A null timestamp counts as earlier."""
    event_time = F.col("cdc_ts_ms")
    return df.where(event_time.isNull() | (event_time <= as_of_ms))


def live_rows(state: DataFrame) -> DataFrame:
    """Drop rows where ``is_deleted`` is true or null.

    Apply this after ``latest_per_key``; otherwise a deleted key would fall back to an older row.
    """
    return state.where("NOT is_deleted")


def _first_per_key(
    df: DataFrame, keys: Sequence[str], sort_exprs: Sequence[Column]
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_exprs))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")
