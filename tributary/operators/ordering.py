"""Audit the event order and arrival order of bronze events.

The audits take bronze events with ``bronze_id`` and the micro-batch number in ``batch_no``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.rows import fields_equal
from tributary.operators.decode import POSITION_COLUMNS
from tributary.operators.keys import with_salt
from tributary.operators.state import BRONZE_ORDER, as_state, earliest_per_key
from tributary.operators.timeline import Timeline

_IDS_PER_BATCH = 2**36


def with_bronze_ids(events: DataFrame) -> DataFrame:
    """Add ``bronze_id``, which increases by batch and then by broker position.

    The events must be read directly from files, since the file name and row index are used to
    distinguish duplicate records.
    """
    file_position = F.struct(
        F.xxhash64("_metadata.file_name").alias("file"), "_metadata.row_index"
    )
    timeline = Timeline.of(
        events.withColumn("_place", file_position),
        ["batch_no"],
        [*POSITION_COLUMNS, "_place"],
    )
    numbered = timeline.numbered("_number").rows
    base_id = F.col("batch_no").cast("bigint") * _IDS_PER_BATCH
    overflow_error = F.raise_error(
        f"a batch has more events than its {_IDS_PER_BATCH} ids"
    )
    row_number = F.when(F.col("_number") > _IDS_PER_BATCH, overflow_error).otherwise(
        F.col("_number")
    )
    return numbered.select((base_id + row_number).alias("bronze_id"), *events.columns)


def find_late_events(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return events older than ``seen_ts_ms``, their key's latest timestamp in earlier batches.

    Timestamps are aggregated per key, batch and salt bucket, and only buckets that contain a late
    event are joined back.
    """
    salted = with_salt(events, ["bronze_id"])
    bucket_keys = [*keys, "batch_no", "_salt"]
    earlier_batches = (
        Window.partitionBy(*keys)
        .orderBy("batch_no")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    late_buckets = (
        salted.groupBy(*bucket_keys)
        .agg(F.min("cdc_ts_ms").alias("_oldest"), F.max("cdc_ts_ms").alias("_newest"))
        .withColumn("seen_ts_ms", F.max("_newest").over(earlier_batches))
        .where("_oldest < seen_ts_ms")
        .drop("_oldest", "_newest")
    )
    return (
        salted.join(late_buckets, bucket_keys)
        .where("cdc_ts_ms < seen_ts_ms")
        .drop("_salt")
    )


def find_stale_overwrites(
    events: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return the keys that an upsert without an ordering guard would leave with stale data."""
    compare_cols = ["is_deleted", *attributes]
    event = F.struct("bronze_id", "cdc_ts_ms", *compare_cols)
    per_key = (
        as_state(events)
        .groupBy(*keys)
        .agg(
            F.max_by(event, F.struct("batch_no", *BRONZE_ORDER)).alias("_applied"),
            F.max_by(event, F.struct(*BRONZE_ORDER)).alias("_newest"),
        )
    )
    applied = F.col("_applied")
    newest = F.col("_newest")
    impact = (
        F.when(newest["is_deleted"] == applied["is_deleted"], "stale_values")
        .when(newest["is_deleted"], "resurrected")
        .otherwise("wrongly_deleted")
    )
    return per_key.where(~fields_equal(applied, newest, compare_cols)).select(
        *keys,
        applied["bronze_id"].alias("applied_bronze_id"),
        newest["bronze_id"].alias("newest_bronze_id"),
        (newest["cdc_ts_ms"] - applied["cdc_ts_ms"]).alias("behind_ms"),
        impact.alias("harm"),
    )


def find_invalid_op_sequences(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return events whose operation cannot follow the key's previous one, ignoring replays."""
    # An event without a log position cannot be recognized as a replay, so it is never deduplicated.
    fallback_id = F.when(F.isnull("cdc_lsn"), F.col("bronze_id")).alias("_unlogged")
    projected = events.select(*keys, "cdc_op", *BRONZE_ORDER, fallback_id)
    deduplicated = earliest_per_key(
        projected, ["cdc_lsn", *keys, "cdc_op", "_unlogged"], BRONZE_ORDER
    )
    timeline = Timeline.of(
        deduplicated.drop("_unlogged"), keys, BRONZE_ORDER, derived_from=events
    )

    op = F.col("cdc_op")
    previous_op = F.col("previous.cdc_op")
    issue = (
        F.when((op == "c") & (previous_op != "d"), "insert_of_existing")
        .when((op == "u") & (previous_op == "d"), "update_after_delete")
        .when((op == "d") & (previous_op == "d"), "double_delete")
    )
    classified = timeline.with_previous(["cdc_op"]).rows.select(
        "bronze_id",
        *keys,
        "cdc_ts_ms",
        op,
        previous_op.alias("previous_op"),
        issue.alias("issue"),
    )
    return classified.where("issue IS NOT NULL")


def find_ordering_conflicts(
    events: DataFrame, keys: Sequence[str], row_time_col: str
) -> DataFrame:
    """Return keys whose latest LSN depends on ordering by log, CDC timestamp or ``row_time_col``.

    Three successive aggregations (per event, millisecond and key) count ties without a window.
    """
    per_event = (
        events.where("cdc_lsn IS NOT NULL")
        .groupBy(*keys, "cdc_ts_ms", "cdc_lsn")
        .agg(F.max(row_time_col).alias(row_time_col))
    )
    per_timestamp = per_event.groupBy("cdc_ts_ms", *keys).agg(
        F.max("cdc_lsn").alias("_lsn"),
        F.count("*").alias("_ties"),
        F.max(F.struct(row_time_col, "cdc_lsn")).alias("_by_row_time"),
    )
    per_key = per_timestamp.groupBy(*keys).agg(
        F.max("_lsn").alias("lsn_by_log"),
        F.max_by("_lsn", "cdc_ts_ms").alias("lsn_by_clock"),
        F.max("_by_row_time")["cdc_lsn"].alias(f"lsn_by_{row_time_col}"),
        F.max_by("_ties", "cdc_ts_ms").alias("clock_ties"),
    )
    max_lsn = F.col("lsn_by_log")
    has_conflict = (max_lsn != F.col("lsn_by_clock")) | (
        max_lsn != F.col(f"lsn_by_{row_time_col}")
    )
    return per_key.where(has_conflict | (F.col("clock_ties") > 1))


def layer_counts(events: DataFrame, keys: Sequence[str], group_col: str) -> DataFrame:
    """Count each batch's events and keys, and the history rows, live keys and groups after it.

    State is not rebuilt for each batch. Instead, each key in a batch emits -1 for its old group
    and +1 for its new group, and running sums of these deltas give all the counts. Every window
    partition has at most one row per batch.
    """
    state = F.struct(
        *BRONZE_ORDER, (F.col("cdc_op") != "d").cast("int").alias("live"), group_col
    )
    key_window = Window.partitionBy(*keys).orderBy("batch_no")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    old = F.max("_latest").over(preceding_window)
    new = F.max("_latest").over(key_window)
    deltas = (
        events.groupBy(*keys, "batch_no")
        .agg(F.count("*").alias("events"), F.max(state).alias("_latest"))
        .withColumn("_states", F.create_map(F.lit(-1), old, F.lit(1), new))
        .select("batch_no", "events", F.explode("_states").alias("sign", "state"))
    )

    is_new = F.col("sign") > 0
    per_group = deltas.groupBy(
        F.col("state")[group_col].alias("_group"), "batch_no"
    ).agg(
        F.sum(F.when(is_new, F.col("events"))).alias("events"),
        F.count_if(is_new).alias("keys"),
        F.sum(F.col("sign") * F.coalesce("state.live", F.lit(0))).alias("gained_keys"),
    )
    group_size = F.sum("gained_keys").over(
        Window.partitionBy("_group").orderBy("batch_no")
    )
    has_members = group_size > 0
    had_members = group_size - F.col("gained_keys") > 0
    per_batch = (
        per_group.withColumn(
            "gained_groups", has_members.cast("int") - had_members.cast("int")
        )
        .groupBy("batch_no")
        .agg(
            *(
                F.sum(n).alias(n)
                for n in ("events", "keys", "gained_keys", "gained_groups")
            )
        )
    )

    cumulative_window = Window.orderBy("batch_no")
    return per_batch.select(
        "batch_no",
        F.col("events").alias("raw_events"),
        F.col("keys").alias("reduced_rows"),
        F.sum("keys").over(cumulative_window).alias("history_rows"),
        F.sum("gained_keys").over(cumulative_window).alias("live_keys"),
        F.sum("gained_groups").over(cumulative_window).alias("live_groups"),
    )
