"""Audit topic offsets: committed positions, consumer lag, gaps and unpaired tombstones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.envelope import filter_by_topic, parse_change_events
from tributary.operators.keys import join_salted
from tributary.operators.timeline import Timeline
from tributary.spec import TableSpec

PARTITION_COLUMNS = ("topic", "msg_partition")

_MAX_BROADCAST_PARTITIONS = 1_000_000

_IS_PENDING = "committed_offset IS NULL OR msg_offset >= committed_offset"


def committed_offsets(offset_log: DataFrame) -> DataFrame:
    """Return each partition's next offset after its committed batches, or null if it has none."""
    committed = F.when(F.col("is_committed"), F.col("next_offset"))
    return offset_log.groupBy(*PARTITION_COLUMNS).agg(
        F.max(committed).alias("committed_offset")
    )


def pending_records(records: DataFrame, offset_log: DataFrame) -> DataFrame:
    """Return the batch or streaming records that the consumer has not committed.

    The committed offsets are broadcast when small enough, to avoid shuffling the records.
    """
    committed = committed_offsets(offset_log)
    if committed.count() <= _MAX_BROADCAST_PARTITIONS:
        committed = F.broadcast(committed)
    joined = records.join(committed, list(PARTITION_COLUMNS), "left")
    return joined.where(_IS_PENDING).drop("committed_offset")


def compute_consumer_lag(records: DataFrame, offset_log: DataFrame) -> DataFrame:
    """Count unconsumed records, both pending and expired, per partition of the log's topics."""
    committed = committed_offsets(offset_log)
    is_pending = F.expr(_IS_PENDING)
    partition_stats = (
        join_salted(records, committed, PARTITION_COLUMNS, ["msg_offset"], "left")
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.min("msg_offset").alias("first_offset"),
            (F.max("msg_offset") + 1).alias("end_offset"),
            F.count_distinct(F.when(is_pending, F.col("msg_offset"))).alias(
                "pending_records"
            ),
            F.min(F.when(is_pending, F.col("msg_ts"))).alias("oldest_pending_ts"),
        )
        .join(offset_log.select("topic").distinct(), "topic")
    )
    expired_count = F.greatest(
        F.col("first_offset") - F.col("committed_offset"), F.lit(0)
    )
    return committed.join(partition_stats, list(PARTITION_COLUMNS), "full").select(
        *PARTITION_COLUMNS,
        "committed_offset",
        "end_offset",
        F.coalesce("pending_records", F.lit(0)).alias("pending_records"),
        "oldest_pending_ts",
        expired_count.alias("expired_records"),
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return the ranges of missing offsets between consecutive records in each partition."""
    offsets = records.select(*PARTITION_COLUMNS, "msg_offset", "msg_ts").distinct()
    timeline = Timeline.of(
        offsets, PARTITION_COLUMNS, ["msg_offset"], derived_from=records
    )
    lagged = timeline.with_previous(["msg_offset", "msg_ts"]).rows
    gap_start = F.col("previous.msg_offset") + 1
    gap_end = F.col("msg_offset") - 1
    return lagged.where(gap_start <= gap_end).select(
        *PARTITION_COLUMNS,
        gap_start.alias("first_missing"),
        gap_end.alias("last_missing"),
        (gap_end - gap_start + 1).alias("missing_records"),
        F.col("previous.msg_ts").alias("before_ts"),
        F.col("msg_ts").alias("after_ts"),
    )


def find_unpaired_tombstones(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return deletes not followed by a tombstone, and tombstones not preceded by a delete."""
    keyed = filter_by_topic(records, spec).where("msg_key IS NOT NULL")
    classified = parse_change_events(keyed, spec.narrowed()).select(
        "msg_key",
        "msg_partition",
        "msg_offset",
        "msg_ts",
        F.isnull("msg_value").alias("is_tombstone"),
        (F.col("cdc_op").eqNullSafe("d") & F.isnull("reason")).alias("is_delete"),
    )
    timeline = Timeline.of(
        classified.distinct(),
        ["msg_key", "msg_partition"],
        ["msg_offset"],
        derived_from=records,
    )
    lagged = timeline.with_previous(
        ["msg_offset", "msg_ts", "is_tombstone", "is_delete"]
    ).rows

    # Each record can report two issues: its own, and a missing tombstone for the previous record.
    previous = F.col("previous")
    is_tombstone = F.col("is_tombstone")
    current_issue = (
        F.when(F.col("is_delete") & F.col("is_last"), "missing_tombstone")
        .when(is_tombstone & previous["is_tombstone"], "repeated_tombstone")
        .when(
            is_tombstone & ~previous["is_delete"].eqNullSafe(True), "orphan_tombstone"
        )
    )
    previous_issue = F.when(previous["is_delete"] & ~is_tombstone, "missing_tombstone")
    issues = F.array(
        F.struct("msg_offset", current_issue.alias("issue"), "msg_ts"),
        F.struct(
            "previous.msg_offset", previous_issue.alias("issue"), "previous.msg_ts"
        ),
    )
    return lagged.select("msg_partition", F.inline(issues)).where("issue IS NOT NULL")
