"""Compare the before and after images of change events.

All functions take the output of ``decode_images``. Duplicate records in the topic count once;
deduplication runs after projection, so only the few result columns are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.clock import utc_day
from tributary.functions.rows import differing_field_names
from tributary.operators.decode import POSITION_COLUMNS
from tributary.operators.envelope import operation_counts
from tributary.operators.state import earliest_per_key
from tributary.operators.timeline import Timeline
from tributary.spec import TableSpec

_IS_FULL_UPDATE = "cdc_op = 'u' AND has_before AND has_after"


def column_changes(
    changes_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per update and changed column, with the old and new values as strings."""

    def build_diff(name: str) -> Column:
        old = F.col(f"before.{name}")
        new = F.col(f"after.{name}")
        entry = F.struct(
            F.lit(name).alias("column_name"),
            old.cast("string").alias("old_value"),
            new.cast("string").alias("new_value"),
        )
        return F.when(~old.eqNullSafe(new), entry)

    return (
        changes_df.where(_IS_FULL_UPDATE)
        .select(
            *POSITION_COLUMNS,
            *keys,
            "cdc_ts_ms",
            F.inline(F.array(*map(build_diff, columns))),
        )
        .where("column_name IS NOT NULL")
        .distinct()
    )


def cleared_columns(
    changes_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count updates that set a value to null, per key and column, with first and last times."""
    return (
        column_changes(changes_df, keys, columns)
        .where("new_value IS NULL")
        .groupBy(*keys, "column_name")
        .agg(
            F.count("*").alias("records"),
            F.min("cdc_ts_ms").alias("first_ts_ms"),
            F.max("cdc_ts_ms").alias("last_ts_ms"),
        )
    )


def summarize_timestamp_changes(changes_df: DataFrame, column: str) -> DataFrame:
    """Count daily updates by how they changed a timestamp column that should always increase."""
    old = F.col(f"before.{column}")
    new = F.col(f"after.{column}")
    direction = (
        F.when(new > old, "advanced")
        .when(new == old, "frozen")
        .when(new < old, "backdated")
        .otherwise("undecided")
    )
    counts = (
        F.count_if(F.col("movement") == name).alias(name)
        for name in ("advanced", "frozen", "backdated", "undecided")
    )
    event_day = utc_day(F.col("cdc_ts_ms"))
    return (
        changes_df.where("cdc_op = 'u'")
        .select(
            *POSITION_COLUMNS, event_day.alias("event_day"), direction.alias("movement")
        )
        .distinct()
        .groupBy("event_day")
        .agg(F.count("*").alias("updates"), *counts)
    )


def find_before_image_mismatches(
    changes_df: DataFrame, spec: TableSpec, records_df: DataFrame
) -> DataFrame:
    """Find events whose before image differs from the after image of the key's previous event.

    Args:
        records_df: The stored records that ``changes_df`` was decoded from.
    """
    with_lsn_df = changes_df.where("cdc_lsn IS NOT NULL").drop("source", "cdc_ts_ms")
    deduped_df = earliest_per_key(
        with_lsn_df, ["cdc_lsn", *spec.keys], POSITION_COLUMNS
    ).drop(*POSITION_COLUMNS)
    timeline = Timeline.of(deduped_df, spec.keys, ["cdc_lsn"], derived_from=records_df)
    lagged_df = timeline.with_previous(["cdc_lsn", "has_after", "after"]).rows
    mismatches = differing_field_names(
        F.col("before"), F.col("previous.after"), spec.attributes
    )
    return (
        lagged_df.where("cdc_op IN ('u', 'd') AND has_before AND previous.has_after")
        .select(
            *spec.keys,
            "cdc_lsn",
            "cdc_op",
            F.col("previous.cdc_lsn").alias("previous_lsn"),
            mismatches.alias("differing_columns"),
        )
        .where("differing_columns IS NOT NULL")
    )


def get_group_transitions(
    changes_df: DataFrame, keys: Sequence[str], group_column: str
) -> DataFrame:
    """The distinct joins, leaves and transfers between the values of a grouping column."""
    op = F.col("cdc_op")
    old = F.col(f"before.{group_column}")
    new = F.col(f"after.{group_column}")
    transition_type = (
        F.when(op == "c", "join")
        .when(op == "d", "leave")
        .when(F.expr(_IS_FULL_UPDATE) & ~old.eqNullSafe(new), "transfer")
    )
    transitions_df = changes_df.select(
        transition_type.alias("flow"),
        F.when(op != "c", old).alias("from_group"),
        F.when(op != "d", new).alias("to_group"),
        *keys,
        "cdc_lsn",
    )
    return transitions_df.where("flow IS NOT NULL").distinct()


def summarize_transactions(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize each source transaction: distinct changes by operation, key count and LSN range.

    The changes must have been decoded with the source fields ``txId`` and ``ts_ms``.
    """
    deduped_df = (
        changes_df.where("cdc_op != 'r' AND source.txId IS NOT NULL")
        .groupBy(F.col("source.txId").alias("tx_id"), *keys, "cdc_op", "cdc_lsn")
        .agg(F.max("source.ts_ms").alias("commit_ts_ms"))
    )
    return deduped_df.groupBy("tx_id").agg(
        *operation_counts("cud"),
        F.count_distinct(*keys).alias("keys"),
        F.min("cdc_lsn").alias("first_lsn"),
        F.max("cdc_lsn").alias("last_lsn"),
        F.max("commit_ts_ms").alias("commit_ts_ms"),
    )
