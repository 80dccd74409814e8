"""Derive versions, active intervals, net changes and amount changes from a key's full history.

Events need ``cdc_op`` and ``cdc_ts_ms``; ``order`` must start with ``cdc_ts_ms`` and uniquely
order the events of each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.state import as_state
from tributary.operators.timeline import Timeline


def get_state_changes(
    states_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tracked_columns: Sequence[str],
) -> Timeline:
    """Return each key's first state and those that change a tracked column or the delete flag."""
    compared_columns = [*tracked_columns, "is_deleted"]
    timeline = Timeline.of(states_df, keys, order).with_previous(compared_columns)
    return timeline.where(~F.col("previous").eqNullSafe(F.struct(*compared_columns)))


def versions(
    events_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 dimension, versioned on changes to tracked columns or the delete flag."""
    state_changes = get_state_changes(as_state(events_df), keys, order, tracked_columns)
    return state_changes.numbered("version_no", following=["cdc_ts_ms"]).rows.select(
        *keys,
        "version_no",
        *tracked_columns,
        "is_deleted",
        F.col("cdc_ts_ms").alias("valid_from_ms"),
        F.col("following.cdc_ts_ms").alias("valid_to_ms"),
    )


def get_active_intervals(
    events_df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Return the intervals in which a key existed, each with its last value of ``column``."""
    is_active = ~F.col("is_deleted")
    position = F.struct(*order)
    starts_interval = is_active & F.coalesce("previous.is_deleted", F.lit(True))
    timeline = Timeline.of(as_state(events_df), keys, order).with_previous(
        ["is_deleted"]
    )
    # Deletes that follow an interval share its number; the first one closes the interval.
    return (
        timeline.numbered("spell_no", starts_interval.cast("int"))
        .rows.where("spell_no > 0")
        .groupBy(*keys, "spell_no")
        .agg(
            F.min("cdc_ts_ms").alias("start_ms"),
            F.min_by("last_cdc_op", position).alias("start_op"),
            F.min(F.when(~is_active, F.col("cdc_ts_ms"))).alias("end_ms"),
            F.count_if(is_active).alias("events"),
            F.max_by(column, F.when(is_active, position)).alias(f"last_{column}"),
        )
    )


def compute_net_changes(
    events_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Collapse each key's events into at most one equivalent insert, update or delete."""
    position = F.struct(*order)
    summary_df = events_df.groupBy(*keys).agg(
        F.min_by("cdc_op", position).alias("_first_op"),
        F.max_by(F.struct("cdc_op", *attributes), position).alias("_last"),
        F.count("*").alias("events"),
        F.min("cdc_ts_ms").alias("first_ts_ms"),
        F.max("cdc_ts_ms").alias("last_ts_ms"),
    )
    existed_before = F.col("_first_op") != "c"
    exists_after = F.col("_last.cdc_op") != "d"
    net_op = (
        F.when(existed_before & exists_after, "u")
        .when(exists_after, "c")
        .otherwise("d")
    )
    return (
        summary_df.where(existed_before | exists_after)
        .select(
            *keys,
            net_op.alias("net_op"),
            "_last.*",
            "events",
            "first_ts_ms",
            "last_ts_ms",
        )
        .drop("cdc_op")
    )


def amount_changes(
    events_df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Return updates that changed an active key's non-null amount, with the change as ``delta``."""
    lagged_df = (
        Timeline.of(events_df, keys, order).with_previous(["cdc_op", column]).rows
    )
    return (
        lagged_df.withColumn("delta", F.col(column) - F.col("previous")[column])
        .where("cdc_op = 'u' AND previous.cdc_op != 'd' AND delta != 0")
        .drop("previous", "is_last")
    )
