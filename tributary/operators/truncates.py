"""Source table truncates: each soft-deletes every row whose latest event precedes it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.folders import materialize
from tributary.operators.envelope import TRUNCATE
from tributary.operators.state import TOPIC_ORDER
from tributary.operators.timeline import Timeline


def is_truncatable() -> Column:
    """Return a predicate matching state rows that are live or were deleted only by a truncate."""
    return ~F.col("is_deleted").eqNullSafe(True) | F.isnotnull("truncated_ts_ms")


def apply_truncates(states: DataFrame, truncates: DataFrame) -> DataFrame:
    """Soft-delete truncatable rows that precede a truncate event.

    ``truncated_ts_ms`` is set to the timestamp of the first truncate after the row. Ordering
    columns are unchanged, so a late-arriving truncate can supersede one with a later timestamp,
    and only an event after the truncate restores the row.

    Rows and truncates are unioned into one timeline, so cost scales with their combined row count.
    """
    # The tiebreaker is null for truncates, so they sort before rows at the same position. It also
    # spreads rows that share a position, such as those from a bulk load, across segments.
    rows = states.withColumn("_tie", F.xxhash64(*states.columns))
    markers = (
        truncates.select(*TOPIC_ORDER)
        .distinct()
        .withColumn("_truncate_ms", F.col("cdc_ts_ms"))
    )
    combined = rows.unionByName(markers, allowMissingColumns=True).withColumn(
        "_table", F.lit(0)
    )
    timeline = Timeline.of(materialize(combined), ["_table"], [*TOPIC_ORDER, "_tie"])
    truncated_ts = F.col("truncated_ts_ms")
    flags = {
        "is_deleted": F.when(truncated_ts.isNotNull(), True).otherwise(
            F.col("is_deleted")
        ),
        "last_cdc_op": F.when(truncated_ts.isNotNull(), TRUNCATE).otherwise(
            F.col("last_cdc_op")
        ),
    }
    return (
        timeline.with_least_ahead("_first_ms", "_truncate_ms")
        .rows.where("_tie IS NOT NULL")
        .withColumn("truncated_ts_ms", F.when(is_truncatable(), F.col("_first_ms")))
        .withColumns(flags)
        .select(*states.columns)
    )
