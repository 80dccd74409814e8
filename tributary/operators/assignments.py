"""Build and incrementally update the validity intervals of a column's values per key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.history import get_state_changes
from tributary.operators.keys import join_salted
from tributary.operators.state import as_state, latest_per_key, live_rows


@dataclass(frozen=True)
class AssignmentIntervals:
    """Derives validity intervals for ``column``; a delete or value change closes an interval.

    Attributes:
        order: Columns that uniquely order the events of a key, starting with ``cdc_ts_ms``.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    column: str

    def states(self, events_df: DataFrame) -> DataFrame:
        """Project events to the state columns needed to compute intervals."""
        return as_state(events_df).select(
            *self.keys, *self.order, self.column, "is_deleted"
        )

    def intervals(self, states_df: DataFrame) -> DataFrame:
        """Return one numbered row per interval, with its opening and closing event positions."""
        increment = (~F.col("is_deleted")).cast("bigint")
        if "resumed_no" in states_df.columns:
            increment = F.coalesce("resumed_no", increment)
        changes = get_state_changes(states_df, self.keys, self.order, [self.column])
        numbered = changes.numbered(
            "assignment_no", increment, following=[*self.order, "is_deleted"]
        )
        following = F.col("following")
        ended_by = F.when(following["is_deleted"], "delete").when(
            following.isNotNull(), "transfer"
        )
        return live_rows(numbered.rows).select(
            *self.keys,
            "assignment_no",
            self.column,
            F.col("cdc_ts_ms").alias("valid_from_ms"),
            following["cdc_ts_ms"].alias("valid_to_ms"),
            ended_by.alias("ended_by"),
            F.struct(*self.order).alias("opened_at"),
            following.dropFields("is_deleted").alias("closed_at"),
        )

    def first_positions(self, incoming_df: DataFrame) -> DataFrame:
        """Return the position of each key's earliest new state; earlier history cannot change."""
        return incoming_df.groupBy(*self.keys).agg(
            F.min(F.struct(*self.order)).alias("_first_new")
        )

    def context(
        self, positions_df: DataFrame, history_df: DataFrame, intervals_df: DataFrame
    ) -> DataFrame:
        """Return the prior states that ``intervals`` needs to update the stored intervals.

        These include the existing states ordered after a key's first new state, which occur only
        if it arrived late. All states before it are collapsed into one, built from the last
        interval they opened, so numbering resumes from that interval.

        Args:
            positions_df: The result of ``first_positions``.
        """
        first_new = F.col("_first_new")
        history_df = join_salted(
            history_df, positions_df, self.keys, self.order, "inner"
        )
        intervals_df = join_salted(
            intervals_df, positions_df, self.keys, ["assignment_no"], "inner"
        )
        replay_df = history_df.where(F.struct(*self.order) > first_new)
        prior_intervals_df = intervals_df.where(F.col("opened_at") < first_new)
        seed_df = latest_per_key(
            prior_intervals_df, self.keys, ["assignment_no"]
        ).select(
            *self.keys,
            "opened_at.*",
            self.column,
            F.coalesce(F.col("closed_at") < first_new, F.lit(False)).alias(
                "is_deleted"
            ),
            F.col("assignment_no").alias("resumed_no"),
        )
        return seed_df.unionByName(
            replay_df.drop("_first_new"), allowMissingColumns=True
        )
