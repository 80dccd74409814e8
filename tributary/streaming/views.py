"""Materialized views maintained incrementally from a change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.folders import Folder, materialize, create_empty_df, new_scratch_folder
from tributary.functions.clock import utc_hour
from tributary.metrics import observe_metrics
from tributary.operators.assignments import AssignmentIntervals
from tributary.operators.deltas import group_deltas, build_ledger_entries
from tributary.operators.envelope import operation_counts
from tributary.sinks.batches import IndexedBatchFolder
from tributary.sinks.keyed import KeyedTable
from tributary.sinks.versions import VersionedFolder
from tributary.spec import SummarySpec, TableSpec
from tributary.streaming.progress import BatchCounts
from tributary.streaming.stage import Stage


class ChangeRateStage(Stage):
    """Counts bronze events per event-time hour and upserts the counts into ``hours``.

    There is no watermark, so an event updates its hourly window however late it arrives. The
    aggregation state is one row per hour regardless of volume.

    Attributes:
        settings: Spark config for the session that reads the source; see ``clone_session``.
    """

    name = "change_rate"
    output_mode = "update"
    # Use few shuffle partitions: each has a state store that commits files in every batch.
    settings = {"spark.sql.shuffle.partitions": "4"}

    def __init__(self, events_df: DataFrame, folder: Folder):
        delay_ms = F.unix_millis("ingested_at") - F.col("cdc_ts_ms")
        hourly_df = events_df.groupBy(
            utc_hour(F.col("cdc_ts_ms")).alias("window_start")
        ).agg(
            F.count("*").alias("events"),
            *operation_counts(),
            F.max(delay_ms).alias("max_delay_ms"),
        )
        super().__init__(hourly_df, folder)
        self.hours = KeyedTable(
            folder / "hours", ["window_start"], schema=hourly_df.schema
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> BatchCounts:
        updated_hour_count = self.hours.upsert(batch_df, batch_id).staged
        if updated_hour_count:
            self._announce_write(batch_id)
        return BatchCounts(updated_hour_count, updated_hour_count)


class ValueIntervalStage(Stage):
    """Maintains the validity intervals of a column's values for each key (SCD Type 2).

    Splitting an interval on a late event requires the events within it, so the stage keeps a narrow
    event log. Each batch reads the log only from its earliest event time onward, and reads only the
    interval buckets that contain its keys. New events never reduce a key's interval count, so
    upserting by interval number leaves no stale rows.
    """

    name = "assignments"

    def __init__(
        self, events_df: DataFrame, folder: Folder, assignments: AssignmentIntervals
    ):
        states_df = assignments.states(events_df)
        super().__init__(states_df, folder)
        self._assignments = assignments
        self._log = IndexedBatchFolder(folder / "log", states_df.schema, "cdc_ts_ms")
        keys = assignments.keys
        self._table = KeyedTable(
            folder / "intervals", [*keys, "assignment_no"], bucket_by=keys
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> BatchCounts:
        observed_df, observation = observe_metrics(
            batch_df, oldest=F.min("cdc_ts_ms"), newest=F.max("cdc_ts_ms")
        )
        rows_logged = self._log.append(observed_df, batch_id)
        if not rows_logged:
            return BatchCounts()
        states_df = self._log.batch(batch_id)
        if batch_id:
            first_positions_df = materialize(
                self._assignments.first_positions(states_df)
            )
            recent_df = self._log.since(observation.get["oldest"], batch_id)
            existing_df = self._stored(self._table.buckets_of(first_positions_df))
            context_df = materialize(
                self._assignments.context(first_positions_df, recent_df, existing_df)
            )
            states_df = states_df.unionByName(context_df, allowMissingColumns=True)
        merge_counts = self._table.upsert(
            self._assignments.intervals(states_df), batch_id
        )
        self._announce_write(batch_id)
        return BatchCounts(
            rows_logged, merge_counts.staged, newest_event_ms=observation.get["newest"]
        )

    def read(self) -> DataFrame:
        """Return the intervals for all keys."""
        return self._stored().drop("opened_at", "closed_at")

    def _stored(self, buckets: set[int] | None = None) -> DataFrame:
        if self._table.store.current():
            return self._table.read(buckets)
        return self._assignments.intervals(
            create_empty_df(self.folder.spark, self._log.schema)
        )


class RunningDeltaStage(Stage):
    """Maintains ``totals``, the running net change in each group's row count and summed measure.

    No current-state table is needed, only a ledger of processed events that is used to deduplicate
    redelivered ones.
    """

    name = "running_delta"

    def __init__(
        self,
        records_df: DataFrame,
        folder: Folder,
        spec: TableSpec,
        summary: SummarySpec,
    ):
        entries_df = build_ledger_entries(records_df, spec, summary)
        super().__init__(entries_df, folder)
        self._summary = summary
        self._ledger = IndexedBatchFolder(
            folder / "ledger", entries_df.schema, "cdc_lsn"
        )
        self.totals = VersionedFolder(
            folder / "totals", group_deltas(entries_df, summary).schema
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> BatchCounts:
        scratch = new_scratch_folder(batch_df.sparkSession)
        rows_in = scratch.write(batch_df)
        new_entries_df = self._ledger.unseen(
            scratch.read(batch_df.schema), batch_df.columns, batch_id
        )
        rows_written = self._ledger.append(new_entries_df, batch_id)
        if rows_written:
            totals_df = group_deltas(
                self._ledger.batch(batch_id), self._summary, self.totals.read()
            )
            self.totals.publish(totals_df, batch_id)
            self._announce_write(batch_id)
        return BatchCounts(rows_in, rows_written)
