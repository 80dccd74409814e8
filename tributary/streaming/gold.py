"""Gold layer: a grouped summary of non-deleted rows, published in full after every micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.folders import Folder
from tributary.metrics import observe_metrics
from tributary.operators.state import (
    TOPIC_ORDER,
    latest_per_key,
    live_rows,
    align_to_schema,
)
from tributary.operators.summary import (
    combine_totals,
    group_totals,
    summarize,
    with_mean,
)
from tributary.sinks.keyed import BucketTotals, KeyedTable
from tributary.sinks.plain import PlainFolder
from tributary.sinks.versions import VersionedFolder
from tributary.spec import SummarySpec, TableSpec
from tributary.streaming.progress import BatchCounts, observe_input_metrics
from tributary.streaming.stage import SEED_BATCH, Source, Stage
from tributary.warehouse.tables import Warehouse, define_gold_table


class SummaryStage(Stage):
    """Publishes each summary as a new version in ``versions``, and to ``plain`` for other tools.

    Args:
        history: The silver history source.
        order: The ordering columns that determine the latest row for each key.
        warehouse: If set, each summary also overwrites its gold ``table``.
    """

    name = "gold"
    interval_seconds = 20

    def __init__(
        self,
        history: Source,
        folder: Folder,
        spec: TableSpec,
        summary: SummarySpec,
        *,
        order: Sequence[str] = TOPIC_ORDER,
        warehouse: Warehouse | None = None,
    ):
        columns = dict.fromkeys([*spec.keys, *summary.inputs, "is_deleted", *order])
        super().__init__(history, folder, lambda df: df.select(*columns))
        self._keys = spec.keys
        self._order = tuple(order)
        self._summary = summary
        self.versions = VersionedFolder(
            folder / "summary", summarize(self.source, summary).schema
        )
        self.plain = PlainFolder(folder / "current")
        self.table = (
            warehouse.summary_table(define_gold_table(spec, summary))
            if warehouse
            else None
        )

    def read(self) -> DataFrame:
        """Read the current summary."""
        return self.versions.read()

    def _publish(self, totals_df: DataFrame, batch_id: int) -> BatchCounts:
        observed_df, metrics = observe_metrics(totals_df, live=F.sum("row_count"))
        group_count = self.versions.publish(
            with_mean(observed_df, self._summary).select(*self._summary.columns),
            batch_id,
            before_switch=lambda: self._announce_write(batch_id),
        )
        summary_df = self.read()
        self.plain.overwrite(summary_df)
        if self.table:
            self.table.replace(summary_df, batch_id)
        return BatchCounts(rows_out=group_count, live_rows=metrics.get["live"] or 0)


class GoldStage(SummaryStage):
    """Maintains the summary incrementally, without rescanning the history.

    Each batch is upserted into ``state``, a narrow table of the latest row per key. Partial
    aggregates are stored per bucket and group, and only the buckets affected by the batch are
    recomputed, even when a group's minimum or maximum value is removed.
    """

    def __init__(
        self,
        history: Source,
        folder: Folder,
        spec: TableSpec,
        summary: SummarySpec,
        **options,
    ):
        super().__init__(history, folder, spec, summary, **options)
        self.state = KeyedTable(
            folder / "state", spec.keys, self._order, self.source.schema
        )
        self._totals = BucketTotals(folder / "totals")

    def seed(self, initial_df: DataFrame) -> None:
        """Initialize the state and summary from an existing table; no-op once the stage has run."""
        if not self.has_run():
            self._merge(align_to_schema(initial_df, self.source.schema), SEED_BATCH)

    def process(self, batch_df: DataFrame, batch_id: int) -> BatchCounts:
        observed_df, metrics = observe_input_metrics(batch_df)
        counts = self._merge(
            latest_per_key(observed_df, self._keys, self._order), batch_id
        )
        return replace(counts, **metrics.get) if counts else BatchCounts()

    def _merge(self, latest_df: DataFrame, batch_id: int) -> BatchCounts | None:
        merge_counts = self.state.upsert(latest_df, batch_id)
        if not merge_counts.staged:
            return None
        buckets = self.state.touched_by(batch_id)
        active_df = live_rows(self.state.read(buckets)).withColumn(
            "_bucket", self.state.bucket()
        )
        agg_df = group_totals(active_df, self._summary, ["_bucket"])
        totals_df = combine_totals(
            self._totals.refresh(buckets, agg_df, batch_id), self._summary
        )
        return self._publish(totals_df, batch_id).with_effects(merge_counts)


class RescanGoldStage(SummaryStage):
    """A stateless stage that recomputes the summary from ``read_history()`` when a batch arrives.

    The cost grows with the history, but the summary also reflects rows removed from it.
    """

    def __init__(
        self,
        history: Source,
        folder: Folder,
        spec: TableSpec,
        summary: SummarySpec,
        read_history: Callable[[], DataFrame],
        **options,
    ):
        super().__init__(history, folder, spec, summary, **options)
        self._read_history = read_history

    def process(self, batch_df: DataFrame, batch_id: int) -> BatchCounts:
        rows_in, max_event_ms = batch_df.agg(F.count("*"), F.max("cdc_ts_ms")).first()
        if not rows_in:
            return BatchCounts()
        state_df = latest_per_key(self._read_history(), self._keys, self._order)
        counts = self._publish(
            group_totals(live_rows(state_df), self._summary), batch_id
        )
        return replace(counts, rows_in=rows_in, newest_event_ms=max_event_ms)
