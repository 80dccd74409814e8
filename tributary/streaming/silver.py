"""Silver layer: per-batch deduplicated change history and the current state built from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.folders import Folder
from tributary.operators.decode import decode_changes
from tributary.operators.envelope import TRUNCATE
from tributary.operators.state import (
    STATE_FLAGS,
    TOPIC_ORDER,
    as_state,
    latest_per_key,
    align_to_schema,
)
from tributary.operators.truncates import apply_truncates, is_truncatable
from tributary.sinks.batches import BatchFolder, SignalingBatchFolder
from tributary.sinks.keyed import KeyedTable
from tributary.spec import TableSpec
from tributary.streaming.progress import BatchCounts, observe_input_metrics
from tributary.streaming.stage import SEED_BATCH, Source, Stage
from tributary.warehouse.parquet import ParquetWarehouse
from tributary.warehouse.tables import Warehouse, define_silver_table


class HistoryStage(Stage):
    """Appends each micro-batch's latest event per key to ``history``, with deletes flagged.

    Args:
        events: Bronze events. If they have no ``batch_no`` column, the micro-batch ID is used.
        order: Ordering columns that determine the latest event for a key.
    """

    name = "silver"
    interval_seconds = 15

    def __init__(
        self,
        events: Source,
        folder: Folder,
        spec: TableSpec,
        order: Sequence[str] = TOPIC_ORDER,
    ):
        def to_history_rows(df: DataFrame) -> DataFrame:
            batch_columns = ["batch_no"] if "batch_no" in df.columns else []
            return as_state(df).select(
                *spec.columns, *STATE_FLAGS, *order, *batch_columns
            )

        if spec.accepts_truncates:
            raise ValueError(
                "history has a row per key, and so no place for a truncate"
            )
        super().__init__(events, folder, to_history_rows)
        self._keys = spec.keys
        self._order = tuple(order)
        self.history = SignalingBatchFolder(
            folder / "history", _with_batch_no(self.source, 0).schema
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> BatchCounts:
        observed_df, observation = observe_input_metrics(batch_df)
        latest_df = latest_per_key(observed_df, self._keys, self._order)
        rows_written = self.history.append(
            _with_batch_no(latest_df, batch_id), batch_id
        )
        if not rows_written:
            return BatchCounts()
        self._announce_write(batch_id)
        return BatchCounts(rows_out=rows_written, **observation.get)


class SilverStage(HistoryStage):
    """Writes ``history``, then stages each deduplicated batch and merges it into ``current``.

    Args:
        warehouse: Stores the current state. Defaults to Parquet under ``folder``.
        guard: Whether to stop late events overwriting newer state. If false, the last batch wins.
    """

    def __init__(
        self,
        events: Source,
        folder: Folder,
        spec: TableSpec,
        order: Sequence[str] = TOPIC_ORDER,
        warehouse: Warehouse | None = None,
        guard: bool = True,
    ):
        super().__init__(events, folder, spec, order)
        definition = define_silver_table(spec, tuple(order) if guard else ())
        self.current = (warehouse or ParquetWarehouse(folder)).state_table(definition)

    def seed(self, existing_df: DataFrame) -> None:
        """Initialize the current state from an existing table. No-op once the stage has run."""
        if not self.has_run():
            self.current.seed(existing_df, SEED_BATCH)

    def process(self, batch_df: DataFrame, batch_id: int) -> BatchCounts:
        counts = super().process(batch_df, batch_id)
        if not counts.rows_out:
            return counts
        return counts.with_effects(
            self.current.upsert(self.history.batch(batch_id), batch_id)
        )


class CurrentStateStage(Stage):
    """Maintains ``current`` directly from the topic, for consumers that do not need history.

    When the source adds a column, restart the stage with an updated ``spec``. The new column is
    null for existing rows until their next event.
    """

    name = "current_state"

    def __init__(self, records_df: DataFrame, folder: Folder, spec: TableSpec):
        states_df = as_state(decode_changes(records_df, spec))
        super().__init__(states_df, folder)
        self.current = KeyedTable(
            folder / "current", spec.keys, TOPIC_ORDER, states_df.schema
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> BatchCounts:
        observed_df, observation = observe_input_metrics(batch_df)
        latest_df = latest_per_key(observed_df, self.current.keys, TOPIC_ORDER)
        merge_counts = self.current.upsert(latest_df, batch_id)
        if not merge_counts.staged:
            return BatchCounts()
        self._announce_write(batch_id)
        return BatchCounts(
            rows_out=merge_counts.staged, **observation.get
        ).with_effects(merge_counts)


class TruncatingStateStage(Stage):
    """Maintains ``current`` from bronze events that include truncates and may arrive out of order.

    Incoming rows are checked against all truncates received so far. Existing rows are rechecked
    only when a batch contains a truncate, since a truncate affects the whole table.
    """

    name = "truncating_state"

    def __init__(self, events: Source, folder: Folder, spec: TableSpec):
        null_truncated_ts = F.lit(None).cast("bigint").alias("truncated_ts_ms")
        columns = [*spec.columns, *STATE_FLAGS, *TOPIC_ORDER, null_truncated_ts]
        super().__init__(events, folder, lambda df: as_state(df).select(*columns))
        self.current = KeyedTable(
            folder / "current", spec.keys, TOPIC_ORDER, self.source.schema
        )
        self._truncates = BatchFolder(
            folder / "truncates", self.source.select(*TOPIC_ORDER).schema
        )

    def seed(self, existing_df: DataFrame) -> None:
        """Initialize the current state from an existing table. No-op once the stage has run."""
        if not self.has_run():
            self.current.upsert(
                align_to_schema(existing_df, self.source.schema), SEED_BATCH
            )

    def process(self, batch_df: DataFrame, batch_id: int) -> BatchCounts:
        observed_df, observation = observe_input_metrics(batch_df)
        is_truncate = F.col("last_cdc_op") == TRUNCATE
        states_df = batch_df.where(~is_truncate)
        if self._truncates.append(
            observed_df.where(is_truncate).select(*TOPIC_ORDER), batch_id
        ):
            states_df = states_df.unionByName(
                self.current.read().where(is_truncatable())
            )
        latest_df = latest_per_key(states_df, self.current.keys, TOPIC_ORDER)
        merge_counts = self.current.upsert(
            apply_truncates(latest_df, self._truncates.read()), batch_id
        )
        if not merge_counts.staged:
            return BatchCounts()
        self._announce_write(batch_id)
        return BatchCounts(
            rows_out=merge_counts.staged, **observation.get
        ).with_effects(merge_counts)


def _with_batch_no(df: DataFrame, batch_id: int) -> DataFrame:
    if "batch_no" in df.columns:
        return df
    return df.withColumn("batch_no", F.lit(batch_id))
