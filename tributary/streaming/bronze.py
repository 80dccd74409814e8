"""Bronze layer: an append-only history of all typed change events from a topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.folders import Folder
from tributary.metrics import observe_metrics
from tributary.operators.decode import (
    POSITION_COLUMNS,
    ImageRule,
    get_accepted_events,
    event_id,
    is_accepted,
    get_rejected_records,
    wrap_bare_payloads,
    classify_records,
)
from tributary.operators.envelope import parse_valid_events
from tributary.operators.offsets import pending_records
from tributary.sinks.batches import (
    BatchFolder,
    SignalingBatchFolder,
    IndexedBatchFolder,
)
from tributary.sources.topic import OFFSET_LOG_SCHEMA, RECORD_SCHEMA
from tributary.spec import TableSpec
from tributary.streaming.progress import BatchCounts
from tributary.streaming.stage import Stage
from tributary.warehouse.tables import Warehouse, define_bronze_table


class BronzeStage(Stage):
    """Decodes records into ``events``, drops tombstones and sends invalid ones to ``quarantine``.

    Each batch is read and parsed once, with no shuffle or caching: a single write partitions it
    by validity, and the valid files are moved into the history with a rename. Those files retain
    an always-null ``_rejection`` column that is not part of the history schema.

    Args:
        warehouse: If set, events are also appended to its bronze ``table``.
        image: How to derive a row from the before and after images; see ``decode_changes``.
    """

    name = "bronze"
    interval_seconds = 10

    def __init__(
        self,
        raw_df: DataFrame,
        folder: Folder,
        spec: TableSpec,
        warehouse: Warehouse | None = None,
        image: ImageRule = "coalesce",
    ):
        self._spec = spec
        self.redriven = BatchFolder(folder / "redriven", RECORD_SCHEMA)
        raw_df = raw_df.unionByName(self.redriven.stream(), allowMissingColumns=True)
        # In a streaming query this is the micro-batch timestamp, which is preserved on replay.
        ingested_at = F.current_timestamp().alias("ingested_at")
        parsed_df = classify_records(
            raw_df, spec, image, [ingested_at, *self._extra_columns()]
        )
        super().__init__(parsed_df, folder)
        self.events = self._open_history(
            folder / "events", get_accepted_events(parsed_df).schema
        )
        self.quarantine = BatchFolder(
            folder / "quarantine", get_rejected_records(parsed_df).schema
        )
        self.table = (
            warehouse.history_table(define_bronze_table(spec)) if warehouse else None
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> BatchCounts:
        observed_df, metrics = observe_metrics(
            batch_df.withColumn("_is_sound", is_accepted()),
            total=F.count("*"),
            sound=F.count_if("_is_sound"),
            newest=F.max(F.when(F.col("_is_sound"), F.col("cdc_ts_ms"))),
        )
        with self.events.pending() as staging_dir:
            observed_df.write.parquet(staging_dir.path, partitionBy="_is_sound")
            total = metrics.get["total"]
            valid = metrics.get["sound"]
            if valid < total:
                invalid_df = (staging_dir / "_is_sound=false").read(batch_df.schema)
                self.quarantine.append(get_rejected_records(invalid_df), batch_id)
            written = (
                self._land(staging_dir / "_is_sound=true", valid, batch_id)
                if valid
                else 0
            )
        if written:
            self._announce_write(batch_id)
            if self.table:
                self.table.append(self.events.batch(batch_id), batch_id)
        return BatchCounts(
            total, written, total - valid, newest_event_ms=metrics.get["newest"]
        )

    def redrive(self) -> int:
        """Requeue quarantined events that are only missing their envelope, and return the count.

        The stage processes them once, like new records. Each call scans only the records
        quarantined since the last call that requeued any.
        """
        last_redriven_id = max(self.redriven.ids(), default=-1)
        batch_ids = [
            batch_id
            for batch_id in self.quarantine.ids()
            if batch_id > last_redriven_id
        ]
        if not batch_ids:
            return 0
        wrapped_df = wrap_bare_payloads(self.quarantine.batches(batch_ids))
        valid_df = parse_valid_events(wrapped_df, self._spec).select(
            *wrapped_df.columns
        )
        return self.redriven.append(valid_df, batch_ids[-1])

    def _open_history(self, folder: Folder, schema: StructType) -> BatchFolder:
        return SignalingBatchFolder(folder, schema)

    def _extra_columns(self) -> list[Column]:
        return []

    def _land(self, staging_dir: Folder, row_count: int, batch_id: int) -> int:
        """Append a batch's valid events to the history and return the number appended."""
        self.events.adopt(staging_dir, batch_id)
        return row_count


class DedupBronzeStage(BronzeStage):
    """Assigns each record an ``event_id`` and drops duplicates, however late they arrive.

    Records are deduplicated against the history itself, so there is no watermark limiting
    lateness and no state store that could outgrow the executors.
    """

    def _open_history(self, folder: Folder, schema: StructType) -> BatchFolder:
        return IndexedBatchFolder(folder, schema, "msg_ts_ms")

    def _extra_columns(self) -> list[Column]:
        return [
            event_id().alias("event_id"),
            F.unix_millis("msg_ts").alias("msg_ts_ms"),
        ]

    def _land(self, staging_dir: Folder, row_count: int, batch_id: int) -> int:
        new_df = self.events.unseen(
            staging_dir.read(self.events.schema), POSITION_COLUMNS, batch_id
        )
        return self.events.append(new_df, batch_id)


class ResumedBronzeStage(BronzeStage):
    """Resumes from a previous consumer using only its offset log, and extends that log.

    Each partition starts at its last committed offset, or at its earliest record if that offset
    is missing or has expired. Its next offset is one past the last record ingested or quarantined.
    """

    def __init__(
        self,
        raw_df: DataFrame,
        folder: Folder,
        spec: TableSpec,
        offset_log_df: DataFrame,
        warehouse: Warehouse | None = None,
    ):
        self._inherited = offset_log_df.where("is_committed")
        super().__init__(
            pending_records(raw_df, self._inherited), folder, spec, warehouse
        )
        self._positions = BatchFolder(folder / "positions", OFFSET_LOG_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> BatchCounts:
        counts = super().process(batch_df, batch_id)
        if counts.rows_in:
            self._positions.append(self._positions_after(batch_id), batch_id)
        return counts

    def offset_log(self) -> DataFrame:
        """Return the inherited and new offsets, from which another consumer can resume."""
        return self._inherited.unionByName(self._positions.read())

    def _positions_after(self, batch_id: int) -> DataFrame:
        ingested_df = self.events.batch(batch_id).select(*POSITION_COLUMNS)
        metadata = {
            "batch_no": batch_id,
            "topic": self._spec.topic,
            "is_committed": True,
        }
        return (
            ingested_df.unionByName(
                self.quarantine.batch(batch_id).select(*POSITION_COLUMNS)
            )
            .groupBy("msg_partition")
            .agg((F.max("msg_offset") + 1).alias("next_offset"))
            .withColumns({name: F.lit(value) for name, value in metadata.items()})
        )
