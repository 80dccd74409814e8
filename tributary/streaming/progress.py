"""A progress log with one row of metrics for each micro-batch a stage completes."""

from __future__ import annotations

import json
import logging
import time
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tributary.folders import Folder
from tributary.metrics import observe_metrics
from tributary.sinks.keyed import MergeCounts

_LOG = logging.getLogger(__name__)

_ENTRY_SCHEMA = (
    "stage string, batch_id bigint, rows_in bigint, rows_out bigint, rows_rejected bigint, "
    "rows_inserted bigint, rows_updated bigint, live_rows bigint, newest_event_ms bigint, "
    "finished_ms bigint, duration_ms bigint"
)


@dataclass(frozen=True)
class BatchCounts:
    """Metrics for one micro-batch. The defaults represent an empty, skipped batch."""

    rows_in: int = 0
    rows_out: int = 0
    rows_rejected: int = 0
    live_rows: int | None = None
    newest_event_ms: int | None = None
    rows_inserted: int | None = None
    rows_updated: int | None = None

    def with_effects(self, merge_counts: MergeCounts) -> BatchCounts:
        """Return a copy with the inserted and updated row counts from the batch's merge."""
        return replace(
            self, rows_inserted=merge_counts.inserted, rows_updated=merge_counts.updated
        )


def observe_input_metrics(batch_df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the batch and an observation that collects the input metrics for ``BatchCounts``."""
    return observe_metrics(
        batch_df, rows_in=F.count("*"), newest_event_ms=F.max("cdc_ts_ms")
    )


class ProgressLog:
    """Stores one small JSON file per batch, so logging progress does not trigger a Spark job."""

    def __init__(self, folder: Folder, stage: str):
        self._folder = folder
        self._stage = stage

    def record(self, batch_id: int, counts: BatchCounts, seconds: float) -> None:
        """Log a completed batch. A replay does not overwrite the original entry."""
        _LOG.info("%s batch %d took %.1f s: %s", self._stage, batch_id, seconds, counts)
        filename = _entry_name(batch_id)
        if not (self._folder / filename).exists():
            entry = {
                "stage": self._stage,
                "batch_id": batch_id,
                **asdict(counts),
                "finished_ms": time.time_ns() // 1_000_000,
                "duration_ms": int(1000 * seconds),
            }
            self._folder.put_text(filename, json.dumps(entry))

    def has_entries(self) -> bool:
        """Return whether the stage has completed at least one batch."""
        return (self._folder / _entry_name(0)).exists()

    def count(self) -> int:
        """Return the number of completed batches."""
        return len(self._folder.children())

    def read(self) -> DataFrame:
        """Read the log with derived metrics.

        ``delay_ms`` is the latency from the capture of a batch's latest event to batch completion.
        """
        log_df = self._folder.spark.read.schema(_ENTRY_SCHEMA).json(
            self._folder.create().path
        )
        derived_cols = {
            "is_skipped": F.col("rows_in") == 0,
            "rows_per_second": F.try_divide(1000.0 * F.col("rows_in"), "duration_ms"),
            "delay_ms": F.col("finished_ms") - F.col("newest_event_ms"),
            "finished_at": F.timestamp_millis("finished_ms"),
        }
        return log_df.withColumns(derived_cols).drop("newest_event_ms", "finished_ms")


def _entry_name(batch_id: int) -> str:
    return f"{batch_id:012d}.json"
