"""Base class for streaming stages, with checkpointing, progress logging and three run modes."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tributary.folders import Folder, create_empty_df, scratch_space
from tributary.sources.feeds import Feed
from tributary.sources.replay import BatchReplay
from tributary.streaming.progress import BatchCounts, ProgressLog

# Batch ID for a table's initial load, which precedes Spark's first micro-batch.
SEED_BATCH = -1

Source = DataFrame | Feed


class Stage(ABC):
    """A streaming query that writes its micro-batches to tables under ``folder``.

    After a crash, Spark retries the uncommitted batch with the same ID, so ``process`` must be
    idempotent.

    Args:
        source: A streaming DataFrame or a ``Feed``.
        transform: Applied to the source rows before they are passed to ``process``.

    Attributes:
        listeners: Callbacks invoked with the batch ID after the batch's main files are written,
            but before its remaining writes and commit. An exception in a listener fails the batch.
    """

    name: str
    interval_seconds = 10
    output_mode = "append"

    def __init__(
        self,
        source: Source,
        folder: Folder,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._feed = source if isinstance(source, Feed) else None
        self._shape = transform
        self.source = transform(
            create_empty_df(folder.spark, source.schema) if self._feed else source
        )
        self.folder = folder
        self.progress = ProgressLog(folder / "progress", self.name)
        self.listeners: list[Callable[[int], None]] = []
        self._checkpoint = folder / "checkpoint"

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> BatchCounts:
        """Write one micro-batch. An empty batch writes nothing."""

    def has_run(self) -> bool:
        """Return whether the stage has a checkpoint to resume from."""
        return self._checkpoint.exists()

    def start(self, interval_seconds: float | None = None) -> StreamingQuery:
        """Process new input at each trigger interval until the returned query is stopped."""
        seconds = (
            self.interval_seconds if interval_seconds is None else interval_seconds
        )
        return self._start(
            self._run_batch, processingTime=f"{int(1000 * seconds)} milliseconds"
        )

    def drain(self) -> list[int]:
        """Process all input that has arrived since the last run and return the batch IDs."""
        batch_ids = []

        def run_and_record_id(batch_df: DataFrame, batch_id: int) -> None:
            self._run_batch(batch_df, batch_id)
            batch_ids.append(batch_id)

        query = self._start(run_and_record_id, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return batch_ids

    def replay(self, batch_replay: BatchReplay) -> None:
        """Process the remaining batches from this stage's replay source, then stop."""

        def run_and_release_next(batch_df: DataFrame, batch_id: int) -> None:
            self._run_batch(batch_df, batch_id)
            batch_replay.release(batch_id + 1)

        batch_replay.release(self.progress.count())
        query = self._start(run_and_release_next, processingTime="0 seconds")
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def _announce_write(self, batch_id: int) -> None:
        for listener in self.listeners:
            listener(batch_id)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        if self._feed:
            batch_df = self._shape(self._feed.load(batch_id))
        with scratch_space(self.folder.spark):
            counts = self.process(batch_df, batch_id)
        self.progress.record(batch_id, counts, time.monotonic() - start_time)

    def _start(
        self, batch_handler: Callable[[DataFrame, int], None], **trigger
    ) -> StreamingQuery:
        if self.progress.has_entries() and not self.has_run():
            raise RuntimeError(
                f"{self._checkpoint.path} is missing, so new batches would be taken for replays "
                "of the stored ones; restore it or start in a new folder"
            )
        stream_df = self._feed.signal.stream() if self._feed else self.source
        writer = stream_df.writeStream.foreachBatch(batch_handler).outputMode(
            self.output_mode
        )
        return writer.trigger(**trigger).start(checkpointLocation=self._checkpoint.path)
