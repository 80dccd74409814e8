"""Replay a stored table in its originally recorded micro-batches."""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.folders import Folder, read_parquet_files
from tributary.sources.feeds import Feed, Signal
from tributary.sources.tables import SCHEMAS, stream_table


class BatchReplay(Feed):
    """Replays a table as one micro-batch per ``batch_no``, in ascending order, without copying it.

    On each run, a file stream discovers the files added since the previous run and writes a
    manifest mapping batches to files, so each micro-batch reads only its own files. Late rows
    for a ``batch_no`` indexed by an earlier run form an additional micro-batch with that number.

    Attributes:
        numbers: The recorded ``batch_no`` of each micro-batch, including those from earlier runs.
    """

    def __init__(self, data_dir: str, table: str, folder: Folder):
        super().__init__(SCHEMAS[table], Signal(folder / "next"), self._load)
        self._deliveries = folder / "deliveries"
        source_df = stream_table(
            folder.spark, data_dir, table, folder, file_column="file"
        )
        writer = source_df.select("batch_no", "file").writeStream.foreachBatch(
            self._note
        )
        writer = writer.trigger(availableNow=True)
        writer.start(checkpointLocation=(folder / "checkpoint").path).awaitTermination()
        manifests = (
            self._deliveries.get_text(file.name) for file in self._deliveries.children()
        )
        self._batches = [
            batch for manifest in manifests for batch in json.loads(manifest)
        ]
        self.numbers = [batch_no for batch_no, _ in self._batches]

    def recorded_number(self, batch_id: Column) -> Column:
        """Map a micro-batch ID to its recorded ``batch_no``."""
        return F.get(F.lit(self.numbers).cast("array<int>"), batch_id)

    def release(self, batch_id: int) -> None:
        """Trigger the given micro-batch if it exists and has not been triggered yet."""
        if self.signal.latest() < batch_id < len(self._batches):
            self.signal.announce(batch_id)

    def _note(self, files_df: DataFrame, manifest_id: int) -> None:
        filename = f"{manifest_id:012d}.json"
        if not (self._deliveries / filename).exists():
            manifest_df = (
                files_df.distinct().groupBy("batch_no").agg(F.collect_list("file"))
            )
            self._deliveries.put_text(
                filename, json.dumps(sorted(manifest_df.collect()))
            )

    def _load(self, batch_id: int) -> DataFrame:
        batch_no, files = self._batches[batch_id]
        df = read_parquet_files(self._deliveries.spark, files, self.schema)
        return df.where(F.col("batch_no") == batch_no)


def split_by_batch(df: DataFrame, temp_dir: Folder) -> Iterator[tuple[int, DataFrame]]:
    """Yield each ``batch_no`` and its rows in ascending order, for non-streaming jobs."""
    df.withColumn("batch", F.col("batch_no")).write.parquet(
        temp_dir.path, partitionBy="batch"
    )
    partitions = {
        int(child.name.removeprefix("batch=")): child for child in temp_dir.children()
    }
    for batch_no in sorted(partitions):
        yield batch_no, partitions[batch_no].read(df.schema)
