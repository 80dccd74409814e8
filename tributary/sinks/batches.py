"""Append-only sinks that write each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.folders import Folder, ManagedFolder
from tributary.operators.keys import anti_join
from tributary.sources.feeds import Feed, Signal
from tributary.sources.files import stream_files

# An index slice spans 2**26 values: about 19 hours in milliseconds, or 64 MiB of transaction log.
_SLICE_BITS = 26

# A batch spanning more slices than this, such as a backfill, is indexed as matching any value.
_MAX_SLICES = 16
_ANY_SLICE, _NULL_SLICE = "any", "null"


class BatchFolder:
    """Parquet history with one ``batch_id=N`` subfolder per micro-batch.

    Each batch is written to a hidden staging folder and committed by an atomic rename. Batch
    readers and downstream streams never see a partial batch, and replays are idempotent.
    """

    def __init__(self, folder: Folder, schema: StructType | str):
        self.folder = folder.create()
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> int:
        """Append a batch unless it is empty or already committed, and return its row count."""
        with self.pending() as staging_dir:
            row_count = staging_dir.write(df)
            if row_count:
                self.adopt(staging_dir, batch_id)
        return row_count

    def pending(self) -> ManagedFolder:
        """Return a staging folder that is hidden from readers."""
        return ManagedFolder(self.folder, "_pending")

    def adopt(self, staging_dir: Folder, batch_id: int) -> None:
        """Commit staged files as a batch, unless an earlier attempt already committed it."""
        if not self._place(batch_id).exists():
            staging_dir.move_to(self._place(batch_id))

    def batch(self, batch_id: int) -> DataFrame:
        """Read one batch, returning an empty DataFrame if it had no rows."""
        return self.batches([batch_id])

    def batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches without listing the other batch folders."""
        paths = [
            batch_dir.path
            for batch_dir in map(self._place, batch_ids)
            if batch_dir.exists()
        ]
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def ids(self) -> list[int]:
        """Return all batch IDs in ascending order."""
        return sorted(
            int(batch.name.partition("=")[2]) for batch in self.folder.children()
        )

    def read(self) -> DataFrame:
        """Read all batches."""
        return self.folder.read(self.schema)

    def read_with_ids(self) -> DataFrame:
        """Read all batches, including the ``batch_id`` column."""
        df = self.folder.spark.read.schema(self.schema).parquet(self.folder.path)
        return df if "batch_id" in df.columns else df.withColumn("batch_id", F.lit(0))

    def stream(self) -> DataFrame:
        """Stream the folder, listing its files on every trigger. The folder may start out empty."""
        return stream_files(self.folder, self.schema)

    def _place(self, batch_id: int) -> Folder:
        return self.folder / f"batch_id={batch_id}"


class SignalingBatchFolder(BatchFolder):
    """A batch folder that signals commits so consumers never list it. Batch IDs start at 0."""

    def __init__(self, folder: Folder, schema: StructType | str):
        super().__init__(folder, schema)
        self._signal = Signal(folder / "_latest")

    def adopt(self, staging_dir: Folder, batch_id: int) -> None:
        super().adopt(staging_dir, batch_id)
        self._signal.announce(batch_id)

    def feed(self, consumer_dir: Folder) -> Feed:
        """Return a feed in which each micro-batch reads all batches committed since the last one.

        Args:
            consumer_dir: The consuming stage's folder, which stores each micro-batch's end offset.
        """
        offsets_dir = consumer_dir / "feed"

        def load_batch(batch_id: int) -> DataFrame:
            if not (offsets_dir / str(batch_id)).exists():
                offsets_dir.put_text(str(batch_id), str(self._signal.latest()))
            start_id = (
                int(offsets_dir.get_text(str(batch_id - 1))) + 1 if batch_id else 0
            )
            return self.batches(
                range(start_id, int(offsets_dir.get_text(str(batch_id))) + 1)
            )

        return Feed(self.schema, self._signal, load_batch)


class IndexedBatchFolder(BatchFolder):
    """A batch folder with a data-skipping index on value ranges (slices) of an integer column.

    A lookup lists and reads only the batches in the requested slices, so its cost does not grow
    with the history. The column should increase over time.
    """

    def __init__(self, folder: Folder, schema: StructType | str, index_column: str):
        super().__init__(folder, schema)
        self._column = index_column
        self._index = folder / "_slices"

    def append(self, df: DataFrame, batch_id: int) -> int:
        row_count = super().append(df.sortWithinPartitions(self._column), batch_id)
        ranges = self._ranges(self.batch(batch_id))
        for name in [_ANY_SLICE] if ranges is None else [row.slice for row in ranges]:
            (self._index / name / str(batch_id)).create()
        return row_count

    def unseen(self, df: DataFrame, keys: Sequence[str], batch_id: int) -> DataFrame:
        """Return the distinct rows whose key does not appear in an earlier batch.

        Duplicates must have the same value in the index column.
        """
        if not batch_id:
            return df.distinct()
        return anti_join(df.distinct(), self._near(df, batch_id), keys)

    def since(self, min_value: int, batch_id: int) -> DataFrame:
        """Return rows from earlier batches whose index column is at least ``min_value``."""
        slices = {
            name for name in self._slices() if name not in (_ANY_SLICE, _NULL_SLICE)
        }
        matching_slices = [
            name for name in slices if int(name) >= min_value >> _SLICE_BITS
        ]
        return self._holding(matching_slices, batch_id).where(
            F.col(self._column) >= min_value
        )

    def _near(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return rows from earlier batches that could match ``df`` on the index column.

        Ranges are per slice, so a late row adds only its own slice to the scan, not all later ones.
        """
        ranges = self._ranges(df)
        if ranges is None:
            return self._holding(self._slices(), batch_id)
        value = F.col(self._column)
        in_range = F.lit(False)
        for _, low, high in ranges:
            in_range |= value.isNull() if low is None else value.between(low, high)
        return self._holding([row.slice for row in ranges], batch_id).where(in_range)

    def _holding(self, slices: Iterable[str], before_batch_id: int) -> DataFrame:
        listings = ((self._index / name).children() for name in {*slices, _ANY_SLICE})
        batch_ids = {int(entry.name) for listing in listings for entry in listing}
        return self.batches(
            batch_id for batch_id in batch_ids if batch_id < before_batch_id
        )

    def _slices(self) -> list[str]:
        return [entry.name for entry in self._index.children()]

    def _ranges(self, df: DataFrame) -> list[Row] | None:
        """Return the min and max per ``slice``, or None if there are more than ``_MAX_SLICES``."""
        slice_id = F.shiftright(self._column, _SLICE_BITS).cast("string")
        by_slice = df.groupBy(F.coalesce(slice_id, F.lit(_NULL_SLICE)).alias("slice"))
        ranges = by_slice.agg(F.min(self._column), F.max(self._column)).take(
            _MAX_SLICES + 1
        )
        return ranges if len(ranges) <= _MAX_SLICES else None
