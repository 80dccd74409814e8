"""Sources that load their own micro-batch data and rely on Spark only for triggering."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tributary.folders import Folder, ManagedFolder, create_empty_df

# Retain several files so a listing concurrent with a write still finds a recent sequence number.
_RETAINED_SIGNAL_FILES = 3


class Signal:
    """A folder of small marker files, each named after a sequence number a writer has reached."""

    def __init__(self, folder: Folder):
        self.folder = folder.create()
        self._announced: deque[ManagedFolder] = deque()

    def announce(self, seq_no: int) -> None:
        """Write a marker file to trigger downstream streams, and prune this run's old markers."""
        self._announced.append(ManagedFolder(self.folder, str(seq_no)))
        self.folder.put_text(self._announced[-1].name, str(seq_no))
        if len(self._announced) > _RETAINED_SIGNAL_FILES:
            self._announced.popleft().remove()

    def latest(self) -> int:
        """Return the highest sequence number written, or -1 if there is none."""
        seq_nos = (int(file.name.rpartition("-")[0]) for file in self.folder.children())
        return max(seq_nos, default=-1)

    def stream(self) -> DataFrame:
        """Return a stream that produces a micro-batch whenever new marker files appear."""
        reader = self.folder.spark.readStream.option("ignoreMissingFiles", True)
        return reader.text(self.folder.path)


@dataclass
class Feed:
    """A source for a stage whose streaming query monitors only a ``signal``.

    Attributes:
        load: Returns the rows for a micro-batch ID. Must return the same rows on replay.
    """

    schema: StructType | str
    signal: Signal
    load: Callable[[int], DataFrame]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Feed:
        """Return a new feed that applies ``func`` to each micro-batch."""
        schema = func(create_empty_df(self.signal.folder.spark, self.schema)).schema
        return Feed(schema, self.signal, lambda batch_id: func(self.load(batch_id)))
