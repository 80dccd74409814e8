"""Parquet-backed warehouse, for when data is too large for one database or none is available.

Parquet does not enforce length limits or NOT NULL constraints, so these tables accept every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.folders import Folder
from tributary.sinks.batches import BatchFolder
from tributary.sinks.keyed import KeyedTable, MergeCounts
from tributary.sinks.versions import VersionedFolder
from tributary.warehouse.tables import TableDefinition


class ParquetHistory:
    """A ``HistoryTable`` with a subfolder per batch."""

    def __init__(self, folder: Folder, definition: TableDefinition):
        self._definition = definition
        self._batches = BatchFolder(folder, definition.ddl)

    def append(self, rows: DataFrame, batch_id: int) -> int:
        return self._batches.append(
            _conform_with_timestamp(rows, self._definition), batch_id
        )

    def read(self) -> DataFrame:
        return self._batches.read()


class ParquetState:
    """A bucketed ``StateTable``. Only inserted or changed rows get a new audit timestamp."""

    def __init__(self, folder: Folder, definition: TableDefinition):
        self._definition = definition
        self._table = KeyedTable(
            folder, definition.key, definition.guard, definition.ddl, definition.stamp
        )

    def seed(self, existing_df: DataFrame, batch_id: int) -> None:
        if self._table.store.current() is None:
            self._table.upsert(self._definition.inherit(existing_df), batch_id)

    def upsert(self, rows: DataFrame, batch_id: int) -> MergeCounts:
        return self._table.upsert(
            _conform_with_timestamp(rows, self._definition), batch_id
        )

    def staged(self) -> DataFrame:
        return self._table.staged().drop(self._definition.stamp)

    def read(self) -> DataFrame:
        return self._table.read()


class ParquetSummary:
    """A ``SummaryTable`` with a version per load."""

    def __init__(self, folder: Folder, definition: TableDefinition):
        self._definition = definition
        self._versions = VersionedFolder(folder, definition.ddl)

    def replace(self, rows: DataFrame, batch_id: int) -> int:
        return self._versions.publish(
            _conform_with_timestamp(rows, self._definition), batch_id
        )

    def read(self) -> DataFrame:
        return self._versions.read()


class ParquetWarehouse:
    """A ``Warehouse`` with a subfolder per table."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def history_table(self, definition: TableDefinition) -> ParquetHistory:
        return ParquetHistory(self._folder / definition.name, definition)

    def state_table(self, definition: TableDefinition) -> ParquetState:
        return ParquetState(self._folder / definition.name, definition)

    def summary_table(self, definition: TableDefinition) -> ParquetSummary:
        return ParquetSummary(self._folder / definition.name, definition)


def _conform_with_timestamp(rows: DataFrame, definition: TableDefinition) -> DataFrame:
    return definition.conform(rows).withColumn(definition.stamp, F.current_timestamp())
