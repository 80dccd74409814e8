"""Serving table definitions and the warehouse interfaces that stages depend on."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.operators.state import align_to_schema
from tributary.sinks.keyed import MergeCounts
from tributary.spec import SummarySpec, TableSpec, schema_ddl

_OP_COLUMN_WIDTHS = {"cdc_op": 1, "last_cdc_op": 1}


@dataclass(frozen=True)
class TableDefinition:
    """Schema and constraints of a serving table.

    Attributes:
        columns: Spark SQL type of each input column.
        stamp: Additional audit timestamp column, set when a row is inserted or updated.
        required: NOT NULL columns, in addition to the key.
        widths: Maximum lengths of string columns, in code points.
        indexed: Columns to index for lookups.
        identity: Additional database-generated identity column for a table without a key.
        guard: Integer ordering columns; an upsert skips rows whose stored version is newer.
        exact_key: Whether trailing spaces must be significant when comparing string keys.
    """

    name: str
    columns: Mapping[str, str]
    stamp: str
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    indexed: tuple[str, ...] = ()
    identity: str | None = None
    guard: tuple[str, ...] = ()
    exact_key: bool = True

    @property
    def ddl(self) -> str:
        """The Spark DDL schema string, including the audit timestamp column."""
        return schema_ddl({**self.columns, self.stamp: "timestamp"})

    @property
    def staging(self) -> str:
        """The name of the staging table."""
        return (
            f"{self.name}_seeding"
            if self.stamp in self.columns
            else f"{self.name}_staging"
        )

    @property
    def with_given_stamps(self) -> TableDefinition:
        """A copy of this definition for loads that supply their own audit timestamps."""
        return replace(self, columns={**self.columns, self.stamp: "timestamp"})

    def limited_to(self, widths: Mapping[str, int]) -> TableDefinition:
        """Return a copy with these length limits. If any are given, op codes default to width 1."""
        limits = {**_OP_COLUMN_WIDTHS, **widths} if widths else {}
        return replace(
            self, widths={name: limits[name] for name in self.columns if name in limits}
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns in order and cast them to their declared types."""
        return rows.select(*self.columns).to(
            StructType.fromDDL(schema_ddl(self.columns))
        )

    def inherit(self, existing_df: DataFrame) -> DataFrame:
        """Align existing rows to this schema, setting missing audit timestamps to the current time."""
        schema = StructType.fromDDL(self.ddl)
        audit_ts = F.coalesce(self.stamp, F.current_timestamp())
        return (
            align_to_schema(existing_df, schema)
            .to(schema)
            .withColumn(self.stamp, audit_ts)
        )


def define_bronze_table(spec: TableSpec, has_ids: bool = False) -> TableDefinition:
    """Define the bronze table, with one row per event.

    If ``has_ids`` is true, events supply their own ``bronze_id``. Otherwise it is an identity
    column, and the broker partition and offset are stored as well.
    """
    offset_columns = {"msg_partition": "int", "msg_offset": "bigint"}
    id_columns = {"bronze_id": "bigint"} if has_ids else offset_columns
    cdc_columns = {"cdc_op": "string", "cdc_ts_ms": "bigint", "cdc_lsn": "bigint"}
    return TableDefinition(
        f"{spec.table}_bronze",
        {**id_columns, **cdc_columns, **spec.columns},
        stamp="ingested_at",
        key=("bronze_id",) if has_ids else (),
        required=(*id_columns, "cdc_op", "cdc_ts_ms", *spec.keys),
        indexed=(spec.keys[0], "cdc_ts_ms"),
        identity=None if has_ids else "bronze_id",
    )


def define_silver_table(
    spec: TableSpec, guard: tuple[str, ...] = ()
) -> TableDefinition:
    """Define the silver table, with one row per key and any ``guard`` ordering columns."""
    flag_columns = {"is_deleted": "boolean", "last_cdc_op": "string"}
    return TableDefinition(
        f"{spec.table}_silver",
        {**spec.columns, **flag_columns, **dict.fromkeys(guard, "bigint")},
        stamp="last_synced_at",
        key=spec.keys,
        guard=guard,
    )


def define_gold_table(spec: TableSpec, summary: SummarySpec) -> TableDefinition:
    """Define the gold table, with one row per group and non-nullable aggregates."""
    count_column, *measure_columns = summary.figures
    columns = {
        **{name: spec.columns[name] for name in summary.by},
        count_column: "int",
        **dict.fromkeys(measure_columns, spec.columns[summary.measure]),
    }
    return TableDefinition(
        f"{summary.name}_gold",
        columns,
        "recomputed_at",
        key=summary.by,
        required=summary.figures,
    )


class HistoryTable(Protocol):
    """An append-only table."""

    def append(self, rows: DataFrame, batch_id: int) -> object:
        """Append a batch. No-op if the batch has already been written."""

    def read(self) -> DataFrame: ...


class StateTable(Protocol):
    """A table with one row per key."""

    def seed(self, existing_df: DataFrame, batch_id: int) -> object:
        """Initialize from an existing table, preserving its audit timestamps. Idempotent."""

    def upsert(self, rows: DataFrame, batch_id: int) -> MergeCounts:
        """Stage the rows and merge them atomically. Rows must be unique by key."""

    def staged(self) -> DataFrame:
        """Return the rows staged by the latest upsert."""

    def read(self) -> DataFrame: ...


class SummaryTable(Protocol):
    """A table that is fully overwritten on each load."""

    def replace(self, rows: DataFrame, batch_id: int) -> object:
        """Atomically overwrite the table with ``rows``."""

    def read(self) -> DataFrame: ...


class Warehouse(Protocol):
    """Opens serving tables, creating those that do not exist."""

    def history_table(self, definition: TableDefinition) -> HistoryTable: ...

    def state_table(self, definition: TableDefinition) -> StateTable: ...

    def summary_table(self, definition: TableDefinition) -> SummaryTable: ...
