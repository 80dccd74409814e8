"""Specifications for a CDC source table and its aggregate summary.

All decoders, merges and stages are generated from these two specs, so replicating another table
requires only a new spec rather than a new job.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from tributary.functions.wire import Codec, DecimalCodec, get_codec

# Metadata columns that the pipeline layers add to the source columns.
RESERVED_COLUMNS = frozenset(
    "msg_partition msg_offset msg_ts_ms event_id bronze_id batch_no cdc_op cdc_ts_ms cdc_lsn "
    "batch_id is_deleted last_cdc_op ingested_at last_synced_at".split()
)
_COLUMN_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


def schema_ddl(columns: Mapping[str, str]) -> str:
    """Build a Spark DDL schema string from column names and types."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A source table whose CDC events arrive on a topic, by default ``server.schema.table``.

    Attributes:
        keys: The primary key columns.
        columns: Spark SQL type of every column, including keys, in table order.
        check_both_images: Whether an undecodable decimal in either the before or after image
            invalidates an event. If false, only the value selected for the event must decode.
        topic_name: Overrides the default topic name.
        accepts_truncates: Whether truncate events are valid. Only ``TruncatingStateStage``
            applies them; they must be quarantined for all other consumers.
    """

    server: str
    schema: str
    table: str
    keys: tuple[str, ...]
    columns: Mapping[str, str]
    check_both_images: bool = True
    topic_name: str | None = None
    accepts_truncates: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "keys", tuple(self.keys))
        if not self.keys or not set(self.keys) <= set(self.columns):
            raise ValueError(
                f"the keys of {self.table} must be one or more of its columns"
            )
        for name, sql_type in self.columns.items():
            if not _COLUMN_NAME.fullmatch(name) or name.lower() in RESERVED_COLUMNS:
                raise ValueError(
                    f"{name!r} cannot be used as a column name of {self.table}"
                )
            get_codec(sql_type)

    @property
    def topic(self) -> str:
        return self.topic_name or f"{self.server}.{self.schema}.{self.table}"

    @property
    def attributes(self) -> tuple[str, ...]:
        """The non-key columns."""
        return tuple(name for name in self.columns if name not in self.keys)

    @property
    def amounts(self) -> tuple[str, ...]:
        """The decimal columns, the only ones whose serialized values can fail to decode."""
        return tuple(
            name for name in self.columns if isinstance(self.codec(name), DecimalCodec)
        )

    @property
    def ddl(self) -> str:
        """The table schema as a Spark DDL string."""
        return schema_ddl(self.columns)

    def codec(self, name: str) -> Codec | DecimalCodec:
        """Return the codec for a column's serialized values in a row image."""
        return get_codec(self.columns[name])

    def with_columns(self, **new_columns: str) -> TableSpec:
        """Return a copy of the spec extended with columns added to the source table."""
        return replace(self, columns={**self.columns, **new_columns})

    def narrowed(self, attributes: Iterable[str] = ()) -> TableSpec:
        """Return a copy of the spec pruned to the given attributes, so the parser skips the rest.

        Key and decimal columns are always retained because event validation depends on them.
        """
        required = {*self.keys, *self.amounts, *attributes}
        return replace(
            self, columns={n: t for n, t in self.columns.items() if n in required}
        )


@dataclass(frozen=True)
class SummarySpec:
    """A grouped aggregation: a count, plus the average, minimum and maximum of a decimal column.

    Attributes:
        by: The grouping columns; nulls form their own group.
        counted: The column whose non-null values are counted.
        measure: The decimal column to aggregate.
        count_name: The name of the output count column.
    """

    name: str
    by: tuple[str, ...]
    counted: str
    measure: str
    count_name: str = "headcount"

    def __post_init__(self) -> None:
        object.__setattr__(self, "by", tuple(self.by))
        if not self.by:
            raise ValueError(f"the summary {self.name} needs a grouping column")

    @property
    def inputs(self) -> tuple[str, ...]:
        """The input columns of the summary."""
        return tuple(dict.fromkeys((*self.by, self.counted, self.measure)))

    @property
    def figures(self) -> tuple[str, ...]:
        """The names of the count, average, minimum and maximum columns."""
        return (self.count_name, *map(self.name_of, ("avg", "min", "max")))

    @property
    def columns(self) -> tuple[str, ...]:
        """The output columns of the summary."""
        return (*self.by, *self.figures)

    def name_of(self, aggregate: str) -> str:
        """Return the column name for an aggregate of the measure, such as ``avg_salary``."""
        return f"{aggregate}_{self.measure}"
