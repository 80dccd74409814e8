"""Generate CDC records from exports or event history, without access to the transaction log.

A *changes* DataFrame has the structs ``key``, ``before`` and ``after``, and the columns ``cdc_op``,
``cdc_ts_ms`` and ``cdc_lsn``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.keys import align_by_key
from tributary.spec import TableSpec

_KEEP_NULLS = {"ignoreNullFields": "false"}


def snapshot_reads(
    export_df: DataFrame, spec: TableSpec, snapshot_ts_ms: int
) -> DataFrame:
    """Convert each row of an export to a snapshot read event."""
    return events_to_changes(
        _with_cdc_metadata(export_df, F.lit("r"), snapshot_ts_ms), spec
    )


def diff_exports(
    old_df: DataFrame, new_df: DataFrame, spec: TableSpec, ts_ms: int
) -> DataFrame:
    """Compute the inserts, updates and deletes between two exports."""
    joined_df = align_by_key(
        spec.keys, before=(old_df, spec.columns), after=(new_df, spec.columns)
    )
    op = F.when(F.isnull("before"), "c").when(F.isnull("after"), "d").otherwise("u")
    return _with_cdc_metadata(joined_df.where("NOT before <=> after"), op, ts_ms)


def events_to_changes(events_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert typed events to changes; the row becomes ``before`` for deletes, else ``after``."""
    row = F.struct(*spec.columns)
    is_delete = F.col("cdc_op").eqNullSafe("d")
    return events_df.select(
        *(name for name in events_df.columns if name not in spec.columns),
        F.struct(*spec.keys).alias("key"),
        F.when(is_delete, row).alias("before"),
        F.when(~is_delete, row).alias("after"),
    )


def records_per_change() -> Column:
    """Return the record count per change: two for a delete and its tombstone, otherwise one."""
    return F.when(F.col("cdc_op") == "d", 2).otherwise(1)


def encode_changes(changes_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``topic``, ``msg_key`` and ``msg_value`` strings, and encode both images in wire format.

    Each change has ``record_no`` 0. A tombstone has ``record_no`` 1, and its value, operation and
    images are null.
    """
    is_event = F.col("record_no") == 0
    images = {
        image: F.when(
            is_event & F.isnotnull(image), _encode_columns(spec, image, spec.columns)
        )
        for image in ("before", "after")
    }
    message_columns = {
        "topic": F.lit(spec.topic),
        "msg_key": F.to_json(_encode_columns(spec, "key", spec.keys), _KEEP_NULLS),
        "msg_value": F.when(is_event, F.to_json(_build_envelope(spec), _KEEP_NULLS)),
    }
    return (
        changes_df.withColumn(
            "record_no", F.explode(F.sequence(F.lit(0), records_per_change() - 1))
        )
        .withColumns({"cdc_op": F.when(is_event, F.col("cdc_op")), **images})
        .withColumns(message_columns)
    )


def _with_cdc_metadata(df: DataFrame, op: Column, ts_ms: int) -> DataFrame:
    event_ts = F.lit(ts_ms).cast("bigint")
    null_lsn = F.lit(None).cast("bigint")
    return df.withColumns({"cdc_op": op, "cdc_ts_ms": event_ts, "cdc_lsn": null_lsn})


def _encode_columns(spec: TableSpec, parent: str, names: Iterable[str]) -> Column:
    return _named_struct(
        **{name: spec.codec(name).encode(F.col(f"{parent}.{name}")) for name in names}
    )


def _build_envelope(spec: TableSpec) -> Column:
    before, after, op, event_ts = map(F.col, ("before", "after", "cdc_op", "cdc_ts_ms"))
    source = _named_struct(
        name=F.lit(spec.server),
        ts_ms=event_ts,
        snapshot=(op == "r").cast("string"),
        schema=F.lit(spec.schema),
        table=F.lit(spec.table),
        lsn=F.col("cdc_lsn"),
    )
    payload = _named_struct(
        before=before, after=after, source=source, op=op, ts_ms=event_ts
    )
    schema = _named_struct(type=F.lit("struct"), name=F.lit(f"{spec.topic}.Envelope"))
    return _named_struct(schema=schema, payload=payload)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
