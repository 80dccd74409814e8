"""Decode broker records into typed change events and separate invalid records for quarantine."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.envelope import (
    drop_tombstones,
    coalesce_images,
    filter_by_topic,
    parse_change_events,
    parse_valid_events,
)
from tributary.spec import TableSpec

ImageRule = Literal["coalesce", "op"]

POSITION_COLUMNS = ("msg_partition", "msg_offset")
EVENT_COLUMNS = (*POSITION_COLUMNS, "cdc_op", "cdc_ts_ms", "cdc_lsn")
QUARANTINE_COLUMNS = (
    "topic",
    *POSITION_COLUMNS,
    "msg_key",
    "msg_value",
    "msg_ts",
    "reason",
)


def decode_changes(
    records_df: DataFrame,
    spec: TableSpec,
    image: ImageRule = "coalesce",
    validate: bool = True,
) -> DataFrame:
    """Decode records on the table's topic into position, CDC metadata and typed table columns.

    Args:
        image: With 'coalesce' each column falls back to the before image where the after image
            has null, so an update to null keeps the old value. With 'op' all attributes come from
            one image: before for a delete, otherwise after.
        validate: If false, invalid records are kept, with null for fields that cannot be decoded.
    """
    parsed_df = parse_change_events(
        drop_tombstones(filter_by_topic(records_df, spec)), spec
    )
    if validate:
        parsed_df = parsed_df.where("reason IS NULL")
    return parsed_df.select(*EVENT_COLUMNS, *_decode_row_columns(spec, image))


def classify_records(
    records_df: DataFrame,
    spec: TableSpec,
    image: ImageRule = "coalesce",
    extra: Iterable[Column] = (),
) -> DataFrame:
    """Decode records in one pass for both ``get_accepted_events`` and ``get_rejected_records``.

    Only rejected records keep their raw bytes.

    Args:
        extra: Additional column expressions over the record to include in the accepted events.
    """
    rejection = F.when(F.isnotnull("reason"), F.struct(*QUARANTINE_COLUMNS))
    return parse_change_events(
        drop_tombstones(filter_by_topic(records_df, spec)), spec
    ).select(
        *EVENT_COLUMNS,
        *_decode_row_columns(spec, image),
        *extra,
        rejection.alias("_rejection"),
    )


def is_accepted() -> Column:
    """Return whether a row from ``classify_records`` is a valid event."""
    return F.isnull("_rejection")


def get_accepted_events(classified_df: DataFrame) -> DataFrame:
    """Return the events that passed validation."""
    return classified_df.where(is_accepted()).drop("_rejection")


def get_rejected_records(classified_df: DataFrame) -> DataFrame:
    """Return the invalid records with their position, raw bytes and rejection reason."""
    return classified_df.where(~is_accepted()).select("_rejection.*")


def wrap_bare_payloads(quarantined_df: DataFrame) -> DataFrame:
    """Select records rejected as ``no_payload`` and wrap each value as an envelope's payload.

    A connector whose converter has schemas disabled sends the payload without an envelope.
    """
    wrapped = F.concat(F.lit(b'{"payload":'), "msg_value", F.lit(b"}"))
    bare_df = quarantined_df.where("reason = 'no_payload'").drop("reason")
    return bare_df.withColumn("msg_value", wrapped)


def decode_images(
    records_df: DataFrame, spec: TableSpec, source: Iterable[str] = ()
) -> DataFrame:
    """Return valid events with their key and separately decoded ``before`` and ``after`` images.

    A missing image is null in all fields; ``has_before`` and ``has_after`` distinguish it from one
    that is present but empty.
    """

    def decode_image(image: str) -> Column:
        fields = (
            _decode_column(spec, name, F.col(f"{image}.{name}"))
            for name in spec.columns
        )
        return F.struct(*fields).alias(image)

    return parse_valid_events(records_df, spec, source).select(
        *EVENT_COLUMNS,
        "source",
        *(_decode_column(spec, name, coalesce_images(name)) for name in spec.keys),
        F.isnotnull("before").alias("has_before"),
        F.isnotnull("after").alias("has_after"),
        decode_image("before"),
        decode_image("after"),
    )


def event_id() -> Column:
    """Build a surrogate key from topic, partition and offset, so it is stable across retries."""
    return F.concat_ws(
        ":", "topic", *(F.col(name).cast("string") for name in POSITION_COLUMNS)
    )


def _decode_column(spec: TableSpec, name: str, wire_value: Column) -> Column:
    return spec.codec(name).decode(wire_value).alias(name)


def _decode_row_columns(spec: TableSpec, image: ImageRule) -> list[Column]:
    if image not in get_args(ImageRule):
        raise ValueError(f"image must be 'coalesce' or 'op', not {image!r}")
    is_delete = F.col("cdc_op") == "d"

    def get_wire_value(name: str) -> Column:
        if image == "coalesce" or name in spec.keys:
            return coalesce_images(name)
        return F.when(is_delete, F.col(f"before.{name}")).otherwise(
            F.col(f"after.{name}")
        )

    return [_decode_column(spec, name, get_wire_value(name)) for name in spec.columns]
