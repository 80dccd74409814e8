"""Parse the JSON envelopes of broker records and validate them as change events.

An envelope is ``{"payload": {"before", "after", "source", "op", "ts_ms"}}``. A record with a null
value is a tombstone, which only marks its key for removal during log compaction.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.spec import TableSpec, schema_ddl

# Maps each CDC operation code to the name of its count column.
OPERATIONS = {"r": "snapshot_reads", "c": "inserts", "u": "updates", "d": "deletes"}

# Operation code of a table truncate event.
TRUNCATE = "t"

# Field names and types of an envelope's source metadata.
SOURCE_FIELDS = {
    "version": "string",
    "connector": "string",
    "name": "string",
    "ts_ms": "bigint",
    "snapshot": "string",
    "db": "string",
    "schema": "string",
    "table": "string",
    "txId": "bigint",
    "lsn": "bigint",
    "xmin": "bigint",
}

# Field names of the JSON wrapper, randomized so that a message value cannot spoof them.
_VALUES, _CLOSED = (f"{name}_{secrets.token_hex(6)}" for name in ("values", "closed"))

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed_text",
}


def source_type(fields: Iterable[str]) -> str:
    """Return the DDL type of the source metadata struct, restricted to the given fields."""
    return _struct_type({name: SOURCE_FIELDS[name] for name in fields})


def image_type(spec: TableSpec) -> str:
    """Return the DDL type of a row image in wire format."""
    return _struct_type({name: spec.codec(name).wire_type for name in spec.columns})


def operation_counts(op_codes: Iterable[str] = OPERATIONS) -> list[Column]:
    """Build a named count aggregate for each given ``cdc_op`` code."""
    return [
        F.count_if(F.col("cdc_op") == code).alias(OPERATIONS[code]) for code in op_codes
    ]


def filter_by_topic(records_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep only the records from the table's topic."""
    return records_df.where(F.col("topic") == spec.topic)


def drop_tombstones(records_df: DataFrame) -> DataFrame:
    """Drop records with a null value."""
    return records_df.where("msg_value IS NOT NULL")


def parse_envelopes(
    records_df: DataFrame,
    payload_schema: Mapping[str, str],
    **derived: Callable[[Column], Column],
) -> DataFrame:
    """Add a column for each field in ``payload_schema``, which maps field names to types.

    The columns are null unless the value is exactly one UTF-8 JSON object. A field of the wrong
    type becomes null without affecting the others; fields not in the schema are ignored.

    Args:
        derived: Functions that compute additional columns from the parsed envelope, which is null
            if parsing failed.
    """
    # from_json ignores anything after the first value, so parse the text inside a wrapper. The
    # sentinel is the array's second element only if the text is exactly one complete value.
    sentinel = f'"{_CLOSED}":true'
    prefix = f'{{"{_VALUES}":['
    suffix = f",{{{sentinel}}}],{sentinel}}}"
    wrapped_json = F.concat(F.lit(prefix), try_decode_utf8("msg_value"), F.lit(suffix))
    value_type = _struct_type(
        {"payload": _struct_type(payload_schema), _CLOSED: "boolean"}
    )
    wrapper_schema = (
        f"{_VALUES} array<{value_type}>, {_CLOSED} boolean, flawed_text string"
    )
    wrapper = F.col("_frame")

    # from_json also continues after errors, so the few corrupt records are reparsed for syntax
    # only, to distinguish a type mismatch from malformed JSON.
    reparsed = F.from_json(wrapper["flawed_text"], f"{_CLOSED} boolean", _STRICT_JSON)
    is_json = wrapper[_CLOSED] & (wrapper["flawed_text"].isNull() | reparsed[_CLOSED])
    parsed_value = F.when(
        is_json & F.get(wrapper[_VALUES], 1)[_CLOSED], wrapper[_VALUES][0]
    )

    def build_columns(envelope: Column) -> Column:
        fields = (envelope["payload"][name].alias(name) for name in payload_schema)
        return F.struct(
            *fields, *(derive(envelope).alias(n) for n, derive in derived.items())
        )

    # Spark does not push filters or projections into a generator. Without one, each filter would
    # reparse the JSON, and the generated code would exceed the JVM's compilation size limit.
    return (
        records_df.withColumn(
            "_frame", F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON)
        )
        .select("*", F.inline(F.transform(F.array(parsed_value), build_columns)))
        .drop("_frame")
    )


def parse_change_events(
    records_df: DataFrame, spec: TableSpec, source: Iterable[str] = ()
) -> DataFrame:
    """Add the parsed change event columns to every record, without filtering.

    The new columns are ``cdc_op``, ``cdc_ts_ms``, ``cdc_lsn``, ``source`` with the requested
    fields, the ``before`` and ``after`` images in wire format, and ``reason``: the first failed
    validation rule, or null for a valid event.
    """
    payload_schema = {
        "before": image_type(spec),
        "after": image_type(spec),
        "source": source_type(["lsn", *source]),
        "op": "string",
        "ts_ms": "bigint",
    }
    return (
        parse_envelopes(
            records_df,
            payload_schema,
            reason=lambda envelope: _rejection_reason(envelope, spec),
        )
        .withColumnsRenamed({"op": "cdc_op", "ts_ms": "cdc_ts_ms"})
        .withColumn("cdc_lsn", F.col("source.lsn"))
    )


def parse_valid_events(
    records_df: DataFrame, spec: TableSpec, source: Iterable[str] = ()
) -> DataFrame:
    """Return the valid events on the table's topic, parsed by ``parse_change_events``."""
    filtered_df = drop_tombstones(filter_by_topic(records_df, spec))
    return parse_change_events(filtered_df, spec, source).where("reason IS NULL")


def coalesce_images(name: str) -> Column:
    """Return a column's wire value from the after image, or the before image if that is null."""
    return F.coalesce(f"after.{name}", f"before.{name}")


def try_decode_utf8(column: str) -> Column:
    """Decode a binary column to a string, returning null for invalid UTF-8.

    ``format_string`` replaces malformed bytes, and is several times faster than
    ``try_validate_utf8``.
    """
    text = F.col(column).cast("string")
    return F.when(F.format_string("%s", text) == text, text)


def _struct_type(fields: Mapping[str, str]) -> str:
    return f"struct<{schema_ddl(fields)}>"


def _rejection_reason(envelope: Column, spec: TableSpec) -> Column:
    payload = envelope["payload"]
    before = payload["before"]
    after = payload["after"]
    op = payload["op"]
    valid_ops = [*OPERATIONS, TRUNCATE] if spec.accepts_truncates else [*OPERATIONS]
    reason = (
        F.when(envelope.isNull(), "bad_json")
        .when(payload.isNull(), "no_payload")
        .when(op.isNull() | ~op.isin(valid_ops), "bad_op")
        .when(payload["ts_ms"].isNull(), "no_time")
        .when(op == TRUNCATE, None)
    )
    for name in spec.keys:
        reason = reason.when(after[name].isNull() & before[name].isNull(), "no_key")
    for name in spec.amounts:
        image_values = [after[name], before[name]]
        for wire_value in (
            image_values if spec.check_both_images else [F.coalesce(*image_values)]
        ):
            reason = reason.when(
                spec.codec(name).is_undecodable(wire_value), f"bad_{name}"
            )
    return reason
