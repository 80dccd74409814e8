"""Inspect the raw contents of records, whether or not they are valid change events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.decode import POSITION_COLUMNS
from tributary.operators.envelope import (
    SOURCE_FIELDS,
    drop_tombstones,
    image_type,
    filter_by_topic,
    parse_envelopes,
    source_type,
    try_decode_utf8,
)
from tributary.spec import TableSpec

# Match a well-formed JSON string: either a field name with its colon, or a quoted value.
_CHARACTERS = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_NAME_OR_STRING = rf'("{_CHARACTERS}"\s*+:)|("){_CHARACTERS}(")'


def extract_source_metadata(records_df: DataFrame) -> DataFrame:
    """Return the position, ``op``, ``ts_ms`` and full ``source`` of records that have a source."""
    payload_schema = {
        "op": "string",
        "ts_ms": "bigint",
        "source": source_type(SOURCE_FIELDS),
    }
    parsed_df = parse_envelopes(drop_tombstones(records_df), payload_schema).where(
        "source IS NOT NULL"
    )
    return parsed_df.select("topic", *POSITION_COLUMNS, *payload_schema).distinct()


def extract_wire_images(records_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per record and non-null ``image``, with its undecoded fields in ``wire``."""
    payload_schema = dict.fromkeys(("before", "after"), image_type(spec))
    images = F.create_map(F.lit("before"), "before", F.lit("after"), "after")
    return (
        parse_envelopes(
            drop_tombstones(filter_by_topic(records_df, spec)), payload_schema
        )
        .select(*POSITION_COLUMNS, *payload_schema)
        .distinct()
        .select(*POSITION_COLUMNS, F.explode(images).alias("image", "wire"))
        .where("wire IS NOT NULL")
    )


def profile_field_types(records_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Profile the fields and JSON types observed in after images, with first and last seen times.

    Nearly all records share a few schemas, so records are aggregated per schema before the schemas
    are exploded into fields.
    """
    # "5" and 5 are identical when parsed as strings. Blank all string values first so that the
    # JSON type can be inferred from the parsed text.
    blanked_json = F.regexp_replace(
        try_decode_utf8("msg_value"), _NAME_OR_STRING, "$1$2$3"
    )
    blanked_df = drop_tombstones(filter_by_topic(records_df, spec)).withColumn(
        "msg_value", blanked_json
    )
    schemas_df = (
        parse_envelopes(blanked_df, {"after": "map<string, string>"})
        .where("after IS NOT NULL")
        .select(
            *POSITION_COLUMNS,
            "msg_ts",
            F.map_keys("after").alias("field_name"),
            F.transform(F.map_values("after"), _json_type).alias("json_type"),
        )
        .distinct()
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("records"),
            F.min("msg_ts").alias("first_seen"),
            F.max("msg_ts").alias("last_seen"),
        )
    )
    fields = F.inline(F.array_distinct(F.arrays_zip("field_name", "json_type")))
    is_declared = F.col("field_name").isin(*spec.columns)
    return (
        schemas_df.select(fields, "records", "first_seen", "last_seen")
        .groupBy("field_name", "json_type", is_declared.alias("is_declared"))
        .agg(
            F.sum("records").alias("records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _json_type(text: Column) -> Column:
    return (
        F.when(text.isNull(), "null")
        .when(text == "", "string")
        .when(text.isin("true", "false"), "boolean")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .otherwise("number")
    )
