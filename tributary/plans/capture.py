"""Jobs that generate CDC records from source exports or bronze history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.folders import materialize
from tributary.functions.rows import differing_field_names
from tributary.hr import EMPLOYEES
from tributary.operators.capture import diff_exports, events_to_changes, snapshot_reads
from tributary.plans.common import FIRST_EXPORT_MS, NEXT_EXPORT_MS, job_folder
from tributary.sinks.batches import BatchFolder
from tributary.sinks.topic import TopicFolder
from tributary.sources.tables import read_table

_WIRE_NAMES = {
    "salary": "salary_wire",
    "hire_date": "hire_days",
    "updated_at": "updated_us",
}


def initial_snapshot_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    at_ms: int = FIRST_EXPORT_MS,
) -> DataFrame:
    """Start replication by publishing every source row as a snapshot read."""
    snapshot = snapshot_reads(
        read_table(spark, data_dir, "emp_source"), EMPLOYEES, at_ms
    )
    topic = TopicFolder(job_folder(spark, out_dir, "topic"), EMPLOYEES)
    published = _publish(
        topic, snapshot, at_ms, ["key.emp_id", *_wire_values(F.col("after"))]
    )
    return published.select(
        "emp_id", "topic", "msg_key", "msg_value", *_WIRE_NAMES.values()
    )


def change_capture_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    at_ms: int = NEXT_EXPORT_MS,
) -> DataFrame:
    """Publish the diff of two exports as CDC envelopes with full row images and tombstones."""
    changes = materialize(_diff_source_exports(spark, data_dir, at_ms))
    topic = TopicFolder(job_folder(spark, out_dir, "topic"), EMPLOYEES)
    labels = [
        "key.emp_id",
        "record_no",
        F.col("cdc_op").alias("op"),
        F.col("before.salary").alias("before_salary_wire"),
        F.col("after.salary").alias("after_salary_wire"),
    ]
    return _publish(topic, changes, at_ms, labels).select(
        "emp_id",
        "record_no",
        "op",
        "msg_key",
        "msg_value",
        "before_salary_wire",
        "after_salary_wire",
    )


def bronze_republish(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Backfill an expired topic by re-encoding bronze history in ingestion order.

    Subsequent runs append only unpublished events. Returns all records in the topic folder.
    """
    topic = TopicFolder(job_folder(spark, out_dir, "topic"), EMPLOYEES)
    published = topic.folder.read("bronze_id bigint")
    events = read_table(spark, data_dir, "emp_bronze").join(
        published, "bronze_id", "left_anti"
    )
    labels = ["bronze_id", "record_no", *_wire_values(F.coalesce("after", "before"))]
    batch_id = max(topic.ids(), default=-1) + 1
    schema = topic.publish(
        events_to_changes(events, EMPLOYEES), batch_id, ["bronze_id"], labels
    )
    return _as_text(topic.folder.read(schema).dropna(subset="bronze_id")).select(
        "bronze_id", "record_no", "msg_key", "msg_value", *_WIRE_NAMES.values()
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between two source exports, with their changed columns."""
    changed_columns = differing_field_names(
        F.col("before"), F.col("after"), EMPLOYEES.attributes
    )
    image = F.coalesce("after", "before")
    return _diff_source_exports(spark, data_dir, NEXT_EXPORT_MS).select(
        "key.emp_id",
        F.col("cdc_op").alias("op"),
        F.when(F.col("cdc_op") == "u", changed_columns).alias("changed_columns"),
        *(image[name].alias(name) for name in EMPLOYEES.attributes),
    )


def _diff_source_exports(spark: SparkSession, data_dir: str, at_ms: int) -> DataFrame:
    old_df = read_table(spark, data_dir, "emp_source")
    return diff_exports(
        old_df, read_table(spark, data_dir, "emp_source_next"), EMPLOYEES, at_ms
    )


def _publish(
    topic: TopicFolder, changes: DataFrame, at_ms: int, labels: Sequence[Column | str]
) -> DataFrame:
    """Idempotently publish the changes as batch ``at_ms`` and return the stored batch."""
    schema = topic.publish(changes, batch_id=at_ms, labels=labels)
    return _as_text(BatchFolder(topic.folder, schema).batch(at_ms))


def _as_text(records: DataFrame) -> DataFrame:
    string_columns = {
        name: F.col(name).cast("string") for name in ("msg_key", "msg_value")
    }
    return records.withColumns(string_columns)


def _wire_values(image: Column) -> list[Column]:
    return [image[column].alias(name) for column, name in _WIRE_NAMES.items()]
