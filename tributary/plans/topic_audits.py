"""Audit jobs that check the CDC topic for data quality issues and missing records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.hr import EMPLOYEES
from tributary.operators.decode import POSITION_COLUMNS, decode_images
from tributary.operators.images import (
    cleared_columns,
    find_before_image_mismatches,
    summarize_timestamp_changes,
)
from tributary.operators.inspection import (
    profile_field_types,
    extract_source_metadata,
    extract_wire_images,
)
from tributary.operators.offsets import (
    find_offset_gaps,
    compute_consumer_lag,
    find_unpaired_tombstones,
)
from tributary.sources.tables import read_table

# Maps fields of the envelope's source metadata block to output column names.
_SOURCE_COLUMNS = {
    "version": "source_version",
    "connector": "connector_name",
    "name": "server_name",
    "ts_ms": "commit_ts_ms",
    "snapshot": "snapshot_flag",
    "db": "db_name",
    "schema": "schema_name",
    "table": "table_name",
    "txId": "tx_id",
    "lsn": "cdc_lsn",
    "xmin": "tx_xmin",
}


def envelope_source_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each envelope's source metadata to trace a row to its transaction and LSN."""
    return extract_source_metadata(read_table(spark, data_dir, "emp_topic")).select(
        "topic",
        *POSITION_COLUMNS,
        F.col("op").alias("cdc_op"),
        F.col("ts_ms").alias("cdc_ts_ms"),
        *(
            F.col(f"source.{field}").alias(name)
            for field, name in _SOURCE_COLUMNS.items()
        ),
    )


def wire_values_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each image's salary, date and timestamp; flag salaries as malformed or overflowing."""
    time_columns = ("hire_date", "updated_at")
    spec = EMPLOYEES.narrowed(time_columns)
    salary = F.col("wire.salary")
    return extract_wire_images(read_table(spark, data_dir, "emp_topic"), spec).select(
        *POSITION_COLUMNS,
        "image",
        salary.alias("salary_wire"),
        spec.codec("salary").decode(salary).alias("salary"),
        spec.codec("salary").state(salary).alias("salary_state"),
        *(
            spec.codec(name).decode(F.col(f"wire.{name}")).alias(name)
            for name in time_columns
        ),
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in row images to detect drift that a fixed schema hides."""
    return profile_field_types(read_table(spark, data_dir, "emp_topic"), EMPLOYEES)


def masked_null_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that an update set to null but bronze fills from the before image."""
    changes = decode_images(read_table(spark, data_dir, "emp_topic"), EMPLOYEES)
    return cleared_columns(changes, EMPLOYEES.keys, EMPLOYEES.attributes)


def updated_at_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per day whether the source advances updated_at on every update."""
    records = read_table(spark, data_dir, "emp_topic")
    changes = decode_images(records, EMPLOYEES.narrowed(["updated_at"]))
    return summarize_timestamp_changes(changes, "updated_at")


def before_image_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost changes by finding before images that differ from the previous after image."""
    records = read_table(spark, data_dir, "emp_topic")
    return find_before_image_mismatches(
        decode_images(records, EMPLOYEES), EMPLOYEES, records
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges, which a consumer that tolerates data loss skips silently."""
    return find_offset_gaps(read_table(spark, data_dir, "emp_topic"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a stopped consumer's lag per partition and how many records expired unread."""
    records = read_table(spark, data_dir, "emp_topic")
    return compute_consumer_lag(
        records, read_table(spark, data_dir, "topic_checkpoint")
    )


def tombstone_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deletes without a tombstone and tombstones whose delete never reached bronze."""
    return find_unpaired_tombstones(read_table(spark, data_dir, "emp_topic"), EMPLOYEES)
