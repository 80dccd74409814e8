"""Jobs that build each employee's change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.hr import BUSINESS_ATTRIBUTES, EMPLOYEES
from tributary.operators.assignments import AssignmentIntervals
from tributary.operators.decode import POSITION_COLUMNS, decode_images
from tributary.operators.history import (
    compute_net_changes,
    get_active_intervals,
    versions,
)
from tributary.operators.images import column_changes, summarize_transactions
from tributary.operators.lineage import compute_key_lineages
from tributary.operators.state import BRONZE_ORDER
from tributary.plans.common import job_folder, publish
from tributary.sources.tables import read_table, stream_table
from tributary.streaming.views import ValueIntervalStage


def employee_versions(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 employee dimension with a validity interval for each version."""
    events = read_table(spark, data_dir, "emp_bronze")
    dimension = versions(events, EMPLOYEES.keys, BRONZE_ORDER, BUSINESS_ATTRIBUTES)
    return publish(dimension, job_folder(spark, out_dir, "employee-versions"))


def employment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's active intervals, bounded by inserts, deletes and reinserts."""
    events = read_table(spark, data_dir, "emp_bronze")
    return get_active_intervals(events, EMPLOYEES.keys, BRONZE_ORDER, "dept_name")


def dept_assignments_stream(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain each employee's department assignment intervals, correcting for late events."""
    folder = job_folder(spark, out_dir, "assignments")
    events = stream_table(spark, data_dir, "emp_bronze", folder)
    stage = ValueIntervalStage(
        events, folder, AssignmentIntervals(EMPLOYEES.keys, BRONZE_ORDER, "dept_name")
    )
    stage.drain()
    return stage.read()


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the bronze events to at most one insert, update or delete per employee."""
    events = read_table(spark, data_dir, "emp_bronze")
    return compute_net_changes(
        events, EMPLOYEES.keys, BRONZE_ORDER, EMPLOYEES.attributes
    )


def column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit log with the old and new value of every column changed by an update."""
    changes = decode_images(read_table(spark, data_dir, "emp_topic"), EMPLOYEES)
    return column_changes(changes, EMPLOYEES.keys, BUSINESS_ATTRIBUTES).select(
        *POSITION_COLUMNS,
        "column_name",
        "emp_id",
        "cdc_ts_ms",
        "old_value",
        "new_value",
    )


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group events by source transaction to trace bulk updates and deletes."""
    records = read_table(spark, data_dir, "emp_topic")
    changes = decode_images(records, EMPLOYEES.narrowed(), source=["txId", "ts_ms"])
    return summarize_transactions(changes, EMPLOYEES.keys).withColumnRenamed(
        "keys", "employees"
    )


def key_change_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace primary key changes to link each employee's history across IDs."""
    return compute_key_lineages(
        read_table(spark, data_dir, "emp_bronze"), "emp_id", BRONZE_ORDER
    )
