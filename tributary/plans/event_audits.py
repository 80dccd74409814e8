"""Jobs that audit the ordering and rate of bronze events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.hr import EMPLOYEES
from tributary.operators.ordering import (
    find_ordering_conflicts,
    find_invalid_op_sequences,
    find_late_events,
    layer_counts,
    find_stale_overwrites,
)
from tributary.plans.common import job_folder
from tributary.session import clone_session
from tributary.sources.tables import read_table, stream_table
from tributary.streaming.views import ChangeRateStage


def op_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid sequences, such as an update after a delete or an insert of an existing row."""
    return find_invalid_op_sequences(
        read_table(spark, data_dir, "emp_bronze"), EMPLOYEES.keys
    )


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that arrived after a newer event for the same employee was processed."""
    lateness_ms = (F.col("seen_ts_ms") - F.col("cdc_ts_ms")).alias("behind_ms")
    return find_late_events(
        read_table(spark, data_dir, "emp_bronze"), EMPLOYEES.keys
    ).select(
        "bronze_id",
        "emp_id",
        "batch_no",
        "cdc_op",
        "cdc_ts_ms",
        "seen_ts_ms",
        lateness_ms,
    )


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees that an upsert with no ordering check would leave stale relative to gold."""
    events = read_table(spark, data_dir, "emp_bronze")
    return find_stale_overwrites(events, EMPLOYEES.keys, EMPLOYEES.attributes)


def ordering_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees whose latest event differs when ordered by event time, LSN or updated_at."""
    return find_ordering_conflicts(
        read_table(spark, data_dir, "emp_bronze"), EMPLOYEES.keys, "updated_at"
    )


def layer_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counts the stages log per batch: events, reduced rows, employees, departments."""
    counts = layer_counts(
        read_table(spark, data_dir, "emp_bronze"), EMPLOYEES.keys, "dept_name"
    )
    return counts.withColumnsRenamed(
        {"live_keys": "live_employees", "live_groups": "departments"}
    )


def change_rate_stream(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Count streaming changes in hourly event-time windows to reveal spikes and gaps."""
    folder = job_folder(spark, out_dir, "change-rate")
    session = clone_session(spark, ChangeRateStage.settings)
    stage = ChangeRateStage(
        stream_table(session, data_dir, "emp_bronze", folder), folder
    )
    stage.drain()
    return stage.hours.read()
