"""Jobs that reconcile the replica with the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.hr import DEPARTMENTS, EMPLOYEES
from tributary.operators.reconcile import (
    control_totals,
    reconcile_record_counts,
    replica,
    find_row_differences,
    find_missed_deletes,
)
from tributary.operators.state import BRONZE_ORDER, latest_per_key, live_rows
from tributary.plans.common import read_state_candidates
from tributary.sources.tables import read_table


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records at each stage from topic to live rows and compare with the source row count."""
    records = read_table(spark, data_dir, "emp_topic")
    return reconcile_record_counts(
        records, read_table(spark, data_dir, "emp_source"), EMPLOYEES
    )


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the replica built from the topic with the source, row by row and column by column."""
    state = replica(read_table(spark, data_dir, "emp_topic"), EMPLOYEES)
    return find_row_differences(
        state, read_table(spark, data_dir, "emp_source"), EMPLOYEES
    )


def reconcile_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the replica's headcount and payroll per department against the source's totals."""
    records = read_table(spark, data_dir, "emp_topic")
    active_employees = live_rows(
        replica(records, EMPLOYEES.narrowed(DEPARTMENTS.inputs))
    )
    totals = control_totals(
        active_employees, read_table(spark, data_dir, "emp_source"), DEPARTMENTS
    )
    return totals.withColumnsRenamed(
        {
            "source_rows": "source_headcount",
            "replica_rows": "replica_headcount",
            "source_total": "source_payroll",
            "replica_total": "replica_payroll",
        }
    )


def resnapshot_missed_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees who are still active in the warehouse but missing from a new snapshot."""
    state = latest_per_key(
        read_state_candidates(spark, data_dir), EMPLOYEES.keys, BRONZE_ORDER
    )
    records = read_table(spark, data_dir, "emp_topic")
    missed_deletes = find_missed_deletes(live_rows(state), records, EMPLOYEES)
    return missed_deletes.select("emp_id", "dept_name", "salary", "cdc_ts_ms")
