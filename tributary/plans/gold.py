"""Jobs that summarize headcount and pay per department."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.clock import utc_day, utc_week
from tributary.hr import DEPARTMENTS, EMPLOYEES, PAY_ITEMS, POSITIONS
from tributary.operators.decode import decode_images
from tributary.operators.history import amount_changes
from tributary.operators.images import get_group_transitions
from tributary.operators.state import BRONZE_ORDER, as_state, live_rows
from tributary.operators.summary import find_changed_groups, roll_up, summarize_daily
from tributary.plans.common import (
    HISTORY_ORDER,
    job_folder,
    job_warehouse,
    read_state_candidates,
)
from tributary.sources.replay import BatchReplay
from tributary.sources.tables import read_table, stream_table
from tributary.streaming.drills import crash_drill
from tributary.streaming.gold import GoldStage, RescanGoldStage
from tributary.streaming.pay_items import PayItemStage
from tributary.streaming.views import RunningDeltaStage


def gold_summary_stream(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Stream silver history and overwrite the department summary in a folder and the warehouse."""
    folder = job_folder(spark, out_dir, "gold")
    stage = GoldStage(
        stream_table(spark, data_dir, "emp_history", folder),
        folder,
        EMPLOYEES,
        DEPARTMENTS,
        order=HISTORY_ORDER,
        warehouse=job_warehouse(folder),
    )
    stage.drain()
    return stage.read()


def gold_rescan_stream(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Recompute the department summary from the full history on each batch, storing no state."""
    folder = job_folder(spark, out_dir, "gold-rescan")
    stage = RescanGoldStage(
        stream_table(spark, data_dir, "emp_history", folder),
        folder,
        EMPLOYEES,
        DEPARTMENTS,
        read_history=lambda: read_table(spark, data_dir, "emp_history"),
        order=HISTORY_ORDER,
    )
    stage.drain()
    return stage.read()


def gold_publish_restart(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish a summary per history batch, restarting after a simulated mid-publish crash.

    Returns all published versions.
    """
    folder = job_folder(spark, out_dir, "gold-drill")
    history = BatchReplay(data_dir, "emp_history", folder / "history")
    stage = GoldStage(history, folder, EMPLOYEES, DEPARTMENTS, order=HISTORY_ORDER)
    with crash_drill(stage, from_batch=len(history.numbers) // 2):
        stage.replay(history)
    stage.replay(history)
    return _with_recorded_batch_no(stage.versions.read_all(), history)


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Seed the summary from silver, apply each bronze batch, and return the changes per batch."""
    folder = job_folder(spark, out_dir, "gold-incremental")
    bronze = BatchReplay(data_dir, "emp_bronze", folder / "bronze")
    states = bronze.transform(as_state)
    stage = GoldStage(states, folder, EMPLOYEES, DEPARTMENTS, order=BRONZE_ORDER)
    stage.seed(read_table(spark, data_dir, "emp_silver"))
    stage.replay(bronze)
    changed = find_changed_groups(
        stage.versions.read_all(), DEPARTMENTS, batches=len(bronze.numbers)
    )
    return _with_recorded_batch_no(changed, bronze)


def gold_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the gold metrics by department, city and designation, with a company-wide total."""
    return roll_up(live_rows(read_table(spark, data_dir, "emp_silver")), POSITIONS)


def gold_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day department summary for each bronze ingestion date."""
    ingestion_date = utc_day(F.unix_millis("ingested_at"))
    days = read_table(spark, data_dir, "emp_bronze").select(
        ingestion_date.alias("report_day")
    )
    state_candidates = read_state_candidates(spark, data_dir)
    return summarize_daily(
        state_candidates, days, EMPLOYEES.keys, BRONZE_ORDER, DEPARTMENTS
    )


def payroll_delta_stream(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain running headcount and payroll deltas per department using only CDC row images."""
    folder = job_folder(spark, out_dir, "payroll-delta")
    records = stream_table(spark, data_dir, "emp_topic", folder)
    stage = RunningDeltaStage(records, folder, EMPLOYEES, DEPARTMENTS)
    stage.drain()
    return stage.totals.read().select(
        "dept_name",
        F.col("count_delta").alias("headcount_delta"),
        F.col("measure_delta").cast("decimal(21,2)").alias("payroll_delta"),
    )


def dept_pay_items_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    employee_topic: str = EMPLOYEES.topic,
    item_topic: str = PAY_ITEMS.topic,
) -> DataFrame:
    """Maintain current pay item totals by the employee's current department as either changes."""
    folder = job_folder(spark, out_dir, "pay-item-totals")
    stage = PayItemStage(
        stream_table(spark, data_dir, "emp_topic", folder),
        folder,
        employees=replace(EMPLOYEES, topic_name=employee_topic),
        items=replace(PAY_ITEMS, topic_name=item_topic),
    )
    stage.drain()
    return stage.read()


def dept_headcount_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down headcount changes into joiners, leavers and transfers between departments."""
    records = read_table(spark, data_dir, "emp_topic")
    changes = decode_images(records, EMPLOYEES.narrowed(["dept_name"]))
    return (
        get_group_transitions(changes, EMPLOYEES.keys, "dept_name")
        .groupBy(
            "flow",
            F.col("from_group").alias("from_dept"),
            F.col("to_group").alias("to_dept"),
        )
        .agg(F.count("*").alias("moves"), F.count_distinct("emp_id").alias("employees"))
    )


def salary_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raises and cuts by week and department from each employee's consecutive events."""
    events = read_table(spark, data_dir, "emp_bronze")
    delta = F.col("delta")
    return (
        amount_changes(events, EMPLOYEES.keys, BRONZE_ORDER, "salary")
        .groupBy(utc_week(F.col("cdc_ts_ms")).alias("week_start"), "dept_name")
        .agg(
            F.count_if(delta > 0).alias("raises"),
            F.count_if(delta < 0).alias("cuts"),
            F.count_distinct("emp_id").alias("employees"),
            F.sum(delta).alias("net_delta"),
            F.min(delta).alias("min_delta"),
            F.max(delta).alias("max_delta"),
        )
    )


def _with_recorded_batch_no(summaries: DataFrame, replay: BatchReplay) -> DataFrame:
    batch_no = replay.recorded_number(F.col("batch_id"))
    return summaries.select(batch_no.alias("batch_no"), *DEPARTMENTS.columns)
