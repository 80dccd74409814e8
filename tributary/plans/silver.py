"""Jobs that derive, maintain or repair the current state of each key."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tributary.folders import ManagedFolder
from tributary.hr import EMPLOYEES, PAY_ITEMS
from tributary.operators.merge import (
    resync,
    row_effects,
    compute_upsert_states,
    with_sync_times,
)
from tributary.operators.state import (
    BRONZE_ORDER,
    CHANGE_ORDER,
    STATE_FLAGS,
    as_state,
    filter_as_of,
    latest_per_key,
    live_rows,
    align_to_schema,
)
from tributary.plans.common import (
    FIRST_EXPORT_MS,
    STATE_COLUMNS,
    TIMED_STATE_COLUMNS,
    job_folder,
    job_warehouse,
    publish,
    read_state_candidates,
)
from tributary.sinks.keyed import KeyedTable
from tributary.sources.replay import BatchReplay, split_by_batch
from tributary.sources.tables import read_table, stream_table
from tributary.streaming.bronze import BronzeStage
from tributary.streaming.drills import crash_drill
from tributary.streaming.medallion import Medallion
from tributary.streaming.silver import (
    CurrentStateStage,
    HistoryStage,
    SilverStage,
    TruncatingStateStage,
)


def silver_upsert_stream(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate each bronze batch by key, append it to history and upsert it (last write wins).

    Deletes are soft deletes. See ``merge_with_order_guard`` for a merge that handles late events.
    """
    folder = job_folder(spark, out_dir, "silver")
    bronze = BatchReplay(data_dir, "emp_bronze", folder / "bronze")
    stage = SilverStage(
        bronze, folder, EMPLOYEES, BRONZE_ORDER, job_warehouse(folder), guard=False
    )
    stage.seed(read_table(spark, data_dir, "emp_silver"))
    stage.replay(bronze)
    return stage.current.read().select(*STATE_COLUMNS)


def silver_history_restart(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write silver history, restarting after a simulated crash between batch write and commit."""
    folder = job_folder(spark, out_dir, "silver-drill")
    bronze = BatchReplay(data_dir, "emp_bronze", folder / "bronze")
    stage = HistoryStage(bronze, folder, EMPLOYEES, BRONZE_ORDER)
    with crash_drill(stage, from_batch=len(bronze.numbers) // 2):
        stage.replay(bronze)
    stage.replay(bronze)
    return stage.history.read().select("batch_no", *TIMED_STATE_COLUMNS)


def current_state_stream(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain employee state directly from the topic, with the later-added cost_centre column."""
    spec = EMPLOYEES.with_columns(cost_centre="string")
    folder = job_folder(spark, out_dir, "current-state")
    stage = CurrentStateStage(
        stream_table(spark, data_dir, "emp_topic", folder), folder, spec
    )
    stage.drain()
    return stage.current.read().select(*spec.columns, *STATE_FLAGS, *CHANGE_ORDER)


def truncate_event_apply(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    topic: str = EMPLOYEES.topic,
) -> DataFrame:
    """Apply topic events to silver, soft-deleting all earlier rows on a truncate event."""
    spec = replace(EMPLOYEES, topic_name=topic, accepts_truncates=True)
    folder = job_folder(spark, out_dir, "truncating")
    records = stream_table(spark, data_dir, "emp_topic", folder)
    bronze = BronzeStage(records, folder / "bronze", spec)
    silver = TruncatingStateStage(
        bronze.events.feed(folder / "silver"), folder / "silver", spec
    )
    silver.seed(read_table(spark, data_dir, "emp_silver"))
    bronze.drain()
    silver.drain()
    return silver.current.read().select(*TIMED_STATE_COLUMNS, "truncated_ts_ms")


def pay_item_current_state(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Replicate the pay items table, which has a composite key, using only its table spec."""
    folder = job_folder(spark, out_dir, "pay-items")
    pipeline = Medallion(
        stream_table(spark, data_dir, "emp_topic", folder), folder, PAY_ITEMS
    )
    pipeline.drain()
    return pipeline.silver.current.read().select(*PAY_ITEMS.columns, *STATE_FLAGS)


def latest_event_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every employee's latest state from the full bronze history, with soft deletes."""
    events = read_table(spark, data_dir, "emp_bronze")
    latest = latest_per_key(events, EMPLOYEES.keys, BRONZE_ORDER)
    return as_state(latest).select(*TIMED_STATE_COLUMNS)


def latest_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most recent order, breaking ties by order key."""
    orders = read_table(spark, data_dir, "orders")
    return latest_per_key(orders, ["o_custkey"], ["o_orderdate", "o_orderkey"]).select(
        "o_custkey",
        "o_orderkey",
        "o_orderstatus",
        "o_totalprice",
        "o_orderdate",
        "o_orderpriority",
    )


def live_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current, non-deleted employees that the gold summary aggregates."""
    state = latest_per_key(
        read_state_candidates(spark, data_dir), EMPLOYEES.keys, BRONZE_ORDER
    )
    return live_rows(state).select(*EMPLOYEES.columns)


def state_as_of(
    spark: SparkSession, data_dir: str, *, moment_ms: int = 1_744_675_200_000
) -> DataFrame:
    """Return the employee table as of ``moment_ms`` (default: the start of 15 April 2025)."""
    state_candidates = filter_as_of(read_state_candidates(spark, data_dir), moment_ms)
    state = latest_per_key(state_candidates, EMPLOYEES.keys, BRONZE_ORDER)
    return live_rows(state).select(*EMPLOYEES.columns, "cdc_ts_ms")


def merge_with_order_guard(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge bronze into silver batch by batch; older events never overwrite newer ones."""
    folder = job_folder(spark, out_dir, "silver-guarded")
    events = as_state(read_table(spark, data_dir, "emp_bronze"))
    schema = events.select(*STATE_COLUMNS, *BRONZE_ORDER).schema
    table = KeyedTable(folder / "current", EMPLOYEES.keys, BRONZE_ORDER, schema)
    table.upsert(align_to_schema(read_table(spark, data_dir, "emp_silver"), schema))
    deduplicated = latest_per_key(events, [*EMPLOYEES.keys, "batch_no"], BRONZE_ORDER)
    with ManagedFolder(folder, "_batches") as scratch:
        for _, batch in split_by_batch(deduplicated, scratch):
            table.upsert(batch.select(*schema.names))
    return table.read().select(*TIMED_STATE_COLUMNS)


def merge_row_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows inserted, updated and left unchanged by each batch's upsert."""
    silver = read_table(spark, data_dir, "emp_silver")
    events = read_table(spark, data_dir, "emp_bronze")
    return row_effects(compute_upsert_states(silver, events, EMPLOYEES, BRONZE_ORDER))


def merge_sync_times(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the merged table, updating last_synced_at only when a batch changes the row."""
    silver = read_table(spark, data_dir, "emp_silver")
    events = read_table(spark, data_dir, "emp_bronze")
    upsert_states = compute_upsert_states(silver, events, EMPLOYEES, BRONZE_ORDER)
    merged = with_sync_times(upsert_states, events, EMPLOYEES)
    written = publish(merged, job_folder(spark, out_dir, "silver-synced"))
    return written.select("emp_id", "changing_batches", "last_synced_at")


def silver_resync_from_source(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    at_ms: int = FIRST_EXPORT_MS,
) -> DataFrame:
    """Repair drift in silver from a full export: insert, update, restore and soft-delete rows."""
    silver = read_table(spark, data_dir, "emp_silver")
    repaired = resync(
        silver, read_table(spark, data_dir, "emp_source"), EMPLOYEES, at_ms
    )
    written = publish(repaired, job_folder(spark, out_dir, "silver-resynced"))
    return written.select(*EMPLOYEES.columns, "is_deleted", "repair")
