"""Streaming jobs give the same result when their input arrives over several runs."""

import itertools

import pyarrow.parquet as pq
import pytest

from tests.awkward import generate_edge_case_tables
from tests.compare import EXPECTED_SQL, assert_tables_equal, run_duckdb
from tests.samples import (
    add_table_file,
    make_envelope,
    event,
    image,
    record,
    values,
    wire,
)
from tributary.hr import DEPARTMENTS, EMPLOYEES
from tributary.operators.assignments import AssignmentIntervals
from tributary.operators.state import BRONZE_ORDER
from tributary.operators.timeline import SMALL_TABLE_ROWS_CONF
from tributary.plans.catalog import JOBS
from tributary.sinks.keyed import BUCKET_ROWS_CONF
from tributary.sources.tables import stream_table
from tributary.streaming.bronze import DedupBronzeStage
from tributary.streaming.drills import crash_drill
from tributary.streaming.views import (
    ValueIntervalStage,
    ChangeRateStage,
    RunningDeltaStage,
)

DEPARTMENT_ASSIGNMENTS = AssignmentIntervals(EMPLOYEES.keys, BRONZE_ORDER, "dept_name")

STREAMED_TABLES = {
    "bronze_dedup_stream": "emp_topic",
    "change_rate_stream": "emp_bronze",
    "current_state_stream": "emp_topic",
    "dept_assignments_stream": "emp_bronze",
    "dept_pay_items_stream": "emp_topic",
    "gold_rescan_stream": "emp_history",
    "gold_summary_stream": "emp_history",
    "medallion_end_to_end": "emp_topic",
    "pay_item_current_state": "emp_topic",
    "payroll_delta_stream": "emp_topic",
    "route_by_source_table": "emp_topic",
}

# Stages that must detect a replayed batch to avoid double counting, keyed by job name.
COUNTING_STAGES = {
    "bronze_dedup_stream": (DedupBronzeStage, EMPLOYEES),
    "change_rate_stream": (ChangeRateStage,),
    "dept_assignments_stream": (ValueIntervalStage, DEPARTMENT_ASSIGNMENTS),
    "payroll_delta_stream": (RunningDeltaStage, EMPLOYEES, DEPARTMENTS),
}


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_out_of_order_input_across_restarts_and_crash(
    spark, folder, configure, name, table
):
    configure(SMALL_TABLE_ROWS_CONF, 1)
    configure(BUCKET_ROWS_CONF, 16)
    rows = generate_edge_case_tables(2)[table]
    out = folder / "out"
    for run in range(3):
        add_table_file(folder, table, rows[run::3])
        if run == 1 and name in COUNTING_STAGES:
            stage_cls, *stage_args = COUNTING_STAGES[name]
            stage = stage_cls(stream_table(spark, folder.path, table), out, *stage_args)
            with crash_drill(stage):
                stage.drain()
            assert values(stage.progress.read(), "batch_id") == [0]
        result = JOBS[name](spark, folder.path, out_dir=out.path)
    assert_tables_equal(result, run_duckdb(EXPECTED_SQL[name], folder.path))


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("silver_upsert_stream", "emp_bronze"),
        ("silver_history_restart", "emp_bronze"),
        ("gold_incremental_refresh", "emp_bronze"),
        ("gold_publish_restart", "emp_history"),
    ],
)
def test_next_run_processes_new_batches(spark, folder, name, table):
    tables = generate_edge_case_tables(2)
    add_table_file(folder, "emp_silver", tables["emp_silver"])
    batch_numbers = sorted({row["batch_no"] for row in tables[table]})
    for batches in (batch_numbers[:2], batch_numbers[2:]):
        add_table_file(
            folder, table, [row for row in tables[table] if row["batch_no"] in batches]
        )
        result = JOBS[name](spark, folder.path, out_dir=(folder / "out").path)
    assert_tables_equal(result, run_duckdb(EXPECTED_SQL[name], folder.path))


def test_truncates_apply_across_runs_regardless_of_arrival_order(spark, folder):
    def run(*record_values):
        rows = [
            record(next(offsets), value, topic="staff changes")
            for value in record_values
        ]
        add_table_file(folder, "emp_topic", rows)
        out = (folder / "out").path
        state = JOBS["truncate_event_apply"](
            spark, folder.path, out_dir=out, topic="staff changes"
        )
        return values(state, "emp_id", "is_deleted", "last_cdc_op", "truncated_ts_ms")

    offsets = itertools.count()
    add_table_file(
        folder, "emp_silver", [{"emp_id": 1}, {"emp_id": 2, "is_deleted": True}]
    )
    assert run(
        make_envelope("c", 30, after=image(3)),
        make_envelope("t", 50),
        make_envelope("t", None),
    ) == [
        (1, True, "t", 50),
        (2, True, None, None),
        (3, True, "t", 50),
    ]
    late_event = make_envelope("c", 40, after=image(4))
    late_truncate = make_envelope("t", 20)
    assert run(late_event, late_truncate, make_envelope("u", 60, after=image(3))) == [
        (1, True, "t", 20),
        (2, True, None, None),
        (3, False, "u", None),
        (4, True, "t", 50),
    ]
    assert run(make_envelope("u", 25, after=image(1)))[0] == (1, True, "t", 50)


def test_pay_item_totals_reflect_employee_changes(spark, folder):
    def run(offset, value, topic="people"):
        add_table_file(folder, "emp_topic", [record(offset, value, topic=topic)])
        topics = {"employee_topic": "people", "item_topic": "pay"}
        out = folder / "out"
        totals = JOBS["dept_pay_items_stream"](
            spark, folder.path, out_dir=out.path, **topics
        )
        assert_tables_equal(pq.read_table((out / "gold").path), totals)
        return values(
            totals, "is_orphan", "dept_name", "total_amount", "taxable_amount"
        )

    item = {"emp_id": 1, "item_code": "BONUS", "amount": wire(5_0000)}
    assert run(0, make_envelope("c", 1, after=item), "pay") == [(True, None, 5, 0)]
    assert run(1, make_envelope("c", 2, after=image(1, dept="A"))) == [
        (False, "A", 5, 0)
    ]
    assert run(2, make_envelope("d", 3, before=image(1))) == [(True, None, 5, 0)]


def test_late_event_splits_interval_and_in_order_event_rewrites_only_latest(
    spark, folder
):
    def run(*events):
        add_table_file(folder, "emp_bronze", list(events))
        bronze = stream_table(spark, folder.path, "emp_bronze")
        stage = ValueIntervalStage(bronze, folder / "out", DEPARTMENT_ASSIGNMENTS)
        stage.drain()
        return stage

    assert run(event(0, 1, "d", 5)).read().isEmpty()
    run(event(1, 1, "c", 10, dept="A"), event(2, 1, "u", 30, dept="A"))
    run(event(3, 1, "u", 20, dept="B"))
    stage = run(event(4, 1, "d", 40))
    assert values(stage.read()) == [
        (1, 1, "A", 10, 20, "transfer"),
        (1, 2, "B", 20, 30, "transfer"),
        (1, 3, "A", 30, 40, "delete"),
    ]
    assert values(stage.progress.read().where("batch_id = 3"), "rows_out") == [1]


def test_hourly_counts_limit_state_store_partitions(
    spark, awkward_dir, folder, configure
):
    configure("spark.sql.shuffle.partitions", 1_000)
    JOBS["change_rate_stream"](spark, awkward_dir, out_dir=folder.path)
    assert len((folder / "checkpoint/state/0").children()) == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1000"


def test_progress_log_has_row_per_stage_and_batch(spark, awkward_dir):
    log = {
        row.stage: row
        for row in JOBS["stream_progress_log"](spark, awkward_dir).collect()
    }
    [counts] = run_duckdb(EXPECTED_SQL["reconcile_counts"], awkward_dir).to_pylist()
    assert log["bronze"].rows_rejected == counts["quarantined"]
    assert log["bronze"].rows_out == log["silver"].rows_in == counts["bronze_rows"]
    assert log["silver"].rows_out == log["gold"].rows_in == counts["silver_rows"]
    assert log["gold"].live_rows == counts["live_rows"]
    assert all(row.duration_ms > 0 and row.rows_per_second > 0 for row in log.values())
    assert 0 < log["bronze"].delay_ms < log["silver"].delay_ms < log["gold"].delay_ms
