"""Tests for bronze, silver and gold stages across micro-batches, restarts and crashes.

Each run creates a new stage instance to simulate an application restart.
"""

import json
import os
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_tables_equal
from tests.samples import (
    add_table_file,
    make_arrow_table,
    make_envelope,
    event,
    make_df,
    image,
    record,
    records,
    values,
)
from tributary.hr import DEPARTMENTS, EMPLOYEES
from tributary.operators.state import BRONZE_ORDER, as_state, latest_per_key, live_rows
from tributary.operators.summary import summarize
from tributary.operators.timeline import SMALL_TABLE_ROWS_CONF
from tributary.plans.history import dept_assignments_stream
from tributary.sinks.keyed import BUCKET_ROWS_CONF
from tributary.sources.replay import BatchReplay
from tributary.sources.tables import read_table, stream_table
from tributary.sources.topic import stream_archive
from tributary.streaming.bronze import BronzeStage, ResumedBronzeStage
from tributary.streaming.drills import crash_drill
from tributary.streaming.gold import GoldStage
from tributary.streaming.medallion import Medallion, standing
from tributary.streaming.progress import BatchCounts
from tributary.streaming.silver import CurrentStateStage, HistoryStage


def insert(emp_id, ts_ms=1, **fields) -> bytes:
    return make_envelope("c", ts_ms, after=image(emp_id, **fields))


def read_input_stream(folder, table="emp_topic"):
    return stream_table(folder.spark, folder.path, table)


def test_restored_file_is_read_regardless_of_age(folder):
    stage = BronzeStage(read_input_stream(folder), folder / "bronze", EMPLOYEES)
    add_table_file(folder, "emp_topic", [record(1, insert(1))])
    stage.drain()
    archive = add_table_file(folder, "emp_topic", [record(0, insert(2))])
    os.utime((archive / "part-1.parquet").path, (1, 1))
    stage.drain()
    assert values(stage.events.read(), "emp_id") == [1, 2]


def test_reads_single_file_archive_with_special_characters_in_name(folder):
    archive = folder / "May, week 1.parquet"
    pq.write_table(make_arrow_table("emp_topic", records([insert(1)])), archive.path)
    stage = BronzeStage(stream_archive(archive), folder / "bronze", EMPLOYEES)
    stage.drain()
    assert values(stage.events.read(), "emp_id") == [1]


def test_backlog_is_processed_in_bounded_batches(folder):
    for offset in range(3):
        archive = add_table_file(folder, "emp_topic", [record(offset, insert(1))])
    stage = BronzeStage(
        stream_archive(archive, max_bytes=1), folder / "bronze", EMPLOYEES
    )
    stage.drain()
    assert values(stage.events.read_with_ids(), "batch_id") == [0, 1, 2]


def test_fault_injection_does_not_suppress_other_failures(folder):
    add_table_file(folder, "emp_topic", records([insert(1)]))
    stage = BronzeStage(read_input_stream(folder), folder / "bronze", EMPLOYEES)
    stage.listeners.append(lambda batch_id: 1 / batch_id)
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"), crash_drill(
        stage
    ):
        stage.drain()


def test_restart_fails_when_checkpoint_is_missing(folder):
    stage = BronzeStage(read_input_stream(folder), folder / "bronze", EMPLOYEES)
    stage.progress.record(0, BatchCounts(), seconds=0)
    with pytest.raises(RuntimeError, match="checkpoint is missing"):
        stage.drain()


def test_resuming_from_updated_offset_log_appends_no_rows(spark, folder):
    rows = [
        record(offset, insert(1), partition)
        for partition in range(3)
        for offset in (5, 6)
    ]
    add_table_file(folder, "emp_topic", rows)
    offsets = [(0, 6, True), (0, 7, False), (1, 2, True), (9, 1, True)]
    log_rows = [
        {"batch_no": 0, "topic": EMPLOYEES.topic, "msg_partition": partition}
        | {"next_offset": offset, "is_committed": is_committed}
        for partition, offset, is_committed in offsets
    ]
    offset_log = make_df(spark, "topic_checkpoint", log_rows)
    first = ResumedBronzeStage(
        read_input_stream(folder), folder / "first", EMPLOYEES, offset_log
    )
    first.drain()
    ingested_offsets = values(first.events.read(), "msg_partition", "msg_offset")
    assert ingested_offsets == [(0, 6), (1, 5), (1, 6), (2, 5), (2, 6)]

    second = ResumedBronzeStage(
        read_input_stream(folder), folder / "second", EMPLOYEES, first.offset_log()
    )
    second.drain()
    assert second.events.read().isEmpty()


def test_replay_resumes_after_crash_between_write_and_commit(folder):
    add_table_file(
        folder, "emp_bronze", [event(n, 1, "u", 1, batch_no=n) for n in (10, -1, 2)]
    )

    def open_stage():
        replay = BatchReplay(folder.path, "emp_bronze", folder / "bronze")
        return HistoryStage(replay, folder, EMPLOYEES, BRONZE_ORDER), replay

    stage, replay = open_stage()
    with crash_drill(stage, from_batch=1):
        stage.replay(replay)
    assert values(stage.history.read(), "batch_no") == [-1, 2]
    assert values(stage.progress.read(), "batch_id") == [0]

    stage, replay = open_stage()
    stage.replay(replay)
    assert values(stage.history.read(), "batch_no") == [-1, 2, 10]
    assert not list(Path((folder / "bronze").path).rglob("part-*"))


@pytest.mark.parametrize("max_bytes", [None, 1])
def test_silver_is_independent_of_bronze_batch_size(folder, max_bytes):
    for offset, (ts_ms, dept) in enumerate([(9, "Newer"), (5, "Late")]):
        archive = add_table_file(
            folder, "emp_topic", [record(offset, insert(1, ts_ms, dept=dept))]
        )
    pipeline = Medallion(
        stream_archive(archive, max_bytes), folder, EMPLOYEES, guard=False
    )
    pipeline.drain()
    assert values(pipeline.silver.history.read(), "dept_name") == ["Newer"]
    assert values(pipeline.silver.current.read(), "dept_name") == ["Newer"]


def test_redriven_event_reaches_silver_exactly_once(folder):
    unwrapped_payload = json.dumps(json.loads(insert(2))["payload"]).encode()
    add_table_file(folder, "emp_topic", records([insert(1), unwrapped_payload, b"{}"]))
    redrive_counts = []
    for _ in range(3):
        pipeline = Medallion(read_input_stream(folder), folder, EMPLOYEES)
        pipeline.drain()
        redrive_counts.append(pipeline.bronze.redrive())
    assert redrive_counts == [1, 0, 0]
    assert values(pipeline.silver.history.read(), "emp_id", "msg_offset") == [
        (1, 0),
        (2, 1),
    ]


def test_stream_cleans_up_scratch_tables(spark, folder, configure, monkeypatch):
    configure(SMALL_TABLE_ROWS_CONF, 1)
    # Other applications may be using the session's shared folder.
    shared_dir = folder / "shared"
    monkeypatch.setattr("tributary.folders.shared_folder", lambda _: shared_dir)
    for run in range(2):
        add_table_file(
            folder, "emp_bronze", [event(2 * run + n, 1, "u", n) for n in range(2)]
        )
        dept_assignments_stream(spark, folder.path, out_dir=(folder / "out").path)
    assert shared_dir.exists() and not shared_dir.children()


def test_current_state_picks_up_new_column_on_restart(folder):
    def run(spec, emp_id):
        add_table_file(
            folder, "emp_topic", [record(emp_id, insert(emp_id, cost_centre="CC-1"))]
        )
        stage = CurrentStateStage(read_input_stream(folder), folder / "state", spec)
        stage.drain()
        return stage.current.read()

    run(EMPLOYEES, emp_id=1)
    current = run(EMPLOYEES.with_columns(cost_centre="string"), emp_id=2)
    assert values(current, "emp_id", "cost_centre") == [(1, None), (2, "CC-1")]


def make_gold_stage(folder, **options) -> GoldStage:
    states = as_state(read_input_stream(folder, "emp_bronze"))
    return GoldStage(
        states, folder / "gold", EMPLOYEES, DEPARTMENTS, order=BRONZE_ORDER, **options
    )


def test_gold_matches_full_recompute_after_each_batch_and_crash(
    spark, folder, configure
):
    configure(BUCKET_ROWS_CONF, 23)
    staff = [
        event(n, n, "r", 10, dept=[None, "A", "B"][n % 3], salary=str(n))
        for n in range(90)
    ]
    batches = {
        "first load": [*staff, event(90, 90, "r", 10, dept="Alone")],
        "a mover, a joiner and a late event": [
            event(100, 40, "u", 20, dept="B", salary="40.5"),
            event(101, 500, "c", 20, dept="New", salary=None),
            event(102, 41, "d", 5),
        ],
        "extremes and a last member leave": [
            event(103, 0, "d", 30),
            event(104, 88, "u", 30, dept="A", salary="50"),
            event(105, 90, "d", 30),
        ],
    }
    for name, events in batches.items():
        add_table_file(folder, "emp_bronze", events)
        stage = make_gold_stage(folder)
        before = stage.read().toArrow()
        with crash_drill(stage):
            stage.drain()
        assert_tables_equal(stage.read(), before)

        stage = make_gold_stage(folder)
        stage.drain()
        history = as_state(read_table(spark, folder.path, "emp_bronze"))
        live = live_rows(latest_per_key(history, EMPLOYEES.keys, BRONZE_ORDER))
        assert_tables_equal(stage.read(), summarize(live, DEPARTMENTS))
        assert_tables_equal(pq.read_table(stage.plain.folder.path), stage.read())
    assert [version.batch_id for version in stage.versions.versions()] == [0, 1, 2]
    progress_rows = values(stage.progress.read(), "batch_id", "live_rows", "rows_out")
    assert progress_rows == [(0, 91, 4), (1, 92, 5), (2, 90, 4)]


def test_gold_reads_one_bucket_when_minimum_row_is_deleted(
    folder, configure, monkeypatch
):
    configure(BUCKET_ROWS_CONF, 10)
    add_table_file(
        folder, "emp_bronze", [event(n, n, "r", 10, salary=str(n)) for n in range(70)]
    )
    stage = make_gold_stage(folder)
    stage.drain()
    assert len(stage.state.store.current().parts) == 8
    scanned_buckets = set()
    read_parts = stage.state.store.read_parts

    def spy_read_parts(parts, schema):
        scanned_buckets.update(part.rpartition("/")[2] for part in parts)
        return read_parts(parts, schema)

    monkeypatch.setattr(stage.state.store, "read_parts", spy_read_parts)
    add_table_file(folder, "emp_bronze", [event(70, 0, "d", 20)])
    stage.drain()
    assert len(scanned_buckets) == 1
    assert values(stage.read(), "headcount", "min_salary") == [(69, 1)]


def test_long_running_stages_start_empty_and_process_new_records(spark, folder):
    batches = [
        [insert(1), insert(2, cents=300_00)],
        [make_envelope("d", 2, before=image(1)), None],
    ]
    summaries = []
    pipeline = Medallion(read_input_stream(folder), folder, EMPLOYEES, DEPARTMENTS)
    with standing(pipeline.stages, interval_seconds=0.1) as queries:
        assert pipeline.gold.read().isEmpty()
        for batch_no, record_values in enumerate(batches):
            add_table_file(folder, "emp_topic", records(record_values, 10 * batch_no))
            for query in queries:
                query.processAllAvailable()
            summaries += values(pipeline.gold.read(), "headcount", "avg_salary")
    assert summaries == [(2, Decimal(200)), (1, Decimal(300))]
    assert spark.streams.active == []
    assert values(pipeline.progress().where("batch_id = 1"), "stage") == [
        "bronze",
        "gold",
        "silver",
    ]
