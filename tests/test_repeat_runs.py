"""Idempotency tests for jobs that write or repair tables."""

import pyarrow.parquet as pq
import pytest

from tests.awkward import generate_edge_case_tables, write_tables
from tests.compare import EXPECTED_SQL, assert_tables_equal, run_duckdb
from tests.samples import add_table_file, make_arrow_table, event, values
from tributary.hr import EMPLOYEES
from tributary.plans.catalog import JOBS
from tributary.sinks.topic import TopicFolder
from tributary.sinks.versions import VersionedFolder
from tributary.sources.tables import read_table


@pytest.mark.parametrize(
    "name",
    [
        "bronze_compact_by_day",
        "gold_incremental_refresh",
        "medallion_backfill",
        "merge_with_order_guard",
        "silver_upsert_stream",
        "source_to_gold_replication",
    ],
)
def test_rerun_into_same_folder_is_idempotent(spark, awkward_dir, folder, name):
    for _ in range(2):
        result = JOBS[name](spark, awkward_dir, out_dir=folder.path)
    assert_tables_equal(result, run_duckdb(EXPECTED_SQL[name], awkward_dir))


def test_in_place_history_compaction_is_idempotent_and_preserves_gold(spark, folder):
    history = add_table_file(
        folder, "emp_history", generate_edge_case_tables(1)["emp_history"]
    )
    expected_gold = run_duckdb(EXPECTED_SQL["gold_summary_stream"], folder.path)
    row_counts = [read_table(spark, folder.path, "emp_history").count()]
    for _ in range(2):
        JOBS["history_compaction"](
            spark, folder.path, out_dir=history.path, horizon_ms=1
        )
        row_counts.append(read_table(spark, folder.path, "emp_history").count())
    assert row_counts[0] > row_counts[1] == row_counts[2]
    assert_tables_equal(JOBS["gold_summary_stream"](spark, folder.path), expected_gold)


def test_in_place_resync_matches_source_and_supersedes_older_events(spark, folder):
    data_dir = write_tables(folder, generate_edge_case_tables(1))
    for _ in range(2):
        repaired = JOBS["silver_resync_from_source"](
            spark, data_dir, out_dir=data_dir / "emp_silver.parquet"
        )
    assert set(values(repaired, "repair")) == {"none"}
    source = read_table(spark, data_dir, "emp_source")
    assert_tables_equal(repaired.where("NOT is_deleted").select(source.columns), source)
    assert source.exceptAll(JOBS["live_employees"](spark, data_dir)).isEmpty()


@pytest.mark.parametrize("in_place", [False, True])
def test_purge_removes_exactly_the_reported_employees(
    spark, awkward_dir, folder, in_place
):
    names = ("emp_silver", "emp_history", "emp_bronze")
    tables = generate_edge_case_tables(1)
    if in_place:
        single_file = folder / "emp_silver.parquet"
        pq.write_table(
            make_arrow_table("emp_silver", tables["emp_silver"]), single_file.path
        )
        write_tables(folder, {name: tables[name] for name in names[1:]})
    data_dir = folder.path if in_place else awkward_dir
    report = JOBS["purge_deleted_employees"](spark, data_dir, out_dir=folder.path)
    assert_tables_equal(
        report, run_duckdb(EXPECTED_SQL["purge_deleted_employees"], awkward_dir)
    )
    purged_ids = values(report, "emp_id")
    assert purged_ids
    for name in names:
        before, after = (
            read_table(spark, path, name) for path in (awkward_dir, folder.path)
        )
        assert_tables_equal(
            after,
            before.where(before.emp_id.isNull() | ~before.emp_id.isin(purged_ids)),
        )
    assert JOBS["purge_deleted_employees"](spark, folder.path).isEmpty()


@pytest.mark.parametrize(
    "name", ["bronze_resume_from_checkpoint", "quarantine_redrive"]
)
def test_rerun_ingests_and_returns_no_rows(spark, data_root, folder, name):
    results = [
        JOBS[name](spark, data_root / "sf0.01", out_dir=folder.path) for _ in range(2)
    ]
    assert [result.isEmpty() for result in results] == [False, True]


def test_republish_appends_only_new_events(spark, folder):
    for events in (
        [event(5, 1, "c", 1)],
        [event(2, 1, "u", 2), event(9, 1, "d", 3)],
        [],
    ):
        add_table_file(folder, "emp_bronze", events)
        result = JOBS["bronze_republish"](
            spark, folder.path, out_dir=(folder / "topic").path
        )
    assert values(result, "bronze_id", "record_no") == [(2, 0), (5, 0), (9, 0), (9, 1)]
    written = TopicFolder(folder / "topic", EMPLOYEES).read()
    assert values(written, "msg_offset") == [0, 1, 2, 3]
    assert values(written, "string(msg_value)") == values(result, "msg_value")


def test_topic_compaction_leaves_retained_records_unchanged(spark, awkward_dir, folder):
    result = JOBS["topic_compaction"](spark, awkward_dir, out_dir=folder.path)
    archive = VersionedFolder(folder).read()
    assert archive.count() == result.count()
    assert archive.exceptAll(read_table(spark, awkward_dir, "emp_topic")).isEmpty()
