"""Tests for batch and streaming reads when a new table version is published."""

import pytest

from tests.samples import add_table_file, event, make_df, values
from tributary.plans.catalog import JOBS
from tributary.sinks.versions import VersionedFolder
from tributary.sources.tables import read_table, stream_table


def make_update_event(bronze_id, lsn):
    return event(bronze_id, emp_id=1, op="u", ts_ms=1, cdc_lsn=lsn)


def count_streamed_events(folder, reader_name: str) -> int:
    hourly_df = JOBS["change_rate_stream"](
        folder.spark, folder.path, out_dir=(folder / reader_name).path
    )
    return sum(values(hourly_df, "events"))


def test_files_added_before_and_after_rewrite_are_read_exactly_once(spark, folder):
    bronze = add_table_file(
        folder, "emp_bronze", [make_update_event(1, lsn=1), make_update_event(2, lsn=1)]
    )
    assert count_streamed_events(folder, "early") == 2
    add_table_file(folder, "emp_bronze", [make_update_event(3, lsn=2)])
    JOBS["bronze_replay_dedup"](spark, folder.path, out_dir=bronze.path)
    add_table_file(folder, "emp_bronze", [make_update_event(4, lsn=3)])
    assert values(read_table(spark, folder.path, "emp_bronze"), "bronze_id") == [
        1,
        3,
        4,
    ]
    assert (
        count_streamed_events(folder, "early"),
        count_streamed_events(folder, "late"),
    ) == (4, 3)

    JOBS["bronze_replay_dedup"](spark, folder.path, out_dir=bronze.path)
    add_table_file(folder, "emp_bronze", [make_update_event(5, lsn=4)])
    assert values(read_table(spark, folder.path, "emp_bronze"), "bronze_id") == [
        1,
        3,
        4,
        5,
    ]
    assert count_streamed_events(folder, "late") == 4


def test_file_added_during_rewrite_is_preserved(spark, folder):
    bronze = add_table_file(folder, "emp_bronze", [make_update_event(1, lsn=1)])
    rewritten_df = read_table(spark, folder.path, "emp_bronze").distinct()
    add_table_file(folder, "emp_bronze", [make_update_event(2, lsn=2)])
    VersionedFolder(bronze).publish(rewritten_df)
    assert values(read_table(spark, folder.path, "emp_bronze"), "bronze_id") == [1, 2]


def test_uncommitted_version_is_invisible_after_writer_crash(spark, folder):
    bronze = add_table_file(folder, "emp_bronze", [make_update_event(1, lsn=1)])
    df = read_table(spark, folder.path, "emp_bronze")
    with pytest.raises(ZeroDivisionError):
        VersionedFolder(bronze).publish(df, before_switch=lambda: 1 / 0)
    assert read_table(spark, folder.path, "emp_bronze").count() == 1
    assert count_streamed_events(folder, "reader") == 1


def test_resuming_stream_raises_after_table_is_reexported(spark, folder):
    exports = VersionedFolder(folder / "emp_bronze.parquet")
    exports.publish(make_df(spark, "emp_bronze", [make_update_event(1, lsn=1)]))
    assert count_streamed_events(folder, "reader") == 1
    exports.publish(
        make_df(
            spark,
            "emp_bronze",
            [make_update_event(1, lsn=1), make_update_event(2, lsn=2)],
        )
    )
    with pytest.raises(RuntimeError, match="has been replaced"):
        count_streamed_events(folder, "reader")
    with pytest.raises(ValueError, match="has versions"):
        stream_table(spark, folder.path, "emp_bronze")
    assert count_streamed_events(folder, "new reader") == 2
