"""Test that published CDC records match their source rows when decoded in plain Python."""

import base64
import json
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_tables_equal
from tests.samples import EPOCH, wire
from tributary.hr import EMPLOYEES
from tributary.operators.reconcile import replica
from tributary.operators.state import live_rows
from tributary.operators.timeline import SMALL_TABLE_ROWS_CONF
from tributary.plans import capture
from tributary.sinks.topic import TopicFolder
from tributary.sources.tables import read_table


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir, configure):
    if request.param == "sample":
        return data_root / "sf0.001"
    configure(SMALL_TABLE_ROWS_CONF, 1)
    return awkward_dir


def read_rows_by_key(data_dir, table: str, key: str = "emp_id") -> dict[int, dict]:
    return {
        row[key]: row
        for row in pq.read_table(data_dir / f"{table}.parquet").to_pylist()
    }


def decode_image(image: dict | None) -> dict | None:
    if image is None:
        return None
    decoders = {
        "salary": lambda text: Decimal(
            int.from_bytes(base64.b64decode(text), signed=True)
        )
        / 100,
        "hire_date": lambda days: EPOCH.date() + timedelta(days=days),
        "updated_at": lambda micros: EPOCH + timedelta(microseconds=micros),
    }
    return image | {
        col: decode(image[col])
        for col, decode in decoders.items()
        if image[col] is not None
    }


def salary_wire(row: dict | None) -> str | None:
    return (
        None if row is None or row["salary"] is None else wire(int(row["salary"] * 100))
    )


def make_key_json(emp_id: int) -> str:
    return f'{{"emp_id":{emp_id}}}'


def assert_topic_matches(folder, expected: list[dict]) -> None:
    """Check records, contiguous offsets, one partition per key and that tombstones follow deletes."""
    written = (
        TopicFolder(folder, EMPLOYEES)
        .read()
        .toArrow()
        .sort_by("msg_offset")
        .to_pylist()
    )
    messages = [
        (r["msg_key"].decode(), r["msg_value"] and r["msg_value"].decode())
        for r in written
    ]
    assert Counter(messages) == Counter(
        (row["msg_key"], row["msg_value"]) for row in expected
    )
    key_partitions = {(row["msg_key"], row["msg_partition"]) for row in written}
    assert len(key_partitions) == len(dict(key_partitions))
    partitions = defaultdict(list)
    for row in written:
        partitions[row["msg_partition"]].append(row)
    for rows in partitions.values():
        assert [row["msg_offset"] for row in rows] == list(range(len(rows)))
        for previous, row in pairwise(rows):
            if row["msg_value"] is None:
                assert previous["msg_key"] == row["msg_key"]
                assert json.loads(previous["msg_value"])["payload"]["op"] == "d"


def test_snapshot_contains_all_source_rows(spark, data_dir, folder):
    result = capture.initial_snapshot_publish(
        spark, data_dir, out_dir=folder.path, at_ms=7
    )
    published = result.toArrow().to_pylist()
    source = read_rows_by_key(data_dir, "emp_source")
    assert sorted(row["emp_id"] for row in published) == sorted(source)
    source_metadata = {
        "schema": "public",
        "table": "emp",
        "snapshot": "true",
        "ts_ms": 7,
    }
    for row in published:
        payload = json.loads(row["msg_value"])["payload"]
        after = payload["after"]
        assert (row["topic"], row["msg_key"]) == (
            "hr.public.emp",
            make_key_json(row["emp_id"]),
        )
        assert (payload["op"], payload["ts_ms"], payload["before"]) == ("r", 7, None)
        assert payload["source"].items() >= source_metadata.items()
        assert decode_image(after) == source[row["emp_id"]]
        assert (
            row["salary_wire"] == after["salary"] == salary_wire(source[row["emp_id"]])
        )
        assert (row["hire_days"], row["updated_us"]) == (
            after["hire_date"],
            after["updated_at"],
        )
    assert_topic_matches(folder, published)


def test_applying_captured_changes_reproduces_next_export(spark, data_dir, folder):
    result = capture.change_capture_publish(spark, data_dir, out_dir=folder.path)
    published = result.toArrow().to_pylist()
    state = read_rows_by_key(data_dir, "emp_source")
    next_export = read_rows_by_key(data_dir, "emp_source_next")
    tombstones = [row for row in published if row["record_no"] == 1]
    assert sorted(row["emp_id"] for row in tombstones) == sorted(
        state.keys() - next_export.keys()
    )
    assert not any(
        r["op"] or r["msg_value"] or r["before_salary_wire"] for r in tombstones
    )
    for row in (row for row in published if row["record_no"] == 0):
        payload = json.loads(row["msg_value"])["payload"]
        before = decode_image(payload["before"])
        after = decode_image(payload["after"])
        assert state.pop(row["emp_id"], None) == before != after
        assert (
            row["op"]
            == payload["op"]
            == ("u" if before and after else "d" if before else "c")
        )
        assert payload["ts_ms"] == capture.NEXT_EXPORT_MS
        assert row["before_salary_wire"] == salary_wire(before)
        assert row["after_salary_wire"] == salary_wire(after)
        if after:
            state[row["emp_id"]] = after
    assert state == next_export
    assert_topic_matches(folder, published)


def test_republished_history_decodes_to_original_events(spark, data_dir, folder):
    published = (
        capture.bronze_republish(spark, data_dir, out_dir=folder.path)
        .toArrow()
        .to_pylist()
    )
    events = read_rows_by_key(data_dir, "emp_bronze", "bronze_id")
    expected = [(n, 0) for n in events] + [
        (n, 1) for n in events if events[n]["cdc_op"] == "d"
    ]
    assert sorted((row["bronze_id"], row["record_no"]) for row in published) == sorted(
        expected
    )
    for row in published:
        event = events[row["bronze_id"]]
        assert row["msg_key"] == make_key_json(event["emp_id"])
        if row["record_no"] == 1:
            assert row["msg_value"] is row["salary_wire"] is row["hire_days"] is None
            continue
        payload = json.loads(row["msg_value"])["payload"]
        image_field, null_field = (
            ("before", "after") if event["cdc_op"] == "d" else ("after", "before")
        )
        assert payload[null_field] is None
        assert decode_image(payload[image_field]) == {
            name: event[name] for name in EMPLOYEES.columns
        }
        assert (payload["op"], payload["ts_ms"]) == (
            event["cdc_op"],
            event["cdc_ts_ms"],
        )
        assert payload["source"]["lsn"] == event["cdc_lsn"]
        assert row["salary_wire"] == salary_wire(event)
    assert_topic_matches(folder, published)


def test_incremental_publish_appends_to_topic_and_is_idempotent(
    spark, data_dir, folder
):
    snapshot = capture.initial_snapshot_publish(spark, data_dir, out_dir=folder.path)
    capture.change_capture_publish(spark, data_dir, out_dir=folder.path)
    changes = capture.change_capture_publish(spark, data_dir, out_dir=folder.path)
    assert_topic_matches(
        folder, snapshot.toArrow().to_pylist() + changes.toArrow().to_pylist()
    )
    # Some updates set a column to null, which is only preserved when decoding full row images.
    live_df = live_rows(
        replica(TopicFolder(folder, EMPLOYEES).read(), EMPLOYEES, image="op")
    )
    assert_tables_equal(
        live_df.select(*EMPLOYEES.columns),
        read_table(spark, data_dir, "emp_source_next"),
    )
