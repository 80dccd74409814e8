"""Tests for upsert change tracking: edge-case results and shuffle volume."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from tests.samples import EPOCH, event, make_df, values
from tributary.hr import EMPLOYEES
from tributary.operators.merge import (
    row_effects,
    compute_upsert_states,
    with_sync_times,
)
from tributary.operators.state import BRONZE_ORDER
from tributary.session import shuffle_partitions

HOT_KEY = -1


def make_stored_row(emp_id, dept="Sales", hour=-1, **overrides) -> dict:
    return {
        "emp_id": emp_id,
        "dept_name": dept,
        "salary": Decimal(100),
        "is_deleted": False,
        "last_cdc_op": "u",
        "last_synced_at": EPOCH + timedelta(hours=hour),
        **overrides,
    }


# Synthetic data: null and duplicate IDs, null and empty strings, and events with a null batch_no.
EDGE_CASE_STORED_ROWS = [
    make_stored_row(None),
    make_stored_row(1, dept=None),
    make_stored_row(2, "First", hour=-2),
    make_stored_row(2, "Second", hour=-3),
    make_stored_row(3, "First", cdc_ts_ms=99),
    make_stored_row(3, "Sales", cdc_ts_ms=98),
    make_stored_row(4, is_deleted=None),
    make_stored_row(6, "Stored"),
]
EDGE_CASE_EVENTS = [
    event(1, None, "u", 1, batch_no=0),
    event(2, None, "d", 2, batch_no=1),
    event(3, 1, "u", 1, batch_no=0, dept=None),
    event(4, 1, "u", 2, batch_no=1, dept=""),
    event(5, 1, "u", 3, batch_no=2, dept=""),
    event(6, 3, "u", 1, batch_no=1),
    event(6, 3, "u", 1, batch_no=1),
    event(7, 4, "u", 1, batch_no=0),
    event(8, 5, "u", 9, batch_no=0, cdc_lsn=1),
    event(9, 5, "u", 9, batch_no=0, dept="Sales "),
    event(10, 5, "u", 1, batch_no=2, dept="Sales "),
    event(11, 6, "u", 2) | {"batch_no": None},
    event(12, 6, "u", 1, dept="Older") | {"batch_no": None},
    event(13, 6, "u", 3, batch_no=2),
]


@pytest.fixture(
    params=[(), (None, 5), (None, 1, 3, 4, 5, 6)], ids=["calm", "some_hot", "all_hot"]
)
def odd_events(request) -> list[dict]:
    """Return the edge-case events, plus superseded ones that add skew without changing results."""
    hot_rows = [row for row in EDGE_CASE_EVENTS if row["emp_id"] in request.param]
    stale = [
        row | {"cdc_ts_ms": -n, "dept_name": "Older"}
        for row in hot_rows
        for n in range(20)
    ]
    return EDGE_CASE_EVENTS + stale


@pytest.fixture
def shuffled_rows(configure):
    """Return a function that runs a query and lists row counts per shuffle, last shuffle first."""
    configure("spark.sql.adaptive.enabled", "false")

    def collect_shuffle_counts(node) -> list[int]:
        is_shuffle = node.nodeName() == "Exchange"
        children = node.children()
        counts = (
            [node.longMetric("shuffleRecordsWritten").value()] if is_shuffle else []
        )
        for index in range(children.size()):
            counts += collect_shuffle_counts(children.apply(index))
        return counts

    def run(df: DataFrame) -> list[int]:
        df.collect()
        return collect_shuffle_counts(df._jdf.queryExecution().executedPlan())

    return run


def updates(keys, batches: int, per_batch: int = 1) -> list[dict]:
    changes = [
        (key, batch)
        for batch in range(batches)
        for key in keys
        for _ in range(per_batch)
    ]
    return [
        event(n, key, "u", n, batch, salary=n) for n, (key, batch) in enumerate(changes)
    ]


def compute_sync_times(spark, stored: list[dict], events: list[dict]) -> DataFrame:
    bronze = make_df(spark, "emp_bronze", events)
    states = compute_upsert_states(
        make_df(spark, "emp_silver", stored), bronze, EMPLOYEES, BRONZE_ORDER
    )
    return with_sync_times(states, bronze, EMPLOYEES)


def effects(spark, stored: list[dict], events: list[dict]) -> DataFrame:
    tables = make_df(spark, "emp_silver", stored), make_df(spark, "emp_bronze", events)
    return row_effects(compute_upsert_states(*tables, EMPLOYEES, BRONZE_ORDER))


def test_sync_times_with_edge_case_rows(spark, odd_events):
    result = compute_sync_times(spark, EDGE_CASE_STORED_ROWS, odd_events)
    hour_expr = "unix_seconds(last_synced_at) DIV 3600"
    assert values(result, "emp_id", "dept_name", "changing_batches", hour_expr) == [
        (None, "Sales", 1, 1),
        (1, "", 1, 1),
        (2, "First", 0, -2),
        (2, "Second", 0, -2),
        (3, "Sales", 0, -1),
        (4, "Sales", 1, 0),
        (5, "Sales ", 2, 2),
        (6, "Sales", 0, -1),
    ]


def test_sync_times_with_empty_table(spark):
    assert values(
        compute_sync_times(spark, [make_stored_row(1)], []), "changing_batches"
    ) == [0]
    assert values(
        compute_sync_times(spark, [], updates([1], batches=2)), "changing_batches"
    ) == [2]


def test_sync_times_shuffle_each_row_once(spark, shuffled_rows):
    stored = [make_stored_row(key) for key in range(200)]
    events = updates(range(200), batches=3)
    assert shuffled_rows(compute_sync_times(spark, stored, events)) == [
        len(stored) + len(events)
    ]


@pytest.mark.parametrize("batches", [3, 300])
def test_hot_key_is_preaggregated_to_one_row_per_batch(spark, shuffled_rows, batches):
    uniform = updates(range(200), batches=3)
    skewed = updates([HOT_KEY], batches, 3000 // batches)
    by_key, by_key_and_batch = shuffled_rows(
        compute_sync_times(spark, [], uniform + skewed)
    )
    assert by_key == len(uniform) + batches
    assert by_key_and_batch < len(uniform)


def test_row_effects_with_edge_case_rows(spark, odd_events):
    counts = effects(spark, EDGE_CASE_STORED_ROWS, odd_events)
    assert values(
        counts, "batch_no", "inserted", "updated", "unchanged", "row_effects"
    ) == [
        (0, 1, 1, 2, 3),
        (1, 0, 2, 1, 4),
        (2, 0, 1, 2, 2),
    ]


def test_row_effects_with_empty_table(spark):
    assert values(effects(spark, [make_stored_row(1)], [])) == []
    counts = effects(spark, [], updates([1], batches=2, per_batch=2))
    assert values(counts, "batch_no", "staged", "inserted") == [(0, 1, 1), (1, 1, 0)]


def test_row_effects_shuffle_each_row_once_then_only_partial_counts(
    spark, shuffled_rows
):
    stored = [make_stored_row(key) for key in range(200)]
    events = updates(range(200), batches=3)
    agg_shuffle_size, *input_shuffle_sizes = shuffled_rows(
        effects(spark, stored, events)
    )
    assert input_shuffle_sizes == [len(stored) + len(events)]
    assert agg_shuffle_size <= 3 * shuffle_partitions(spark)
