"""Tests for current-state resolution and summary aggregations."""

from decimal import Decimal

from pyspark.sql import functions as F

from tests.compare import to_multiset
from tests.samples import event, make_df, values
from tributary.hr import DEPARTMENTS
from tributary.operators.keys import join_salted, with_group_totals
from tributary.operators.state import (
    BRONZE_ORDER,
    as_state,
    candidates,
    latest_per_key,
    live_rows,
)
from tributary.operators.summary import roll_up, summarize

STATE_SCHEMA = (
    "emp_id bigint, dept_name string, salary decimal(10,2), is_deleted boolean"
)


def state(emp_id, dept, salary, is_deleted=False) -> dict:
    salary = None if salary is None else Decimal(salary)
    return {
        "emp_id": emp_id,
        "dept_name": dept,
        "salary": salary,
        "is_deleted": is_deleted,
    }


def test_latest_per_key_orders_by_timestamp_then_lsn_then_bronze_id(spark):
    events = [
        event(1, emp_id=1, op="u", ts_ms=2, cdc_lsn=1),
        event(2, emp_id=1, op="u", ts_ms=1, cdc_lsn=9),
        event(3, emp_id=2, op="u", ts_ms=1, cdc_lsn=1),
        event(4, emp_id=2, op="u", ts_ms=1, cdc_lsn=None),
        event(5, emp_id=3, op="u", ts_ms=1),
        event(6, emp_id=3, op="u", ts_ms=1),
    ]
    latest_df = latest_per_key(
        make_df(spark, "emp_bronze", events), ["emp_id"], BRONZE_ORDER
    )
    assert values(latest_df, "bronze_id") == [1, 3, 6]


def test_deleted_key_stays_deleted_until_reinserted(spark):
    ops = {1: "cud", 2: "cdc", 3: "d"}
    events = [
        event(0, key, op, ts_ms) for key in ops for ts_ms, op in enumerate(ops[key])
    ]
    latest_df = latest_per_key(
        as_state(make_df(spark, "emp_bronze", events)), ["emp_id"], BRONZE_ORDER
    )
    assert values(latest_df, "emp_id", "is_deleted") == [
        (1, True),
        (2, False),
        (3, True),
    ]
    assert values(live_rows(latest_df), "emp_id") == [2]


def test_event_overrides_stored_row_with_same_timestamp(spark):
    stored_rows = [state(key, "Stored", 1) | {"cdc_ts_ms": 5} for key in (1, 2)]
    events = [event(1, emp_id=1, op="u", ts_ms=5), event(2, emp_id=2, op="u", ts_ms=4)]
    candidates_df = candidates(
        make_df(spark, "emp_silver", stored_rows), make_df(spark, "emp_bronze", events)
    )
    latest_df = latest_per_key(candidates_df, ["emp_id"], BRONZE_ORDER)
    assert values(latest_df, "emp_id", "dept_name") == [(1, "Sales"), (2, "Stored")]


def test_summarize_keeps_null_group_and_ignores_null_values(spark):
    rows = [state(1, None, "10.00"), state(2, None, "10.01"), state(3, None, None)]
    rows += [
        state(4, "Debt", "-10.00"),
        state(5, "Debt", "-10.01"),
        state(None, "Unpaid", None),
    ]
    assert values(summarize(make_df(spark, STATE_SCHEMA, rows), DEPARTMENTS)) == [
        (None, 3, Decimal("10.01"), Decimal("10.00"), Decimal("10.01")),
        ("Debt", 2, Decimal("-10.01"), Decimal("-10.01"), Decimal("-10.00")),
        ("Unpaid", 0, None, None, None),
    ]


def test_average_is_rounded_to_six_decimals_then_two(spark):
    salary = F.when(F.col("id") < 10_000, 0.01).otherwise(0).cast("decimal(10,2)")
    columns = {"emp_id": F.col("id"), "dept_name": F.lit("A"), "salary": salary}
    df = spark.range(20_001).withColumns(columns)
    assert values(summarize(df, DEPARTMENTS), "avg_salary") == [Decimal("0.01")]


def test_rollup_average_adds_no_extra_rounding(spark):
    salary = F.when(F.col("id") < 14_998, 100.01).otherwise(100).cast("decimal(10,2)")
    columns = {"emp_id": F.col("id"), "dept_name": F.lit("A"), "salary": salary}
    rollup_df = roll_up(spark.range(29_999).withColumns(columns), DEPARTMENTS)
    assert values(rollup_df, "avg_salary") == [Decimal("100.00")] * 2


def test_group_totals_are_added_to_all_rows_including_null_keys(spark):
    df = spark.range(300).select("id", F.nullif(F.col("id") % 2, F.lit(0)).alias("key"))
    aggregations = {"size": (F.sum, F.lit(1)), "top": (F.max, "id")}
    result_df = with_group_totals(df, ["key"], ["id"], aggregations)
    assert to_multiset(result_df.select("key", "size", "top")) == {
        (None, 150, 298): 150,
        (1, 150, 299): 150,
    }


def test_salted_join_distributes_hot_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(800).withColumn("key", F.col("id") % 1)
    lookup_df = spark.range(2).select(
        F.col("id").alias("key"), F.lit("found").alias("note")
    )
    joined_df = join_salted(skewed_df, lookup_df, ["key"], ["id"], "left")
    partition_sizes = to_multiset(joined_df.select("note", F.spark_partition_id()))
    assert {note for note, _ in partition_sizes} == {"found"}
    assert partition_sizes.total() == 800 and max(partition_sizes.values()) < 400
