"""Tests for sketch error bounds and model accuracy on holdout data."""

import math
from bisect import bisect_left, bisect_right
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.compare import run_duckdb
from tests.samples import add_table_file, event, values
from tributary.operators.sketches import find_hot_keys
from tributary.plans import estimates
from tributary.plans.common_sql import (
    EVENTS,
    NEWEST_FIRST,
    qualify_first_row,
    integer,
    utc_day,
)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return data_root / "sf0.01" if request.param == "sample" else awkward_dir


def query_exact_rows(sql: str, data_dir) -> list[tuple]:
    return [tuple(row.values()) for row in run_duckdb(sql, data_dir).to_pylist()]


def assert_quantiles(
    sorted_values: list, estimated: dict[float, object], error: float
) -> None:
    assert list(estimated.values()) == sorted(estimated.values())
    tolerance = error * len(sorted_values) + 1
    for quantile, value in estimated.items():
        min_rank = bisect_left(sorted_values, value) + 1
        max_rank = bisect_right(sorted_values, value)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def test_salary_quartiles_are_within_rank_error_bound(spark, data_dir):
    sql = """SELECT dept_name, list(salary ORDER BY salary) FROM emp_silver
        WHERE NOT is_deleted AND salary IS NOT NULL GROUP BY dept_name"""
    exact = dict(query_exact_rows(sql, data_dir))
    for dept, count, p25, p50, p75 in estimates.approx_salary_quantiles(
        spark, data_dir
    ).collect():
        salaries = exact.pop(dept)
        assert count == len(salaries)
        assert_quantiles(salaries, {0.25: p25, 0.5: p50, 0.75: p75}, error=0.01)
    assert not exact


def test_capture_lag_percentiles_are_within_rank_error_bound(spark, data_dir):
    sql = f"""WITH {EVENTS}, timed AS (SELECT *, {integer("origin", "ts_ms")} AS at_ms FROM sound)
        SELECT {utc_day("at_ms")}, list_sort(list(cdc_ts_ms - at_ms)) FROM timed
        WHERE cdc_op <> 'r' AND at_ms IS NOT NULL GROUP BY 1"""
    exact = dict(query_exact_rows(sql, data_dir))
    for day, count, p50, p95, p99, max_lag in estimates.approx_capture_lag(
        spark, data_dir
    ).collect():
        lags = exact.pop(day)
        assert (count, max_lag) == (len(lags), lags[-1])
        assert_quantiles(lags, {0.5: p50, 0.95: p95, 0.99: p99}, error=0.002)
    assert not exact


def test_distinct_employee_counts_are_within_five_percent(spark, data_dir):
    sql = f"""SELECT {utc_day("cdc_ts_ms")}, list(emp_id) FROM emp_bronze
        WHERE cdc_op <> 'r' GROUP BY 1"""
    keys_by_day = dict(query_exact_rows(sql, data_dir))
    result = estimates.approx_changed_employees(spark, data_dir).collect()
    assert sorted(row.event_day for row in result) == sorted(keys_by_day)
    for day, event_count, daily_estimate, weekly_estimate in result:
        weekly_keys = {
            key
            for other_day in keys_by_day
            if 0 <= (day - other_day).days < 7
            for key in keys_by_day[other_day]
        }
        assert event_count == len(keys_by_day[day])
        assert daily_estimate == pytest.approx(
            len(set(keys_by_day[day])), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(len(weekly_keys), rel=0.05, abs=2)


def test_detects_all_hot_keys_and_excludes_infrequent_keys(spark, data_dir):
    sql = """SELECT batch_no, emp_id, count(*), (sum(count(*)) OVER (PARTITION BY batch_no))::BIGINT
        FROM emp_bronze GROUP BY batch_no, emp_id"""
    hot_keys = {
        row[:2]: row for row in estimates.approx_hot_keys(spark, data_dir).collect()
    }
    for batch_no, emp_id, count, total in query_exact_rows(sql, data_dir):
        if row := hot_keys.pop((batch_no, emp_id), None):
            assert row.batch_events == total
            assert count >= 0.005 * total >= abs(row.est_events - count)
        else:
            assert count < 0.01 * total
    assert not hot_keys


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    key = F.when(row_id % 100 == 0, -1).when(row_id % 250 == 1, -2).otherwise(row_id)
    df = spark.range(500_000, numPartitions=16).select(
        F.lit(0).alias("batch"), key.alias("key")
    )
    [hot_key] = find_hot_keys(df, ["batch"], "key", share=0.01).collect()
    assert hot_key.key == -1
    assert hot_key.estimated_rows == pytest.approx(5_000, abs=250)


def test_salary_model_outperforms_median_baseline_on_holdout(spark, data_root):
    predictions = (
        estimates.salary_model(spark, data_root / "sf0.01")
        .toPandas()
        .astype({"salary": float})
    )
    in_range = predictions[predictions.salary.between(1_000, 1_000_000)]
    holdout = in_range[in_range.is_holdout]
    train_median = in_range[~in_range.is_holdout].salary.median()
    median_abs_error = (holdout.salary - holdout.expected_salary).abs().median()
    assert median_abs_error <= 0.6 * (holdout.salary - train_median).abs().median()


def test_holdout_salaries_do_not_leak_into_training(spark, folder):
    def predict_salaries(subdir: str, holdout_salary: int) -> list[tuple]:
        rows = generate_edge_case_tables(1)["emp_source"]
        for row in rows:
            is_holdout = row["emp_id"] % 5 == 0
            row["salary"] = Decimal(
                holdout_salary if is_holdout else 200 * row["emp_id"]
            )
        rows[0]["city_location"] = "Never seen in training"
        add_table_file(folder / subdir, "emp_source", rows)
        scored = estimates.salary_model(spark, (folder / subdir).path)
        return values(scored, "emp_id", "expected_salary")

    predictions = predict_salaries("low", 2_000)
    assert predictions == predict_salaries("high", 900_000)
    assert len(predictions) == 70
    assert all(0 < salary < math.inf for _, salary in predictions)


def test_leaver_risk_model_meets_minimum_holdout_auc(spark, data_root):
    holdout = (
        estimates.leaver_risk_model(spark, data_root / "sf0.1")
        .where("is_holdout")
        .toPandas()
    )
    positive_scores = holdout[holdout.has_left].risk.to_numpy()
    negative_scores = holdout[~holdout.has_left].risk.to_numpy()
    assert len(positive_scores) >= 100
    assert (
        np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
    ) / 2 >= 0.6


def test_every_live_employee_has_label_and_risk_score(spark, awkward_dir):
    sql = f"""WITH latest AS (SELECT * FROM emp_bronze {qualify_first_row("emp_id", NEWEST_FIRST)})
        SELECT emp_id, coalesce(cdc_op = 'd', false), emp_id % 5 = 0
        FROM emp_silver LEFT JOIN latest USING (emp_id) WHERE NOT is_deleted ORDER BY emp_id"""
    scored = estimates.leaver_risk_model(spark, awkward_dir).where(
        "risk BETWEEN 0 AND 1"
    )
    assert values(scored.drop("risk")) == query_exact_rows(sql, awkward_dir)


def test_holdout_leaver_labels_do_not_leak_into_training(spark, folder):
    add_table_file(
        folder, "emp_silver", [{"emp_id": n, "is_deleted": False} for n in range(10)]
    )
    add_table_file(folder, "emp_bronze", [event(n, n, "d", 1) for n in (0, 5)])
    assert values(estimates.leaver_risk_model(spark, folder.path), "risk") == [0.0] * 10
