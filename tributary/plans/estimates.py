"""Estimation jobs: sketch-based aggregations over all rows and two small predictive models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.folders import materialize
from tributary.functions.clock import utc_day
from tributary.hr import EMPLOYEES, POSITIONS
from tributary.operators.envelope import parse_valid_events
from tributary.operators.models import with_probability, with_expected_amount
from tributary.operators.sketches import (
    approx_distinct_per_day,
    find_hot_keys,
    approx_quantiles,
)
from tributary.operators.state import BRONZE_ORDER, as_state, latest_per_key, live_rows
from tributary.sources.tables import read_table

# Salaries outside this range are treated as data errors and excluded from salary model training.
_PLAUSIBLE_SALARIES = (1_000, 1_000_000)


def approx_changed_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct employees changed per day and trailing week, to size merges and state."""
    changes = read_table(spark, data_dir, "emp_bronze").where("cdc_op != 'r'")
    daily = approx_distinct_per_day(
        changes, utc_day(F.col("cdc_ts_ms")), "emp_id", trailing_days=7
    )
    return daily.withColumnsRenamed(
        {
            "day": "event_day",
            "row_count": "events",
            "keys_of_day": "employees_day",
            "keys_of_period": "employees_week",
        }
    )


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary quartiles per department; unlike the mean, they are robust to outliers."""
    levels = {"p25_salary": 0.25, "p50_salary": 0.5, "p75_salary": 0.75}
    return (
        live_rows(read_table(spark, data_dir, "emp_silver"))
        .where("salary IS NOT NULL")
        .groupBy("dept_name")
        .agg(
            F.count("*").alias("salaries"),
            *approx_quantiles("salary", levels, rank_error=0.001),
        )
    )


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag between a source commit and its capture."""
    records = read_table(spark, data_dir, "emp_topic")
    levels = {"p50_lag_ms": 0.5, "p95_lag_ms": 0.95, "p99_lag_ms": 0.99}
    commit_ms = F.col("source.ts_ms")
    return (
        parse_valid_events(records, EMPLOYEES.narrowed(), source=["ts_ms"])
        .where("cdc_op != 'r' AND source.ts_ms IS NOT NULL")
        .withColumn("lag_ms", F.col("cdc_ts_ms") - commit_ms)
        .groupBy(utc_day(commit_ms).alias("commit_day"))
        .agg(
            F.count("*").alias("events"),
            *approx_quantiles("lag_ms", levels, rank_error=0.0002),
            F.max("lag_ms").alias("max_lag_ms"),
        )
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees that account for an estimated 1% or more of a batch's events."""
    events = read_table(spark, data_dir, "emp_bronze")
    return find_hot_keys(events, ["batch_no"], "emp_id", share=0.01).withColumnsRenamed(
        {"estimated_rows": "est_events", "group_rows": "batch_events"}
    )


def salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the expected salary for each employee's position to help detect data entry errors."""
    employees = read_table(spark, data_dir, "emp_source").withColumn(
        "is_holdout", _is_holdout()
    )
    is_training = ~F.col("is_holdout") & F.col("salary").between(*_PLAUSIBLE_SALARIES)
    scored = with_expected_amount(
        employees, "salary", POSITIONS.by, is_training, "expected_salary"
    )
    return scored.select("emp_id", "salary", "is_holdout", "expected_salary")


def leaver_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict attrition risk for employees in silver, using the next month's deletes as labels."""
    events = as_state(read_table(spark, data_dir, "emp_bronze"))
    leavers = latest_per_key(events, EMPLOYEES.keys, BRONZE_ORDER).where("is_deleted")
    labelled = materialize(
        live_rows(read_table(spark, data_dir, "emp_silver"))
        .join(leavers.select("emp_id", F.lit(True).alias("has_left")), "emp_id", "left")
        .fillna({"has_left": False})
        .select(
            "emp_id",
            "has_left",
            _is_holdout().alias("is_holdout"),
            _feature_tokens().alias("traits"),
        )
    )
    scored = with_probability(
        labelled, "has_left", "traits", ~F.col("is_holdout"), "risk"
    )
    return scored.drop("traits")


def _is_holdout() -> Column:
    """Flag the evaluation holdout: rows that are scored but excluded from training."""
    return F.pmod("emp_id", 5) == 0


def _feature_tokens() -> Column:
    """Encode employee attributes as feature tokens such as ``status=ACTIVE``."""
    # Bucket salary at two granularities so that adjacent narrow buckets share a feature.
    features = {
        "status": F.col("status"),
        "department": F.col("dept_name"),
        "city": F.col("city_location"),
        "pay": F.floor(F.log2("salary")),
        "pay_band": F.floor(3 * F.log2("salary")),
        "hired": F.year("hire_date"),
    }
    tokens = (
        F.concat(F.lit(f"{name}="), value.cast("string"))
        for name, value in features.items()
    )
    title_words = F.split(F.coalesce("designation", F.lit("")), " ")
    title_tokens = F.transform(
        title_words, lambda word: F.concat(F.lit("title="), word)
    )
    return F.array_compact(F.concat(F.array(*tokens), title_tokens))
