"""Tests for physical plan properties that determine how jobs scale to large tables."""

import inspect
import re

import pytest

from tributary.plans.catalog import JOBS

READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if "out_dir" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan_of(spark, data_root, configure, capsys):
    """Return a function that captures a job's plan with automatic broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 10_000)
    configure("spark.sql.debug.maxToStringFields", 1_000)

    def explain(name: str, mode: str = "simple") -> str:
        JOBS[name](spark, data_root / "sf0.001").explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_cartesian_product_forced_broadcast_python_udf_or_repeated_parse(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|Broadcast|EvalPython", plan)
    assert plan.count("from_json(StructField(values") <= 1


def test_decoding_avoids_shuffle_and_pushes_down_filter(plan_of):
    plan = plan_of("bronze_decode_permissive")
    assert "Exchange" not in plan
    assert "EqualTo(topic,hr.public.emp)" in plan
    assert "msg_key" not in plan


def test_decoder_codegen_stays_within_jit_method_size_limit(plan_of):
    sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of("bronze_decode_permissive", "codegen")
    )
    assert 0 < max(map(int, sizes)) <= 8000


def test_summary_parses_only_required_fields(plan_of):
    assert "first_name" not in plan_of("gold_summary_from_topic")


def test_hot_key_is_reduced_before_shuffle(plan_of):
    _, before_shuffle = plan_of("latest_event_per_employee").split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def test_as_of_filter_is_pushed_down_to_both_scans(plan_of):
    assert plan_of("state_as_of").count("LessThanOrEqual(cdc_ts_ms,") == 2
