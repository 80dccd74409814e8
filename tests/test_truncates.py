"""Tests that each row is matched to the next truncate event without an all-pairs comparison."""

import itertools

import pytest
from pyspark.sql import functions as F

from tests.samples import make_df, values
from tributary.operators.state import TOPIC_ORDER
from tributary.operators.timeline import SMALL_TABLE_ROWS_CONF
from tributary.operators.truncates import apply_truncates

POSITION_SCHEMA = (
    "cdc_ts_ms bigint, cdc_lsn bigint, msg_partition int, msg_offset bigint"
)
FLAGS_SCHEMA = "is_deleted boolean, last_cdc_op string, truncated_ts_ms bigint"
STATE_SCHEMA = f"emp_id bigint, {POSITION_SCHEMA}, {FLAGS_SCHEMA}"
COLUMNS = ("emp_id", *TOPIC_ORDER, "is_deleted", "last_cdc_op", "truncated_ts_ms")


def nulls_first_key(position):
    return [-1 if part is None else part for part in position]


@pytest.mark.parametrize("small_table", [10_000, 1])
def test_applies_first_truncate_strictly_after_each_row(spark, configure, small_table):
    configure(SMALL_TABLE_ROWS_CONF, small_table)
    positions = list(
        itertools.product([None, *range(12)], [None, 0, 1], [None, 0], [None, 0, 1])
    )
    # Each truncate is duplicated and ties with some rows. The last rows have no later truncate.
    truncates = 2 * positions[20:200:23]
    flags = [(False, "u", None), (None, None, None), (True, "d", None)]
    states, expected = [], []
    for position in positions:
        later_timestamps = (
            pos[0]
            for pos in truncates
            if nulls_first_key(pos) > nulls_first_key(position)
        )
        next_truncate_ts = min(later_timestamps, default=None)
        last_truncate_flags = (
            [] if next_truncate_ts is None else [(True, "t", truncates[-1][0])]
        )
        for before in flags + last_truncate_flags:
            after = (
                before
                if next_truncate_ts is None or before[1] == "d"
                else (True, "t", next_truncate_ts)
            )
            expected.append((len(states), *position, *after))
            states.append(
                dict(zip(COLUMNS, (len(states), *position, *before), strict=True))
            )

    truncate_rows = [dict(zip(TOPIC_ORDER, pos, strict=True)) for pos in truncates]
    result_df = apply_truncates(
        make_df(spark, STATE_SCHEMA, states),
        make_df(spark, POSITION_SCHEMA, truncate_rows),
    )
    assert values(result_df) == expected


def test_avoids_subquery_and_partition_skew_when_timestamps_tie(
    spark, configure, capsys
):
    configure(SMALL_TABLE_ROWS_CONF, 1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    state_df = make_df(
        spark, STATE_SCHEMA, [{"emp_id": n, "cdc_ts_ms": 500} for n in range(3_000)]
    )
    truncates_df = make_df(
        spark, POSITION_SCHEMA, [{"cdc_ts_ms": n} for n in range(1_000)]
    )
    result_df = apply_truncates(state_df, truncates_df)

    result_df.explain()
    assert "Subquery" not in capsys.readouterr().out
    assert values(result_df, "truncated_ts_ms") == 3_000 * [501]
    partition_sizes_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count("truncated_ts_ms").alias("rows")
    )
    assert max(values(partition_sizes_df, "rows")) < 1_000
