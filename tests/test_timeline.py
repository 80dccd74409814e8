"""Tests that splitting hot keys into segments reduces skew without changing window results."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import to_multiset
from tributary.operators.timeline import SMALL_TABLE_ROWS_CONF, Timeline

ORDER = ["time", "id"]
NUM_ROWS = 6_000


@pytest.fixture
def rows(spark):
    """Skewed data: keys 0 and null each hold a third of the rows; times include ties and nulls."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, 1 + row_id % 500)
    time = F.nullif(F.pmod(F.hash(row_id), 3), F.lit(0))
    return spark.range(NUM_ROWS, numPartitions=4).select(
        "id", key.alias("key"), time.alias("time")
    )


@pytest.mark.parametrize(
    ("small_table", "partitions"), [(NUM_ROWS, 8), (1, 2), (1, 40)]
)
def test_results_match_unsegmented_window(rows, configure, small_table, partitions):
    configure(SMALL_TABLE_ROWS_CONF, small_table)
    configure("spark.sql.shuffle.partitions", partitions)
    # The filter leaves some hot-key segments empty.
    predicate = F.col("id") % 1000 < 400
    increment = F.col("id") % 4
    timeline = Timeline.of(rows, ["key"], ORDER)
    assert timeline.is_cut == (small_table < NUM_ROWS)
    lagged = timeline.with_previous(["id"])
    numbered = lagged.where(predicate).numbered("total", increment, following=["id"])

    window = Window.partitionBy("key").orderBy(*ORDER)
    previous = F.lag(F.struct("id")).over(window)
    following = F.lead(F.struct("id")).over(window)
    expected_df = rows.withColumns(
        {"previous": previous, "is_last": following.isNull()}
    )
    assert sorted(lagged.rows.collect()) == sorted(expected_df.collect())
    window_columns = {"total": F.sum(increment).over(window), "following": following}
    expected_df = expected_df.where(predicate).withColumns(window_columns)
    assert sorted(numbered.rows.collect()) == sorted(expected_df.collect())


@pytest.mark.parametrize("small_table", [NUM_ROWS, 1])
def test_lookahead_min_matches_unsegmented_window(rows, configure, small_table):
    configure(SMALL_TABLE_ROWS_CONF, small_table)
    # Values are sparse enough that most segments contain only nulls.
    value = F.when(F.col("id") % 250 == 0, F.hash("id"))
    actual = Timeline.of(rows, ["key"], ORDER).with_least_ahead("least", value)

    window = Window.partitionBy("key").orderBy(*ORDER)
    lookahead = window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    assert to_multiset(actual.rows) == to_multiset(
        rows.withColumn("least", F.min(value).over(lookahead))
    )


def test_hot_keys_are_split_into_small_window_partitions(rows, configure):
    configure(SMALL_TABLE_ROWS_CONF, 1)
    segment_sizes = to_multiset(
        Timeline.of(rows, ["key"], ORDER).marked.select("key", "_segment")
    )
    assert segment_sizes.total() == NUM_ROWS
    assert max(segment_sizes.values()) < NUM_ROWS / 25


def test_codegen_methods_stay_small_with_many_shuffle_partitions(
    rows, configure, capsys
):
    configure(SMALL_TABLE_ROWS_CONF, 1)
    configure("spark.sql.shuffle.partitions", 1_000)
    timeline = Timeline.of(rows, ["key"], ORDER)
    configure("spark.sql.adaptive.enabled", False)
    timeline.with_previous(["id"]).numbered("number").rows.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    assert method_sizes and all(0 < int(size) <= 8000 for size in method_sizes)


def test_large_table_without_hot_keys_is_not_segmented(rows, configure):
    configure(SMALL_TABLE_ROWS_CONF, 1)
    assert not Timeline.of(rows.where("key > 0"), ["key"], ORDER).is_cut
