"""Approximate aggregates using mergeable sketches; each task shuffles one small sketch per group."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^15 registers give distinct counts a standard error of about 0.6%.
_HLL_PRECISION = 15

# A frequent-items sketch has a maximum count error of about 3.5 * rows / tracked items. Tracking
# this many items per possible hot key keeps the error below 5% of the hot key threshold.
_TRACKED_PER_HOT_KEY = 80


def approx_quantiles(
    column: str, quantiles: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Return one aggregate per named quantile; Spark computes all of them from one sketch.

    Each estimate is a value from the group with a relative rank error of at most ``rank_error``.
    """
    estimates = F.percentile_approx(
        column, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def approx_distinct_per_day(
    df: DataFrame, day: Column, key: str, trailing_days: int
) -> DataFrame:
    """Count rows and estimate daily and trailing-window distinct keys for each day with data.

    The trailing estimate merges the daily sketches, so the input is scanned once.
    """
    daily = df.groupBy(day.alias("day")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(key, _HLL_PRECISION).alias("sketch"),
    )
    is_same_day = F.col("age") == 0
    return (
        daily.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            F.max(F.when(is_same_day, F.col("row_count"))).alias("row_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "keys_of_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("keys_of_period"),
        )
        .where("row_count IS NOT NULL")
    )


def find_hot_keys(
    df: DataFrame, group_cols: Sequence[str], key: str, share: float
) -> DataFrame:
    """Return keys that account for at least ``share`` of a group's rows, with estimated counts.

    There are no false negatives, and no key below ``0.7 * share`` is reported.
    """
    share_threshold = 0.75 * share
    max_hot_keys = math.ceil(1 / share_threshold) + 1
    max_tracked = math.ceil(_TRACKED_PER_HOT_KEY / share)
    top_keys = F.call_function(
        "approx_top_k", F.col(key), F.lit(max_hot_keys), F.lit(max_tracked)
    )
    return (
        df.groupBy(*group_cols)
        .agg(F.count("*").alias("group_rows"), top_keys.alias("_frequent"))
        .select(
            *group_cols,
            F.inline("_frequent").alias(key, "estimated_rows"),
            "group_rows",
        )
        .where(F.col("estimated_rows") >= share_threshold * F.col("group_rows"))
    )
