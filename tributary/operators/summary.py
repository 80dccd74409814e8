"""Grouped summaries of current state: full, partial, rolled up and daily.

A summary is computed from *totals*: partial aggregates holding each group's counts, exact sum,
min and max. Unlike means, totals can be merged, so no row has to be aggregated twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tributary.functions.clock import utc_day
from tributary.functions.wire import MAX_PRECISION
from tributary.operators.state import latest_per_key, live_rows
from tributary.spec import SummarySpec

# Spark SQL averages a decimal column at the column's scale + 4. Rounding that result back to the
# column's scale rounds up at or above this fraction of a unit in the last place.
_ROUND_UP_THRESHOLD = Decimal("0.49995")


def summarize(df: DataFrame, summary: SummarySpec) -> DataFrame:
    """Return one row per group with its count and the mean, min and max of non-null measures."""
    return with_mean(group_totals(df, summary), summary).select(*summary.columns)


def group_totals(
    df: DataFrame, summary: SummarySpec, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the partial aggregates for each non-empty group."""
    return df.groupBy(*summary.by, *extra_keys).agg(
        F.count(summary.counted).alias(summary.count_name),
        F.min(summary.measure).alias(summary.name_of("min")),
        F.max(summary.measure).alias(summary.name_of("max")),
        F.sum(summary.measure).alias(summary.name_of("sum")),
        F.count(summary.measure).alias(summary.name_of("count")),
        F.count("*").alias("row_count"),
    )


def with_mean(totals_df: DataFrame, summary: SummarySpec) -> DataFrame:
    """Add the mean, computed from the exact sum and rounded like ``round(avg(x), scale)``.

    Spark's ``avg`` sums low-precision decimals as doubles, which loses cents in very large groups.
    Only integers are divided here, so the sum's precision cannot cause additional rounding.
    """
    measure_type = totals_df.schema[summary.name_of("min")].dataType
    total = F.col(summary.name_of("sum"))
    count = F.col(summary.name_of("count"))
    unscaled = (F.abs(total) * Decimal(10**measure_type.scale)).cast(
        DecimalType(MAX_PRECISION)
    )
    remainder = F.try_mod(unscaled, count)
    increment = (remainder >= count * _ROUND_UP_THRESHOLD).cast("int")
    precision = min(measure_type.precision + 1, MAX_PRECISION)
    rounded = (F.try_divide(unscaled - remainder, count) + increment).cast(
        DecimalType(precision)
    )
    mean = F.when(total < 0, -rounded).otherwise(rounded) * Decimal(1).scaleb(
        -measure_type.scale
    )
    mean_type = DecimalType(precision, measure_type.scale)
    return totals_df.withColumn(summary.name_of("avg"), mean.cast(mean_type))


def combine_totals(totals_df: DataFrame, summary: SummarySpec) -> DataFrame:
    """Merge partial aggregates into one row per group."""
    return totals_df.groupBy(*summary.by).agg(*_merge_aggregates(summary))


def find_changed_groups(
    published_df: DataFrame, summary: SummarySpec, batches: int
) -> DataFrame:
    """For each ``batch_id`` below ``batches``, return the groups changed since the previous batch.

    A group missing from a batch's summary has a count of 0 and null for its other metrics.
    """
    count_col, *measure_cols = summary.figures
    metrics = F.struct(*summary.figures)
    batch_offset = F.col("_age")
    comparison_df = (
        published_df.withColumn("_age", F.explode(F.array(F.lit(0), F.lit(1))))
        .groupBy((F.col("batch_id") + batch_offset).alias("batch_id"), *summary.by)
        .agg(
            F.max(F.when(batch_offset == 0, metrics)).alias("_new"),
            F.max(F.when(batch_offset == 1, metrics)).alias("_old"),
        )
    )
    new_metrics = F.col("_new")
    is_changed = F.col("batch_id").between(0, batches - 1) & ~new_metrics.eqNullSafe(
        F.col("_old")
    )
    return comparison_df.where(is_changed).select(
        "batch_id",
        *summary.by,
        F.coalesce(new_metrics[count_col], F.lit(0)).alias(count_col),
        *(new_metrics[name].alias(name) for name in measure_cols),
    )


def roll_up(df: DataFrame, summary: SummarySpec) -> DataFrame:
    """The summary at every prefix of its grouping columns; ``depth`` is the prefix's length."""
    depth = (len(summary.by) - F.bit_count(F.grouping_id())).alias("depth")
    rollup_df = (
        group_totals(df, summary)
        .rollup(*summary.by)
        .agg(depth, *_merge_aggregates(summary))
    )
    return with_mean(rollup_df, summary).select("depth", *summary.columns)


def summarize_daily(
    changes_df: DataFrame,
    days_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    summary: SummarySpec,
) -> DataFrame:
    """Summarize live rows as of the end of each ``report_day`` in ``days_df``.

    Each key's last version of a day is valid until the next day the key changes. Versions in a
    group with the same start date form a cohort, which can only shrink over time. Only cohort
    totals are exploded across report days, never the individual rows.
    """
    dated_df = changes_df.withColumn("_began", utc_day(F.col("cdc_ts_ms")))
    intervals_df = latest_per_key(dated_df, [*keys, "_began"], order).withColumn(
        "_ended", F.lead("_began").over(Window.partitionBy(*keys).orderBy("_began"))
    )
    # A running aggregate over a cohort, in descending end date order, gives the totals of the
    # rows still valid between two consecutive end dates.
    window = Window.partitionBy(*summary.by, "_began").orderBy(
        F.desc_nulls_first("_ended")
    )
    cohort_totals_df = group_totals(
        live_rows(intervals_df), summary, ["_began", "_ended"]
    ).select(
        *summary.by,
        *(
            agg.over(window).alias(name)
            for name, agg in _merge_aggregates_by_name(summary).items()
        ),
        F.coalesce(F.lead("_ended").over(window), "_began").alias("_from"),
        F.col("_ended").alias("_until"),
    )

    def is_in_interval(day: Column) -> Column:
        has_started = F.isnull("_from") | (day >= F.col("_from"))
        return has_started & (F.isnull("_until") | (day < F.col("_until")))

    report_days = days_df.distinct().agg(F.collect_list("report_day")).scalar()
    daily_totals_df = (
        cohort_totals_df.withColumn("_calendar", report_days)
        .withColumn("report_day", F.explode(F.filter("_calendar", is_in_interval)))
        .groupBy("report_day", *summary.by)
        .agg(*_merge_aggregates(summary))
    )
    return with_mean(daily_totals_df, summary).select("report_day", *summary.columns)


def _merge_aggregates_by_name(summary: SummarySpec) -> dict[str, Column]:
    """Map each totals column to the aggregate expression that merges its partial values."""
    min_col = summary.name_of("min")
    max_col = summary.name_of("max")
    additive_cols = (summary.name_of("sum"), summary.name_of("count"), "row_count")
    return {
        summary.count_name: F.sum(summary.count_name),
        min_col: F.min(min_col),
        max_col: F.max(max_col),
        **{name: F.sum(name) for name in additive_cols},
    }


def _merge_aggregates(summary: SummarySpec) -> list[Column]:
    return [agg.alias(name) for name, agg in _merge_aggregates_by_name(summary).items()]
