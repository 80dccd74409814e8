"""Global sorts and prefix sums that stay distributed regardless of group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.folders import materialize
from tributary.operators.keys import join_null_safe


def sort_by_range(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort into range partitions of similar size, adding ``range_no`` and ``position``.

    Both increase with the sort order, and positions are consecutive within a partition. The result
    is materialized so that every reader and retry sees the same partitioning.
    """
    position_cols = {
        "range_no": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(sorted_df.withColumns(position_cols))


def with_prefix_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], **terms: Column
) -> DataFrame:
    """Add a cumulative sum of each term per key, up to and including the current row.

    Each range partition computes local sums, then adds the key's total from preceding partitions.
    """
    sorted_df = sort_by_range(df, [*keys, *order])
    range_keys = [*keys, "range_no"]
    start = Window.unboundedPreceding
    preceding_ranges = (
        Window.partitionBy(*keys).orderBy("range_no").rowsBetween(start, -1)
    )
    local_window = (
        Window.partitionBy(*range_keys)
        .orderBy("position")
        .rowsBetween(start, Window.currentRow)
    )
    offset_cols = (F.sum(name).over(preceding_ranges).alias(name) for name in terms)
    range_offsets = (
        sorted_df.groupBy(*range_keys)
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        .select(*range_keys, F.struct(*offset_cols).alias("_carry"))
    )
    local_sums = sorted_df.withColumns(
        {name: F.sum(term).over(local_window) for name, term in terms.items()}
    )
    prefix_sums = {
        name: F.col(name) + F.coalesce(f"_carry.{name}", F.lit(0)) for name in terms
    }
    joined = join_null_safe(local_sums, range_offsets, range_keys, "inner")
    return joined.withColumns(prefix_sums).drop("_carry", "range_no", "position")
