"""Compute per-group deltas of the row count and summed measure from row images alone.

Each event subtracts its before image from the old group and adds its after image to the new group,
so no current state is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tributary.functions.wire import MAX_PRECISION
from tributary.operators.decode import decode_images
from tributary.spec import SummarySpec, TableSpec


def build_ledger_entries(
    records_df: DataFrame, spec: TableSpec, summary: SummarySpec
) -> DataFrame:
    """Return changes that have the required images. Redelivered events yield identical entries."""
    columns = [*summary.by, summary.measure]

    def project_image(image: str) -> Column:
        return F.struct(*(f"{image}.{name}" for name in columns)).alias(image)

    return (
        decode_images(records_df, spec.narrowed(columns))
        .where(
            "cdc_op != 'r' AND (cdc_op = 'c' OR has_before) AND (cdc_op = 'd' OR has_after)"
        )
        .select(
            "cdc_lsn",
            *spec.keys,
            "cdc_op",
            project_image("before"),
            project_image("after"),
        )
    )


def group_deltas(
    entries_df: DataFrame,
    summary: SummarySpec,
    prior_deltas_df: DataFrame | None = None,
) -> DataFrame:
    """Sum ``count_delta`` and ``measure_delta`` per group over the entries and any prior deltas."""
    op, sign = F.col("cdc_op"), F.col("sign")
    removed = F.when(op != "c", F.col("before"))
    added = F.when(op != "d", F.col("after"))
    images = F.explode(F.create_map(F.lit(-1), removed, F.lit(1), added)).alias(
        "sign", "image"
    )
    measure = F.coalesce(f"image.{summary.measure}", F.lit(0))
    deltas_df = (
        entries_df.select(images)
        .where("image IS NOT NULL")
        .select(
            *(f"image.{name}" for name in summary.by),
            sign.alias("count_delta"),
            (sign * measure).alias("measure_delta"),
        )
    )
    total_type = DecimalType(
        MAX_PRECISION, deltas_df.schema["measure_delta"].dataType.scale
    )
    if prior_deltas_df is not None:
        deltas_df = deltas_df.unionByName(prior_deltas_df)
    return deltas_df.groupBy(*summary.by).agg(
        F.sum("count_delta").alias("count_delta"),
        F.sum("measure_delta").cast(total_type).alias("measure_delta"),
    )
