"""Reconcile the replica built from a topic against its source table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.folders import materialize
from tributary.functions.rows import differing_field_names
from tributary.operators.decode import ImageRule, decode_changes
from tributary.operators.envelope import (
    coalesce_images,
    filter_by_topic,
    parse_change_events,
)
from tributary.operators.keys import align_by_key, anti_join
from tributary.operators.state import TOPIC_ORDER, as_state, latest_per_key
from tributary.spec import SummarySpec, TableSpec


def replica(
    records: DataFrame, spec: TableSpec, image: ImageRule = "coalesce"
) -> DataFrame:
    """Build the current state from the records' valid events, with deleted rows flagged."""
    return as_state(
        latest_per_key(decode_changes(records, spec, image), spec.keys, TOPIC_ORDER)
    )


def reconcile_record_counts(
    records: DataFrame, export: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return a single row of record counts by outcome, along with the export's row count.

    The topic is parsed once: valid events are grouped by key, and all other records by type.
    """
    is_valid = F.isnull("reason")
    groups = (
        parse_change_events(filter_by_topic(records, spec), spec.narrowed())
        .groupBy(
            *(F.when(is_valid, coalesce_images(name)) for name in spec.keys),
            is_valid.alias("is_sound"),
            F.isnull("msg_value").alias("is_tombstone"),
        )
        .agg(
            F.count("*").alias("records"),
            F.max_by(F.col("cdc_op") == "d", F.struct(*TOPIC_ORDER)).alias(
                "is_deleted"
            ),
        )
    )
    valid = F.col("is_sound")
    tombstone = F.col("is_tombstone")
    deleted = F.col("is_deleted")
    totals = groups.agg(
        _sum_where(F.lit(True), "records").alias("topic_records"),
        _sum_where(tombstone, "records").alias("tombstones"),
        _sum_where(~valid & ~tombstone, "records").alias("quarantined"),
        _sum_where(valid, "records").alias("bronze_rows"),
        F.count_if(valid).alias("silver_rows"),
        F.count_if(valid & deleted).alias("deleted_rows"),
        F.count_if(valid & ~deleted).alias("live_rows"),
    )
    return totals.withColumn(
        "source_rows", export.agg(F.count("*")).scalar()
    ).withColumn("difference", F.col("live_rows") - F.col("source_rows"))


def find_row_differences(
    state: DataFrame, export: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the keys whose current state differs from an export, with the type of mismatch."""
    aligned = align_by_key(
        spec.keys,
        copy=(state, [*spec.attributes, "is_deleted"]),
        original=(export, spec.attributes),
    )
    target, source = F.col("copy"), F.col("original")
    live_target = F.when(~target["is_deleted"], target.dropFields("is_deleted"))
    issue = (
        F.when(target.isNull(), "missing")
        .when(source.isNull(), "extra")
        .when(target["is_deleted"], "wrongly_deleted")
        .otherwise("differs")
    )
    diff_cols = F.when(
        issue == "differs", differing_field_names(target, source, spec.attributes)
    )
    return aligned.where(~live_target.eqNullSafe(source)).select(
        "key.*", issue.alias("issue"), diff_cols.alias("differing_columns")
    )


def control_totals(
    live_state: DataFrame, export: DataFrame, summary: SummarySpec
) -> DataFrame:
    """Compare per-group row counts and measure sums of an export and the replica's live rows."""
    columns = [*summary.by, summary.measure]
    combined = export.select(*columns, F.lit(True).alias("_is_source")).unionByName(
        live_state.select(*columns, F.lit(False).alias("_is_source"))
    )
    is_source = F.col("_is_source")
    totals = combined.groupBy(*summary.by).agg(
        F.count_if(is_source).alias("source_rows"),
        F.count_if(~is_source).alias("replica_rows"),
        _sum_where(is_source, summary.measure).alias("source_total"),
        _sum_where(~is_source, summary.measure).alias("replica_total"),
    )
    is_match = F.expr("source_rows = replica_rows AND source_total = replica_total")
    return totals.withColumn("is_match", is_match)


def find_missed_deletes(
    live_state: DataFrame, records: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the live rows whose key is absent from a topic that starts with a new snapshot.

    Without any snapshot read events, an absent key does not imply a delete, so the result is empty.
    """
    topic_keys = materialize(
        decode_changes(records, spec.narrowed())
        .groupBy(*spec.keys)
        .agg(F.bool_or(F.col("cdc_op") == "r").alias("_in_snapshot"))
    )
    has_snapshot = not topic_keys.where("_in_snapshot").isEmpty()
    return anti_join(live_state, topic_keys, spec.keys).where(F.lit(has_snapshot))


def _sum_where(condition: Column, column: str) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))
