"""Compute row effects, sync times and repairs for merges into a current-state table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.folders import materialize
from tributary.functions.rows import fields_equal
from tributary.operators.keys import with_salt, align_by_key
from tributary.operators.state import (
    CHANGE_ORDER,
    STATE_FLAGS,
    candidates,
    latest_per_key,
)
from tributary.spec import TableSpec

_EFFECTS = ("inserted", "updated", "unchanged")
_AFTER_STORED_ROWS = 2**63 - 1


def compute_upsert_states(
    target: DataFrame, events: DataFrame, spec: TableSpec, order: Sequence[str]
) -> DataFrame:
    """Return every state of each row as batches are upserted with last-write-wins semantics.

    The result contains the target rows, with a null ``batch_no``, and each batch's latest event
    per key. An event's ``effect`` is 'inserted', 'updated' or 'unchanged'. A single shuffle by key
    is used both to select the latest events and to compare states across batches.
    """
    # Each target row gets a unique position, so only events within a batch are deduplicated.
    combined = candidates(
        target.withColumn("_place", F.monotonically_increasing_id()),
        _reduce_hot_keys(events, spec.keys, order).withColumn(
            "_place", F.lit(_AFTER_STORED_ROWS)
        ),
    )
    states = latest_per_key(
        combined.repartition(*spec.keys), [*spec.keys, "batch_no", "_place"], order
    )
    new_values = F.struct(*spec.attributes, *STATE_FLAGS)
    old_values = F.col("_replaced")
    effect = (
        F.when(F.isnull("batch_no"), None)
        .when(old_values.isNull(), "inserted")
        .when(old_values.eqNullSafe(new_values), "unchanged")
        .otherwise("updated")
    )
    key_window = Window.partitionBy(*spec.keys).orderBy("batch_no", "_place")
    return (
        states.withColumn("_replaced", F.lag(new_values).over(key_window))
        .withColumn("effect", effect)
        .drop("_replaced", "_place")
    )


def row_effects(states: DataFrame) -> DataFrame:
    """Count ``compute_upsert_states`` effects per batch. MySQL counts an update as two rows."""
    counts = (
        F.count_if(F.col("effect") == effect).alias(effect) for effect in _EFFECTS
    )
    return (
        states.where("batch_no IS NOT NULL")
        .groupBy("batch_no")
        .agg(F.count("*").alias("staged"), *counts)
        .withColumn("row_effects", F.col("inserted") + 2 * F.col("updated"))
    )


def with_sync_times(states: DataFrame, events: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the final table from ``compute_upsert_states``, with each row's ``last_synced_at``.

    Only a batch that changes the row updates this time, to the batch's latest ``ingested_at``.
    """
    changing_batch = F.when(
        F.col("effect").isin("inserted", "updated"), F.col("batch_no")
    )
    key_window = Window.partitionBy(*spec.keys)
    final_states = states.withColumns(
        {
            "changing_batches": F.count(changing_batch).over(key_window),
            "_changed_in": F.max(changing_batch).over(key_window),
            "_last_batch": F.max("batch_no").over(key_window),
            "_stored_time": F.max("last_synced_at").over(key_window),
        }
    ).where("batch_no <=> _last_batch")
    # Materialize the batch times so Spark knows they are small and avoids shuffling the table.
    batches = events.groupBy(F.col("batch_no").alias("_changed_in"))
    batch_times = materialize(batches.agg(F.max("ingested_at").alias("_batch_time")))
    return final_states.join(batch_times, "_changed_in", "left").select(
        *spec.columns,
        *STATE_FLAGS,
        *CHANGE_ORDER,
        "changing_batches",
        F.coalesce("_batch_time", "_stored_time").alias("last_synced_at"),
    )


def resync(
    target: DataFrame, export: DataFrame, spec: TableSpec, export_ts_ms: int
) -> DataFrame:
    """Sync the target table with a full export and label each row with the ``repair`` applied.

    Repaired rows are timestamped with ``export_ts_ms`` so that a guarded merge does not let an
    older event overwrite the repair.
    """
    metadata = {
        "last_cdc_op": F.when(F.isnull("new"), "d").otherwise("r"),
        "last_synced_at": F.timestamp_millis(F.lit(export_ts_ms)),
        "cdc_ts_ms": F.lit(export_ts_ms),
        "cdc_lsn": F.lit(None),
    }
    aligned = align_by_key(
        spec.keys,
        old=(target, [*spec.attributes, "is_deleted", *metadata]),
        new=(export, spec.attributes),
    )
    old, new = F.col("old"), F.col("new")
    repair = (
        F.when(new.isNull() & old["is_deleted"], "none")
        .when(new.isNull(), "delete")
        .when(old.isNull(), "insert")
        .when(~old["is_deleted"].eqNullSafe(False), "revive")
        .when(fields_equal(old, new, spec.attributes), "none")
        .otherwise("update")
    )
    merged_values = F.coalesce(new, old.dropFields("is_deleted", *metadata))
    is_repaired = F.col("repair") != "none"
    return aligned.withColumns({"kept": merged_values, "repair": repair}).select(
        "key.*",
        "kept.*",
        new.isNull().alias("is_deleted"),
        *(
            F.when(is_repaired, value).otherwise(old[name]).alias(name)
            for name, value in metadata.items()
        ),
        "repair",
    )


def _reduce_hot_keys(
    events: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate hot keys to their latest event per batch, passing other events through.

    This keeps a hot key from skewing one task. The remaining events are shuffled twice, though, so
    it only applies where more than half of the events would be dropped. That is estimated per hash
    bucket of keys, with a few buckets per shuffle partition. The estimate only affects how early
    an event is dropped, never the final result.
    """
    batch_keys = [*keys, "batch_no"]
    salted = with_salt(events, keys)
    distinct_count = F.approx_count_distinct(F.xxhash64(*batch_keys))
    buckets = salted.groupBy("_salt").agg(F.count("*") > 2 * distinct_count).collect()
    hot_buckets = [salt for salt, is_hot in buckets if is_hot]
    if len(hot_buckets) == len(buckets):
        return latest_per_key(events, batch_keys, order)
    in_hot_bucket = F.col("_salt").isin(hot_buckets)
    deduplicated = latest_per_key(salted.where(in_hot_bucket), batch_keys, order)
    return salted.where(~in_hot_bucket).unionByName(deduplicated).drop("_salt")
