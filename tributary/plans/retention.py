"""Retention and compaction jobs that rewrite stored layers without modifying their input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.clock import utc_day
from tributary.hr import EMPLOYEES
from tributary.operators.keys import semi_join, anti_join
from tributary.operators.retention import (
    RECORD_KEY,
    compact_history,
    compact_topic,
    deduplicate_replays,
    find_purgeable_keys,
)
from tributary.plans.common import job_folder, publish
from tributary.sinks.partitioned import replace_partitions
from tributary.sources.tables import read_table, table_folder


def bronze_replay_dedup(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write bronze without the duplicates caused by write retries and connector restarts."""
    deduplicated = deduplicate_replays(
        read_table(spark, data_dir, "emp_bronze"), EMPLOYEES
    )
    written = publish(deduplicated, job_folder(spark, out_dir, "bronze-cleaned"))
    return written.drop("ingested_at", "batch_no")


def bronze_compact_by_day(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rewrite bronze partitioned by event day, and return a manifest computed from the output."""
    events = read_table(spark, data_dir, "emp_bronze")
    with_day = events.withColumn("event_day", utc_day(F.col("cdc_ts_ms")))
    written = replace_partitions(
        with_day, job_folder(spark, out_dir, "bronze-by-day"), "event_day"
    )
    return written.groupBy("event_day").agg(
        F.count("*").alias("events"),
        F.count_distinct("emp_id").alias("employees"),
        F.count_if(F.col("cdc_op") == "d").alias("deletes"),
        F.min("bronze_id").alias("min_bronze_id"),
        F.max("bronze_id").alias("max_bronze_id"),
        F.sum("salary").alias("salary_sum"),
    )


def history_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    horizon_ms: int = 1_739_577_600_000,
) -> DataFrame:
    """Drop silver history rows superseded before ``horizon_ms`` (default: 15 February 2025).

    Compaction does not affect gold or any point-in-time state at or after the horizon.
    """
    history = read_table(spark, data_dir, "emp_history")
    compacted = compact_history(history, EMPLOYEES.keys, horizon_ms)
    return publish(compacted, job_folder(spark, out_dir, "history-compacted"))


def topic_compaction(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Archive only the latest record per key so that new consumers can bootstrap quickly."""
    records = read_table(spark, data_dir, "emp_topic")
    compacted = publish(
        compact_topic(records), job_folder(spark, out_dir, "topic-compacted")
    )
    superseded = (F.count_distinct("msg_offset") - 1).alias("superseded")
    with_size = compacted.withColumn("value_bytes", F.length("msg_value"))
    return with_size.join(
        records.groupBy(*RECORD_KEY).agg(superseded), list(RECORD_KEY)
    ).select(
        "topic", "msg_partition", "msg_offset", "msg_ts", "value_bytes", "superseded"
    )


def purge_deleted_employees(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff_ms: int = 1_740_787_200_000,
) -> DataFrame:
    """Purge employees deleted before ``cutoff_ms`` (default: 1 March 2025) from all layers.

    The tables are published under their original names, so ``out_dir`` can be used as the next
    ``data_dir`` and may equal the current one. Returns a report of the purged employees. Erasure
    is only complete once the replaced files have been deleted.
    """
    folder = job_folder(spark, out_dir, "purged")
    keys = EMPLOYEES.keys
    table_names = ("emp_silver", "emp_history", "emp_bronze")
    silver, history, bronze = (
        read_table(spark, data_dir, name) for name in table_names
    )
    purged_keys = publish(
        find_purgeable_keys(silver, bronze, keys, cutoff_ms), folder / "purged"
    )
    for name, df in zip(table_names, (silver, history, bronze), strict=True):
        publish(
            anti_join(df, purged_keys, keys), table_folder(spark, folder.path, name)
        )
        if not semi_join(
            read_table(spark, folder.path, name), purged_keys, keys
        ).isEmpty():
            raise RuntimeError(f"purged employees remain in {name}")

    report = purged_keys
    for name, df in {"history_rows": history, "bronze_rows": bronze}.items():
        row_counts = (
            semi_join(df, purged_keys, keys)
            .groupBy(*keys)
            .agg(F.count("*").alias(name))
        )
        report = report.join(row_counts, list(keys), "left").fillna({name: 0})
    return report
