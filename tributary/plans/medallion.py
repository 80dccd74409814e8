"""End-to-end jobs that process raw CDC records or source exports through to gold."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.folders import materialize, scratch_space
from tributary.hr import DEPARTMENTS, EMPLOYEES
from tributary.operators.capture import diff_exports, snapshot_reads
from tributary.operators.decode import is_accepted, classify_records
from tributary.operators.reconcile import replica
from tributary.operators.state import TOPIC_ORDER, candidates, latest_per_key, live_rows
from tributary.operators.summary import summarize
from tributary.plans.common import (
    FIRST_EXPORT_MS,
    NEXT_EXPORT_MS,
    TIMED_STATE_COLUMNS,
    job_database,
    job_folder,
    publish,
    read_state_candidates,
)
from tributary.sinks.topic import TopicFolder
from tributary.sources.tables import read_table, stream_table
from tributary.sources.topic import KafkaSettings
from tributary.streaming.medallion import Medallion, await_any, standing


def gold_summary_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the department summary directly from raw CDC records in one read-only query."""
    records = read_table(spark, data_dir, "emp_topic")
    state = replica(records, EMPLOYEES.narrowed(DEPARTMENTS.inputs))
    return summarize(live_rows(state), DEPARTMENTS)


def medallion_end_to_end(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run bronze, silver and gold as chained streams, and return the stored summary.

    Rerunning with the same ``out_dir`` processes only the records added since the last run.
    """
    folder = job_folder(spark, out_dir, "medallion")
    records = stream_table(spark, data_dir, "emp_topic", folder)
    pipeline = Medallion(records, folder, EMPLOYEES, DEPARTMENTS, job_database(folder))
    pipeline.drain()
    return pipeline.gold.read()


def medallion_backfill(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Backfill all layers in one batch run from stored state, unmerged events and the topic."""
    folder = job_folder(spark, out_dir, "backfill")
    classified = classify_records(read_table(spark, data_dir, "emp_topic"), EMPLOYEES)
    layer = F.when(is_accepted(), "bronze").otherwise("quarantine")
    landed = publish(
        classified.withColumn("layer", layer), folder / "landed", partition_by="layer"
    )
    combined = candidates(
        read_state_candidates(spark, data_dir), landed.where("layer = 'bronze'")
    )
    latest = latest_per_key(combined, EMPLOYEES.keys, [*TOPIC_ORDER, "bronze_id"])
    current_state = publish(latest.select(*TIMED_STATE_COLUMNS), folder / "silver")
    return publish(summarize(live_rows(current_state), DEPARTMENTS), folder / "gold")


def source_to_gold_replication(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Replicate the source from two exports: load a snapshot, stop, then resume with the diff."""
    folder = job_folder(spark, out_dir, "replication")
    first_export = read_table(spark, data_dir, "emp_source")
    next_export = read_table(spark, data_dir, "emp_source_next")
    topic = TopicFolder(folder / "topic", EMPLOYEES)
    pipeline = Medallion(topic.stream(), folder, EMPLOYEES, DEPARTMENTS, image="op")
    topic.publish(snapshot_reads(first_export, EMPLOYEES, FIRST_EXPORT_MS), batch_id=0)
    pipeline.drain()
    changes = diff_exports(first_export, next_export, EMPLOYEES, NEXT_EXPORT_MS)
    with scratch_space(spark):
        topic.publish(materialize(changes), batch_id=1)
    pipeline.drain()
    return pipeline.gold.read()


def live_broker_service(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_seconds: int = 0,
) -> DataFrame:
    """Run the stages as long-running streams, stop them gracefully, and return the gold summary.

    Reads from the broker configured in the environment, or from the topic table if none is set.
    The streams trigger every 10, 15 and 20 seconds, and stop ``run_seconds`` after their first
    trigger. ``python -m tributary serve`` runs the same streams indefinitely.
    """
    folder = job_folder(spark, out_dir, "service")
    kafka_settings = KafkaSettings.from_env()
    if kafka_settings:
        records = kafka_settings.stream(spark, EMPLOYEES.topic)
    else:
        records = stream_table(spark, data_dir, "emp_topic", folder)
    pipeline = Medallion(records, folder, EMPLOYEES, DEPARTMENTS, job_database(folder))
    with standing(pipeline.stages) as services:
        deadline = time.monotonic() + run_seconds
        await_any(services, until=lambda: time.monotonic() >= deadline)
    pipeline.drain()
    return pipeline.gold.read()


def stream_progress_log(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run the stages and return each micro-batch's row count, duration, throughput and latency."""
    folder = job_folder(spark, out_dir, "medallion")
    records = stream_table(spark, data_dir, "emp_topic", folder)
    pipeline = Medallion(records, folder, EMPLOYEES, DEPARTMENTS)
    pipeline.drain()
    return pipeline.progress()


def layers_export(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run bronze and silver, and export them as tables that the other jobs can read.

    The tables are written to ``tables`` in the job's folder. Returns the events with their new IDs.
    """
    folder = job_folder(spark, out_dir, "export")
    pipeline = Medallion(
        stream_table(spark, data_dir, "emp_topic", folder), folder, EMPLOYEES
    )
    pipeline.drain()
    export_folder = folder / "tables"
    pipeline.export(export_folder)
    return read_table(spark, export_folder.path, "emp_bronze").drop("ingested_at")
