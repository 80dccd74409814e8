"""Bronze ingestion jobs for the CDC topic: decoding, quarantine, deduplication and recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.hr import EMPLOYEES
from tributary.operators.decode import (
    POSITION_COLUMNS,
    decode_changes,
    get_rejected_records,
    classify_records,
)
from tributary.operators.envelope import operation_counts
from tributary.operators.keys import semi_join
from tributary.plans.common import job_folder, job_warehouse, publish
from tributary.sources.tables import read_table, stream_table
from tributary.streaming.bronze import BronzeStage, DedupBronzeStage, ResumedBronzeStage
from tributary.streaming.drills import crash_drill
from tributary.streaming.routing import RoutingSink


def bronze_ingest_stream(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Stream the employee topic into a typed, append-only history and a warehouse table."""
    folder = job_folder(spark, out_dir, "bronze")
    records = stream_table(spark, data_dir, "emp_topic", folder)
    stage = BronzeStage(records, folder, EMPLOYEES, job_warehouse(folder))
    stage.drain()
    return stage.events.read().drop("ingested_at")


def bronze_resume_from_checkpoint(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Resume ingestion from the committed offsets in a stopped consumer's offset log.

    Returns the events added by this run.
    """
    folder = job_folder(spark, out_dir, "bronze-resumed")
    records = stream_table(spark, data_dir, "emp_topic", folder)
    offset_log = read_table(spark, data_dir, "topic_checkpoint")
    stage = ResumedBronzeStage(records, folder, EMPLOYEES, offset_log)
    return stage.events.batches(stage.drain()).drop("ingested_at")


def bronze_retry_between_sinks(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Inject a failure between the folder and table writes, restart, and summarize both sinks.

    The totals per topic partition match if the retry neither lost nor duplicated a batch.
    """
    folder = job_folder(spark, out_dir, "bronze-drill")
    records = stream_table(spark, data_dir, "emp_topic", folder)
    stage = BronzeStage(records, folder, EMPLOYEES, job_warehouse(folder))
    with crash_drill(stage):
        stage.drain()
    stage.drain()
    folder_df = stage.events.read().select(
        F.lit("folder").alias("sink"), *POSITION_COLUMNS, "salary"
    )
    table_df = stage.table.read().select(
        F.lit("table").alias("sink"), *POSITION_COLUMNS, "salary"
    )
    return (
        folder_df.unionByName(table_df)
        .groupBy("sink", "msg_partition")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("msg_offset").alias("offsets"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.sum("salary").alias("salary_sum"),
        )
    )


def bronze_dedup_stream(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest the topic, deduplicating redelivered records and assigning stable event IDs."""
    folder = job_folder(spark, out_dir, "bronze-distinct")
    records = stream_table(spark, data_dir, "emp_topic", folder)
    stage = DedupBronzeStage(records, folder, EMPLOYEES)
    stage.drain()
    return stage.events.read().select(
        *POSITION_COLUMNS, "event_id", "cdc_op", "cdc_ts_ms", "cdc_lsn", "emp_id"
    )


def bronze_decode_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every record without validation; malformed records produce null rows."""
    return decode_changes(
        read_table(spark, data_dir, "emp_topic"), EMPLOYEES, validate=False
    )


def bronze_image_by_op(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each distinct record from a single row image, preserving updates to null."""
    records = read_table(spark, data_dir, "emp_topic")
    return decode_changes(records, EMPLOYEES, image="op").distinct()


def bronze_quarantine(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid records and list each with its rejection reason."""
    records = read_table(spark, data_dir, "emp_topic")
    rejected = get_rejected_records(classify_records(records, EMPLOYEES.narrowed()))
    return (
        publish(rejected, job_folder(spark, out_dir, "quarantine"))
        .groupBy(
            *POSITION_COLUMNS, "reason", F.length("msg_value").alias("value_bytes")
        )
        .agg(F.count("*").alias("copies"))
    )


def quarantine_redrive(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Reprocess quarantined events that were rejected only for a missing envelope.

    Pass the output folder of a ``bronze_ingest_stream`` run to reuse its quarantine; only new
    records are parsed. Returns the events recovered by this run.
    """
    folder = job_folder(spark, out_dir, "bronze")
    records = stream_table(spark, data_dir, "emp_topic", folder)
    stage = BronzeStage(records, folder, EMPLOYEES, job_warehouse(folder))
    stage.drain()
    stage.redrive()
    ingested = stage.events.batches(stage.drain()).drop("ingested_at")
    return semi_join(ingested, stage.redriven.read(), POSITION_COLUMNS)


def route_by_source_table(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Route records from all topics to one folder per source table and return per-table counts."""
    folder = job_folder(spark, out_dir, "landing")
    router = RoutingSink(stream_table(spark, data_dir, "emp_topic", folder), folder)
    router.drain()
    by_table = router.read().groupBy("schema_name", "table_name")
    return by_table.agg(F.count("*").alias("records"), *operation_counts())
