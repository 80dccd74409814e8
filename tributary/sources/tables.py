"""HR input tables for the bundled jobs, stored as ``<name>.parquet`` files or folders.

A job whose ``out_dir`` is a table's location publishes a new version there, switching all readers
atomically. The table then consists of that version plus any unversioned files it did not replace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.folders import Folder, read_parquet_files
from tributary.hr import EMPLOYEES
from tributary.sinks.versions import VersionedFolder
from tributary.sources.files import stream_versioned
from tributary.sources.topic import OFFSET_LOG_SCHEMA, RECORD_SCHEMA

_STATE_SCHEMA = f"{EMPLOYEES.ddl}, is_deleted boolean, last_cdc_op string"

SCHEMAS = {
    "emp_source": EMPLOYEES.ddl,
    "emp_source_next": EMPLOYEES.ddl,
    "emp_topic": RECORD_SCHEMA,
    "topic_checkpoint": OFFSET_LOG_SCHEMA,
    "emp_bronze": (
        "bronze_id bigint, cdc_op string, cdc_ts_ms bigint, cdc_lsn bigint, "
        f"{EMPLOYEES.ddl}, ingested_at timestamp, batch_no int"
    ),
    "emp_history": f"{_STATE_SCHEMA}, cdc_ts_ms bigint, batch_no int",
    "emp_silver": f"{_STATE_SCHEMA}, last_synced_at timestamp, cdc_ts_ms bigint, cdc_lsn bigint",
    "emp_staging": _STATE_SCHEMA,
}


def table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the storage location of a table."""
    return Folder(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, falling back to the schema it was written with."""
    table = VersionedFolder(table_folder(spark, data_dir, name))
    version = table.current()
    if version is None:
        reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
        return reader.parquet(table.folder.path)
    schema = SCHEMAS.get(name, version.schema)
    files = table.folder.files()
    added = (files[file] for file in files.keys() - version.notes.get("replaced", ()))
    return table.read_parts(version.parts, schema).unionByName(
        read_parquet_files(spark, added, schema)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    job_dir: Folder | None = None,
    file_column: str | None = None,
) -> DataFrame:
    """Read a table as a stream; see ``stream_versioned``."""
    return stream_versioned(
        table_folder(spark, data_dir, name), SCHEMAS[name], job_dir, file_column
    )
