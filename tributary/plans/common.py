"""Column lists and setup helpers shared across jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tributary.folders import Folder, new_run_folder
from tributary.hr import EMPLOYEES
from tributary.operators.state import CHANGE_ORDER, STATE_FLAGS, candidates
from tributary.sinks.versions import VersionedFolder
from tributary.sources.tables import read_table
from tributary.warehouse.database import Database, JdbcSettings
from tributary.warehouse.parquet import ParquetWarehouse
from tributary.warehouse.sql import SqlWarehouse
from tributary.warehouse.tables import Warehouse

STATE_COLUMNS = (*EMPLOYEES.columns, *STATE_FLAGS)
TIMED_STATE_COLUMNS = (*STATE_COLUMNS, *CHANGE_ORDER)

# Timestamps of the two source exports: 2025-06-02 and 2025-06-09, both at 00:00 UTC.
FIRST_EXPORT_MS = 1_748_822_400_000
NEXT_EXPORT_MS = 1_749_427_200_000

# emp_history has no LSN. Break ties by latest batch, then by the columns the gold layer reads,
# so that any remaining ties produce the same summary.
HISTORY_ORDER = ("cdc_ts_ms", "batch_no", "is_deleted", "salary", "dept_name")


def job_folder(spark: SparkSession, out_dir: str | None, label: str) -> Folder:
    """Return the ``out_dir`` folder if given, or a new one in the shared checkpoint directory."""
    return Folder(spark, str(out_dir)) if out_dir else new_run_folder(spark, label)


def table_suffix(folder: Folder) -> str:
    """Derive a table name suffix from the job folder's path to isolate each run's tables."""
    return "_" + hashlib.sha256(folder.path.encode()).hexdigest()[:10]


def job_database(folder: Folder) -> SqlWarehouse | None:
    """Return the SQL warehouse configured in the environment, if any."""
    settings = JdbcSettings.from_env()
    if settings is None:
        return None
    database = Database(folder.spark, settings)
    return SqlWarehouse(database, folder / "warehouse", suffix=table_suffix(folder))


def job_warehouse(folder: Folder) -> Warehouse:
    """Return the configured SQL warehouse, falling back to Parquet tables in the job folder."""
    return job_database(folder) or ParquetWarehouse(folder / "warehouse")


def publish(
    df: DataFrame, folder: Folder, partition_by: str | None = None
) -> DataFrame:
    """Publish ``df`` as the folder's current version and read it back."""
    versions = VersionedFolder(folder)
    versions.publish(df, partition_by=partition_by)
    return versions.read()


def read_state_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the candidates for each employee's state: the silver row and unmerged bronze events."""
    return candidates(
        read_table(spark, data_dir, "emp_silver"),
        read_table(spark, data_dir, "emp_bronze"),
    )
