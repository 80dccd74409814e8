"""Spark session defaults and configuration helpers."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only improve performance or output portability; they do not affect results.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM won't JIT-compile larger methods, which whole-stage codegen can emit for wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Parsing 1 MB of compressed envelopes takes half a second, enough to justify its own task.
    "spark.sql.files.openCostInBytes": "1m",
    # Lets bronze write valid and invalid rows concurrently without sorting by partition first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the library defaults. The master comes from ``conf`` or spark-submit."""
    settings = {**SESSION_DEFAULTS, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides, leaving the original session unaffected."""
    session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which also determines how widely hot keys are spread."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
