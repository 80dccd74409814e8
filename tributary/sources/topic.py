"""Read CDC records from a Kafka broker or a Parquet archive."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tributary.folders import Folder
from tributary.sources.files import stream_versioned

RECORD_SCHEMA = (
    "msg_offset bigint, topic string, msg_partition int, msg_key binary, msg_value binary, "
    "msg_ts timestamp, msg_ts_type int"
)

# A consumer's offset in each partition after each batch.
OFFSET_LOG_SCHEMA = "batch_no int, topic string, msg_partition int, next_offset bigint, is_committed boolean"

# Maps Spark's Kafka source columns to their names in RECORD_SCHEMA.
_KAFKA_COLUMNS = {
    "offset": "msg_offset",
    "topic": "topic",
    "partition": "msg_partition",
    "key": "msg_key",
    "value": "msg_value",
    "timestamp": "msg_ts",
    "timestampType": "msg_ts_type",
}

# A Kafka partition with a larger backlog than this is split across multiple tasks.
_RECORDS_PER_TASK = 500_000


@dataclass(frozen=True)
class KafkaSettings:
    """Kafka bootstrap servers and additional reader options, such as authentication settings."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_env(cls, env: Mapping[str, str] = os.environ) -> KafkaSettings | None:
        """Load settings from ``TRIBUTARY_KAFKA_*`` variables; return None if no broker is set."""
        servers = env.get("TRIBUTARY_KAFKA_SERVERS")
        if not servers:
            return None
        return cls(servers, json.loads(env.get("TRIBUTARY_KAFKA_OPTIONS", "{}")))

    def reader_options(self, topic: str) -> dict[str, str]:
        """Return the Kafka source options for a topic.

        By default, the first run starts at the earliest offset and expired records are skipped.
        """
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": str(_RECORDS_PER_TASK),
            **self.options,
        }

    def stream(self, spark: SparkSession, topic: str) -> DataFrame:
        """Stream records from a Kafka topic. Requires the spark-sql-kafka package."""
        return kafka_to_records(
            spark.readStream.load(format="kafka", **self.reader_options(topic))
        )


def kafka_to_records(kafka_df: DataFrame) -> DataFrame:
    """Select and rename the Kafka source columns to match ``RECORD_SCHEMA``."""
    return kafka_df.select(*_KAFKA_COLUMNS).withColumnsRenamed(_KAFKA_COLUMNS)


def stream_archive(
    archive: Folder, max_bytes: int | None = None, reader: Folder | None = None
) -> DataFrame:
    """Stream records from a Parquet archive.

    ``reader`` is the consuming job's folder; see ``job_dir`` in ``stream_versioned``.
    """
    return stream_versioned(archive, RECORD_SCHEMA, reader, max_bytes=max_bytes)
