"""A Parquet-backed topic that the bronze stage reads in place of a message broker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.folders import Folder
from tributary.operators.capture import encode_changes, records_per_change
from tributary.operators.envelope import filter_by_topic
from tributary.operators.timeline import Timeline
from tributary.sinks.batches import BatchFolder
from tributary.sources.topic import RECORD_SCHEMA
from tributary.spec import TableSpec

# Kafka's CreateTime timestamp type: the producer sets the record timestamp.
_CREATE_TIME_TIMESTAMP_TYPE = 0


class TopicFolder(BatchFolder):
    """A topic with broker guarantees: each key maps to one partition with contiguous offsets."""

    def __init__(self, folder: Folder, spec: TableSpec, num_partitions: int = 12):
        super().__init__(folder, RECORD_SCHEMA)
        self._spec = spec
        self._partitions = num_partitions

    def publish(
        self,
        changes: DataFrame,
        batch_id: int,
        order: Sequence[str] = ("key",),
        labels: Sequence[Column | str] = (),
    ) -> StructType:
        """Append changes to the end of the topic and return the schema of the written files.

        Offsets follow ``order``, which must have no ties so that a retried task assigns the same
        offsets. They are assigned before encoding to keep the JSON out of the shuffle.

        Args:
            labels: Extra columns from ``encode_changes`` to store with each record so it can be
                traced without parsing. Topic readers ignore them.
        """
        partitioned_df = changes.withColumn(
            "msg_partition", F.pmod(F.hash("key"), self._partitions)
        )
        timeline = Timeline.of(partitioned_df, ["msg_partition"], order)
        first_offset = (
            F.coalesce("_end", F.lit(0)) + F.col("_records") - records_per_change()
        )
        with_offsets_df = (
            timeline.numbered("_records", records_per_change())
            .rows.join(self._end_offsets(), "msg_partition", "left")
            .withColumn("_first_offset", first_offset)
        )
        records = encode_changes(with_offsets_df, self._spec).select(
            (F.col("_first_offset") + F.col("record_no")).alias("msg_offset"),
            "topic",
            "msg_partition",
            F.col("msg_key").cast("binary"),
            F.col("msg_value").cast("binary"),
            F.timestamp_millis("cdc_ts_ms").alias("msg_ts"),
            F.lit(_CREATE_TIME_TIMESTAMP_TYPE).alias("msg_ts_type"),
            *labels,
        )
        self.append(records, batch_id)
        return records.schema

    def _end_offsets(self) -> DataFrame:
        """Return the end offsets, which are safe to broadcast at one row per partition at most."""
        return F.broadcast(
            filter_by_topic(self.read(), self._spec)
            .where(F.col("msg_partition").between(0, self._partitions - 1))
            .groupBy("msg_partition")
            .agg((F.max("msg_offset") + 1).alias("_end"))
        )
