"""Route a multi-table stream into one landing folder per source table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.folders import Folder
from tributary.operators.envelope import drop_tombstones, parse_envelopes, source_type

# Table names come from the data, so only those matching this pattern are used in paths. Others are
# hashed to avoid name collisions, invalid paths or truncation on any file system.
_VALID_TABLE_NAME_PATTERN = r"\A[a-z][a-z0-9_]{0,62}\.[a-z0-9_]{1,63}\z"


def with_routes(raw_df: DataFrame) -> DataFrame:
    """Drop tombstones and add ``cdc_op``, the source table and its ``route`` partition column.

    ``schema_name`` and ``table_name`` are both null unless the envelope provides both.
    """
    schema = F.col("source.schema")
    table = F.col("source.table")
    qualified_name = F.concat(schema, F.lit("."), table)
    digest = F.sha2(F.to_json(F.array(schema, table)), 256)
    route = (
        F.when(qualified_name.isNull(), "unrouted")
        .when(qualified_name.rlike(_VALID_TABLE_NAME_PATTERN), qualified_name)
        .otherwise(F.concat(F.lit("table-"), digest))
    )
    payload_fields = {"op": "string", "source": source_type(["schema", "table"])}
    return parse_envelopes(drop_tombstones(raw_df), payload_fields).select(
        *raw_df.columns,
        F.col("op").alias("cdc_op"),
        F.when(qualified_name.isNotNull(), schema).alias("schema_name"),
        F.when(qualified_name.isNotNull(), table).alias("table_name"),
        route.alias("route"),
    )


class RoutingSink:
    """Writes raw records to ``routes/route=...`` using Spark's exactly-once file sink."""

    def __init__(self, raw_df: DataFrame, folder: Folder):
        self._routed = with_routes(raw_df)
        self._landing = folder / "routes"
        self._checkpoint = folder / "checkpoint"

    def start(self, **trigger_options: object) -> StreamingQuery:
        """Start the query, passing the keyword arguments to ``DataStreamWriter.trigger``."""
        return self._routed.writeStream.trigger(**trigger_options).start(
            self._landing.path,
            format="parquet",
            partitionBy="route",
            checkpointLocation=self._checkpoint.path,
        )

    def drain(self) -> None:
        """Write all records that have arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def read(self) -> DataFrame:
        """Read the records written to all routes."""
        return self._landing.spark.read.schema(self._routed.schema).parquet(
            self._landing.path
        )
