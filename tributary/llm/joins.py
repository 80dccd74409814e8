"""Join helpers that avoid shuffling wide rows where possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.folders import new_scratch_folder
from tributary.operators.keys import join_null_safe

# Session config: maximum row count for broadcasting a lookup table of a few numeric columns.
BROADCAST_ROWS_KEY = "spark.tributary.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_000_000


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a null-safe inner or left join against a lookup table of a few numeric columns.

    The lookup table is materialized and counted. If it is within the row limit, it is broadcast to
    avoid shuffling ``df``; otherwise both sides are shuffled.
    """
    spark = df.sparkSession
    scratch_folder = new_scratch_folder(spark)
    row_count = scratch_folder.write(lookup_df)
    materialized_df = scratch_folder.read(lookup_df.schema)
    if row_count <= int(
        spark.conf.get(BROADCAST_ROWS_KEY, str(_DEFAULT_BROADCAST_ROWS))
    ):
        materialized_df = F.broadcast(materialized_df)
    return join_null_safe(df, materialized_df, keys, how)


def with_chunk_count(
    df: DataFrame, keys: Sequence[str], rows_per_chunk: int
) -> DataFrame:
    """Add ``chunks``, the number of chunks of size ``rows_per_chunk`` needed for the row's group.

    Only groups that need more than one chunk are joined back. Scans ``df`` twice.
    """
    hashed_df = df.withColumn("_group", F.xxhash64(*keys))
    chunk_count = F.ceil(F.count("*") / rows_per_chunk).alias("chunks")
    large_groups_df = hashed_df.groupBy("_group").agg(chunk_count).where("chunks > 1")
    return (
        join_lookup(hashed_df, large_groups_df, ["_group"], "left")
        .fillna(1, "chunks")
        .drop("_group")
    )
