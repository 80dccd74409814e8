"""Dynamic partition overwrite for a Parquet folder partitioned by one column."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tributary.folders import Folder, ManagedFolder


def replace_partitions(df: DataFrame, folder: Folder, partition_by: str) -> DataFrame:
    """Overwrite the partitions present in ``df`` and return the full table.

    Rebalancing writes one file per small partition and splits large ones across tasks. Replaced
    files are backed up in a hidden ``_replaced-*`` folder so a bad overwrite can be rolled back.
    """
    backup_dir = folder.fresh("_replaced")
    with ManagedFolder(folder, "_pending") as staging_dir:
        df.hint("rebalance", partition_by).write.parquet(
            staging_dir.path, partitionBy=partition_by
        )
        for partition in staging_dir.children():
            target_dir = folder / partition.name
            if target_dir.exists():
                target_dir.move_to(backup_dir.create() / partition.name)
            partition.move_to(target_dir)
    return folder.spark.read.schema(df.schema).parquet(folder.path)
