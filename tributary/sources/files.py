"""Streaming sources for Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.folders import Folder
from tributary.sinks.versions import Version, VersionedFolder

# By default Spark ignores files a week older than the newest one, which could skip restored files.
_MAX_FILE_AGE = "36500d"


def stream_files(
    location: Folder, schema: StructType | str, max_bytes: int | None = None
) -> DataFrame:
    """Stream all Parquet files under a folder, or a single Parquet file.

    Args:
        max_bytes: Limit on the total file size per micro-batch; remaining files are deferred to
            later batches. By default a batch includes all new files.
    """
    reader = location.spark.readStream.schema(schema)
    reader = reader.options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    # The file source rejects a single-file path but accepts a glob pattern that matches it.
    return reader.parquet(
        (location.parent / ("{" + location.name.replace(",", r"\,") + "}")).path
    )


def stream_versioned(
    location: Folder,
    schema: StructType | str,
    job_dir: Folder | None = None,
    file_column: str | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream an optionally versioned table, including files appended to it later.

    The stream is pinned to the version it first started from. After a compaction or other
    rewrite, it resumes with only the appended files, so no row is read twice.

    Args:
        job_dir: The consuming job's folder, where the pinned version is stored.
            Required for versioned tables.
        file_column: If set, adds a column with this name containing each row's source file path.
    """
    table = VersionedFolder(location)
    version = _starting_version(table, job_dir)
    path = F.col("_metadata.file_path")
    extra_cols = {file_column: path} if file_column else {}
    unversioned_df = stream_files(location, schema, max_bytes)
    if version is None:
        return unversioned_df.withColumns(extra_cols)
    is_replaced = F.substring_index(path, f"/{location.name}", -1).isin(
        version.notes["replaced"]
    )
    [part] = version.parts
    versioned_df = stream_files(table.parts / part, schema, max_bytes).withColumns(
        extra_cols
    )
    return versioned_df.unionByName(
        unversioned_df.where(~is_replaced).withColumns(extra_cols)
    )


def _starting_version(table: VersionedFolder, job_dir: Folder | None) -> Version | None:
    current_version = table.current()
    pin_file = f"_version_of_{table.folder.name}"
    if job_dir is None:
        if current_version:
            raise ValueError(
                f"{table.folder.path} has versions, so name the folder of its reader"
            )
        return None
    if not (job_dir / pin_file).exists():
        job_dir.put_text(
            pin_file, str(current_version.number if current_version else -1)
        )
    version_no = int(job_dir.get_text(pin_file))
    if not all(
        version.notes["is_rewrite"] for version in table.versions(version_no + 1)
    ):
        raise RuntimeError(
            f"{table.folder.path} has been replaced since {job_dir.path} began to stream it, so its "
            "new rows cannot be told from those already read; start in a new folder"
        )
    return table.version(version_no) if version_no >= 0 else None
