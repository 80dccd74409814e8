"""A versioned Parquet folder with atomic commits."""

from __future__ import annotations

import json
import time
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.folders import Folder, ManagedFolder, create_empty_df


@dataclass(frozen=True)
class Version:
    """A snapshot of the folder as of one commit.

    Attributes:
        batch_id: The micro-batch that produced this version, if any.
        parts: The subfolders containing its data files.
        notes: Commit metadata recorded by the writer.
    """

    number: int
    batch_id: int | None
    parts: Sequence[str]
    schema: StructType
    committed_at: float
    notes: dict


class VersionedFolder:
    """A folder whose versions are written to hidden subfolders and committed by numbered markers.

    A commit never overwrites or deletes files that a reader may be using, and a crash before the
    marker is written leaves the previous version current. Concurrent writers are not supported.

    Args:
        folder: May already contain unversioned Parquet files, or be one. These are not modified.
        schema: If given, the folder reads as an empty table until its first version.
    """

    def __init__(self, folder: Folder, schema: StructType | str | None = None):
        self.folder = folder
        self._initial_schema = schema
        sidecar_dir = folder.parent / f"_{folder.name}"
        base_dir = sidecar_dir if folder.is_file() or sidecar_dir.exists() else folder
        self._markers = base_dir / "_versions"
        self.parts = base_dir / "_parts"
        self._known_versions = 0
        self._latest: Version | None = None

    def publish(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        partition_by: str | None = None,
        before_switch: Callable[[], None] = lambda: None,
    ) -> int:
        """Overwrite the table unless the batch is already committed; return the input row count."""
        metadata = self._succession(df)
        part = self.new_part()
        row_count = part.write(df, partition_by)
        before_switch()
        if self.holds(batch_id):
            part.remove()
        else:
            self.commit([part.name], df.schema, batch_id, metadata)
        return row_count

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, defaulting to the current one."""
        version = version or self.current()
        if version is not None:
            return self.read_parts(version.parts, version.schema)
        if self._initial_schema is None:
            raise FileNotFoundError(f"nothing has been published to {self.folder.path}")
        return create_empty_df(self.folder.spark, self._initial_schema)

    def read_all(self) -> DataFrame:
        """Read all versions in one scan, tagging each row with the ``batch_id`` that wrote it."""
        versions = self.versions()
        if not versions:
            return self.read().withColumn("batch_id", F.lit(0))
        batch_by_part = {
            part: version.batch_id for version in versions for part in version.parts
        }
        lookup = pa.table(
            {
                "_part": [*batch_by_part],
                "batch_id": pa.array(batch_by_part.values(), pa.int32()),
            }
        )
        return (
            self.read_parts([*batch_by_part], versions[-1].schema)
            .withColumn(
                "_part", F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
            )
            .join(self.folder.spark.createDataFrame(lookup), "_part")
            .drop("_part")
        )

    def current(self) -> Version | None:
        """Return the latest version, or None before the first commit."""
        number = self._count_versions() - 1
        if number >= 0 and (self._latest is None or self._latest.number != number):
            self._latest = self.version(number)
        return self._latest

    def version(self, number: int) -> Version:
        """Load a version by its zero-based number."""
        marker = json.loads(self._markers.get_text(_marker_name(number)))
        return Version(
            number, **marker | {"schema": StructType.fromJson(marker["schema"])}
        )

    def versions(self, start: int = 0) -> list[Version]:
        """Return the versions from number ``start`` onward, oldest first."""
        return [self.version(number) for number in range(start, self._count_versions())]

    def holds(self, batch_id: int | None) -> bool:
        """Return whether this batch committed the current version.

        Older versions need no check because a stream only replays its last batch.
        """
        current = None if batch_id is None else self.current()
        return current is not None and current.batch_id == batch_id

    def expired(self, retention: timedelta) -> list[str]:
        """Return paths that are safe to delete if no reader or writer lags beyond ``retention``.

        These are superseded parts, uncommitted parts and replaced unversioned files.
        """
        cutoff = time.time() - retention.total_seconds()
        versions = self.versions()
        retained = [old for old, new in pairwise(versions) if new.committed_at > cutoff]
        retained += versions[-1:]
        in_use = {
            part.partition("/")[0] for version in retained for part in version.parts
        }
        unused = (part for part in self.parts.children() if part.name not in in_use)
        paths = [part.path for part in unused if part.modified_at() <= cutoff]
        if retained and retained[0].committed_at <= cutoff:
            unversioned = self.folder.files()
            replaced = retained[0].notes.get("replaced", ())
            paths += [
                unquote(unversioned[name]) for name in replaced if name in unversioned
            ]
        return paths

    def new_part(self) -> ManagedFolder:
        """Return a new part folder, hidden from readers until a commit references it."""
        return ManagedFolder(self.parts, "part")

    def read_parts(self, parts: Sequence[str], schema: StructType | str) -> DataFrame:
        """Read the given parts."""
        paths = [(self.parts / part).path for part in parts]
        return self.folder.spark.read.schema(schema).parquet(*paths)

    def commit(
        self,
        parts: Sequence[str],
        schema: StructType,
        batch_id: int | None,
        metadata: dict,
    ) -> None:
        """Commit the given parts as the next version."""
        marker = {
            "batch_id": batch_id,
            "parts": parts,
            "schema": schema.jsonValue(),
            "committed_at": time.time(),
            "notes": metadata,
        }
        self._markers.put_text(_marker_name(self._count_versions()), json.dumps(marker))

    def _succession(self, df: DataFrame) -> dict:
        """Return the unversioned files that ``df`` replaces and whether it derives from this table.

        Such a rewrite replaces only the files it read, so files added concurrently are preserved.
        """
        current = self.current()
        unversioned = self.folder.files()
        if current is None and not unversioned:
            return {"replaced": [], "is_rewrite": False}
        input_files = set(df.inputFiles())
        scanned = {name for name, file in unversioned.items() if file in input_files}
        parts, prev_replaced = (
            (current.parts, current.notes["replaced"]) if current else ([], [])
        )
        is_rewrite = bool(scanned) or any(
            part in file for part in parts for file in input_files
        )
        replaced = scanned.union(prev_replaced) if is_rewrite else unversioned
        return {"replaced": sorted(replaced), "is_rewrite": is_rewrite}

    def _count_versions(self) -> int:
        """Count versions by exponential search; contiguous numbering avoids listing all markers."""

        def is_missing(number: int) -> bool:
            return not (self._markers / _marker_name(number)).exists()

        start, span = self._known_versions, 0
        while not is_missing(start + span):
            span = 2 * span + 1
        self._known_versions = start + bisect_left(
            range(start, start + span), True, key=is_missing
        )
        return self._known_versions


def find_versioned_folders(root: Folder) -> Iterator[VersionedFolder]:
    """Yield the folders at or below ``root`` that have committed versions."""
    table = VersionedFolder(root)
    if table.current():
        yield table
    elif not root.is_file():
        for child in root.children():
            if "=" not in child.name:
                yield from find_versioned_folders(child)


def _marker_name(number: int) -> str:
    return f"{number:012d}.json"
