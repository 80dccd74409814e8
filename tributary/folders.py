"""Utilities for folders on Hadoop-compatible file systems and for shared scratch space."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.metrics import observe_metrics
from tributary.session import is_local_mode

# Spark readers skip names starting with "." or "_", except partition directories like "_col=1".
_HIDDEN_NAME = re.compile(r"\..*|_[^=]*")
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")

_SCRATCH_SPACE: ContextVar[Folder | None] = ContextVar("scratch_space", default=None)


@dataclass(frozen=True)
class Folder:
    """A path wrapper with the file system operations needed to commit Spark output."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def fresh(self, label: str) -> Folder:
        """Return a child path that is unique across runs and attempts."""
        return self / f"{label}-{uuid.uuid4().hex}"

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rstrip("/").removesuffix(self.name) or ".")

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._location)

    def modified_at(self) -> float:
        """Return the modification time in seconds since the Unix epoch."""
        return (
            self._file_system.getFileStatus(self._location).getModificationTime() / 1000
        )

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        if not self.exists():
            self._file_system.mkdirs(self._location)
        return self

    def children(self) -> list[Folder]:
        """List the entries visible to Spark readers, sorted by name."""
        if not self.exists():
            return []
        names = (
            s.getPath().getName() for s in self._file_system.listStatus(self._location)
        )
        return [
            self / name for name in sorted(names) if not _HIDDEN_NAME.fullmatch(name)
        ]

    def files(self) -> dict[str, str]:
        """Return the file URIs that ``read`` scans, keyed by the path after this folder's name."""
        if not self.children():
            return {}
        uris = self.read("unused int").inputFiles()
        return {uri.rpartition(f"/{self.name}")[2]: uri for uri in uris}

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target``. The target must not exist, but its parent must."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def put_text(self, name: str, text: str) -> None:
        """Write a UTF-8 text file using ``put_bytes``."""
        self.put_bytes(name, text.encode())

    def put_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file, never overwriting an existing one."""
        temp_file = self.fresh("_pending")
        stream = self._file_system.create(temp_file._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def get_text(self, name: str) -> str:
        """Read a small text file from this folder."""
        stream = self._file_system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all Parquet files under this folder recursively, without partition discovery."""
        return self.spark.read.schema(schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def write(self, df: DataFrame, partition_by: str | None = None) -> int:
        """Write ``df`` to this folder, which must not exist yet, and return the row count."""
        observed_df, observation = observe_metrics(df, row_count=F.count("*"))
        observed_df.write.parquet(self.path, partitionBy=partition_by)
        return observation.get["row_count"]

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to this folder, which must not exist yet, and read it back."""
        df.write.parquet(self.path)
        return self.read(df.schema)

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ManagedFolder(Folder):
    """A uniquely named folder owned by this run. The library deletes no other kind of folder.

    When used as a context manager, the folder is deleted on exit.
    """

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent.spark, parent.fresh(label).path)

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, *error: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Register the folder for deletion on application exit. It must already exist."""
        self._file_system.deleteOnExit(self._location)


def read_parquet_files(
    spark: SparkSession, uris: Iterable[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet files from percent-encoded URIs, as reported by Spark."""
    paths = (_GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri)) for uri in uris)
    return spark.read.schema(schema).parquet(*paths)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame by scanning zero files, which needs no task or Python worker."""
    return spark.read.schema(schema).parquet()


def shared_folder(spark: SparkSession) -> Folder:
    """The library's place in the folder that ``spark.checkpoint.dir`` names."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tributary-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return Folder(spark, checkpoint_dir) / "tributary"


def new_run_folder(spark: SparkSession, label: str) -> Folder:
    """Return a unique path under the shared folder for the output of one run."""
    return shared_folder(spark).fresh(label)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread materialized inside the block."""
    with ManagedFolder(shared_folder(spark), "scratch") as scratch_root:
        token = _SCRATCH_SPACE.set(scratch_root)
        try:
            yield
        finally:
            _SCRATCH_SPACE.reset(token)


def new_scratch_folder(spark: SparkSession) -> Folder:
    """Return a path that is deleted when the enclosing ``scratch_space`` or application exits."""
    scratch_root = _SCRATCH_SPACE.get()
    if scratch_root is None:
        scratch_root = ManagedFolder(shared_folder(spark), "scratch")
        scratch_root.create()
        scratch_root.remove_at_exit()
    return scratch_root.fresh("table")


def materialize(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing a scratch table to shared storage, which survives executor loss.

    Unlike an RDD checkpoint, the table is columnar and has a known size, so downstream joins are
    planned from real statistics and scans benefit from column pruning.
    """
    return new_scratch_folder(df.sparkSession).store(df)
