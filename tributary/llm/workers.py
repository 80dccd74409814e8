"""Run Python functions over text on the executors in size-limited batches."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tributary.folders import ManagedFolder, shared_folder

BLOCK_BYTES = 2 * 2**20

# Several copies of each Arrow batch are held off-heap, and by default a batch can reach 64 MiB.
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE_NAME = __name__.partition(".")[0]
_PREPARED_CONTEXTS: weakref.WeakSet[SparkContext] = weakref.WeakSet()

Batches = Iterator[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless it is already set."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(2 * BLOCK_BYTES))
    if spark.sparkContext in _PREPARED_CONTEXTS:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, module in _iter_module_files(
            resources.files(_PACKAGE_NAME), _PACKAGE_NAME
        ):
            archive.writestr(name, module.read_bytes())
    # Executors added later also fetch the archive, so keep it until the application exits.
    folder = ManagedFolder(shared_folder(spark), "code")
    name = f"{folder.name}.zip"
    folder.put_bytes(name, zip_buffer.getvalue())
    folder.remove_at_exit()
    spark.sparkContext.addPyFile((folder / name).path)
    _PREPARED_CONTEXTS.add(spark.sparkContext)


def encode_utf8(text: Column | str) -> Column:
    """Cast text to binary so that even malformed UTF-8 reaches Python. Null becomes empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def decode_utf8(texts: pa.Array) -> Iterator[str]:
    """Lazily decode a column produced by ``encode_utf8``; malformed bytes become U+FFFD."""
    return (text.as_py().decode(errors="replace") for text in texts)


def apply_text_udf(
    func: Callable[[str], object], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to each full text, broadcasting it along with any model it is bound to."""
    spark = SparkSession.active()
    prepare_workers(spark)
    broadcast_func = spark.sparkContext.broadcast(func)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(map(broadcast_func.value, decode_utf8(texts)), arrow_type)

    return F.arrow_udf(apply, return_type)(encode_utf8(text))


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` after making this package available on the executors."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(transform, schema)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Batches:
    """Split batches so each holds at most ``block_bytes`` of ``text``, excluding its first row."""
    for batch in batches:
        block_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // block_bytes
        _, offsets, lengths = np.unique(
            block_ids, return_index=True, return_counts=True
        )
        yield from map(batch.slice, offsets, lengths)


def _iter_module_files(
    package: Traversable, path: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
