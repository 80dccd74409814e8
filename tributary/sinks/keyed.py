"""A current-state Parquet table whose upserts read and write only the affected buckets."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.folders import Folder
from tributary.metrics import observe_metrics
from tributary.sinks.versions import VersionedFolder

# Session config: the bucket count doubles when the average rows per bucket would exceed this.
BUCKET_ROWS_CONF = "spark.tributary.bucketRows"
_DEFAULT_BUCKET_ROWS = 25_000

# Caps the bucket list recorded in each commit. Past this limit, buckets grow in size instead.
_MAX_BUCKETS = 2**16


@dataclass(frozen=True)
class MergeCounts:
    """Counts of inserted, updated and unchanged rows for one upsert."""

    inserted: int = 0
    updated: int = 0
    unchanged: int = 0

    @property
    def staged(self) -> int:
        return self.inserted + self.updated + self.unchanged


class KeyedTable:
    """A hash-bucketed table with one row per key. An upsert rewrites the affected buckets.

    Args:
        guard: Ordering columns. An existing row with greater values is kept, so late events cannot
            overwrite newer state. If omitted, or on ties, the later upsert takes precedence.
        schema: If given, the table reads as empty until its first upsert.
        stamp: An audit column that is updated only when another non-``guard`` column changes.
        bucket_by: The subset of key columns used to colocate rows for storage and lookup.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        guard: Sequence[str] = (),
        schema: StructType | str | None = None,
        stamp: str | None = None,
        bucket_by: Sequence[str] = (),
    ):
        self.store = VersionedFolder(folder, schema)
        self.keys = tuple(keys)
        self._guard = tuple(guard)
        self._stamp = stamp
        self._bucket_by = tuple(bucket_by or keys)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> MergeCounts:
        """Stage ``df``, which must be unique by key, and merge it into the table atomically.

        An empty or replayed batch is a no-op. New columns are added to the table schema and read
        as null for existing rows.
        """
        current = self.store.current()
        part = self.store.new_part()
        metadata = current.notes if current else {"buckets": 1, "rows": 0}
        observed_df, metrics = observe_metrics(
            df, touched=F.collect_set(self._bucket(metadata["buckets"]))
        )
        staged_count = (part / "staged").write(observed_df)
        if not staged_count or self.store.holds(batch_id):
            part.remove()
            return MergeCounts(*metadata["effects"]) if staged_count else MergeCounts()

        num_buckets = max(
            metadata["buckets"], self._buckets_for(metadata["rows"] + staged_count)
        )
        affected = set(
            metrics.get["touched"]
            if num_buckets == metadata["buckets"]
            else range(num_buckets)
        )
        schema = _merge_schemas(df.schema, current.schema) if current else df.schema
        parts = current.parts if current else []
        target_df = self.store.read_parts(
            [p for p in parts if _parse_bucket_id(p) in affected], schema
        )
        inserted, updated = self._merge(
            target_df, (part / "staged").read(schema), num_buckets, part
        )
        counts = MergeCounts(inserted, updated, staged_count - inserted - updated)
        new_metadata = {
            "buckets": num_buckets,
            "rows": metadata["rows"] + inserted,
            "staged": f"{part.name}/staged",
            "touched": sorted(affected),
            "effects": astuple(counts),
        }
        new_parts = [
            f"{part.name}/rows/{bucket.name}" for bucket in (part / "rows").children()
        ]
        unchanged_parts = [
            name for name in parts if _parse_bucket_id(name) not in affected
        ]
        self.store.commit(unchanged_parts + new_parts, schema, batch_id, new_metadata)
        return counts

    def read(self, bucket_ids: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given buckets. Later upserts do not affect it."""
        current = self.store.current()
        if current is None or bucket_ids is None:
            return self.store.read(current)
        parts = [name for name in current.parts if _parse_bucket_id(name) in bucket_ids]
        return self.store.read_parts(parts, current.schema)

    def staged(self) -> DataFrame:
        """Return the rows staged by the latest upsert, whether or not they were applied."""
        current = self.store.current()
        if current is None:
            return self.store.read()
        return self.store.read_parts([current.notes["staged"]], current.schema)

    def bucket(self) -> Column:
        """Return the bucket ID expression, valid until an upsert rebuckets the whole table."""
        current = self.store.current()
        return self._bucket(current.notes["buckets"] if current else 1)

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Return the IDs of the buckets that the keys in ``df`` hash to."""
        return set(df.agg(F.collect_set(self.bucket())).first()[0])

    def touched_by(self, batch_id: int) -> set[int]:
        """Return the bucket IDs a batch wrote; empty if it had no rows or is not the latest."""
        return (
            set(self.store.current().notes["touched"])
            if self.store.holds(batch_id)
            else set()
        )

    def _merge(
        self, target_df: DataFrame, staged_df: DataFrame, num_buckets: int, part: Folder
    ) -> tuple[int, int]:
        """Write the latest row for each key and return the inserted and updated counts."""
        combined_df = (
            target_df.withColumn("_is_staged", F.lit(False))
            .union(staged_df.withColumn("_is_staged", F.lit(True)))
            .withColumn("_bucket", self._bucket(num_buckets))
        )
        if self._bucket_by == self.keys:
            combined_df = combined_df.repartition("_bucket")
        else:
            # Bucketing on a partial key can cause skew, so range-partition on the full key too.
            combined_df = combined_df.repartitionByRange("_bucket", *self.keys)
        window = Window.partitionBy("_bucket", *self.keys).orderBy(
            *self._guard, "_is_staged"
        )
        values = F.struct(
            *(c for c in target_df.columns if c not in (*self._guard, self._stamp))
        )
        flags = {
            "_is_same": F.lag(values).over(window) == values,
            "_has_won": F.lead("_is_staged").over(window).isNull(),
        }
        audit_columns = {}
        if stamp := self._stamp:
            preserved_stamp = F.when(
                F.col("_is_staged") & flags["_is_same"], F.lag(stamp).over(window)
            )
            audit_columns[stamp] = preserved_stamp.otherwise(F.col(stamp))
        merged_df, metrics = observe_metrics(
            combined_df.withColumns(flags | audit_columns).where("_has_won"),
            inserted=F.expr("count_if(_is_staged AND _is_same IS NULL)"),
            updated=F.expr("count_if(_is_staged AND NOT _is_same)"),
        )
        merged_df = merged_df.drop("_is_staged", *flags)
        merged_df.write.parquet((part / "rows").path, partitionBy="_bucket")
        return metrics.get["inserted"], metrics.get["updated"]

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self._bucket_by), num_buckets)

    def _buckets_for(self, row_count: int) -> int:
        rows_per_bucket = int(
            self.store.folder.spark.conf.get(
                BUCKET_ROWS_CONF, str(_DEFAULT_BUCKET_ROWS)
            )
        )
        return min(2 ** ((row_count - 1) // rows_per_bucket).bit_length(), _MAX_BUCKETS)


class BucketTotals:
    """Aggregates of a ``KeyedTable`` per ``_bucket``, so only changed buckets are rescanned."""

    def __init__(self, folder: Folder):
        self.store = VersionedFolder(folder)

    def refresh(
        self, bucket_ids: Collection[int], totals_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Replace the totals for one or more buckets and return the totals for all buckets."""
        if current := self.store.current():
            unchanged_filter = f"_bucket NOT IN ({', '.join(map(str, bucket_ids))})"
            totals_df = totals_df.unionByName(
                self.store.read(current).where(unchanged_filter)
            )
        self.store.publish(totals_df, batch_id)
        return self.store.read()


def _parse_bucket_id(part: str) -> int:
    return int(part.rpartition("=")[2])


def _merge_schemas(incoming: StructType, existing: StructType) -> StructType:
    return StructType(
        [*incoming, *(f for f in existing if f.name not in incoming.names)]
    )
