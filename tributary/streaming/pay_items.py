"""Gold layer over two CDC tables: current pay items grouped by the employee's current department."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.folders import Folder, new_scratch_folder
from tributary.operators.decode import (
    get_accepted_events,
    get_rejected_records,
    classify_records,
)
from tributary.operators.keys import join_salted
from tributary.operators.state import TOPIC_ORDER, as_state, latest_per_key, live_rows
from tributary.sinks.batches import BatchFolder
from tributary.sinks.keyed import BucketTotals, KeyedTable
from tributary.sinks.plain import PlainFolder
from tributary.spec import TableSpec
from tributary.streaming.progress import BatchCounts
from tributary.streaming.stage import Stage

_GROUP_COLUMNS = ("is_orphan", "dept_name", "item_code")


class Replica:
    """Holds one CDC table's ``current`` state, bucketed by employee, and its ``quarantine``."""

    def __init__(self, raw_df: DataFrame, folder: Folder, spec: TableSpec):
        self._spec = spec
        parsed_df = classify_records(raw_df, spec)
        schema = as_state(get_accepted_events(parsed_df)).schema
        self.current = KeyedTable(
            folder / "current", spec.keys, TOPIC_ORDER, schema, bucket_by=["emp_id"]
        )
        self.quarantine = BatchFolder(
            folder / "quarantine", get_rejected_records(parsed_df).schema
        )

    def take(self, df: DataFrame, batch_id: int) -> tuple[int, int]:
        """Upsert this table's records from a batch; return the non-tombstone and rejected counts."""
        parsed_df = classify_records(df, self._spec)
        temp_dir = new_scratch_folder(df.sparkSession)
        rows_in = temp_dir.write(parsed_df)
        staged_df = temp_dir.read(parsed_df.schema)
        latest_df = latest_per_key(
            as_state(get_accepted_events(staged_df)), self._spec.keys, TOPIC_ORDER
        )
        self.current.upsert(latest_df, batch_id)
        return rows_in, self.quarantine.append(
            get_rejected_records(staged_df), batch_id
        )


class PayItemStage(Stage):
    """Replicates both tables and writes active item totals per department and code to ``plain``.

    An item whose employee is missing or deleted is an orphan and has no department. Each batch
    recomputes only the item buckets affected by an item or employee change.
    """

    name = "pay_items"

    def __init__(
        self, raw_df: DataFrame, folder: Folder, employees: TableSpec, items: TableSpec
    ):
        super().__init__(
            raw_df.where(F.col("topic").isin(employees.topic, items.topic)), folder
        )
        self.employees = Replica(raw_df, folder / "employees", employees)
        self.items = Replica(raw_df, folder / "items", items)
        self.plain = PlainFolder(folder / "gold")
        self._totals = BucketTotals(folder / "totals")

    def process(self, batch_df: DataFrame, batch_id: int) -> BatchCounts:
        table_counts = [
            table.take(batch_df, batch_id) for table in (self.employees, self.items)
        ]
        rows_in, rows_rejected = map(sum, zip(*table_counts))
        employees = self.employees.current
        items = self.items.current
        buckets = items.touched_by(batch_id)
        group_count = 0
        if employees.touched_by(batch_id):
            buckets |= items.buckets_of(employees.staged())
        if buckets:
            self._announce_write(batch_id)
            self._totals.refresh(buckets, self._totals_of(buckets), batch_id)
            group_count = self.plain.overwrite(self.read())
        return BatchCounts(rows_in, group_count, rows_rejected)

    def read(self) -> DataFrame:
        """Return the current totals, aggregated across all buckets."""
        store = self._totals.store
        bucket_totals_df = store.read() if store.current() else self._totals_of(set())
        return bucket_totals_df.groupBy(*_GROUP_COLUMNS).agg(
            F.sum("items").alias("items"),
            _sum_amount("total_amount"),
            _sum_amount("taxable_amount"),
        )

    def _totals_of(self, buckets: set[int]) -> DataFrame:
        employees = self.employees.current
        items = self.items.current
        items_df = live_rows(items.read(buckets))
        employees_df = live_rows(employees.read(employees.buckets_of(items_df)))
        departments_df = employees_df.select(
            "emp_id", "dept_name", F.lit(False).alias("is_orphan")
        )
        return (
            join_salted(items_df, departments_df, ["emp_id"], ["item_code"], "left")
            .fillna(True, "is_orphan")
            .groupBy(items.bucket().alias("_bucket"), *_GROUP_COLUMNS)
            .agg(
                F.count("*").alias("items"),
                F.sum("amount").alias("total_amount"),
                F.sum(F.when(F.col("taxable"), F.col("amount"))).alias(
                    "taxable_amount"
                ),
            )
        )


def _sum_amount(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast("decimal(28,4)").alias(name)
