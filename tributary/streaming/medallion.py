"""A medallion pipeline of bronze, silver and gold stages, chained through their output folders."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tributary.folders import Folder
from tributary.operators.decode import ImageRule
from tributary.operators.ordering import with_bronze_ids
from tributary.sinks.plain import PlainFolder
from tributary.sinks.versions import VersionedFolder
from tributary.spec import SummarySpec, TableSpec
from tributary.streaming.bronze import BronzeStage
from tributary.streaming.gold import GoldStage
from tributary.streaming.silver import SilverStage
from tributary.streaming.stage import Stage
from tributary.warehouse.tables import Warehouse

_POLL_SECONDS = 0.05


class Medallion:
    """The stages for one table, stored under ``root``. Gold is omitted if no summary is given.

    Each stage reads only complete batches from its upstream stage, using a declared schema.
    Stages can therefore start in any order and run in a single application or separate ones.

    Args:
        warehouse: If set, every layer is also served from a warehouse table.
        image: How bronze derives a row from the before and after images; see ``decode_changes``.
        guard: Whether silver prevents late events from overwriting newer state.
    """

    def __init__(
        self,
        raw_df: DataFrame,
        root: Folder,
        spec: TableSpec,
        summary: SummarySpec | None = None,
        warehouse: Warehouse | None = None,
        image: ImageRule = "coalesce",
        guard: bool = True,
    ):
        self._table = spec.table
        self.bronze = BronzeStage(raw_df, root / "bronze", spec, warehouse, image)
        events = self.bronze.events.feed(root / "silver")
        self.silver = SilverStage(
            events, root / "silver", spec, warehouse=warehouse, guard=guard
        )
        self.stages: list[Stage] = [self.bronze, self.silver]
        self.gold = None
        if summary:
            history = self.silver.history.feed(root / "gold")
            self.gold = GoldStage(
                history, root / "gold", spec, summary, warehouse=warehouse
            )
            self.stages.append(self.gold)

    def drain(self) -> None:
        """Process all data that has arrived since the last run through each stage in order."""
        for stage in self.stages:
            stage.drain()

    def export(self, folder: Folder) -> None:
        """Export bronze and silver as versioned input tables for jobs, and gold as plain Parquet."""
        events_df = self.bronze.events.read_with_ids().withColumnRenamed(
            "batch_id", "batch_no"
        )
        tables = {
            "bronze": with_bronze_ids(events_df),
            "history": self.silver.history.read(),
            "silver": self.silver.current.read(),
        }
        for layer, df in tables.items():
            VersionedFolder(folder / f"{self._table}_{layer}.parquet").publish(df)
        if self.gold:
            PlainFolder(folder / f"{self._table}_gold.parquet").overwrite(
                self.gold.read()
            )

    def progress(self) -> DataFrame:
        """Return the union of all stages' progress logs."""
        return reduce(
            DataFrame.unionByName, (stage.progress.read() for stage in self.stages)
        )


@contextmanager
def standing(
    stages: Sequence[Stage],
    interval_seconds: float | None = None,
    is_cancelled: Callable[[], bool] = lambda: False,
) -> Iterator[list[StreamingQuery]]:
    """Run the stages on processing-time triggers until the context exits.

    Each stage starts after the previous one completes its first trigger, so a backlog is
    processed immediately instead of waiting for each stage's trigger interval.

    Args:
        is_cancelled: Ends the startup wait early so a backlog does not block a stop request.
    """
    with ExitStack() as stack:
        queries = []
        for stage in stages:
            queries.append(stage.start(interval_seconds))
            stack.callback(queries[-1].stop)
            await_any(
                queries,
                until=lambda: is_cancelled() or queries[-1].lastProgress is not None,
            )
        yield queries


def await_any(queries: Sequence[StreamingQuery], until: Callable[[], bool]) -> None:
    """Block until the condition is true or any query terminates, propagating query failures."""
    while not until():
        if any(query.awaitTermination(_POLL_SECONDS) for query in queries):
            return
