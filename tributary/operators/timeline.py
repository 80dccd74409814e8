"""Skew-resistant window functions over the ordered rows of each key.

A plain ``lag`` or ``row_number`` sorts all rows of a key in a single task. This module splits hot
keys into segments of consecutive rows, evaluates windows per segment, and propagates the few
values that cross segment boundaries separately. As in Spark's range partitioning, sampling only
determines the boundaries: every row is processed, and the boundaries do not affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tributary.folders import materialize
from tributary.metrics import observe_metrics
from tributary.operators.keys import join_null_safe
from tributary.session import shuffle_partitions

# Session config: skip hot key detection for tables with at most this many rows.
SMALL_TABLE_ROWS_CONF = "spark.tributary.smallTableRows"
_DEFAULT_SMALL_TABLE_ROWS = 100_000

# The segment count scales with cluster size rather than data volume, and is capped. This bounds
# the size of the sample and of the broadcast boundary and carry-over tables.
_SEGMENTS_PER_PARTITION = 8
_MAX_SEGMENTS = 100_000
_SMALL_TABLE_SEGMENTS = 20
_SAMPLES_PER_SEGMENT = 20


@dataclass(frozen=True)
class Timeline:
    """A DataFrame with its partition keys and sort order. Create one with ``Timeline.of``.

    Call ``with_previous`` before any ``where``: it relies on the boundary rows being present.

    Attributes:
        marked: The underlying DataFrame. If ``is_cut``, it includes an ``_is_hot`` flag and, for
            hot keys, each row's ``_segment`` and whether it is the last row of that segment.
    """

    marked: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        derived_from: DataFrame | None = None,
    ) -> Timeline:
        """Detect hot keys in ``df`` and split their rows into segments.

        Args:
            order: Columns that uniquely order the rows of a key; ascending, nulls first.
            derived_from: A stored table with at least as many rows as ``df``, for use when ``df``
                is expensive to compute. It is counted instead, and ``df`` is materialized before
                being read twice.
        """
        spark = df.sparkSession
        keys = tuple(keys)
        order = tuple(order)
        row_threshold = int(
            spark.conf.get(SMALL_TABLE_ROWS_CONF, str(_DEFAULT_SMALL_TABLE_ROWS))
        )
        row_count = (df if derived_from is None else derived_from).count()
        if row_count <= row_threshold:
            return cls(df, keys, order)
        if derived_from is not None:
            df = materialize(df)

        num_segments = min(
            _SEGMENTS_PER_PARTITION * shuffle_partitions(spark), _MAX_SEGMENTS
        )
        segment_size = math.ceil(
            max(row_count / num_segments, row_threshold / _SMALL_TABLE_SEGMENTS)
        )
        sampled, metrics = observe_metrics(
            _sample_segment_boundaries(df, keys, order, segment_size),
            most=F.max(F.size("_cuts")),
        )
        # Materialize so that every task and retry uses the same boundaries.
        boundaries = materialize(sampled)
        if not metrics.get["most"]:
            return cls(df, keys, order)
        joined = join_null_safe(df, F.broadcast(boundaries), keys, "left")
        return cls(
            _assign_segments(joined, order, metrics.get["most"]),
            keys,
            order,
            is_cut=True,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with any added columns, excluding internal segment metadata."""
        return self.marked.drop("_is_hot", "_segment", "_ends_segment")

    def where(self, condition: Column | str) -> Timeline:
        """Filter the timeline so that ``numbered`` only considers matching rows."""
        return replace(self, marked=self.marked.where(condition))

    def with_previous(self, columns: Sequence[str]) -> Timeline:
        """Add ``previous`` (``columns`` from the key's preceding row, or null) and ``is_last``."""
        previous = F.lag(F.struct(*columns)).over(self._window)
        is_last = F.lead(F.lit(True)).over(self._window).isNull()
        if not self.is_cut:
            result = self.marked.withColumns({"previous": previous, "is_last": is_last})
            return replace(self, marked=result)

        # Temporarily copy each segment's last row into the next so lag works across the boundary.
        ends_segment = F.col("_ends_segment")
        segment_offsets = F.sequence(F.lit(0), ends_segment.cast("int"))
        result = (
            self.marked.withColumn("_lent", F.explode(segment_offsets))
            .withColumn("_segment", F.col("_segment") + F.col("_lent"))
            .withColumns({"previous": previous, "is_last": is_last & ~ends_segment})
        )
        return replace(self, marked=result.where("_lent = 0").drop("_lent"))

    def numbered(
        self, name: str, step: Column | None = None, following: Sequence[str] = ()
    ) -> Timeline:
        """Add column ``name`` with the per-key running total of ``step`` (default: row number).

        If ``following`` lists columns, also add a ``following`` struct with their values from the
        key's next row, or null for its last row.
        """
        total = F.sum(F.lit(1) if step is None else step)
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        new_columns = {name: total.over(running_window)}
        if following:
            new_columns["following"] = F.lead(F.struct(*following)).over(self._window)
        within_segments = self.marked.withColumns(new_columns)
        if not self.is_cut:
            return replace(self, marked=within_segments)

        corrected = {name: F.col(name) + F.coalesce("_earlier", F.lit(0))}
        if following:
            corrected["following"] = F.coalesce("following", "_next")
        carry_over = F.broadcast(self._handover(total, following or self.order))
        joined = join_null_safe(
            within_segments, carry_over, [*self.keys, "_segment"], "left"
        )
        return replace(
            self, marked=joined.withColumns(corrected).drop("_earlier", "_next")
        )

    def with_least_ahead(self, name: str, value: Column | str) -> Timeline:
        """Add ``name``, the minimum non-null ``value`` over the key's current and later rows."""
        # Sort both windows descending: Spark recomputes an unbounded-following frame for every row.
        desc_window = self._window.orderBy(*map(F.desc, self.order))
        remaining_rows = desc_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        within_segments = self.marked.withColumn(
            name, F.min(value).over(remaining_rows)
        )
        if not self.is_cut:
            return replace(self, marked=within_segments)

        segment_keys = [*self.keys, "_segment"]
        segment_window = Window.partitionBy(*self.keys).orderBy(F.desc("_segment"))
        later_segments = segment_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_over = (
            self.marked.where("_is_hot")
            .groupBy(*segment_keys)
            .agg(F.min(value).alias("_least"))
            .select(*segment_keys, F.min("_least").over(later_segments).alias("_later"))
        )
        joined = join_null_safe(
            within_segments, F.broadcast(carry_over), segment_keys, "left"
        )
        return replace(
            self, marked=joined.withColumn(name, F.least(name, "_later")).drop("_later")
        )

    @property
    def _window(self) -> WindowSpec:
        partition_keys = [*self.keys, "_segment"] if self.is_cut else self.keys
        return Window.partitionBy(*partition_keys).orderBy(*self.order)

    def _handover(self, total: Column, columns: Sequence[str]) -> DataFrame:
        """Return the carry-over values for each segment of a hot key.

        ``_earlier`` is the total of preceding segments; ``_next`` is the next segment's first row.
        """
        first_row = F.min_by(F.struct(*columns), F.struct(*self.order))
        segment_window = Window.partitionBy(*self.keys).orderBy("_segment")
        return (
            self.marked.where("_is_hot")
            .groupBy(*self.keys, "_segment")
            .agg(total.alias("_total"), first_row.alias("_first"))
            .select(
                *self.keys,
                "_segment",
                (F.sum("_total").over(segment_window) - F.col("_total")).alias(
                    "_earlier"
                ),
                F.lead("_first").over(segment_window).alias("_next"),
            )
        )


def _sample_segment_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], segment_size: int
) -> DataFrame:
    """Return ``_cuts``, the sorted array of segment end positions, for each hot key.

    A key's last sampled row is never a boundary, so at least one row follows every boundary.
    """
    stride = min(_SAMPLES_PER_SEGMENT, segment_size)
    window = Window.partitionBy(*keys).orderBy("_position")
    is_boundary = (F.row_number().over(window) % stride == 0) & F.lead(
        F.lit(True)
    ).over(window)
    return (
        df.select(*keys, F.struct(*order).alias("_position"))
        .sample(fraction=stride / segment_size, seed=0)
        .distinct()
        .withColumn("_is_cut", is_boundary)
        .where("_is_cut")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
    )


def _assign_segments(
    df: DataFrame, order: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Replace ``_cuts`` with ``_segment``, the number of boundaries before the row.

    Uses a binary search with one projection per step rather than a higher-order function. This
    keeps it in the join's generated code, where rows share their key's array instead of copying it.
    Filter on ``_is_hot``, never on ``_segment``: predicate pushdown would double the size of the
    filter expression at every step.
    """
    is_hot = F.isnotnull("_cuts")
    position = F.col("_position")
    segment = F.col("_segment")
    df = df.withColumns(
        {
            "_is_hot": is_hot,
            "_position": F.struct(*order),
            "_segment": F.when(is_hot, 0),
        }
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        is_past_boundary = F.get("_cuts", segment + (2**bit - 1)) < position
        df = df.withColumn(
            "_segment", segment + F.when(is_past_boundary, 2**bit).otherwise(0)
        )
    ends_segment = F.get("_cuts", segment).eqNullSafe(position)
    return df.withColumn("_ends_segment", ends_segment).drop("_cuts", "_position")
