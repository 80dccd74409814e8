"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

All documents in a source have the same expected copy count. They are assigned consecutive intervals
of that length from a random offset, and each is emitted once per integer in its interval. A
document's copy count is therefore its expected count rounded down or up. Because documents are
sorted by size, a source's sampled word count differs from its target by less than the length of
its longest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.folders import materialize, scratch_space, new_scratch_folder
from tributary.llm.joins import join_lookup
from tributary.llm.ranges import with_prefix_sums
from tributary.operators.keys import join_salted

_WORD = r"[^\x20\x09-\x0D]+"

# Expected copy counts use fixed-point integers, so their sums are exact and order-independent.
_FRACTION_BITS = 24


@dataclass(frozen=True)
class MixSettings:
    """Settings that control how many words are sampled from each source.

    Attributes:
        weights: Weight by source name; unlisted sources get 0. A sequence is instead assigned
            round-robin to the sources in code point order, with null last.
        total_share: Number of words to sample, as a multiple of the total word count.
        max_repeats: Caps each target at this multiple of its source's size. The excess is
            redistributed to the other sources by weight until none exceeds its cap.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_repeats: int = 4
    seed: int = 0


def mix_documents(docs_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Emit each input row, unchanged, the number of times given by ``sample_copy_counts``."""
    plan_df = _build_sampling_plan(docs_df, settings).where(
        _count_covered_integers(F.lit(0), F.col("rows")) > 0
    )
    join_keys = ["doc_id", "lot"]
    keyed_df = docs_df.select(
        "doc_id", _content_hash(settings), F.struct("*").alias("row")
    )
    unique_plan_df = plan_df.where("rows = 1").select(*join_keys, _copy_count(F.lit(1)))
    sampled_df = join_lookup(keyed_df, unique_plan_df, join_keys, "inner").select(
        "row", "copies"
    )
    duplicate_plan_df = plan_df.where("rows > 1").select(
        *join_keys, "start", "expected"
    )
    if not duplicate_plan_df.isEmpty():
        numbered_df = _with_row_numbers(
            join_lookup(keyed_df, duplicate_plan_df, join_keys, "inner"), join_keys
        )
        sampled_df = sampled_df.union(
            numbered_df.select("row", _copy_count(F.col("number")))
        )
    return _repeat_rows(sampled_df.where("copies > 0"), "copies").select("row.*")


def sample_copy_counts(docs_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Sample the number of ``copies`` for each row of ``doc_id``, ``source`` and ``text``.

    Also returns the text's ``size`` in words and its source's ``source_size`` and ``target``.
    Null text has size 0, null counts as a separate source, and sources with no words get no copies.
    Duplicate rows are sampled individually. Results are deterministic regardless of partitioning.
    """
    counts_df = _repeat_rows(
        _build_sampling_plan(docs_df, settings), "rows"
    ).withColumn("copies", _copy_count(F.col("rows")))
    return counts_df.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def _build_sampling_plan(docs_df: DataFrame, settings: MixSettings) -> DataFrame:
    output_folder = new_scratch_folder(docs_df.sparkSession)
    word_count = (
        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes_df = docs_df.select(
        "doc_id", "source", _content_hash(settings), word_count
    )
    with scratch_space(docs_df.sparkSession):
        groups_df = materialize(
            doc_sizes_df.groupBy(*doc_sizes_df.columns).agg(F.count("*").alias("rows"))
        )
        with_targets_df = join_salted(
            groups_df,
            _compute_source_targets(groups_df, settings),
            ["source"],
            ["lot"],
            "inner",
        )
        return output_folder.store(_with_start_offsets(with_targets_df, settings.seed))


def _with_start_offsets(groups_df: DataFrame, seed: int) -> DataFrame:
    """Add each group's ``start``, from which its rows take consecutive ``expected``-sized spans."""
    scale = 2**_FRACTION_BITS
    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
    groups_df = groups_df.withColumn(
        "expected", F.round(sampling_rate * scale).cast("bigint")
    )
    interval_length = F.col("rows") * F.col("expected")
    intervals_df = with_prefix_sums(
        groups_df, ["source"], ["size", "lot", "doc_id"], end=interval_length
    )
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), scale)
    return intervals_df.withColumn(
        "start", offset + F.col("end") - interval_length
    ).drop("end")


def _count_covered_integers(start_row: Column, end_row: Column) -> Column:
    """Count the integers covered by a group's rows numbered in ``(start_row, end_row]``."""
    low, high = (
        F.col("start") + row_number * F.col("expected")
        for row_number in (start_row, end_row)
    )
    return F.shiftright(high, _FRACTION_BITS) - F.shiftright(low, _FRACTION_BITS)


def _copy_count(row_number: Column) -> Column:
    """Return the copy count for the given 1-based row number within a group."""
    return _count_covered_integers(row_number - 1, row_number).alias("copies")


def _with_row_numbers(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each ``row``'s ``number`` within its key, without shuffling a whole key to one task.

    Physical position only breaks ties between identical rows, so partitioning has no effect.
    """
    sort_cols = {
        "digest": F.xxhash64(F.to_json("row")),
        "place": F.monotonically_increasing_id(),
    }
    sortable_df = materialize(df.withColumns(sort_cols))
    return with_prefix_sums(sortable_df, keys, [*sort_cols], number=F.lit(1))


def _compute_source_targets(groups_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Sources reach their caps in order of size-to-weight ratio. For each source, assuming that all
    earlier ones are capped gives a candidate number of words per unit of weight for it and the
    remaining sources. The actual value is the maximum of these candidates.
    """
    source_sizes_df = groups_df.groupBy("source").agg(
        F.sum(_total_words()).alias("source_size")
    )
    sources_df = materialize(_with_weights(source_sizes_df, settings.weights))
    size = F.col("source_size")
    weight = F.col("weight")
    totals = sources_df.agg(F.sum(size), F.sum(F.when(weight > 0, size))).first()
    total_words, eligible_words = (words or 0 for words in totals)
    sort_cols = [(size / weight).desc(), "source"]
    cumulative_df = with_prefix_sums(
        sources_df.where(weight > 0), [], sort_cols, sizes=size, weights=weight
    )
    remaining_words = settings.total_share * total_words - settings.max_repeats * (
        eligible_words - F.col("sizes")
    )
    words_per_weight = (
        cumulative_df.agg(F.max(remaining_words / F.col("weights"))).first()[0] or 0.0
    )
    target = F.least(settings.max_repeats * size, words_per_weight * weight)
    return sources_df.select("source", size, target.alias("target"))


def _with_weights(sources_df: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return sources_df.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    ranked_df = with_prefix_sums(
        sources_df, [], [F.asc_nulls_last("source")], rank=F.lit(1)
    )
    weight_idx = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked_df.withColumn(
        "weight", F.get(F.lit([*map(float, weights)]), weight_idx)
    ).drop("rank")


def _content_hash(settings: MixSettings) -> Column:
    """Return a seeded hash of the row's content, used as a deterministic random number."""
    return F.xxhash64(
        F.lit(settings.seed), "doc_id", F.isnull("source"), "source", "text"
    ).alias("lot")


def _total_words() -> Column:
    return F.col("size") * F.col("rows")


def _repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    return df.withColumn(count_col, F.explode(F.sequence(F.lit(1), count_col)))
