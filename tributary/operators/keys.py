"""Join and aggregation helpers that handle null keys and data skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import shuffle_partitions

_SALT_BUCKETS_PER_PARTITION = 4


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``other_df``."""
    return join_null_safe(df, other_df.select(*keys), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``other_df``."""
    return join_null_safe(df, other_df.select(*keys), keys, "left_anti")


def join_null_safe(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left join. The join keys appear once in the result."""
    aliases = {name: f"_other_{name}" for name in keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return df.join(other_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def align_by_key(
    keys: Sequence[str], **sides: tuple[DataFrame, Iterable[str]]
) -> DataFrame:
    """Full outer join two DataFrames that are unique by key, each given with the columns to keep.

    The result has a ``key`` struct and one struct per side, null where that side lacks the key.
    """
    left_df, right_df = (
        df.select(*keys, F.struct(*columns).alias(f"_{name}"))
        for name, (df, columns) in sides.items()
    )
    return left_df.join(right_df, list(keys), "full").select(
        F.struct(*keys).alias("key"), *(F.col(f"_{name}").alias(name) for name in sides)
    )


def with_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Add ``_salt``, which spreads a key's rows across partitions and is stable across retries."""
    num_buckets = _SALT_BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    return df.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), num_buckets))


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Perform a salted inner or left join, spreading each hot key across tasks.

    ``lookup_df`` must be unique by key. Its rows are replicated once for each salt bucket that
    their key has in ``df``.
    """
    salted_df = with_salt(df, spread_by)
    salted_keys = [*keys, "_salt"]
    replicated_df = join_null_safe(
        salted_df.select(*salted_keys).distinct(), lookup_df, keys, "inner"
    )
    return join_null_safe(salted_df, replicated_df, salted_keys, how).drop("_salt")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    totals: Mapping[str, tuple[Callable[..., Column], Column | str]],
) -> DataFrame:
    """Add group aggregates to each row without shuffling an entire group to one task.

    Each group is pre-aggregated by salt bucket. Only one row per bucket passes through the window
    that combines them, and the totals are joined back on the salted key.

    Args:
        spread_by: Columns to hash for the salt; they should vary within a group.
        totals: Maps each new column to ``F.sum``, ``F.min`` or ``F.max`` and its input value.
    """
    salted_df = with_salt(df, spread_by)
    salted_keys = [*keys, "_salt"]
    window = Window.partitionBy(*keys)
    totals_df = (
        salted_df.groupBy(*salted_keys)
        .agg(
            *(agg_func(value).alias(name) for name, (agg_func, value) in totals.items())
        )
        .withColumns(
            {
                name: agg_func(name).over(window)
                for name, (agg_func, _) in totals.items()
            }
        )
    )
    return join_null_safe(salted_df, totals_df, salted_keys, "inner").drop("_salt")
