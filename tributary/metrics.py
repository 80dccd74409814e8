"""Collect metrics during a write without an extra pass over the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation


def observe_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an observation that holds the named aggregates after an action."""
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return df.observe(observation, *metrics), observation
