"""Null-safe, field-by-field comparisons of struct columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fields_equal(left: Column, right: Column, field_names: Sequence[str]) -> Column:
    """Return whether the two structs are equal on all the given fields."""
    all_equal = F.lit(True)
    for name in field_names:
        all_equal &= left[name].eqNullSafe(right[name])
    return all_equal


def differing_field_names(
    left: Column, right: Column, field_names: Sequence[str]
) -> Column:
    """Return the comma-separated names of the fields that differ, or null if all match."""
    differing = (
        F.when(~left[name].eqNullSafe(right[name]), name) for name in field_names
    )
    return F.nullif(F.concat_ws(",", *differing), F.lit(""))
