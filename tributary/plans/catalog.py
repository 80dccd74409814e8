"""Registry of all built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tributary.plans import (
    bronze,
    capture,
    estimates,
    event_audits,
    gold,
    history,
    medallion,
    reconciliation,
    retention,
    silver,
    topic_audits,
    warehouse,
)

_MODULES = (
    medallion,
    bronze,
    silver,
    gold,
    capture,
    warehouse,
    history,
    retention,
    topic_audits,
    event_audits,
    reconciliation,
    estimates,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
