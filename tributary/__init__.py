"""Replicate database tables from their CDC streams into bronze, silver and gold layers."""

from tributary.spec import SummarySpec, TableSpec

__all__ = ["SummarySpec", "TableSpec"]
