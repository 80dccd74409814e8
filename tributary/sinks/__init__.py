"""Retry-safe Parquet sinks that never expose partial writes to readers."""
