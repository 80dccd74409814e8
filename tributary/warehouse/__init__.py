"""Serving tables for the bronze, silver and gold layers, stored in a SQL database or Parquet."""
