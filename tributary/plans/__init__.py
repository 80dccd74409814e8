"""Built-in jobs for the HR tables.

Each job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that write
output also accept ``out_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
Each module's companion ``<module>_sql`` provides equivalent DuckDB reference queries for the tests.
"""
