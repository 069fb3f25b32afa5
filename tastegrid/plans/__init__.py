"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Each module has a companion ``<module>_sql`` with DuckDB reference queries used to test its exact jobs.
"""
