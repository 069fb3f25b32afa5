"""Readers and writers for input tables, delimited files, job outputs and tables with upsert support."""
