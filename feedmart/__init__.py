"""Spark jobs that ingest posts from public messaging channels into a data lake and build a star schema and reports."""

__version__ = "0.1.0"
