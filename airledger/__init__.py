"""Ingest flight records from CSV, maintain their summary and run reports on them with Spark."""

__version__ = "0.1.0"
