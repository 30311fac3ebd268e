"""Ingestion, rollups, reports and click prediction for advertising events, on PySpark."""

__version__ = "0.1.0"
