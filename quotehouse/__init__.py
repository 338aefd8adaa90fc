"""Ingest a JSON market-data feed into a time-series table and analyse it with Spark."""

__version__ = "0.1.0"
