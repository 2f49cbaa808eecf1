"""Ingestion, maintenance and analytics for date-partitioned warehouse tables on Apache Spark."""

__version__ = "0.1.0"
