"""Payment ingestion, wide-column storage and analytics as Spark jobs."""

__version__ = "0.1.0"
