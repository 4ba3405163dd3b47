"""A movie and TV catalog lake on Spark: daily ingestion, bronze to gold tables, and analytics."""

__version__ = "0.1.0"
