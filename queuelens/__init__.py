"""Merge-queue analytics on Apache Spark: from raw polls to reports, charts and CI statistics."""

__version__ = "0.1.0"
