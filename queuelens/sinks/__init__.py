"""Sinks for output files, persistent tables and intermediate data on shared storage."""
