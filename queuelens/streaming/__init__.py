"""Structured Streaming jobs that incrementally update their outputs as input files arrive.

Rows can arrive days late and must still be counted, so no job sets a watermark. The resulting unbounded
state is kept in date-partitioned tables rather than in Spark's state store, and each micro-batch touches only
the partitions it needs. Every job can be stopped at any time and restarted with the same `output`.
"""
