"""Streaming jobs that never drop late messages and resume after a restart without duplicates.

Vehicle clocks can be years off and deliveries days late, so no watermarks are used. State is stored
according to its size. Per-vehicle and per-hour state lives in Spark's state store or a versioned
table. Per-message state lives in time-partitioned Parquet, from which each micro-batch reads only
the partitions it needs.
"""
