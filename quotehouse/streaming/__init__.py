"""Streaming jobs that keep tables up to date as responses arrive and quotes are appended.

Rows may be duplicated or arrive days late, and neither may affect the results, so no job uses a
watermark to drop late data. State bounded by the number of assets is kept in Spark's state store.
State that grows over time is kept in date-partitioned tables, where each micro-batch reads and
rewrites only the affected partitions. Every micro-batch is idempotent and safe to replay.
"""
