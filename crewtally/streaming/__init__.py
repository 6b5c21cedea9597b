"""Structured Streaming jobs that incrementally update stored tables.

Rows can arrive days late and none may be dropped, so watermarks cannot evict keys and Spark's state
store would grow without bound. Each job therefore keeps state in its own date-partitioned tables:
a micro-batch reads and rewrites only the affected dates, so older partitions add no cost.
"""
