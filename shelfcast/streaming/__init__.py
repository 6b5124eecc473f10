"""Structured Streaming jobs that incrementally update stored tables.

Sales can arrive months late and must still be counted, so no watermark could safely evict entries
from Spark's state store. These jobs keep their state in stored tables instead. Each micro-batch is
aggregated first, and only the affected rows are recomputed and written. Batches are idempotent, so
a job restarted on the same workspace neither loses nor double-counts input.
"""
