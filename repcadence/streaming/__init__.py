"""Structured Streaming jobs that keep warehouse tables up to date between refreshes.

Each job takes streaming DataFrames and a warehouse, and returns the running query. The stored
result is independent of arrival order and batch size, and a restarted job resumes from its
checkpoint.

Records can arrive months late and must still be counted, so no watermark could safely evict state
from Spark's state store. Job state is therefore kept in warehouse tables, where it stays compact
and can be inspected, and where each micro-batch is pre-aggregated before the shuffle.
"""
