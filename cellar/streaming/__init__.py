"""Structured Streaming jobs."""

from cellar.streaming.upsert import feed_rows_with_day, start_upsert_stream, upsert_batch

__all__ = ["feed_rows_with_day", "start_upsert_stream", "upsert_batch"]
