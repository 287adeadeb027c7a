"""Structured Streaming jobs that update tables incrementally as files, records and readings arrive.

No job uses a watermark, because late data must never be dropped. Every result is independent of arrival order,
batch boundaries and restarts.
"""
