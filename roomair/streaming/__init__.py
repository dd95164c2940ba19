"""Structured Streaming jobs that incrementally update stored tables.

Each ``follow_...`` function starts a streaming query over a ``Feed``. Late rows are never dropped, and
micro-batch writes are idempotent, so the final tables are the same regardless of arrival order, batch
sizes or restarts. Each function has a companion job that takes a dataset directory and replays its
history through the stream.
"""
