"""Structured Streaming jobs that maintain tables incrementally.

Each job takes a streaming DataFrame and returns the started query. By default it processes the
available data and stops; pass ``trigger_interval="1 minute"`` to keep it running. When restarted
from the same checkpoint, it resumes without losing or duplicating rows. No job sets a watermark,
because late data must never be dropped.
"""
