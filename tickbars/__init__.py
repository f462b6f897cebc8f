"""Windowed analytics over price ticks, written as Spark DataFrame jobs.

The same transforms run on batch tables and on Structured Streaming
DataFrames: decode raw quote messages, build per-symbol bars over tumbling
and sliding event-time windows, derive alerts and rankings, and maintain an
idempotent serving table of bar revisions.
"""

__version__ = "0.1.0"
