"""eventide: event-stream analytics on Spark.

Operators are plain functions from DataFrame to DataFrame, built from Spark
SQL expressions, windows, joins and Structured Streaming.  They cover user
activity windows and streaks, event-sequence patterns, count windows,
event-time window sums with late-data rules, labelled routing, iterate-until
loops, grouped counts, and decoding of topic envelopes and text line feeds.
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans", "session"]
