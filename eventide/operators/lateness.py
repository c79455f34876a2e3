"""Event-time windows with a watermark rule applied record by record.

A record is *late* when some record that arrived before it (in arrival
order) had an event time at or beyond its window's end plus the allowed
delay: by then a watermark of ``max_seen - delay`` would have closed the
window.  ``prior_max`` computes ``max_seen`` per record with a chunked
running maximum, so the whole topic never passes through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import prior_max
from eventide.operators.windows import window_start


def mark_late(rows: DataFrame, arrival_order: Sequence[str], event_ms: str, size_ms: int,
              delay_ms: int, chunk: Column) -> DataFrame:
    """Add ``window_start_ms``, ``max_seen_ms`` and boolean ``late``."""
    out = prior_max(rows, [], arrival_order, chunk, event_ms, "max_seen_ms")
    out = out.withColumn("window_start_ms", window_start(event_ms, size_ms))
    closes_at = F.col("window_start_ms") + F.lit(size_ms + delay_ms)
    return out.withColumn("late", F.coalesce(F.col("max_seen_ms") >= closes_at, F.lit(False)))
