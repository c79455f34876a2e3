"""Tumbling windows on epoch milliseconds.

Windows are epoch-aligned: ``start = t - t mod size`` and the reported end
is inclusive, ``start + size - 1``.  Aggregation is a plain ``groupBy`` on
the start, so Spark combines partial aggregates before the shuffle and a
hot key reaches the reducer already folded per window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.timefn import floor_to

_LONG_MIN, _LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def window_start(ms: str | Column, size_ms: int) -> Column:
    ms = F.col(ms) if isinstance(ms, str) else ms
    return floor_to(ms, size_ms)


def exact_long_sum(col: str | Column, what: str = "sum") -> Column:
    """64-bit sum that fails the job on overflow, whatever the ANSI setting."""
    c = F.col(col) if isinstance(col, str) else col
    total = F.sum(c.cast("decimal(38,0)"))
    return checked_long(total, what)


def checked_long(dec: Column, what: str = "value") -> Column:
    return (F.when(dec.isNull(), F.lit(None).cast("bigint"))
            .when(dec.between(_LONG_MIN, _LONG_MAX), dec.cast("bigint"))
            .otherwise(F.raise_error(F.lit(f"{what} exceeds the 64-bit range"))))


def tumbling_counts(df: DataFrame, keys: Sequence[str], ms: str, size_ms: int) -> DataFrame:
    """One row per key and non-empty window: ``keys, start_ms, end_ms, n``."""
    return (df.groupBy(*keys, window_start(ms, size_ms).alias("start_ms"))
              .agg(F.count(F.lit(1)).alias("n"))
              .withColumn("end_ms", F.col("start_ms") + F.lit(size_ms - 1))
              .select(*keys, "start_ms", "end_ms", "n"))


def tumbling_sum(df: DataFrame, keys: Sequence[str], ms: str, value: str, size_ms: int,
                 with_count: bool = True) -> DataFrame:
    """Per key and window: ``total`` (exact 64-bit) and optionally ``n``."""
    aggs = [exact_long_sum(value, "window total").alias("total")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n"))
    out = (df.groupBy(*keys, window_start(ms, size_ms).alias("start_ms")).agg(*aggs)
             .withColumn("end_ms", F.col("start_ms") + F.lit(size_ms - 1)))
    return out.select(*keys, "start_ms", "end_ms", "total", *(["n"] if with_count else []))


def tumbling_rollup(df: DataFrame, keys: Sequence[str], ms: str, value: str, size_ms: int,
                    carry: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Per key and window: the first row's ``carry`` fields (by ``order_by``), total, count, average."""
    first = F.min_by(F.struct(*carry), F.struct(*order_by))
    out = (df.groupBy(*keys, window_start(ms, size_ms).alias("start_ms"))
             .agg(first.alias("_first"), exact_long_sum(value, "window total").alias("total"),
                  F.count(F.lit(1)).alias("n")))
    return out.select(*keys, "start_ms", (F.col("start_ms") + F.lit(size_ms - 1)).alias("end_ms"),
                      *[F.col("_first").getField(c).alias(c) for c in carry],
                      "total", "n", (F.col("total") / F.col("n")).alias("average"))


def active_slots(df: DataFrame, keys: Sequence[str], ms: str, size_ms: int) -> DataFrame:
    """Distinct ``keys, slot`` with ``slot = floor(ms / size)``: the windows in which a key was active."""
    return df.select(*keys, F.floor(F.col(ms) / F.lit(size_ms)).cast("bigint").alias("slot")).distinct()


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Occurrences of each distinct combination of ``keys`` (nulls are values of their own)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def with_event_time(df: DataFrame, ms: str, name: str = "event_time", delay: str = "0 seconds") -> DataFrame:
    """Take event time from epoch milliseconds in ``ms`` and, on a stream, set a watermark on it."""
    out = df.withColumn(name, F.timestamp_millis(F.col(ms)))
    return out.withWatermark(name, delay) if out.isStreaming else out


def with_arrival_time(df: DataFrame, name: str = "arrival_time", recorded: str | None = None) -> DataFrame:
    """Arrival time: a recorded column (a record timestamp, a file time) or, if none, the processing time."""
    return df.withColumn(name, F.col(recorded) if recorded else F.current_timestamp())


def tumbling_sum_stream(df: DataFrame, keys: Sequence[str], ts: str, value: str, size: str,
                        delay: str | None = None) -> DataFrame:
    """Streaming per-key window sums with Spark's watermark; a window is appended once it closes.

    Pass ``delay`` unless ``with_event_time`` already set the watermark.  Spark
    advances the watermark once per micro-batch, so records for a window that
    closes within a batch still count; use ``operators.lateness`` for the
    record-by-record rule.
    """
    win = F.window(ts, size)
    timed = df.withWatermark(ts, delay) if delay is not None else df
    agg = timed.groupBy(*keys, win.alias("w")).agg(F.sum(F.col(value).cast("bigint")).alias("total"))
    start = F.unix_millis(F.col("w.start"))
    return agg.select(*keys, start.alias("start_ms"), (F.unix_millis(F.col("w.end")) - 1).alias("end_ms"), "total")
