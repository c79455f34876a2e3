"""Sessions: stretches of a key's activity without a long pause."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def sessions(df: DataFrame, keys: Sequence[str], ms: str, gap_ms: int, chunk_ms: int = HOUR_MS) -> DataFrame:
    """``keys, start_ms, end_ms, n``: rows of a key belong together while each comes less than ``gap_ms`` after the last.

    Rows are cut into partial sessions per key and stretch of time, so a busy key is
    spread over many tasks.  One row per key and stretch then tells whether its first
    partial session goes on from the stretch before, however many stretches a session spans.
    """
    keys = list(keys)
    rows = df.select(*keys, F.col(ms).alias("t"), F.floor(F.col(ms) / chunk_ms).alias("part"))
    local = Window.partitionBy(*keys, "part").orderBy("t")
    begins = F.coalesce(F.col("t") - F.lag("t").over(local) >= gap_ms, F.lit(True))
    begun = F.max(F.when(F.col("begins"), F.col("t"))).over(local)
    partial = rows.withColumn("begins", begins).withColumn("start", begun).groupBy(*keys, "part", "start").agg(
        F.max("t").alias("end_ms"), F.count(F.lit(1)).alias("n"))

    by_part = Window.partitionBy(*keys).orderBy("part")
    edges = partial.groupBy(*keys, "part").agg(F.min("start").alias("first"), F.max("start").alias("last"),
                                               F.max("end_ms").alias("end"))
    new = F.coalesce(F.col("first") - F.lag("end").over(by_part) >= gap_ms, F.lit(True))
    latest = F.when((F.col("last") > F.col("first")) | F.col("new"), F.col("last"))
    edges = edges.withColumn("new", new).withColumn(
        "entered", F.max(latest).over(by_part.rowsBetween(Window.unboundedPreceding, -1)))
    entering = edges.where("not new").select(*keys, F.col("first").alias("start"), "entered")
    return partial.join(entering, [*keys, "start"], "left").groupBy(
        *keys, F.coalesce("entered", "start").alias("start_ms")).agg(F.max("end_ms").alias("end_ms"), F.sum("n").alias("n"))


def active_at_once(spans: DataFrame, chunk_ms: int = HOUR_MS, every_ms: int = 24 * HOUR_MS) -> DataFrame:
    """``ms, active``: how many spans ``start_ms`` to ``end_ms``, both included, hold each moment at which that changes.

    Multiples of ``every_ms`` inside a span are listed too, so that each such period has a
    row of its own.  Changes are added up per millisecond first.  Running totals are then
    kept per stretch of time and start from one total per earlier stretch.
    """
    start, end = F.col("start_ms"), F.col("end_ms")
    period = F.sequence(F.floor(start / every_ms), F.floor(end / every_ms))
    inside = F.transform(F.slice(period, F.lit(2), F.size(period)), lambda p: F.struct((p * every_ms).alias("ms"), F.lit(0).alias("by")))
    ends = F.array(F.struct(start.alias("ms"), F.lit(1).alias("by")), F.struct((end + 1).alias("ms"), F.lit(-1).alias("by")))
    changes = spans.select(F.inline(F.concat(ends, inside))).groupBy("ms").agg(F.sum("by").alias("by")) \
        .withColumn("part", F.floor(F.col("ms") / chunk_ms))
    earlier = Window.partitionBy().orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = changes.groupBy("part").agg(F.sum("by").alias("by")).select(
        "part", F.coalesce(F.sum("by").over(earlier), F.lit(0)).alias("entered"))
    within = F.sum("by").over(Window.partitionBy("part").orderBy("ms"))
    return changes.withColumn("within", within).join(parts, "part").select(
        "ms", (F.col("entered") + F.col("within")).alias("active"))
