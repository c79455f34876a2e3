"""Activity streaks: runs of consecutive active windows per key.

A key's first active window has streak 1; a window that starts right after
the previous active window ends continues the run (streak + 1), anything
else starts a new run.  Idle windows produce no row, so a streak is never 0.
Built on ``active_slots`` (one row per key and non-empty window, found by
partial aggregation) and ``consecutive_runs`` (chunked gaps-and-islands).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ordered import consecutive_runs
from eventide.operators.windows import active_slots


def streaks(df: DataFrame, keys: Sequence[str], ms: str, size_ms: int,
            chunk_slots: int | None = None) -> DataFrame:
    """``keys, start_ms, end_ms, streak, run_start_ms``: one row per key and active window."""
    slots = active_slots(df, keys, ms, size_ms)
    # About a day of windows per chunk keeps level-1 partitions modest; long
    # windows need more days, or each chunk would hold a single window.
    chunk = chunk_slots or max(64, 86_400_000 // size_ms)
    runs = consecutive_runs(slots, keys, "slot", chunk_slots=chunk)
    return runs.select(*keys,
                       (F.col("slot") * size_ms).alias("start_ms"),
                       (F.col("slot") * size_ms + (size_ms - 1)).alias("end_ms"),
                       "streak",
                       (F.col("run_start") * size_ms).alias("run_start_ms"))


def latest_streaks(streak_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key's latest window end and its streak (a lapsed streak is still reported)."""
    latest = F.max_by(F.struct("end_ms", "streak"), F.col("end_ms"))
    return streak_rows.groupBy(*keys).agg(latest.alias("_l")) \
        .select(*keys, F.col("_l.end_ms").alias("end_ms"), F.col("_l.streak").alias("streak"))


def longest_streaks(streak_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: ``longest`` streak, ``end_ms`` of the earliest window reaching it, ``runs``."""
    best = F.min_by(F.col("end_ms"), F.struct((-F.col("streak")).alias("neg"), F.col("end_ms")))
    return streak_rows.groupBy(*keys).agg(
        F.max("streak").alias("longest"),
        best.alias("end_ms"),
        F.count(F.when(F.col("streak") == 1, 1)).alias("runs"),
    )


def run_lengths(streak_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per maximal run: ``keys, run_start_ms, length``."""
    return streak_rows.groupBy(*keys, "run_start_ms").agg(F.max("streak").alias("length"))


def top_by_longest(longest: DataFrame, key: str, k: int = 100) -> DataFrame:
    """The ``k`` keys with the longest streak, ties by key ascending, ranked 1..k.

    A top-k report: each task keeps its own best ``k`` before one small
    final ranking, so no task ever sees more than ``k`` rows per partition.
    """
    ranked = longest.orderBy(F.col("longest").desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col("longest").desc(), F.col(key).asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), key, "longest")
