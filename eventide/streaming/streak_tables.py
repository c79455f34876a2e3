"""Tables of activity per user that a stream keeps right, however late its records come."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import consecutive_runs, never_null
from eventide.operators.windows import active_slots, tumbling_counts
from eventide.streaming.tables import ChunkedTable, chunks_of, every_batch, share

DAY_MS = 86_400_000
USER_SHARES = 32
STREAKS = "userId bigint, start_ms bigint, end_ms bigint, streak bigint"
LATEST = "userId bigint, end_ms bigint, streak bigint, updated_windows bigint"


def chunk_slots(size_ms: int) -> int:
    """Windows per chunk: those of a day, or 64 longer ones."""
    return max(64, DAY_MS // size_ms)


def add_windows(table: ChunkedTable, windows: DataFrame, size_ms: int) -> None:
    """Add active windows ``userId, slot, chunk`` to a table of streaks.

    A window starts a run, makes one longer or joins two, which changes the streaks of
    the run's later windows.  Only the chunks of the new windows are computed anew.  The
    last window of the chunk before tells how long a run is that enters a chunk.  Where a
    run that has changed leaves for the next chunk, that one follows.
    """
    width = chunk_slots(size_ms)
    slot = (F.col("start_ms") / size_ms).cast("bigint").alias("slot")
    border = F.col("start_ms") / size_ms % width
    chunks = chunks_of(windows)
    while chunks:
        before = table.rows({c - 1 for c in chunks} - chunks).where(border == width - 1)
        entering = before.select(F.col("userId").alias("of_user"), slot.alias("run_start"), "streak")
        slots = (table.rows(chunks).select("userId", slot, "chunk").union(windows.where(F.col("chunk").isin(*chunks))
                 .select("userId", "slot", "chunk")).union(before.select("userId", slot, "chunk")))
        # One shuffle serves the removal of copies, the runs within a chunk and their join.
        slots = never_null(slots, "userId", 0).repartition("userId", "chunk").distinct()
        runs = consecutive_runs(slots, ["userId"], "slot", width, "place", "chunk").join(
            entering.withColumnRenamed("run_start", "entered"),
            (F.col("userId") == F.col("of_user")) & (F.col("run_start") == F.col("entered")), "left")
        table.replace(runs.select(
            "userId", (F.col("slot") * size_ms).alias("start_ms"), (F.col("slot") * size_ms + (size_ms - 1)).alias("end_ms"),
            (F.col("place") + F.coalesce(F.col("streak") - 1, F.lit(0))).alias("streak"),
            "chunk").where(F.col("chunk").isin(*chunks)))
        last = table.rows(chunks).where(border == width - 1).select(
            "userId", (F.col("start_ms") + size_ms).alias("start_ms"), (F.col("streak") + 1).alias("expected"))
        first = table.rows({c + 1 for c in chunks} - chunks).where(border == 0)
        chunks = chunks_of(first.join(last, ["userId", "start_ms"]).where("streak != expected"))


def every_windows(stream: DataFrame, job: str, size_ms: int, update: Callable[[DataFrame], None], trigger: dict | None) -> None:
    """Call ``update`` with the distinct windows ``userId, slot, chunk`` of each micro-batch of ``userId, t_ms``.

    Rows without a user are left out once the windows are in memory.  A filter before that
    would have Spark decode every message twice, for the filter and for its result.
    """
    def run(batch: DataFrame, _: int) -> None:
        windows = active_slots(batch, ["userId"], "t_ms", size_ms) \
            .withColumn("chunk", F.floor(F.col("slot") / chunk_slots(size_ms))).persist()
        update(windows.where("userId is not null"))
        windows.unpersist()

    every_batch(stream, job, run, trigger, keep=False)


def streak_table(stream: DataFrame, job: str, size_ms: int, trigger: dict | None = None) -> DataFrame:
    """One row per user and active window of the stream ``userId, t_ms``, with its streak; null users are left out."""
    table = ChunkedTable(stream.sparkSession, f"{job}/streaks", STREAKS)
    every_windows(stream, job, size_ms, lambda windows: add_windows(table, windows, size_ms), trigger)
    return table.result()


def latest_table(stream: DataFrame, job: str, size_ms: int, trigger: dict | None = None) -> DataFrame:
    """One row per user of the stream ``userId, t_ms``: the latest window, its streak, and the number of windows.

    Null users are left out.

    Beside the table of streaks, a summary holds one row per user and chunk.  A batch
    computes the rows of its own users from their summaries, and merges them by user into
    the table of latest streaks.
    """
    spark = stream.sparkSession
    table = ChunkedTable(spark, f"{job}/streaks", STREAKS)
    summary = ChunkedTable(spark, f"{job}/summary", LATEST)
    latest = ChunkedTable(spark, f"{job}/latest", LATEST)
    last = [F.max("end_ms").alias("end_ms"), F.max_by("streak", "end_ms").alias("streak")]

    def merge(windows: DataFrame) -> None:
        add_windows(table, windows, size_ms)
        # A streak that goes on in later chunks changes their summaries as well.
        touched = chunks_of(windows)
        reached = {c + 1 for c in touched}
        while reached - touched and not (more := table.rows(reached - touched).where(
                F.col("streak") > F.col("start_ms") / size_ms % chunk_slots(size_ms) + 1)).isEmpty():
            touched |= (new := chunks_of(more))
            reached = {c + 1 for c in new}
        summary.replace(table.rows(touched).groupBy("userId", "chunk").agg(*last, F.count(F.lit(1)).alias("updated_windows")))
        users = windows.select("userId").distinct().withColumn("chunk", share("userId", of=USER_SHARES)).persist()
        new = summary.result().join(users.select("userId"), "userId", "left_semi").groupBy("userId").agg(
            *last, F.sum("updated_windows").alias("updated_windows"))
        kept = latest.rows(chunks_of(users)).join(users.select("userId"), "userId", "left_anti")
        latest.replace(kept.unionByName(new.withColumn("chunk", share("userId", of=USER_SHARES))))
        users.unpersist()

    every_windows(stream, job, size_ms, merge, trigger)
    return latest.result()


def window_counts_table(stream: DataFrame, job: str, size_ms: int, trigger: dict | None = None) -> DataFrame:
    """Records per user and window of the stream ``topic, partition, offset, userId, t_ms``, each counted once.

    The identities of the records are kept by day, so that copies in later batches count
    once; a batch counts only its own days anew.
    """
    spark = stream.sparkSession
    records = ChunkedTable(spark, f"{job}/records", "topic string, partition int, offset bigint, userId bigint, t_ms bigint")
    counts = ChunkedTable(spark, f"{job}/windows", "userId bigint, start_ms bigint, end_ms bigint, n bigint")

    def merge(batch: DataFrame, _: int) -> None:
        new = batch.withColumn("chunk", F.floor(F.col("t_ms") / DAY_MS))
        days = chunks_of(new)
        if days:
            records.replace(records.rows(days).unionByName(new).dropDuplicates(["topic", "partition", "offset"]))
            counts.replace(tumbling_counts(records.rows(days), ["userId"], "t_ms", size_ms)
                           .withColumn("chunk", F.floor(F.col("start_ms") / DAY_MS)))

    every_batch(stream, job, merge, trigger)
    return counts.result()
