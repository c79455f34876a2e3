"""Event-time window sums of a stream, with lateness judged by arrival order whatever the batches hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.windows import exact_long_sum
from eventide.streaming.tables import ChunkedTable, chunks_of, every_batch

DAY_MS = 86_400_000
ARRIVED = "struct<arrival:timestamp,partition:int,offset:bigint>"


def closing(steps: DataFrame, slots: DataFrame, ahead: int, width: int) -> DataFrame:
    """``slot, closed``: the first arrival of an event at least ``ahead`` windows after each of ``slots``.

    ``steps`` holds the first arrival of each window's events.  The smallest one from a
    window on is a running minimum per chunk of ``width`` windows, with one more row for
    each later chunk.
    """
    asked = slots.select((F.col("slot") + ahead).alias("at"), F.lit(None).cast(ARRIVED).alias("first"), "slot")
    both = (steps.select(F.col("slot").alias("at"), "first", F.lit(None).cast("bigint").alias("slot")).union(asked)
            .withColumn("part", F.floor(F.col("at") / width)))
    later = F.min("low").over(Window.orderBy(F.col("part").desc()).rowsBetween(Window.unboundedPreceding, -1))
    lows = both.groupBy("part").agg(F.min("first").alias("low")).select("part", later.alias("later"))
    here = F.min("first").over(Window.partitionBy("part").orderBy(F.col("at").desc()))
    return (both.withColumn("here", here).where("slot is not null").join(lows, "part", "left")
            .select("slot", F.least("here", "later").alias("closed")))


def window_sum_table(stream: DataFrame, job: str, size_ms: int, delay_ms: int, trigger: dict | None = None) -> DataFrame:
    """``start_ms, end_ms, total`` per window of ``topic, partition, offset, arrival, event_ms, reading``.

    A reading is late, and ignored, if an earlier arrival had an event time at or past its
    window's end plus ``delay_ms``, a multiple of the window.  The first arrival in each
    window is all that this rule needs to remember: a batch that brings an earlier one
    may close windows earlier.  Sums are taken anew for the days of the batch's readings and of the windows that
    its arrivals could close earlier; other readings are not read.
    """
    if delay_ms % size_ms:
        raise ValueError("the delay must be a multiple of the window")
    spark, width, ahead = stream.sparkSession, DAY_MS // size_ms, 1 + delay_ms // size_ms
    readings = ChunkedTable(spark, f"{job}/readings", f"topic string, arrived {ARRIVED}, slot bigint, reading int")
    steps = ChunkedTable(spark, f"{job}/steps", f"slot bigint, first {ARRIVED}")
    sums = ChunkedTable(spark, f"{job}/sums", f"start_ms bigint, end_ms bigint, total bigint, closed {ARRIVED}")

    def merge(batch: DataFrame, _: int) -> None:
        new = batch.select("topic", F.struct("arrival", "partition", "offset").alias("arrived"),
                           F.floor(F.col("event_ms") / size_ms).alias("slot"), "reading") \
            .withColumn("chunk", F.floor(F.col("slot") / width))
        days = chunks_of(new)
        if not days:
            return
        readings.replace(readings.rows(days).unionByName(new).dropDuplicates(["topic", "arrived"]))
        first = F.min("first").alias("first")
        steps.replace(steps.rows(days).unionByName(new.select("slot", F.col("arrived").alias("first"), "chunk"))
                      .groupBy("slot", "chunk").agg(first))
        earliest, last = new.agg(F.min("arrived"), F.max("slot")).first()
        reopened = sums.rows().where((F.col("start_ms") < last * size_ms) & (
            F.col("closed").isNull() | (F.col("closed.arrival") >= F.lit(earliest["arrival"]))))
        days |= chunks_of(reopened)
        rows = readings.rows(days)
        known = closing(steps.rows().where(F.col("chunk") >= min(days)), rows.select("slot").distinct(), ahead, width)
        on_time = F.when(F.col("closed").isNull() | (F.col("arrived") < F.col("closed")), F.col("reading"))
        # Windows with late readings only keep a row without a total.
        sums.replace(rows.join(known, "slot").groupBy("slot", "chunk")
                     .agg(exact_long_sum(on_time, "window total").alias("total"), F.first("closed").alias("closed"))
                     .select((F.col("slot") * size_ms).alias("start_ms"), (F.col("slot") * size_ms + (size_ms - 1)).alias("end_ms"),
                             "total", "closed", "chunk"))

    every_batch(stream, job, merge, trigger)
    return sums.result().where("total is not null").drop("closed")
