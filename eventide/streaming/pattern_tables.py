"""Matches of event sequences in a stream, corrected by events that come late."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timefn import epoch_ms
from eventide.streaming.tables import ChunkedTable, chunks_of, every_batch

DAY_MS = 86_400_000
EVENTS = "topic string, partition int, offset bigint, device string, symbol string, ts timestamp, t_ms bigint"
MATCHES = ("pattern string, device string, start_partition int, start_offset bigint, end_partition int, end_offset bigint, "
           "start_ms bigint, end_ms bigint, match map<string,array<string>>")


def stretches(closes: DataFrame, new: DataFrame, times: int) -> DataFrame:
    """``device, low, last, high``: the days whose matches new events can change, and the days needed to match them.

    A match takes in ``times`` closing events.  So one that an event changes starts no
    more than that many closing events before it, and ends as many after it.  ``closes``
    counts them per device and day.
    """
    touched = new.groupBy("device").agg(F.min("chunk").alias("first"), F.max("chunk").alias("last"))
    earlier, later = F.col("chunk") < F.col("first"), F.col("chunk") > F.col("last")
    by_device = Window.partitionBy("device")
    counted = closes.join(touched, "device").withColumns({
        "back": F.sum(F.when(earlier, F.col("n"))).over(by_device.orderBy(F.col("chunk").desc())),
        "on": F.sum(F.when(later, F.col("n"))).over(by_device.orderBy("chunk"))})
    day = F.col("chunk")
    return counted.groupBy("device", "first", "last").agg(
        F.coalesce(F.max(F.when(earlier & (F.col("back") >= times), day)), F.min(F.when(earlier, day)), "first").alias("low"),
        F.coalesce(F.min(F.when(later & (F.col("on") >= times), day)), F.max(F.when(later, day)), "last").alias("high"),
    ).select("device", "low", "last", "high")


def match_table(stream: DataFrame, job: str, match: Callable[[DataFrame], DataFrame], closing: str, times: int,
                trigger: dict | None = None) -> DataFrame:
    """The matches that ``match`` finds in the events of each device, over all that the stream has brought.

    ``match`` takes events and returns matches of up to ``times`` pairs, each closed by
    the first later ``closing`` symbol.  A batch matches only its own devices anew, over
    the stretch of days around its events that these can change, and puts the matches
    that start there in place of the old ones.  Events are kept by day, so unfinished
    matches go on after a stop.
    """
    spark = stream.sparkSession
    events = ChunkedTable(spark, f"{job}/events", EVENTS)
    closes = ChunkedTable(spark, f"{job}/closes", "device string, n bigint")
    matches = ChunkedTable(spark, f"{job}/matches", MATCHES)

    def merge(batch: DataFrame, _: int) -> None:
        new = batch.withColumn("chunk", F.floor(F.col("t_ms") / DAY_MS))
        days = chunks_of(new)
        if not days:
            return
        events.replace(events.rows(days).unionByName(new).dropDuplicates(["topic", "partition", "offset"]))
        closes.replace(events.rows(days).groupBy("device", "chunk").agg(F.count_if(F.col("symbol") == closing).alias("n")))
        reach = stretches(closes.rows(), new, times).persist()
        low, last, high = reach.agg(F.min("low"), F.max("last"), F.max("high")).first()
        near = events.rows().where(F.col("chunk").between(low, high)).join(reach, "device") \
            .where("chunk between low and high").select(events.rows().columns).drop("chunk")
        changed = match(near).withColumn("chunk", F.floor(F.col("start_ms") / DAY_MS)).join(reach, "device") \
            .where("chunk between low and last").drop("low", "last", "high")
        old = matches.rows().where(F.col("chunk").between(low, last))
        kept = old.join(reach, "device", "left").where("low is null or chunk not between low and last").drop("low", "last", "high")
        matches.replace(kept.unionByName(changed), chunks_of(old))
        reach.unpersist()

    every_batch(stream.withColumn("t_ms", epoch_ms(F.col("ts"))), job, merge, trigger)
    return matches.result()
