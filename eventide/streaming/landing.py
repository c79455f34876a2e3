"""Landing jobs: replay a topic, and load typed tables with a quarantine, each record once.

Topics are landed at least once, so copies of a record can come in any later batch.  The
jobs remember which offsets they have landed as ranges per topic partition.  These grow
with the gaps between offsets and not with the records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ordered import consecutive_runs
from eventide.streaming.tables import ChunkedTable, every_batch

PART_BITS = 16
MERGED_EVERY = 64
PARTITION = ["topic", "partition"]
IDENTITY = [*PARTITION, "offset"]


def _parts(records: DataFrame) -> DataFrame:
    return records.select(*IDENTITY, F.shiftright("offset", PART_BITS).alias("part"))


def part_ends(records: DataFrame) -> DataFrame:
    """``topic, partition, part, low, high, n``: the ends and the number of offsets in each stretch of 2^16."""
    return _parts(records).distinct().groupBy(*PARTITION, "part").agg(
        F.min("offset").alias("low"), F.max("offset").alias("high"), F.count(F.lit(1)).alias("n"))


def offset_ranges(records: DataFrame, ends: DataFrame) -> DataFrame:
    """``topic, partition, low, high``: the stretches of offsets without a gap, cut at every 2^16 offsets.

    ``ends`` are the ``part_ends`` of the records.  They are small and read several times, so
    the caller keeps them.  The records are only read again for the parts that have gaps.
    """
    whole = F.col("high") - F.col("low") + 1 == F.col("n")
    ranges, gaps = ends.where(whole).select(*PARTITION, "low", "high"), ends.where(~whole)
    if gaps.isEmpty():
        return ranges
    broken = _parts(records).join(gaps, [*PARTITION, "part"], "left_semi").distinct()
    runs = consecutive_runs(broken, [*PARTITION, "part"], "offset", 1 << PART_BITS, chunk="part").groupBy(
        *PARTITION, F.col("run_start").alias("low")).agg(F.max("offset").alias("high"))
    return ranges.unionByName(runs)


def joined(ranges: DataFrame) -> DataFrame:
    """Ranges that touch or overlap as one."""
    by_low = Window.partitionBy(*PARTITION).orderBy("low")
    reached = F.max("high").over(by_low.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.coalesce(F.col("low") > reached + 1, F.lit(True)), F.col("low"))
    return ranges.withColumn("begins", begins).withColumn("start", F.max("begins").over(by_low)) \
        .groupBy(*PARTITION, F.col("start").alias("low")).agg(F.max("high").alias("high"))


class Landed:
    """The offsets that a job has landed, by batch; every 64th batch joins those of all before it."""

    def __init__(self, stream: DataFrame, job: str):
        self.table = ChunkedTable(stream.sparkSession, f"{job}/offsets", "topic string, partition int, low bigint, high bigint")

    def before(self, number: int) -> DataFrame:
        """Ranges landed before batch ``number``, whatever an earlier run of that batch has written."""
        first = (number - 1) // MERGED_EVERY * MERGED_EVERY
        return self.table.rows().where(F.col("chunk").between(first, number - 1)).drop("chunk")

    def unseen(self, batch: DataFrame, number: int) -> DataFrame:
        """Each record of the batch once, without those of earlier batches."""
        records, earlier = batch.dropDuplicates(IDENTITY), self.before(number)
        if earlier.isEmpty():
            return records
        spans = batch.groupBy(*PARTITION).agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
        near = earlier.join(F.broadcast(spans), PARTITION).where("high >= first and low <= last") \
            .select(*PARTITION, F.greatest("low", "first").alias("low"), F.least("high", "last").alias("high"))
        if near.isEmpty():
            return records
        part = F.explode(F.sequence(F.shiftright("low", PART_BITS), F.shiftright("high", PART_BITS))).alias("part")
        seen = near.select(*(F.col(c).alias(f"seen_{c}") for c in PARTITION), "low", "high", part)
        same = [F.col(c) == F.col(f"seen_{c}") for c in PARTITION]
        return records.join(seen, [*same, F.shiftright("offset", PART_BITS) == F.col("part"),
                                   F.col("offset").between(F.col("low"), F.col("high"))], "left_anti")

    def add(self, batch: DataFrame, number: int) -> None:
        ends = part_ends(batch).persist()
        ranges = offset_ranges(batch, ends)
        if number % MERGED_EVERY == 0:
            ranges = ranges.unionByName(self.before(number))
        self.table.replace(joined(ranges).withColumn("chunk", F.lit(number)))
        ends.unpersist()


def replay_topic(stream: DataFrame, job: str, trigger: dict | None = None) -> DataFrame:
    """Append each ``(topic, partition, offset)`` of a stream of envelopes once to a table, unchanged."""
    landed = Landed(stream, job)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in sorted(stream.schema, key=lambda f: f.name != "topic"))
    table = ChunkedTable(stream.sparkSession, f"{job}/records", columns)

    def write(batch: DataFrame, number: int) -> None:
        table.replace(landed.unseen(batch, number).withColumn("chunk", F.lit(number)))
        landed.add(batch, number)

    every_batch(stream, job, write, trigger)
    return table.result().select(stream.columns)


def land_typed(stream: DataFrame, decode: Callable[[DataFrame], DataFrame], typed: str, rejects: str, job: str,
               identity: bool = True, trigger: dict | None = None) -> DataFrame:
    """Load a stream into a typed table, which is returned, and its bad rows into a quarantine table.

    ``decode`` adds typed columns and ``reason`` (null for good rows); ``typed`` and
    ``rejects`` are the schemas of both tables.  Typed rows are partitioned by ``day`` if
    they have one.  With ``identity`` the rows are topic records, and copies are left out.
    """
    landed = Landed(stream, job) if identity else None
    # The payload of a good row is not needed any more.
    rows = decode(stream).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    good, bad = (ChunkedTable(stream.sparkSession, f"{job}/{name}", columns, ("day",) if "day date" in columns else ())
                 for name, columns in (("typed", typed), ("quarantine", rejects)))

    def write(batch: DataFrame, number: int) -> None:
        if landed and number:  # Later batches are read twice: their offsets are also compared with earlier ones.
            batch = batch.persist()
        new = (landed.unseen(batch, number) if landed else batch).withColumn("chunk", F.lit(number)).persist()
        good.replace(new.where("reason is null"))
        bad.replace(new.where("reason is not null"))
        if landed:
            landed.add(new, number)
        new.unpersist()
        batch.unpersist()

    every_batch(rows, job, write, trigger, keep=False)
    return good.result()
