"""The newest record of each message key, as a compacted topic keeps it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.streaming.tables import ChunkedTable, chunks_of, every_batch, share

KEY_SHARES = 32
RECORD = "topic string, partition int, key binary, value binary, offset bigint, timestamp timestamp"


def compacted_table(stream: DataFrame, job: str, trigger: dict | None = None) -> DataFrame:
    """The newest record per topic, partition and key of a stream of envelopes, without deleted keys.

    The newest record is the one with the largest offset.  If it has no value, its key is
    deleted.  The table remembers the offset of such a record, so that an older one that
    arrives later can't bring the key back.  A batch is reduced to its newest records
    before it meets the table, and rewrites only the shares of its own keys.
    """
    table = ChunkedTable(stream.sparkSession, f"{job}/newest", RECORD)
    key = ["topic", "partition", "key"]

    def newest(records: DataFrame) -> DataFrame:
        rest = F.max_by(F.struct("value", "offset", "timestamp"), "offset").alias("rest")
        return records.groupBy(*key).agg(rest).select(*key, "rest.*").withColumn("chunk", share(*key, of=KEY_SHARES))

    def merge(batch: DataFrame, _: int) -> None:
        new = newest(batch).persist()
        if touched := chunks_of(new):
            table.replace(newest(table.rows(touched).drop("chunk").unionByName(new.drop("chunk"))))
        new.unpersist()

    rows = stream.where("key is not null").select("topic", "partition", "key", "value", "offset", "timestamp")
    every_batch(rows, job, merge, trigger)
    return table.result().where("value is not null")
