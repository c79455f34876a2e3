"""Count windows of a stream: full groups of ``n`` values per key, across batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.count_window import groups
from eventide.operators.windows import checked_long
from eventide.streaming.tables import ChunkedTable, every_batch

LINES_PER_CHUNK = 1 << 20
GROUP = "key bigint, batch_no bigint, values array<bigint>, total bigint"


def count_window_table(rows: DataFrame, job: str, n: int = 10, also: Callable[[DataFrame, int], None] | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """Full groups ``key, batch_no, values, total`` of a stream of ``key, value, line_id`` in line order.

    Between batches each key keeps the number of its next group and its fewer than ``n``
    waiting values.  They go before the key's new values, which are numbered in chunks of
    lines, so a busy key is spread over many tasks.  What waits after a batch is written
    beside what waited before it, and a batch that runs again starts from the latter.
    ``also`` gets the full groups of each batch and its number.
    """
    full = ChunkedTable(rows.sparkSession, f"{job}/groups", GROUP)
    waiting = ChunkedTable(rows.sparkSession, f"{job}/waiting", "key bigint, next_no bigint, pending array<bigint>")

    def merge(batch: DataFrame, number: int) -> None:
        before = waiting.rows([(number + 1) % 2]).drop("chunk")
        touched = batch.select("key").distinct()
        carried = before.join(touched, "key", "left_semi")
        values = batch.select("key", "value", F.lit(1).alias("new"), F.col("line_id").alias("place")).union(
            carried.select("key", F.posexplode("pending").alias("place", "value")).select("key", "value", F.lit(0), "place"))
        chunk = F.when(F.col("new") == 0, -1).otherwise(F.floor(F.col("place") / LINES_PER_CHUNK))
        found = groups(values, ["key"], "value", ["new", "place"], chunk, n,
                       [F.sum(F.col("value").cast("decimal(38,0)")).alias("sum")]) \
            .join(carried.select("key", "next_no"), "key", "left").select(
                "key", (F.col("batch_no") + F.coalesce("next_no", F.lit(0))).alias("batch_no"), "_size", "sum",
                F.transform("_items", lambda x: x["v"]).alias("values")).persist()
        done = found.where(F.col("_size") == n).select("key", "batch_no", "values", checked_long(F.col("sum"), "group total").alias("total"))
        full.replace(done.withColumn("chunk", F.lit(number)))
        if also:
            also(done, number)
        last = found.groupBy("key").agg(F.max_by(F.struct("_size", "batch_no", "values"), "batch_no").alias("last"))
        open_ = F.col("last._size") < n
        after = last.select("key", (F.col("last.batch_no") + F.when(open_, 0).otherwise(1)).alias("next_no"),
                            F.when(open_, F.col("last.values")).otherwise(F.array().cast("array<bigint>")).alias("pending"))
        waiting.replace(before.join(touched, "key", "left_anti").unionByName(after).withColumn("chunk", F.lit(number % 2)),
                        [number % 2])
        found.unpersist()

    every_batch(rows.select("key", "value", "line_id"), job, merge, trigger)
    return full.result()
