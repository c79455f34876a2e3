"""Spark's own watermark path for event-time window sums, batch by batch."""

import os

from pyspark.sql import functions as F

from eventide.functions.parsing import field, strict_int
from eventide.operators.windows import count_by, tumbling_sum_stream, with_event_time

BASE = 1_704_067_200_000  # 2024-01-01 UTC in epoch ms


def test_window_sum_with_spark_watermark(spark, scratch):
    batches = [["1000,1", "4999,2", "5000,4", "7000,8"], ["3000,100", "6000,16"], ["12000,32"]]
    src, sink, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    for i, lines in enumerate(batches):
        rows = [(f"{BASE + int(x.split(',')[0])},{x.split(',')[1]}",) for x in lines]
        spark.createDataFrame(rows, "value string").write.mode("append").text(src)
        stream = spark.readStream.text(src)
        parsed = stream.select(strict_int(field(F.col("value"), 1)).alias("ts_ms"),
                               strict_int(field(F.col("value"), 2), 32).alias("v"))
        timed = with_event_time(parsed, "ts_ms", "ts")
        sums = tumbling_sum_stream(timed, [], "ts", "v", "5 seconds")
        q = (sums.writeStream.format("parquet").option("path", sink).option("checkpointLocation", ckpt)
             .outputMode("append").trigger(availableNow=True).start())
        q.awaitTermination()
    got = sorted((r.start_ms - BASE, r.total) for r in spark.read.parquet(sink).collect())
    assert got == [(0, 3), (5000, 28)]


def test_count_by_keeps_null_groups(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("",)], "s string")
    got = sorted((tuple(r) for r in count_by(df, ["s"]).collect()), key=repr)
    assert got == sorted([("a", 2), (None, 1), ("", 1)], key=repr)


def test_stream_from_chosen_offsets(spark, scratch):
    from eventide.sources import read_topic_stream
    from eventide.sources.tables import ENVELOPE_SCHEMA
    src, sink, ckpt = (os.path.join(scratch, d) for d in ("topic", "out", "ckpt"))
    rows = [(None, b"x", "t", p, o, None, 0) for p in (0, 1) for o in range(5)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(src)
    stream = read_topic_stream(spark, src, starting_offsets={0: 3})
    q = (stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", ckpt)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted((r.partition, r.offset) for r in spark.read.parquet(sink).collect())
    assert got == [(0, 3), (0, 4)] + [(1, o) for o in range(5)]
