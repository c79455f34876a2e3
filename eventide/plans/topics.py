"""Jobs over topic envelopes as landed: copies, offset ranges, replay starts and disorder."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.decode import RECORD_KEY, dedupe_records
from eventide.operators.ordered import prior_max
from eventide.sources import read_topic

TOPICS = ("activity_topic", "symbol_topic", "reading_topic")
# Offsets per chunk when scanning a partition in offset order (see operators.ordered).
OFFSET_CHUNK = 1 << 20
DEFAULT_START = datetime(2024, 3, 11, tzinfo=timezone.utc)


def _topics(spark: SparkSession, root: str, names=TOPICS) -> DataFrame:
    out = None
    for name in names:
        t = read_topic(spark, root, name)
        out = t if out is None else out.unionByName(t)
    return out


def dedupe_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """One row per topic record with how many times it was landed."""
    t = _topics(spark, root)
    others = ["key", "value", "timestamp", "timestampType"]
    return t.groupBy(*RECORD_KEY).agg(*[F.any_value(c).alias(c) for c in others],
                                      F.count(F.lit(1)).alias("copies")) \
        .select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "copies")


def partition_offset_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: offset range, distinct records, missing offsets and time range."""
    recs = dedupe_records(_topics(spark, root).select(*RECORD_KEY, "timestamp"))
    agg = recs.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest"), F.max("offset").alias("latest"),
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    return agg.select("topic", "partition", "earliest", "latest", "records",
                      (F.col("latest") - F.col("earliest") + 1 - F.col("records")).alias("missing"),
                      "first_ts", "last_ts")


def records_from_timestamp(topic: DataFrame, instant: datetime) -> DataFrame:
    """Records at or after each partition's first offset stamped at or after ``instant``.

    The per-partition start offsets are one row per topic partition, a size
    bounded by the topic layout, so they are broadcast.  Copies of a record do
    not move a start, so they are removed last, from the records that remain.
    """
    starts = topic.where(F.col("timestamp") >= F.lit(instant)) \
        .groupBy("topic", "partition").agg(F.min("offset").alias("_start"))
    joined = topic.select(*RECORD_KEY, "timestamp", "value").join(F.broadcast(starts), ["topic", "partition"])
    return dedupe_records(joined.where(F.col("offset") >= F.col("_start")).drop("_start"))


def topic_from_timestamp(spark: SparkSession, root: str, instant: datetime = DEFAULT_START) -> DataFrame:
    """The activity topic read from the first record at or after ``instant`` in each partition."""
    recs = records_from_timestamp(read_topic(spark, root, "activity_topic"), instant)
    return recs.select("partition", "offset", "timestamp", "value")


def out_of_order_records(spark: SparkSession, root: str) -> DataFrame:
    """Records stamped earlier than some earlier offset of their partition, with the lag."""
    recs = dedupe_records(_topics(spark, root, ("activity_topic", "reading_topic"))
                          .select(*RECORD_KEY, "timestamp"))
    chunk = F.floor(F.col("offset") / F.lit(OFFSET_CHUNK))
    marked = prior_max(recs, ["topic", "partition"], ["offset"], chunk, "timestamp", "_prior")
    lag_us = F.unix_micros("_prior") - F.unix_micros("timestamp")
    return marked.where(F.col("_prior") > F.col("timestamp")).select(
        "topic", "partition", "offset", "timestamp", F.floor(lag_us / F.lit(1000)).cast("bigint").alias("lag_ms"))


def topic_replay_rows(spark: SparkSession, root: str) -> DataFrame:
    """The activity topic from its earliest offset, each record once, envelope unchanged."""
    return dedupe_records(read_topic(spark, root, "activity_topic"))


# --- Reference SQL (DuckDB, tables as views under their own names) -----------------------------

_ALL_TOPICS = "(SELECT * FROM activity_topic UNION ALL SELECT * FROM symbol_topic UNION ALL SELECT * FROM reading_topic)"

DEDUPE_ENVELOPES_SQL = f"""
SELECT key, value, topic, partition, "offset", timestamp, timestampType, count(*) AS copies
FROM {_ALL_TOPICS} GROUP BY ALL
"""

PARTITION_OFFSET_RANGES_SQL = f"""
WITH r AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM {_ALL_TOPICS})
SELECT topic, partition, min("offset") AS earliest, max("offset") AS latest, count(*) AS records,
       max("offset") - min("offset") + 1 - count(*) AS missing, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM r GROUP BY ALL
"""

TOPIC_FROM_TIMESTAMP_SQL = """
WITH r AS (SELECT DISTINCT partition, "offset", timestamp, value FROM activity_topic),
s AS (SELECT partition, min("offset") AS start FROM r WHERE timestamp >= TIMESTAMPTZ '2024-03-11 00:00:00+00'
      GROUP BY partition)
SELECT r.partition, r."offset", r.timestamp, r.value FROM r JOIN s USING (partition) WHERE r."offset" >= s.start
"""

OUT_OF_ORDER_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", timestamp
           FROM (SELECT * FROM activity_topic UNION ALL SELECT * FROM reading_topic)),
x AS (SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r)
SELECT topic, partition, "offset", timestamp, (epoch_us(prior) - epoch_us(timestamp)) // 1000 AS lag_ms
FROM x WHERE prior > timestamp
"""

TOPIC_REPLAY_SQL = """
SELECT DISTINCT key, value, topic, partition, "offset", timestamp, timestampType FROM activity_topic
"""

COMPACTED_ACTIVITY_SQL = """
SELECT topic, "partition", key, value, "offset", timestamp
FROM (SELECT DISTINCT topic, "partition", key, value, "offset", timestamp FROM activity_topic WHERE key IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) = 1 AND value IS NOT NULL
"""
