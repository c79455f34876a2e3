"""Table and stream readers.

Inputs live in a folder of Parquet tables named ``<table>.parquet``.  Topic
tables carry the usual broker envelope (the schema Spark's Kafka source
produces), so the same decoders run on a landed topic, on a live Kafka
stream and on files arriving in a folder.  Schemas are always explicit:
nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# A line feed: one row per received line, in arrival order by line_id.
LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

TEXT_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("value", T.StringType()),
])

EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from the folder ``root``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_topic(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed topic with the envelope schema."""
    return read_table(spark, root, name, ENVELOPE_SCHEMA)


def read_lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A line feed (``line_id, file_name, arrived, value``); text feeds have no ``arrived``."""
    schema = TEXT_LINE_SCHEMA if name == "text_lines" else LINE_SCHEMA
    return read_table(spark, root, name, schema)


def read_events(spark: SparkSession, root: str) -> DataFrame:
    """The shared ``events`` table."""
    return read_table(spark, root, "events", EVENTS_SCHEMA)


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      starting_offsets: dict[int, int] | None = None) -> DataFrame:
    """Landed topic files arriving in a folder, as a stream with the envelope schema.

    ``path`` is a folder or glob of Parquet files.  ``starting_offsets`` maps
    a partition to the first offset to read; other partitions start at their
    earliest record.  For a live broker use ``kafka_topic_stream``; it yields
    the same columns.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(path)
    return from_offsets(stream, starting_offsets) if starting_offsets else stream


def from_offsets(topic: DataFrame, starting_offsets: dict[int, int]) -> DataFrame:
    """Records at or after the chosen start offset of their partition.

    The condition compares plain columns with constants, so scans can skip files by it.
    """
    wanted = ~F.col("partition").isin(*starting_offsets)
    for partition, offset in sorted(starting_offsets.items()):
        wanted |= (F.col("partition") == partition) & (F.col("offset") >= offset)
    return topic.where(wanted)


def kafka_topic_stream(spark: SparkSession, servers: str, topic: str, start: str = "latest") -> DataFrame:
    """A live Kafka topic as a stream with the envelope columns.

    ``start`` is ``earliest``, ``latest`` or Kafka's JSON offset map.  Needs
    Spark's Kafka connector on the classpath.
    """
    raw = spark.readStream.format("kafka").options(**topic_reader_options(servers, topic, start)).load()
    return raw.select(*[f.name for f in ENVELOPE_SCHEMA.fields])


def read_lines_stream(spark: SparkSession, path: str, text: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Line-feed files arriving in a folder, as a stream."""
    reader = spark.readStream.schema(TEXT_LINE_SCHEMA if text else LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def topic_reader_options(servers: str, topic: str, start: str = "latest",
                         group_prefix: str = "eventide") -> dict[str, str]:
    """Options for Spark's Kafka source: ``start`` is ``earliest``, ``latest`` or a JSON offset map."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": start,
        "groupIdPrefix": group_prefix,
        "failOnDataLoss": "true",
    }


def sequence(spark: SparkSession, lo: int, hi: int, name: str = "value") -> DataFrame:
    """Integers ``lo`` to ``hi``, both included."""
    return spark.range(lo, hi + 1).withColumnRenamed("id", name)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as one row per line (column ``value``)."""
    return spark.read.text(path)


def stream_text(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files arriving in a folder, one row per line (column ``value``)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)
