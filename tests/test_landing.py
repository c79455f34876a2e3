"""Records that come again in later batches, offsets with gaps, deletes, and topics without a good record."""

import random

import pytest

from eventide.plans import streams as ST
from eventide.sources.tables import ENVELOPE_SCHEMA, sequence
from eventide.streaming.landing import Landed
from tests.oracle import spark_rows


def test_each_record_lands_once(spark, tmp_path):
    """Batches around the one that joins all ranges, with some batches run twice."""
    rnd = random.Random(2)
    job, seen = str(tmp_path), set()
    for number in (0, 1, 2, 63, 64, 65, 66):
        records = [("t", p, rnd.choice([0, 65_500, 200_000]) + rnd.randrange(80)) for p in (0, 1) for _ in range(60)]
        batch = spark.createDataFrame(records * 2, "topic string, partition int, offset bigint")
        for _ in range(1 + number % 2):
            landed = Landed(batch, job)
            assert sorted(map(tuple, landed.unseen(batch, number).collect())) == sorted(set(records) - seen)
            landed.add(batch, number)
        seen |= set(records)


def test_offsets_without_gaps_are_read_once(spark, tmp_path):
    """Copies, two partitions, and a range that crosses the cut at 2^16."""
    read = spark.sparkContext.accumulator(0)

    def count(rows):
        for row in rows:
            read.add(1)
            yield row

    records = [("t", p, 65_500 + i) for p in (0, 1) for i in range(100)] * 2
    batch = spark.createDataFrame(spark.sparkContext.parallelize(records, 2).mapPartitions(count),
                                  "topic string, partition int, offset bigint")
    landed = Landed(batch, str(tmp_path))
    landed.add(batch, 0)
    assert read.value == len(records)
    assert sorted(map(tuple, landed.before(1).collect())) == [("t", 0, 65_500, 65_599), ("t", 1, 65_500, 65_599)]


def envelope(spark, folder, name, rows):
    """One file of records ``(key, value, offset)`` as a topic of one partition."""
    table = [(k, v, "t", 0, o, None, 0) for k, v, o in rows]
    df = spark.createDataFrame(table, ENVELOPE_SCHEMA).selectExpr(
        "key", "value", "topic", "partition", "offset", "timestamp_millis(1700000000000 + offset) AS timestamp", "timestampType")
    df.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_typed_rows_of_a_first_batch_are_kept_once(spark, tmp_path, monkeypatch):
    """Later batches are kept a second time, to compare their offsets; copies of earlier records land once."""
    def kept():
        return spark.sparkContext._jsc.getPersistentRDDs().size()

    folder, counts, add, others = str(tmp_path), [], Landed.add, kept()
    monkeypatch.setattr(Landed, "add", lambda self, *a: (counts.append(kept() - others), add(self, *a)))
    for offsets in ([0, 1, 1, 3], [1, 2, 3, 4, 4]):
        envelope(spark, folder, "topic", [(b"k", b'{"userId":7}' if o % 2 else b"bad", o) for o in offsets])
        stream = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(f"{folder}/topic.parquet")
        rows = ST.activity_typed_table(spark, folder, f"{folder}/job", topic=stream)
    assert counts == [1, 2] and kept() == others
    assert sorted(r.offset for r in rows.collect()) == [1, 3]
    assert sorted(r.offset for r in spark.read.parquet(f"{folder}/job/quarantine").where("offset is not null").collect()) == [0, 2, 4]


def test_an_old_record_does_not_bring_a_deleted_key_back(spark, tmp_path):
    job, topic = str(tmp_path / "job"), str(tmp_path)
    steps = [([(b"k", b"1", 5), (b"j", b"1", 6), (None, b"x", 7)], {b"k": 5, b"j": 6}), ([(b"k", None, 9)], {b"j": 6}),
             ([(b"k", b"2", 8), (b"j", b"", 2)], {b"j": 6}), ([(b"k", b"3", 10)], {b"j": 6, b"k": 10})]
    for i, (rows, expected) in enumerate(steps):
        envelope(spark, topic, "activity_topic", rows)
        stream = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(f"{topic}/activity_topic.parquet")
        got = ST.compacted_activity(spark, topic, job, topic=stream)
        assert {bytes(r.key): r.offset for r in got.collect()} == expected, i


@pytest.mark.parametrize("job", [
    ST.user_streaks_stream, ST.user_daily_streaks_stream, ST.latest_streaks_stream, ST.latest_streaks_merge,
    ST.activity_windows_stream, ST.live_processing_time_streaks, ST.activity_typed_table, ST.readings_typed_table,
    ST.reading_window_sum_stream], ids=lambda f: f.__name__)
def test_a_topic_with_bad_records_only(spark, tmp_path, job):
    """The job returns nothing at first, and goes on when good records come."""
    good = b'{"userId":7}'
    if "reading" in job.__name__:
        good = b"1700000000000,5"
    folder = str(tmp_path)
    for i, value in enumerate([b"not a record", good]):
        envelope(spark, folder, "topic", [(b"k", value, i)])
        stream = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(f"{folder}/topic.parquet")
        assert len(spark_rows(job(spark, folder, f"{folder}/job", topic=stream))) == i


def test_sequence_holds_both_ends(spark):
    assert [r.value for r in sequence(spark, -1, 2).orderBy("value").collect()] == [-1, 0, 1, 2]
