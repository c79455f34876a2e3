"""Windows of processing time: closed by the clock, and read back from a job's table and its state."""

import time

from eventide.operators.windows import with_arrival_time
from eventide.plans.activity import longest_streak_per_user
from eventide.plans.streams import live_processing_time_streaks
from eventide.streaming.clock_windows import SHARES, closed_windows, open_windows, start_clock_streaks
from tests.conftest import data_dir

SIZE = 3_000


def test_a_window_is_written_while_no_records_come(spark, scratch):
    source, job = f"{scratch}/in", f"{scratch}/job"
    users = spark.createDataFrame([(1,), (2,), (1,)], "userId bigint")
    users.write.parquet(source)
    stream = spark.readStream.schema("userId bigint").parquet(source)

    start_clock_streaks(stream, job, 10**9).awaitTermination()
    assert {(r.userId, r.streak, r.end_ms - r.start_ms) for r in open_windows(spark, job, 10**9).collect()} == {
        (1, 1, 10**9 - 1), (2, 1, 10**9 - 1)}
    assert closed_windows(spark, job).count() == 0

    job = f"{scratch}/idle"
    query = start_clock_streaks(stream, job, SIZE, {"processingTime": "200 milliseconds"})
    try:
        give_up = time.time() + 60
        while query.lastProgress is None or closed_windows(spark, job).count() < 2:
            assert time.time() < give_up and query.isActive, query.exception()
            time.sleep(0.2)
    finally:
        query.stop()
    assert sorted((r.userId, r.streak) for r in closed_windows(spark, job).collect()) == [(1, 1), (2, 1)]


def test_streaks_go_on_only_in_the_next_window(spark, scratch):
    source, job = f"{scratch}/in", f"{scratch}/job"
    spark.createDataFrame([(1,)], "userId bigint").write.parquet(source)
    stream = spark.readStream.schema("userId bigint").parquet(source)
    query = start_clock_streaks(stream, job, SIZE, {"processingTime": "200 milliseconds"})
    try:
        for _ in range(12):
            time.sleep(1)
            spark.createDataFrame([(1,)], "userId bigint").write.mode("append").parquet(source)
    finally:
        query.stop()
    rows = sorted(closed_windows(spark, job).union(open_windows(spark, job, SIZE)).collect(), key=lambda r: r.start_ms)
    assert len(rows) >= 2 and rows[0].streak == 1
    for before, row in zip(rows, rows[1:]):
        assert row.start_ms > before.end_ms
        assert row.streak == (before.streak + 1 if row.start_ms == before.end_ms + 1 else 1)


def test_the_live_job_returns_every_user(spark):
    root = data_dir("sf0.001")
    got = live_processing_time_streaks(spark, root)
    assert got.select("userId").distinct().count() == longest_streak_per_user(spark, root).count()


def test_arrival_time_is_the_recorded_or_the_current_one(spark):
    df = spark.sql("SELECT timestamp'2024-03-04 00:00:00' AS arrived")
    row = with_arrival_time(with_arrival_time(df, recorded="arrived"), "now").first()
    assert row.arrival_time == row.arrived and row.now > row.arrived


def test_users_share_state_entries(spark, scratch):
    source, job = f"{scratch}/in", f"{scratch}/job"
    spark.range(5000).withColumnRenamed("id", "userId").write.parquet(source)
    stream = spark.readStream.schema("userId bigint").parquet(source)
    start_clock_streaks(stream, job, 10**9).awaitTermination()
    assert spark.read.format("statestore").load(f"{job}/checkpoint").count() <= SHARES
    assert open_windows(spark, job, 10**9).select("userId").distinct().count() == 5000
