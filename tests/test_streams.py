"""Streaming jobs equal their batch counterparts across micro-batch cuts and restarts.

The smallest input tables are split into several files and read one file per
micro-batch; a second run on the same job folder picks up files added after the
first run.  Topics are split by partition and, within it, newest records first, so
most records come after much newer ones; line feeds are split in arrival order.
"""

import os
import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

from eventide.plans import activity as A
from eventide.plans import lines as L
from eventide.plans import readings as R
from eventide.plans import streams as ST
from eventide.plans import symbols as S
from eventide.plans import topics as T
from eventide.sources.tables import ENVELOPE_SCHEMA
from tests.conftest import data_dir
from tests.oracle import duck, duck_rows, spark_rows

SPLITS = {
    "activity_topic": 'partition, timestamp DESC',
    "symbol_topic": 'partition, timestamp DESC',
    "reading_topic": 'partition, timestamp DESC',
    "pair_lines": "line_id",
    "number_lines": "line_id",
    "profit_lines": "line_id DESC",
}
PARTS = 3


@pytest.fixture(scope="module")
def split_root(tmp_path_factory):
    """The smallest tables, each split into PARTS files in arrival order; plus a folder with all but the last."""
    src = data_dir("sf0.001")
    full = tmp_path_factory.mktemp("split")
    partial = tmp_path_factory.mktemp("partial")
    con = duckdb.connect()
    for table, order in SPLITS.items():
        path = os.path.join(src, f"{table}.parquet")
        con.execute(f"CREATE OR REPLACE TABLE t AS SELECT *, ntile({PARTS}) OVER (ORDER BY {order}) AS _part "
                    f"FROM read_parquet('{path}')")
        for i in range(1, PARTS + 1):
            out = os.path.join(full, f"{table}-{i}.parquet")
            con.execute(f"COPY (SELECT * EXCLUDE (_part) FROM t WHERE _part = {i}) TO '{out}' (FORMAT parquet)")
            os.utime(out, (1_700_000_000 + i, 1_700_000_000 + i))
            if i < PARTS:
                shutil.copy2(out, os.path.join(partial, f"{table}-{i}.parquet"))
    return str(full), str(partial), src


@pytest.fixture()
def one_file_per_batch(spark):
    spark.conf.set(ST.FILES_PER_BATCH_CONF, "1")
    yield
    spark.conf.unset(ST.FILES_PER_BATCH_CONF)


CASES = {
    "topic_replay": (ST.topic_replay, T.topic_replay_rows),
    "activity_typed_table": (lambda s, r, **k: ST.activity_typed_table(s, r, **k).drop("day"), A.decode_activity),
    "profit_lines_ingest": (lambda s, r, **k: ST.profit_lines_ingest(s, r, **k).drop("file_name"),
                            lambda s, r: L.decode_profit(s, r).drop("n")),
    "count_window_stream": (ST.count_window_stream, L.count_window_pairs),
    "batches_of_ten": (ST.batches_of_ten, L.batches_of_ten_text),
    "even_odd": (ST.even_odd, L.even_odd),
    "followed_by_stream": (ST.followed_by_stream_per_device,
                           lambda s, r: S.followed_by_per_device(s, r).drop("match")),
    "reading_window_sum": (ST.reading_window_sum_stream, R.reading_window_sum_strict),
    "reading_window_sum_delayed": (ST.reading_window_sum_delayed_stream, R.reading_window_sum_delayed),
    "activity_windows": (ST.activity_windows_stream, A.activity_windows),
    "user_streaks": (ST.user_streaks_stream, A.user_streaks_nested),
    "latest_streaks": (ST.latest_streaks_stream, A.latest_streaks_table),
    "latest_streaks_merge": (ST.latest_streaks_merge, lambda s, r: A.latest_streaks_table(s, r).join(
        A.user_streaks(s, r).groupBy("userId").agg(F.count("*").alias("updated_windows")), "userId")),
    "daily_streaks": (ST.user_daily_streaks_stream, A.user_daily_streaks),
    "monthly_profit": (ST.monthly_profit_stream, L.monthly_profit),
    "symbol_patterns": (ST.symbol_patterns_stream, S.symbol_patterns),
    "readings_typed_table": (lambda s, r, **k: ST.readings_typed_table(s, r, **k).drop("sensor", "day"),
                             lambda s, r: R.decode_readings(s, r).drop("event_ms")),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_equals_batch_across_batches(spark, split_root, one_file_per_batch, name):
    full, _, src = split_root
    stream_job, batch_job = CASES[name]
    assert spark_rows(stream_job(spark, full)) == spark_rows(batch_job(spark, src))


@pytest.mark.parametrize("name", ["topic_replay", "count_window_stream", "reading_window_sum", "user_streaks",
                                  "symbol_patterns", "monthly_profit", "followed_by_stream", "activity_windows",
                                  "latest_streaks_merge"])
def test_stream_resumes_after_stop(spark, split_root, one_file_per_batch, tmp_path, name):
    full, partial, src = split_root
    stream_job, batch_job = CASES[name]
    job = str(tmp_path / "job")
    live = tmp_path / "incoming"
    shutil.copytree(partial, live)
    stream_job(spark, str(live), job_dir=job)
    for f in os.listdir(full):
        if f.endswith(f"-{PARTS}.parquet"):
            shutil.copy2(os.path.join(full, f), live / f)
            os.utime(live / f, None)
    assert spark_rows(stream_job(spark, str(live), job_dir=job)) == spark_rows(batch_job(spark, src))


SQL_CASES = {
    "symbol_patterns_keyed": (ST.symbol_patterns_keyed_stream, S.SYMBOL_PATTERNS_KEYED_SQL),
    "compacted_activity": (ST.compacted_activity, T.COMPACTED_ACTIVITY_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_stream_equals_sql_across_batches_and_a_stop(spark, split_root, one_file_per_batch, tmp_path, name):
    full, partial, src = split_root
    stream_job, sql = SQL_CASES[name]
    live = tmp_path / "incoming"
    shutil.copytree(partial, live)
    stream_job(spark, str(live), job_dir=str(tmp_path / "job"))
    for f in os.listdir(full):
        if f.endswith(f"-{PARTS}.parquet"):
            shutil.copy2(os.path.join(full, f), live / f)
            os.utime(live / f, None)
    assert spark_rows(stream_job(spark, str(live), job_dir=str(tmp_path / "job"))) == duck_rows(duck(src), sql)


def test_a_job_takes_any_stream_with_the_envelope_columns(spark, split_root):
    full, _, src = split_root
    topic = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(f"{full}/activity_topic*.parquet")
    got = ST.user_daily_streaks_stream(spark, "/no/such/folder", topic=topic)
    assert spark_rows(got) == spark_rows(A.user_daily_streaks(spark, src))


def test_every_monthly_profit_row_is_written_as_text(spark, split_root, tmp_path):
    full, _, _ = split_root
    job = str(tmp_path / "job")
    rows = ST.monthly_profit_stream(spark, full, job_dir=job)
    assert spark_rows(spark.read.text(f"{job}/text/*")) == spark_rows(L.monthly_profit_text(rows))


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory):
    """Seventy files of one activity record each, made up for these tests."""
    root = str(tmp_path_factory.mktemp("many"))
    spark.range(70).selectExpr(
        "cast(null as binary) AS key", """cast(concat('{"userId":', id % 7, '}') as binary) AS value""", "'t' AS topic",
        "0 AS partition", "id AS offset", "timestamp_millis(id * 10000) AS timestamp", "0 AS timestampType") \
        .repartitionByRange(70, "offset").write.parquet(f"{root}/activity_topic.parquet")
    return root


def _batches(job: str) -> int:
    return sum(name.isdigit() for name in os.listdir(f"{job}/checkpoint/commits"))


def test_a_backlog_of_many_files_writes_its_windows_once(spark, many_files, tmp_path):
    rows = ST.activity_windows_stream(spark, many_files, job_dir=str(tmp_path))
    assert rows.count() == 70
    assert _batches(str(tmp_path)) == 1


def test_a_backlog_of_many_files_writes_latest_streaks_once(spark, many_files, tmp_path):
    rows = ST.latest_streaks_stream(spark, many_files, job_dir=str(tmp_path))
    assert sorted(tuple(r) for r in rows.collect()) == [(u, (63 + u) * 10_000 + 9_999, 1) for u in range(7)]
    assert _batches(str(tmp_path)) == 1
