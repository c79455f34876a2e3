"""Plan checks: batch jobs stay in the JVM, never form cartesian products, and prune columns."""

import pytest

from eventide.operators.ordered import consecutive_runs, never_null
from eventide.plans import activity as A
from eventide.plans import lines as L
from eventide.plans import topics as T
from eventide.sources.tables import from_offsets
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_activity_scan_reads_only_needed_columns(spark):
    plan = _plan(A.activity_windows(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan
    assert "key:binary" not in plan


def test_text_filter_is_pushed_to_the_scan(spark):
    plan = _plan(L.lines_starting_with_n(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(value), StringStartsWith(value,N)]" in plan


def test_start_offsets_are_pushed_to_the_scan(spark):
    topic = spark.read.parquet(f"{data_dir('sf0.001')}/activity_topic.parquet").select("partition", "offset")
    starts = {0: 100, 2: 50}
    read = from_offsets(topic, starts)
    assert "GreaterThanOrEqual(offset,100)" in _plan(read)
    assert sorted(read.collect()) == sorted(r for r in topic.collect() if r.offset >= starts.get(r.partition, r.offset))


def test_windows_are_counted_where_copies_of_records_meet(spark, tmp_path):
    spark.range(1000).selectExpr(
        "cast(null as binary) AS key", """cast(concat('{"userId":', id % 3, '}') as binary) AS value""", "'t' AS topic",
        "0 AS partition", "id AS offset", "timestamp_millis(id * 1000) AS timestamp", "0 AS timestampType") \
        .selectExpr("*", "explode(array(1, 2)) AS copy").drop("copy").write.parquet(f"{tmp_path}/activity_topic.parquet")
    windows = A.activity_windows(spark, str(tmp_path))
    assert windows.agg({"n": "sum"}).first()[0] == 1000
    assert windows._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert A.activity_windows(spark, str(tmp_path), A.DAY_MS).agg({"n": "sum"}).first()[0] == 1000


def test_runs_leave_partitioned_slots_where_they_are(spark):
    """Only the summary, one row per user and chunk, is shuffled to the user and back; the slots are shuffled once."""
    slots = spark.range(1000).selectExpr("id % 7 AS userId", "id * id % 500 AS slot").selectExpr("*", "slot div 100 AS chunk")
    slots = never_null(slots, "userId", 0).repartition("userId", "chunk").distinct()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        runs = consecutive_runs(slots, ["userId"], "slot", 100, chunk="chunk")
        assert _plan(runs).count("Exchange hashpartitioning") == 4
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plain = consecutive_runs(slots, ["userId"], "slot", 100)
    assert sorted(runs.collect()) == sorted(plain.collect())
