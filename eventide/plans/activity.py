"""Jobs over the user-activity topic: decoding, windows, streaks and summaries.

Messages are JSON ``{"userId": n}`` records; their time is the record
timestamp (arrival time).  Windows are epoch-aligned tumbling windows.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timefn import utc_date
from eventide.operators import decode as dec
from eventide.operators.ordered import consecutive_runs
from eventide.operators.sessions import active_at_once, sessions
from eventide.operators.streaks import latest_streaks, longest_streaks, run_lengths, streaks, top_by_longest
from eventide.operators.windows import active_slots, window_start
from eventide.sources import read_topic
from eventide.streaming.runner import new_job_dir

TOPIC = "activity_topic"
STREAK_WINDOW_MS = 10_000
DAY_MS = 86_400_000
HOUR_MS = 3_600_000
SESSION_GAP_MS = 1_800_000
# Tasks that count windows, for each part in which Spark reads the topic.
TASKS_PER_SPLIT = 4


def _topic(spark: SparkSession, root: str) -> DataFrame:
    return read_topic(spark, root, TOPIC)


def decode_activity(spark: SparkSession, root: str) -> DataFrame:
    """Typed activity rows, one per record; bad payloads left out."""
    return dec.activity_rows(_topic(spark, root)).select("partition", "offset", "userId", "ts")


def activity_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Records whose payload fails decoding, with raw bytes and a reason, written to a quarantine table."""
    path = new_job_dir(spark, "activity-rejects") + "/quarantine"
    dec.activity_rejects(_topic(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def activity_windows(spark: SparkSession, root: str, size_ms: int = STREAK_WINDOW_MS) -> DataFrame:
    """Messages per user and active arrival window.

    Copies of a record belong to the same user and time, so they meet where the user's
    windows are counted.  The number of tasks follows the size of the topic, and so the
    memory of one task does not grow with it.  A day of a busy user is counted by the hour.
    """
    topic = _topic(spark, root)
    part_ms = gcd(size_ms, HOUR_MS)
    rows = dec.good(dec.decode_activity_records(topic)).select(
        "userId", window_start("t_ms", part_ms).alias("part"), *dec.RECORD_KEY)
    tasks = TASKS_PER_SPLIT * topic.rdd.getNumPartitions()
    parts = rows.repartition(tasks, "userId", "part").distinct().groupBy("userId", "part").agg(F.count(F.lit(1)).alias("n"))
    if part_ms < size_ms:
        parts = parts.groupBy("userId", window_start("part", size_ms).alias("part")).agg(F.sum("n").alias("n"))
    return parts.select("userId", F.col("part").alias("start_ms"), (F.col("part") + (size_ms - 1)).alias("end_ms"), "n")


def activity_windows_daily(spark: SparkSession, root: str) -> DataFrame:
    """Messages per user and active UTC day."""
    return activity_windows(spark, root, DAY_MS)


def user_streaks(spark: SparkSession, root: str, size_ms: int = STREAK_WINDOW_MS) -> DataFrame:
    """``userId, start_ms, end_ms, streak, run_start_ms`` per user and active window.

    Only whether a user was active matters here, so landed copies need no
    de-duplication.
    """
    rows = dec.activity_rows(_topic(spark, root), dedupe=False)
    return streaks(rows, ["userId"], "t_ms", size_ms)


def user_daily_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Running count of consecutive active UTC days per user."""
    return user_streaks(spark, root, DAY_MS).select("userId", "start_ms", "end_ms", "streak")


def user_window_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Running count of consecutive active 10-second windows per user."""
    return user_streaks(spark, root).select("userId", "start_ms", "end_ms", "streak")


def user_streaks_nested(spark: SparkSession, root: str) -> DataFrame:
    """Streak rows nested as ``userActivity{userId,startTimestamp,endTimestamp}, streak``."""
    s = user_streaks(spark, root)
    return s.select(F.struct(F.col("userId"), F.col("start_ms").alias("startTimestamp"),
                             F.col("end_ms").alias("endTimestamp")).alias("userActivity"), "streak")


def latest_streaks_table(spark: SparkSession, root: str) -> DataFrame:
    """Each user's latest active window end and its streak."""
    return latest_streaks(user_streaks(spark, root), ["userId"])


def longest_streak_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user's longest run of active windows, when it first ended, and how many runs."""
    return longest_streaks(user_streaks(spark, root), ["userId"]).select("userId", "longest", "end_ms", "runs")


def streak_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many runs of consecutive active windows have each length."""
    runs = run_lengths(user_streaks(spark, root), ["userId"])
    return runs.groupBy("length").agg(F.count(F.lit(1)).alias("runs"))


def top_streak_users(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` users with the longest runs of active windows."""
    longest = user_streaks(spark, root).groupBy("userId").agg(F.max("streak").alias("longest"))
    return top_by_longest(longest, "userId", k)


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user: messages, first and last arrival, active windows and longest streak."""
    rows = dec.activity_rows(_topic(spark, root))
    per_window = rows.groupBy("userId", F.floor(F.col("t_ms") / STREAK_WINDOW_MS).alias("slot")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return consecutive_runs(per_window, ["userId"], "slot").groupBy("userId").agg(
        F.sum("n").alias("messages"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("active_windows"), F.max("streak").alias("longest_streak"))


def hourly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Messages and exact distinct users per UTC arrival hour."""
    rows = dec.activity_rows(_topic(spark, root))
    hour = (F.col("t_ms") - F.pmod("t_ms", F.lit(HOUR_MS))).alias("start_ms")
    per_user = rows.groupBy(hour, "userId").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("start_ms").agg(F.sum("n").alias("messages"), F.count(F.lit(1)).alias("users"))


def approx_distinct_users_per_hour(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Exact messages and a mergeable HLL estimate of distinct users per arrival hour.

    Each task builds one sketch per hour and only sketches are shuffled, so
    the cost does not grow with the number of distinct users.
    """
    rows = dec.activity_rows(_topic(spark, root))
    hour = (F.col("t_ms") - F.pmod("t_ms", F.lit(HOUR_MS))).alias("start_ms")
    agg = rows.groupBy(hour).agg(F.count(F.lit(1)).alias("messages"),
                                 F.hll_sketch_agg("userId", lg_k).alias("_sketch"))
    return agg.select("start_ms", "messages",
                      F.hll_sketch_estimate("_sketch").cast("double").alias("approx_users"))


def approx_heavy_users(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Users sending at least ``share`` of all messages, with their message counts.

    Per-user counts are combined map-side before the shuffle, so even a user
    holding a large share of the topic costs one row per task.  The total is a
    single row, so it is broadcast.
    """
    rows = dec.activity_rows(_topic(spark, root))
    per_user = rows.groupBy("userId").agg(F.count(F.lit(1)).alias("approx_messages"))
    total = per_user.agg(F.sum("approx_messages").alias("_total"))
    return per_user.join(F.broadcast(total), F.col("approx_messages") >= F.lit(share) * F.col("_total")).drop("_total")


def sessionized_activity(spark: SparkSession, root: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per user, sessions of activity without a pause of 30 minutes: their bounds and number of messages."""
    rows = dec.activity_rows(_topic(spark, root))
    return sessions(rows, ["userId"], "t_ms", gap_ms)


def peak_concurrent_users(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, the most users in a session at the same millisecond, and the first moment with that many."""
    moments = active_at_once(sessionized_activity(spark, root), every_ms=DAY_MS).where("active > 0")
    peak = F.max(F.struct("active", (-F.col("ms")).alias("before")))
    return moments.groupBy(utc_date(F.col("ms")).alias("day")).agg(peak.alias("peak")).select(
        "day", F.col("peak.active").alias("peak_users"), (-F.col("peak.before")).alias("peak_ms"))


def activity_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per day on which users were first active, how many of them were active again on each later day."""
    rows = dec.activity_rows(_topic(spark, root), dedupe=False)
    days = active_slots(rows, ["userId"], "t_ms", DAY_MS)
    first = F.min("slot").over(Window.partitionBy("userId"))
    active = days.select(first.alias("first"), (F.col("slot") - first).cast("int").alias("day_no")) \
        .groupBy("first", "day_no").agg(F.count(F.lit(1)).alias("active_users"))
    # Day 0 counts the whole cohort and is its largest number.
    cohort = F.max("active_users").over(Window.partitionBy("first"))
    return active.select(F.date_from_unix_date(F.col("first").cast("int")).alias("cohort_day"), "day_no",
                         cohort.alias("cohort_users"), "active_users", (F.col("active_users") / cohort).alias("retention"))


# --- Reference SQL (DuckDB, tables as views under their own names) -----------------------------
# Each statement restates one job above in plain SQL over the raw tables; the
# tests run both and compare.

DECODED_ACTIVITY_SQL = """
SELECT partition, "offset", CAST(json_extract_string(s, '$.userId') AS BIGINT) AS userId, timestamp AS ts,
       epoch_us(timestamp) // 1000 AS t_ms
FROM (SELECT DISTINCT partition, "offset", timestamp, decode(value) AS s
      FROM activity_topic WHERE value IS NOT NULL AND octet_length(value) > 0)
WHERE json_valid(s) AND json_type(s) = 'OBJECT'
  AND json_type(s, '$.userId') IN ('BIGINT', 'UBIGINT')
  AND try_cast(json_extract_string(s, '$.userId') AS BIGINT) IS NOT NULL
"""

DECODE_ACTIVITY_SQL = f"SELECT partition, \"offset\", userId, ts FROM ({DECODED_ACTIVITY_SQL})"

ACTIVITY_WINDOWS_SQL = f"""
SELECT userId, t_ms // 10000 * 10000 AS start_ms, t_ms // 10000 * 10000 + 9999 AS end_ms, count(*) AS n
FROM ({DECODED_ACTIVITY_SQL}) GROUP BY ALL
"""

ACTIVITY_WINDOWS_DAILY_SQL = f"""
SELECT userId, t_ms // 86400000 * 86400000 AS start_ms, t_ms // 86400000 * 86400000 + 86399999 AS end_ms,
       count(*) AS n
FROM ({DECODED_ACTIVITY_SQL}) GROUP BY ALL
"""

WINDOW_STREAKS_SQL = f"""
WITH a AS (SELECT DISTINCT userId, t_ms // 10000 AS w FROM ({DECODED_ACTIVITY_SQL})),
g AS (SELECT *, w - row_number() OVER (PARTITION BY userId ORDER BY w) AS island FROM a)
SELECT userId, w * 10000 AS start_ms, w * 10000 + 9999 AS end_ms,
       row_number() OVER (PARTITION BY userId, island ORDER BY w) AS streak
FROM g
"""

USER_DAILY_STREAKS_SQL = f"""
WITH a AS (SELECT DISTINCT userId, t_ms // 86400000 AS w FROM ({DECODED_ACTIVITY_SQL})),
g AS (SELECT *, w - row_number() OVER (PARTITION BY userId ORDER BY w) AS island FROM a)
SELECT userId, w * 86400000 AS start_ms, w * 86400000 + 86399999 AS end_ms,
       row_number() OVER (PARTITION BY userId, island ORDER BY w) AS streak
FROM g
"""

USER_STREAKS_NESTED_SQL = f"""
SELECT {{'userId': userId, 'startTimestamp': start_ms, 'endTimestamp': end_ms}} AS userActivity, streak
FROM ({WINDOW_STREAKS_SQL})
"""

LATEST_STREAKS_SQL = f"""
SELECT userId, max(end_ms) AS end_ms, arg_max(streak, end_ms) AS streak FROM ({WINDOW_STREAKS_SQL}) GROUP BY userId
"""

LONGEST_STREAK_SQL = f"""
SELECT userId, max(streak) AS longest, arg_min(end_ms, (-streak, end_ms)) AS end_ms,
       count(*) FILTER (WHERE streak = 1) AS runs
FROM ({WINDOW_STREAKS_SQL}) GROUP BY userId
"""

STREAK_HISTOGRAM_SQL = f"""
WITH r AS (SELECT userId, start_ms - (streak - 1) * 10000 AS run_start, max(streak) AS length
           FROM ({WINDOW_STREAKS_SQL}) GROUP BY ALL)
SELECT length, count(*) AS runs FROM r GROUP BY length
"""

TOP_STREAK_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY longest DESC, userId) AS INTEGER) AS rank, userId, longest
FROM (SELECT userId, max(streak) AS longest FROM ({WINDOW_STREAKS_SQL}) GROUP BY userId)
ORDER BY longest DESC, userId LIMIT 100
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
WITH d AS ({DECODED_ACTIVITY_SQL}),
l AS (SELECT userId, max(streak) AS longest_streak FROM ({WINDOW_STREAKS_SQL}) GROUP BY userId)
SELECT d.userId, count(*) AS messages, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT t_ms // 10000) AS active_windows, any_value(l.longest_streak) AS longest_streak
FROM d JOIN l USING (userId) GROUP BY d.userId
"""

HOURLY_ACTIVE_USERS_SQL = f"""
SELECT t_ms // 3600000 * 3600000 AS start_ms, count(*) AS messages, count(DISTINCT userId) AS users
FROM ({DECODED_ACTIVITY_SQL}) GROUP BY 1
"""

ACTIVITY_REJECTS_SQL = """
WITH r AS (SELECT DISTINCT partition, "offset", value FROM activity_topic),
t AS (SELECT *, CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL ELSE try(decode(value)) END AS s FROM r),
c AS (SELECT *, CASE
        WHEN value IS NULL THEN 'null'
        WHEN octet_length(value) = 0 THEN 'empty'
        WHEN s IS NULL OR NOT json_valid(s) OR json_type(s) <> 'OBJECT' THEN 'not_json'
        WHEN json_type(s, '$.userId') IN ('BIGINT', 'UBIGINT')
             AND try_cast(json_extract_string(s, '$.userId') AS BIGINT) IS NOT NULL THEN NULL
        ELSE 'no_user_id' END AS reason FROM t)
SELECT partition, "offset", value, reason FROM c WHERE reason IS NOT NULL
"""

LATEST_STREAKS_MERGE_SQL = f"""
SELECT userId, max(end_ms) AS end_ms, arg_max(streak, end_ms) AS streak, count(*) AS updated_windows
FROM ({WINDOW_STREAKS_SQL}) GROUP BY userId
"""

ACTIVITY_TYPED_TABLE_SQL = f"""
SELECT partition, "offset", userId, ts, CAST(to_timestamp(t_ms // 86400000 * 86400) AS DATE) AS day
FROM ({DECODED_ACTIVITY_SQL})
"""

SESSIONIZED_ACTIVITY_SQL = f"""
WITH r AS ({DECODED_ACTIVITY_SQL}),
s AS (SELECT *, coalesce(t_ms - lag(t_ms) OVER (PARTITION BY userId ORDER BY t_ms) >= 1800000, TRUE) AS new FROM r),
g AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY userId ORDER BY t_ms) AS session FROM s)
SELECT userId, min(t_ms) AS start_ms, max(t_ms) AS end_ms, count(*) AS n FROM g GROUP BY userId, session
"""

ACTIVITY_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT userId, CAST(epoch_ms(t_ms) AS DATE) AS day FROM ({DECODED_ACTIVITY_SQL})),
f AS (SELECT *, min(day) OVER (PARTITION BY userId) AS cohort_day FROM d),
a AS (SELECT cohort_day, CAST(day - cohort_day AS INT) AS day_no, count(*) AS active_users FROM f GROUP BY ALL),
c AS (SELECT cohort_day, count(DISTINCT userId) AS cohort_users FROM f GROUP BY ALL)
SELECT cohort_day, day_no, cohort_users, active_users, active_users / cohort_users AS retention FROM a JOIN c USING (cohort_day)
"""

PEAK_CONCURRENT_USERS_SQL = f"""
WITH s AS ({SESSIONIZED_ACTIVITY_SQL}),
days AS (SELECT DISTINCT unnest(range(start_ms // 86400000, end_ms // 86400000 + 1)) AS day FROM s),
moments AS (SELECT start_ms AS ms FROM s UNION SELECT day * 86400000 FROM days),
active AS (SELECT ms, count(*) AS n FROM moments JOIN s ON ms BETWEEN start_ms AND end_ms GROUP BY ms)
SELECT CAST(epoch_ms(ms // 86400000 * 86400000) AS DATE) AS day, max(n) AS peak_users, arg_min(ms, (-n, ms)) AS peak_ms
FROM active GROUP BY ALL
"""
