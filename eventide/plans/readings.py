"""Jobs over the readings topic: event-time window sums, late data and quantiles.

Payloads are ``epoch_ms,reading``; the event time is the first field and the
record timestamp is the arrival time.  Event times arrive out of order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timefn import epoch_ms
from eventide.operators import decode as dec
from eventide.operators.count_window import count_window_bounds
from eventide.operators.iterate import iterate_until
from eventide.operators.lateness import mark_late
from eventide.operators.ordered import neighbor, never_null
from eventide.operators.ranges import totals_before
from eventide.operators.windows import exact_long_sum, tumbling_sum, window_start
from eventide.sources import read_topic

TOPIC = "reading_topic"
SUM_WINDOW_MS = 5_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
ARRIVAL_ORDER = ["arrival", "partition", "offset"]
# Arrival-time chunk for running maxima over the whole topic.
ARRIVAL_CHUNK_MS = 60_000


def _topic(spark: SparkSession, root: str) -> DataFrame:
    return read_topic(spark, root, TOPIC)


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Good readings, one per record, with ``arrival_ms``."""
    return dec.reading_rows(_topic(spark, root)).withColumn("arrival_ms", epoch_ms(F.col("arrival")))


def decode_readings(spark: SparkSession, root: str) -> DataFrame:
    """``partition, offset, arrival, event_ms, event_time, reading`` for every good record."""
    return dec.reading_rows(_topic(spark, root)).select(
        "partition", "offset", "arrival", "event_ms", "event_time", "reading")


def reading_window_sum(spark: SparkSession, root: str, size_ms: int = SUM_WINDOW_MS) -> DataFrame:
    """Sum and count per event-time window; nothing is late in a batch over the whole topic."""
    return tumbling_sum(readings(spark, root), [], "event_ms", "reading", size_ms)


def reading_hourly_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum of readings per UTC event-time hour."""
    return tumbling_sum(readings(spark, root), [], "event_ms", "reading", HOUR_MS, with_count=False)


def sensor_minute_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum and count per sensor and event-time minute; a null sensor is a group of its own."""
    return tumbling_sum(readings(spark, root), ["sensor"], "event_ms", "reading", MINUTE_MS)


def sensor_batches_of_hundred(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Per sensor, each full group of ``n`` readings in arrival order, with its first and last record."""
    rows = readings(spark, root).where(F.col("sensor").isNotNull())
    chunk = F.floor(F.col("arrival_ms") / F.lit(MINUTE_MS))
    return count_window_bounds(rows, ["sensor"], "reading", ARRIVAL_ORDER, chunk, ["partition", "offset"], n)


def approx_reading_quantiles_per_hour(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Count and approximate 50th, 90th and 99th percentile reading per event-time hour.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, with rank error at most ``n / accuracy``.
    """
    rows = readings(spark, root)
    q = F.percentile_approx("reading", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy(window_start("event_ms", HOUR_MS).alias("hour_start_ms")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("hour_start_ms", "n", *[F.col("_q")[i].cast("int").alias(name)
                                             for i, name in enumerate(["p50", "p90", "p99"])])


def mark_late_readings(rows: DataFrame, delay_ms: int = 0, size_ms: int = SUM_WINDOW_MS) -> DataFrame:
    """Mark the readings whose event-time window had closed when they arrived."""
    chunk = F.floor(F.col("arrival_ms") / F.lit(ARRIVAL_CHUNK_MS))
    return mark_late(rows, ARRIVAL_ORDER, "event_ms", size_ms, delay_ms, chunk)


def reading_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Readings a 5-second window job with no allowed delay would ignore as late."""
    return mark_late_readings(readings(spark, root)).where("late").select(
        "partition", "offset", "event_ms", "reading", "window_start_ms", "max_seen_ms")


def sum_on_time(rows: DataFrame, delay_ms: int = 0) -> DataFrame:
    """Per 5-second event-time window, the sum of readings that were not late."""
    marked = mark_late_readings(rows, delay_ms).where(~F.col("late"))
    return marked.groupBy("window_start_ms").agg(exact_long_sum("reading", "window total").alias("total")) \
        .select(F.col("window_start_ms").alias("start_ms"),
                (F.col("window_start_ms") + F.lit(SUM_WINDOW_MS - 1)).alias("end_ms"), "total")


def reading_window_sum_strict(spark: SparkSession, root: str) -> DataFrame:
    """Window sums with no allowed lateness."""
    return sum_on_time(readings(spark, root), 0)


def reading_window_sum_delayed(spark: SparkSession, root: str) -> DataFrame:
    """Window sums tolerating one minute of lateness."""
    return sum_on_time(readings(spark, root), MINUTE_MS)


def window_sum_wall_clock(spark: SparkSession, root: str) -> DataFrame:
    """On-time 5-second window sums stamped with the wall-clock time they are produced.

    The stamp is ``current_timestamp()`` in epoch ms, so it differs per run.
    """
    return reading_window_sum_strict(spark, root).withColumn(
        "emitted_ms", epoch_ms(F.current_timestamp()))


def iterate_offsets_mod_six(spark: SparkSession, root: str, target: int = 10,
                            max_steps: int = 100) -> DataFrame:
    """Per record, add one to ``offset mod 6`` until it reaches ``target``, counting steps."""
    records = dec.dedupe_records(_topic(spark, root).select("topic", "partition", "offset")).drop("topic")
    seeds = records.withColumn("seed", F.pmod("offset", F.lit(6))).withColumn("value", F.col("seed"))
    out = iterate_until(seeds, "value", lambda v: v + 1, lambda v: v == target, max_steps=max_steps)
    return out.select("partition", "offset", "seed", "value", F.col("steps").cast("int").alias("steps"))


def sensor_spike_alerts(spark: SparkSession, root: str, times: int = 5, least: int = 10) -> DataFrame:
    """Readings of more than ``times`` the sensor's average over the day before, if that has ``least`` readings."""
    rows = readings(spark, root).where(F.col("sensor").isNotNull())
    day = totals_before(rows, ["sensor"], ["partition", "offset", "event_ms", "reading"], "event_ms", "reading", DAY_MS)
    alerts = day.where((F.col("n") >= least) & (F.col("reading") * F.col("n") > F.lit(times) * F.col("total")))
    return alerts.select("partition", "offset", "sensor", "event_ms", "reading", F.col("n").alias("baseline_n"),
                         (F.col("total") / F.col("n")).alias("baseline_mean"))


def sensor_hourly_level(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and hour, the average level, weighted by how long each reading held.

    A reading holds until the sensor's next one, for a day at most.  Of readings with the
    same event time the last to arrive counts.
    """
    latest = F.max_by("reading", F.struct(*ARRIVAL_ORDER)).alias("reading")
    rows = never_null(readings(spark, root), "sensor", "").groupBy("sensor", "event_ms").agg(latest)
    at, hour = F.col("event_ms"), F.lit(HOUR_MS).cast("bigint")
    held = neighbor(rows, ["sensor"], ["event_ms"], F.floor(at / DAY_MS), name="next").withColumn(
        "until", F.least(F.col("next.event_ms"), at + DAY_MS))
    first, last = at - F.pmod(at, hour), F.col("until") - 1
    hours = held.select("*", F.explode(F.sequence(first, last - F.pmod(last, hour), hour)).alias("start_ms"))
    ms = F.least(F.col("until"), F.col("start_ms") + hour) - F.greatest(at, F.col("start_ms"))
    return hours.groupBy("sensor", "start_ms").agg(
        F.count_if(at >= F.col("start_ms")).alias("readings"), F.sum(ms).alias("covered_ms"),
        (F.sum(F.col("reading") * ms) / F.sum(ms)).alias("level"))


# --- Reference SQL (DuckDB, tables as views under their own names) -----------------------------

_INT = r"'^\s*[+-]?[0-9]+\s*$'"

DECODED_READINGS_SQL = f"""
SELECT partition, "offset", decode(key) AS sensor, timestamp AS arrival,
       CAST(trim(split_part(s, ',', 1), ' \t\n\r') AS BIGINT) AS event_ms,
       CAST(trim(split_part(s, ',', 2), ' \t\n\r') AS INTEGER) AS reading
FROM (SELECT DISTINCT partition, "offset", key, timestamp, decode(value) AS s FROM reading_topic
      WHERE value IS NOT NULL)
WHERE len(string_split(s, ',')) >= 2
  AND regexp_matches(split_part(s, ',', 1), {_INT}) AND regexp_matches(split_part(s, ',', 2), {_INT})
  AND try_cast(trim(split_part(s, ',', 1), ' \t\n\r') AS BIGINT) IS NOT NULL
  AND try_cast(trim(split_part(s, ',', 2), ' \t\n\r') AS INTEGER) IS NOT NULL
"""

DECODE_READINGS_SQL = f"""
SELECT partition, "offset", arrival, event_ms, make_timestamp(event_ms * 1000) AS event_time, reading
FROM ({DECODED_READINGS_SQL})
"""

READING_WINDOW_SUM_SQL = f"""
SELECT event_ms // 5000 * 5000 AS start_ms, event_ms // 5000 * 5000 + 4999 AS end_ms,
       CAST(sum(reading) AS BIGINT) AS total, count(*) AS n
FROM ({DECODED_READINGS_SQL}) GROUP BY ALL
"""

READING_HOURLY_SUM_SQL = f"""
SELECT event_ms // 3600000 * 3600000 AS start_ms, event_ms // 3600000 * 3600000 + 3599999 AS end_ms,
       CAST(sum(reading) AS BIGINT) AS total
FROM ({DECODED_READINGS_SQL}) GROUP BY ALL
"""

SENSOR_MINUTE_SUM_SQL = f"""
SELECT sensor, event_ms // 60000 * 60000 AS start_ms, event_ms // 60000 * 60000 + 59999 AS end_ms,
       CAST(sum(reading) AS BIGINT) AS total, count(*) AS n
FROM ({DECODED_READINGS_SQL}) GROUP BY ALL
"""

SENSOR_BATCHES_SQL = f"""
WITH x AS (SELECT *, row_number() OVER (PARTITION BY sensor ORDER BY arrival, partition, "offset") - 1 AS pos
           FROM ({DECODED_READINGS_SQL}) WHERE sensor IS NOT NULL)
SELECT sensor, pos // 100 AS batch_no, arg_min(partition, pos) AS first_partition,
       arg_min("offset", pos) AS first_offset, arg_max(partition, pos) AS last_partition,
       arg_max("offset", pos) AS last_offset, CAST(sum(reading) AS BIGINT) AS total
FROM x GROUP BY ALL HAVING count(*) = 100
"""

_SEEN_SQL = f"""
SELECT *, max(event_ms) OVER (ORDER BY arrival, partition, "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ms
FROM ({DECODED_READINGS_SQL})
"""

READING_LATE_ROWS_SQL = f"""
SELECT partition, "offset", event_ms, reading, event_ms // 5000 * 5000 AS window_start_ms, max_seen_ms
FROM ({_SEEN_SQL}) WHERE max_seen_ms >= event_ms // 5000 * 5000 + 5000
"""


def _on_time_sql(delay_ms: int) -> str:
    return f"""
SELECT event_ms // 5000 * 5000 AS start_ms, event_ms // 5000 * 5000 + 4999 AS end_ms,
       CAST(sum(reading) AS BIGINT) AS total
FROM ({_SEEN_SQL})
WHERE max_seen_ms IS NULL OR max_seen_ms < event_ms // 5000 * 5000 + {5000 + delay_ms}
GROUP BY ALL
"""


READING_WINDOW_SUM_STRICT_SQL = _on_time_sql(0)
READING_WINDOW_SUM_DELAYED_SQL = _on_time_sql(60_000)

ITERATE_OFFSETS_MOD_SIX_SQL = """
WITH RECURSIVE seeds AS (SELECT DISTINCT partition, "offset", "offset" % 6 AS seed FROM reading_topic),
loop(partition, "offset", seed, value, steps) AS (
  SELECT partition, "offset", seed, seed, 0 FROM seeds
  UNION ALL
  SELECT partition, "offset", seed, value + 1, steps + 1 FROM loop WHERE value <> 10)
SELECT partition, "offset", seed, value, CAST(steps AS INTEGER) AS steps FROM loop WHERE value = 10
"""

READINGS_TYPED_TABLE_SQL = f"""
SELECT partition, "offset", sensor, arrival, make_timestamp(event_ms * 1000) AS event_time, reading,
       CAST(to_timestamp(event_ms // 86400000 * 86400) AS DATE) AS day
FROM ({DECODED_READINGS_SQL})
"""

SENSOR_SPIKE_ALERTS_SQL = f"""
SELECT partition, "offset", sensor, event_ms, reading, n AS baseline_n, total / n AS baseline_mean
FROM (SELECT *, count(*) OVER day AS n, sum(reading) OVER day AS total FROM ({DECODED_READINGS_SQL}) WHERE sensor IS NOT NULL
      WINDOW day AS (PARTITION BY sensor ORDER BY event_ms RANGE BETWEEN 86400000 PRECEDING AND 1 PRECEDING))
WHERE n >= 10 AND reading::HUGEINT * n > 5 * total
"""

SENSOR_HOURLY_LEVEL_SQL = f"""
WITH r AS (SELECT * FROM ({DECODED_READINGS_SQL}) WHERE sensor IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY sensor, event_ms ORDER BY arrival DESC, partition DESC, "offset" DESC) = 1),
held AS (SELECT *, least(lead(event_ms) OVER (PARTITION BY sensor ORDER BY event_ms), event_ms + 86400000) AS until FROM r),
hours AS (SELECT *, unnest(range(event_ms // 3600000, (until - 1) // 3600000 + 1)) * 3600000 AS start_ms FROM held),
parts AS (SELECT *, least(until, start_ms + 3600000) - greatest(event_ms, start_ms) AS ms FROM hours)
SELECT sensor, start_ms, count(*) FILTER (event_ms >= start_ms) AS readings, CAST(sum(ms) AS BIGINT) AS covered_ms,
       sum(reading * ms) / sum(ms) AS level
FROM parts GROUP BY sensor, start_ms
"""
