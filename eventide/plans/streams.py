"""Streaming versions of the jobs, run over landed files as a bounded replay.

Each function reads the input table's files as a stream, runs the job until
the files are exhausted (``availableNow``), and returns what the job's sink
holds.  Job folders (sinks, quarantine tables, checkpoints) are created
below ``spark.checkpoint.dir``; running the same job again on the same job
folder resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timefn import epoch_ms, utc_date
from eventide.operators import decode as dec
from eventide.operators.count_window import render_group
from eventide.operators.ordered import never_null
from eventide.operators.routing import by_label, parity_rules, route
from eventide.operators.windows import tumbling_rollup
from eventide.plans import lines, readings, symbols
from eventide.sinks import write_lines
from eventide.sources import read_lines_stream, read_topic_stream
from eventide.streaming import clock_windows, compacted, count_windows, landed, landing, pattern_tables, streak_tables, window_sums
from eventide.streaming.runner import new_job_dir, run_to_end, source_glob, write_batch

# Session setting that caps how many input files one micro-batch takes.  Without it a
# backlog is one micro-batch.  A result table is corrected once per micro-batch, which
# rewrites every stretch of time that the batch touches: a backlog cut into many batches
# would rewrite the same days again and again.
FILES_PER_BATCH_CONF = "spark.eventide.stream.maxFilesPerTrigger"


def _files_per_batch(spark: SparkSession) -> int | None:
    value = spark.conf.get(FILES_PER_BATCH_CONF, None)
    return int(value) if value else None


def _topic_stream(spark: SparkSession, root: str, table: str,
                  starting_offsets: dict[int, int] | None = None) -> DataFrame:
    return read_topic_stream(spark, source_glob(root, table), _files_per_batch(spark), starting_offsets)


def _lines_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    return read_lines_stream(spark, source_glob(root, table), max_files_per_trigger=_files_per_batch(spark))


def topic_replay(spark: SparkSession, root: str, job_dir: str | None = None,
                 starting_offsets: dict[int, int] | None = None, topic: DataFrame | None = None,
                 trigger: dict | None = None) -> DataFrame:
    """Replay the activity topic, each record once, into a Parquet table.

    Starts from the earliest offsets unless ``starting_offsets`` (partition to
    first offset) says otherwise.
    """
    records = topic if topic is not None else _topic_stream(spark, root, "activity_topic", starting_offsets)
    return landing.replay_topic(records, job_dir or new_job_dir(spark, "topic-replay"), trigger)


def compacted_activity(spark: SparkSession, root: str, job_dir: str | None = None, topic: DataFrame | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """The newest activity record of each message key; a record without a value deletes its key."""
    records = topic if topic is not None else _topic_stream(spark, root, "activity_topic")
    return compacted.compacted_table(records, job_dir or new_job_dir(spark, "compacted"), trigger)


def activity_typed_table(spark: SparkSession, root: str, job_dir: str | None = None, topic: DataFrame | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Land the activity topic as typed rows partitioned by UTC day, rejects quarantined."""
    records = topic if topic is not None else _topic_stream(spark, root, "activity_topic")
    return landing.land_typed(
        records, lambda r: dec.decode_activity_records(r).withColumn("day", utc_date(F.col("t_ms"))),
        "partition int, offset bigint, userId bigint, ts timestamp, day date",
        "partition int, offset bigint, value binary, reason string", job_dir or new_job_dir(spark, "activity-typed"), trigger=trigger)


def readings_typed_table(spark: SparkSession, root: str, job_dir: str | None = None, topic: DataFrame | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Land the readings topic as typed rows partitioned by event day, bad payloads quarantined."""
    records = topic if topic is not None else _topic_stream(spark, root, "reading_topic")
    return landing.land_typed(
        records, lambda r: dec.decode_reading_records(r).withColumn("day", utc_date(F.col("event_ms"))),
        "partition int, offset bigint, sensor string, arrival timestamp, event_time timestamp, reading int, day date",
        "partition int, offset bigint, value binary", job_dir or new_job_dir(spark, "readings-typed"), trigger=trigger)


def profit_lines_ingest(spark: SparkSession, root: str, job_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Load arriving profit line files into a typed table, malformed lines quarantined."""
    return landing.land_typed(
        _lines_stream(spark, root, "profit_lines"), dec.decode_profit_records,
        "line_id bigint, file_name string, arrived timestamp, month string, category string, product string, profit int",
        "line_id bigint, file_name string, value string", job_dir or new_job_dir(spark, "profit-ingest"), identity=False, trigger=trigger)


# --- stateful stream jobs ---------------------------------------------------------------------


STREAK_WINDOW_MS = 10_000
DAY_MS = 86_400_000


def _pair_rows_stream(spark: SparkSession, root: str) -> DataFrame:
    return dec.decode_pairs(_lines_stream(spark, root, "pair_lines"))


def count_window_stream(spark: SparkSession, root: str, job_dir: str | None = None, n: int = 10,
                        trigger: dict | None = None) -> DataFrame:
    """Groups of ten values per key from arriving key,value files; unfinished groups wait for more."""
    return count_windows.count_window_table(_pair_rows_stream(spark, root), job_dir or new_job_dir(spark, "count-window"), n,
                                            trigger=trigger)


def batches_of_ten(spark: SparkSession, root: str, job_dir: str | None = None, n: int = 10,
                   trigger: dict | None = None) -> DataFrame:
    """Full groups of ten per key written as ``'( v1 ... v10,total)'`` text lines."""
    job = job_dir or new_job_dir(spark, "batches-of-ten")

    def write_text(groups: DataFrame, number: int) -> None:
        write_batch(groups.select(render_group(F.col("values"), F.col("total")).alias("value")), f"{job}/text", number, fmt="text")

    count_windows.count_window_table(_pair_rows_stream(spark, root), job, n, write_text, trigger)
    return spark.read.text(f"{job}/text").select("value")


def even_odd(spark: SparkSession, root: str, job_dir: str | None = None) -> DataFrame:
    """Route arriving integer lines to an even and an odd text output."""
    job = job_dir or new_job_dir(spark, "even-odd")
    nums = dec.decode_numbers(_lines_stream(spark, root, "number_lines")).select("line_id", "value")
    routed = by_label(route(nums, parity_rules()))

    def write(batch: DataFrame, bid: int) -> None:
        batch = batch.persist()
        for label in ("even", "odd"):
            write_batch(batch.where(F.col("label") == label).select(F.col("value").cast("string")),
                        f"{job}/{label}", bid, fmt="text")
        write_batch(batch, f"{job}/routed", bid)
        batch.unpersist()

    q = (routed.writeStream.foreachBatch(write).option("checkpointLocation", f"{job}/checkpoint")
         .trigger(availableNow=True).start())
    run_to_end(q)
    return spark.read.parquet(f"{job}/routed").select("line_id", "value", "label")


def _device_matches(events: DataFrame) -> DataFrame:
    return symbols.match_rows(never_null(events, "device", ""), ["device"])


def _symbol_matches(spark: SparkSession, root: str, job: str, topic: DataFrame | None, trigger: dict | None,
                    keyed: bool, match: Callable[[DataFrame], DataFrame] = _device_matches, times: int = symbols.TIMES) -> DataFrame:
    """Matches per device, or of the whole topic as one sequence; those of both patterns by default."""
    records = topic if topic is not None else _topic_stream(spark, root, "symbol_topic")
    key = F.col("key").cast("string") if keyed else F.lit("")
    events = records.select("topic", "partition", "offset", key.alias("device"), F.col("value").cast("string").alias("symbol"),
                            F.col("timestamp").alias("ts")).where("device is not null")
    return pattern_tables.match_table(events, job, match, "b", times, trigger)


def followed_by_stream_per_device(spark: SparkSession, root: str, job_dir: str | None = None,
                                  topic: DataFrame | None = None, trigger: dict | None = None) -> DataFrame:
    """Per-device 'a' then next 'b' within 10 seconds, as late events leave them."""
    matches = _symbol_matches(spark, root, job_dir or new_job_dir(spark, "followed-by"), topic, trigger, True,
                              lambda events: symbols.device_pairs(events).withColumn("pattern", F.lit("pair")), 1)
    return matches.drop("pattern", "match")


def symbol_patterns_keyed_stream(spark: SparkSession, root: str, job_dir: str | None = None,
                                 topic: DataFrame | None = None, trigger: dict | None = None) -> DataFrame:
    """Per device, 'pair' and 'thrice' matches of the symbol topic, as late events leave them."""
    return _symbol_matches(spark, root, job_dir or new_job_dir(spark, "device-patterns"), topic, trigger, True)


def symbol_patterns_stream(spark: SparkSession, root: str, job_dir: str | None = None,
                           topic: DataFrame | None = None, trigger: dict | None = None) -> DataFrame:
    """Unkeyed 'pair' and 'thrice' matches of the symbol topic, as late events leave them."""
    return _symbol_matches(spark, root, job_dir or new_job_dir(spark, "symbol-patterns"), topic, trigger, False).drop("device")


def _reading_sums(spark: SparkSession, root: str, delay_ms: int, job: str, topic: DataFrame | None,
                  trigger: dict | None, starting_offsets: dict[int, int] | None = None) -> DataFrame:
    records = topic if topic is not None else _topic_stream(spark, root, "reading_topic", starting_offsets)
    rows = dec.good(dec.decode_reading_records(records)).select(
        "topic", "partition", "offset", "arrival", "event_ms", "reading")
    return window_sums.window_sum_table(rows, job, readings.SUM_WINDOW_MS, delay_ms, trigger)


def reading_window_sum_stream(spark: SparkSession, root: str, job_dir: str | None = None,
                              starting_offsets: dict[int, int] | None = None,
                              topic: DataFrame | None = None, trigger: dict | None = None) -> DataFrame:
    """5-second event-time window sums of a stream; records for windows closed in arrival order are ignored."""
    return _reading_sums(spark, root, 0, job_dir or new_job_dir(spark, "reading-sums"), topic, trigger, starting_offsets)


def reading_window_sum_delayed_stream(spark: SparkSession, root: str, job_dir: str | None = None,
                                      topic: DataFrame | None = None, trigger: dict | None = None) -> DataFrame:
    """5-second window sums of a stream, tolerating one minute of lateness."""
    job = job_dir or new_job_dir(spark, "reading-sums-delayed")
    return _reading_sums(spark, root, readings.MINUTE_MS, job, topic, trigger)


def _activity_stream(spark: SparkSession, root: str, topic: DataFrame | None,
                     starting_offsets: dict[int, int] | None = None) -> DataFrame:
    records = topic if topic is not None else _topic_stream(spark, root, "activity_topic", starting_offsets)
    return dec.good(dec.decode_activity_records(records))


def _activity_times(spark: SparkSession, root: str, topic: DataFrame | None,
                    starting_offsets: dict[int, int] | None = None) -> DataFrame:
    return dec.activity_times(topic if topic is not None else _topic_stream(spark, root, "activity_topic", starting_offsets))


def activity_windows_stream(spark: SparkSession, root: str, job_dir: str | None = None,
                            topic: DataFrame | None = None, trigger: dict | None = None) -> DataFrame:
    """Messages per user and 10-second arrival window of a stream, complete however late records come."""
    rows = _activity_stream(spark, root, topic).select("topic", "partition", "offset", "userId", "t_ms")
    return streak_tables.window_counts_table(rows, job_dir or new_job_dir(spark, "activity-windows"), STREAK_WINDOW_MS, trigger)


def user_streaks_stream(spark: SparkSession, root: str, job_dir: str | None = None,
                        starting_offsets: dict[int, int] | None = None, topic: DataFrame | None = None,
                        trigger: dict | None = None) -> DataFrame:
    """Streak rows per user and active 10-second window, nested as user activity records.

    Reads ``topic``, or the landed topic from ``starting_offsets`` (partition to first
    offset) or the earliest records.
    """
    stream = _activity_times(spark, root, topic, starting_offsets)
    rows = streak_tables.streak_table(stream, job_dir or new_job_dir(spark, "user-streaks"), STREAK_WINDOW_MS, trigger)
    return rows.select(F.struct(F.col("userId"), F.col("start_ms").alias("startTimestamp"),
                                F.col("end_ms").alias("endTimestamp")).alias("userActivity"), "streak")


def user_daily_streaks_stream(spark: SparkSession, root: str, job_dir: str | None = None,
                              topic: DataFrame | None = None, trigger: dict | None = None) -> DataFrame:
    """Daily activity streaks per user, one row per active UTC day."""
    stream = _activity_times(spark, root, topic)
    return streak_tables.streak_table(stream, job_dir or new_job_dir(spark, "daily-streaks"), DAY_MS, trigger)


def latest_streaks_stream(spark: SparkSession, root: str, job_dir: str | None = None,
                          topic: DataFrame | None = None, trigger: dict | None = None) -> DataFrame:
    """Each user's latest active 10-second window end and its streak, from a table with one row per user."""
    return latest_streaks_merge(spark, root, job_dir or new_job_dir(spark, "latest-streaks"), topic, trigger) \
        .select("userId", "end_ms", "streak")


def latest_streaks_merge(spark: SparkSession, root: str, job_dir: str | None = None,
                         topic: DataFrame | None = None, trigger: dict | None = None) -> DataFrame:
    """A table of the latest window, streak and number of windows per user, updated batch by batch."""
    stream = _activity_times(spark, root, topic)
    return streak_tables.latest_table(stream, job_dir or new_job_dir(spark, "streaks-merge"), STREAK_WINDOW_MS, trigger)


def live_processing_time_streaks(spark: SparkSession, root: str, job_dir: str | None = None,
                                 topic: DataFrame | None = None, trigger: dict | None = None) -> DataFrame:
    """Streaks over 10-second windows of the time each record is processed.

    A window is written once the clock has passed its end, also while no records come.
    The result adds the windows still open when the job stops.  It depends on when and
    how fast the stream runs: a replay processed in one micro-batch puts every user in
    a single window.
    """
    job = job_dir or new_job_dir(spark, "live-streaks")
    run_to_end(clock_windows.start_clock_streaks(_activity_stream(spark, root, topic), job, STREAK_WINDOW_MS, trigger))
    return clock_windows.closed_windows(spark, job).union(clock_windows.open_windows(spark, job, STREAK_WINDOW_MS))


def monthly_profit_stream(spark: SparkSession, root: str, job_dir: str | None = None) -> DataFrame:
    """Per month name and 2-second arrival window, from arriving profit line files.

    Malformed lines are skipped.  All rows are also written as
    ``(month,category,product,total,n)`` lines, to a new folder of the job each run.
    """
    job = job_dir or new_job_dir(spark, "monthly-profit")
    good = dec.good(dec.decode_profit_records(_lines_stream(spark, root, "profit_lines")))
    rows = landed.land(good.select("line_id", "month", "category", "product", "profit",
                                   epoch_ms(F.col("arrived")).alias("t_ms")), job)
    rollup = tumbling_rollup(rows, ["month"], "t_ms", "profit", lines.PROFIT_WINDOW_MS,
                             carry=["category", "product"], order_by=["line_id"])
    write_lines(lines.monthly_profit_text(rollup), f"{job}/text/{uuid4().hex}")
    return rollup
