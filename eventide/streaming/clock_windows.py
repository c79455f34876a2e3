"""Streaks over windows of processing time, which close by the clock, also while no records come."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from eventide.streaming.tables import share

ROWS = "userId bigint, start_ms bigint, end_ms bigint, streak bigint"
IDLE_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"
# Users share state entries, so that Python is called once per share and not once per user.
STATE = "userId array<bigint>, slot array<bigint>, streak array<bigint>, written array<boolean>"
SHARES = 2048
TYPES = {"userId": "int64", "slot": "int64", "streak": "int64", "written": "bool"}
FIELDS = list(TYPES)


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each user once per Arrow batch, so that a busy user is folded before the shuffle."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("userId").unique()], names=["userId"])


def start_clock_streaks(users: DataFrame, job_dir: str, size_ms: int, trigger: dict | None = None) -> StreamingQuery:
    """Write ``userId, start_ms, end_ms, streak`` for every window of the clock in which ``userId`` came.

    A window is written once the clock has passed its end, by a timer of the state that
    holds its user.  A user leaves the state when the window after it has passed without
    the user.  Without a ``trigger`` the job ends with its input, and windows may be left
    open.
    """
    def advance(_: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = pd.DataFrame(dict(zip(FIELDS, state.get if state.exists else ([], [], [], [])))).astype(TYPES)
        came = [] if state.hasTimedOut else [batch["userId"].to_numpy() for batch in batches]
        came = np.unique(np.concatenate(came)) if came else np.array([], "int64")
        now = state.getCurrentProcessingTimeMs()
        current = np.maximum(known["slot"], now // size_ms)
        over = known[~known["written"] & (known["slot"] < current)]
        if len(over):
            yield pd.DataFrame({"userId": over["userId"], "start_ms": over["slot"] * size_ms,
                                "end_ms": (over["slot"] + 1) * size_ms - 1, "streak": over["streak"]})
        known["written"] |= known["slot"] < current
        again = known["userId"].isin(came) & (known["slot"] < current)
        known["streak"] = np.where(again, np.where(known["slot"] == current - 1, known["streak"] + 1, 1), known["streak"])
        known["slot"] = np.where(again, current, known["slot"])
        known["written"] &= ~again
        new = np.setdiff1d(came, known["userId"], assume_unique=True)
        known = pd.concat([known[~known["written"] | (current <= known["slot"] + 1)], pd.DataFrame(
            {"userId": new, "slot": now // size_ms, "streak": 1, "written": False}).astype(TYPES)])
        if known.empty:
            state.remove()
            return
        state.update(tuple(known[field].tolist() for field in FIELDS))
        state.setTimeoutDuration(max(1, int((known["slot"] + 1 + known["written"]).min()) * size_ms - now))

    rows = users.select("userId").mapInArrow(_distinct, "userId bigint").withColumn("share", share("userId", of=SHARES)) \
        .groupBy("share").applyInPandasWithState(advance, ROWS, STATE, "append", "ProcessingTimeTimeout")
    writer = rows.writeStream.format("parquet").option("path", f"{job_dir}/closed") \
        .option("checkpointLocation", f"{job_dir}/checkpoint")
    if trigger:
        return writer.trigger(**trigger).start()
    # Timers ask for batches without data for ever, and a run to the end of the input would not end.
    conf, before = users.sparkSession.conf, users.sparkSession.conf.get(IDLE_BATCHES_CONF)
    conf.set(IDLE_BATCHES_CONF, "false")
    try:
        return writer.trigger(availableNow=True).start()
    finally:
        conf.set(IDLE_BATCHES_CONF, before)


def closed_windows(spark: SparkSession, job_dir: str) -> DataFrame:
    """The windows that the job has written so far."""
    return spark.read.schema(ROWS).parquet(f"{job_dir}/closed")


def open_windows(spark: SparkSession, job_dir: str, size_ms: int) -> DataFrame:
    """The windows that had not ended at the last batch, read from the job's state."""
    state = spark.read.format("statestore").load(f"{job_dir}/checkpoint").select(
        F.inline(F.arrays_zip(*(F.col(f"value.groupState.{field}").alias(field) for field in FIELDS))))
    return state.where("not written").select(
        "userId", (F.col("slot") * size_ms).alias("start_ms"), ((F.col("slot") + 1) * size_ms - 1).alias("end_ms"), "streak")
