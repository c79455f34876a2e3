"""Iterate a per-row step until a condition holds, counting steps.

The loop runs as rounds of lazily chained projections: each step is one
``select`` in which finished rows pass through unchanged, so a round is a
single pipelined stage with no shuffle.  Between rounds one cheap action
checks whether any row is unfinished; when a checkpoint folder is
configured the round's result is checkpointed to cut the lineage.
Rows still unfinished after ``max_steps`` fail the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def iterate_until(df: DataFrame, value: str, step: Callable[[Column], Column],
                  until: Callable[[Column], Column], max_steps: int = 100,
                  round_steps: int = 10, steps: str = "steps") -> DataFrame:
    """Apply ``step`` to ``value`` until ``until(value)``; add the step count ``steps``.

    A row that already meets ``until`` leaves with 0 steps.  Raises an error
    if any row is unfinished after ``max_steps`` steps.
    """
    spark = df.sparkSession
    can_checkpoint = bool(spark.conf.get("spark.checkpoint.dir", None)) or \
        spark.sparkContext.getCheckpointDir() is not None
    cur = df.withColumn(steps, F.lit(0))
    done_now = until(F.col(value))
    taken = 0
    while True:
        for _ in range(min(round_steps, max_steps - taken)):
            done = until(F.col(value))
            cur = cur.withColumns({
                value: F.when(done, F.col(value)).otherwise(step(F.col(value))),
                steps: F.when(done, F.col(steps)).otherwise(F.col(steps) + 1),
            })
            taken += 1
        if taken >= max_steps:
            break
        if can_checkpoint:
            cur = cur.checkpoint(eager=True)
        if cur.where(~done_now).isEmpty():
            return cur
    unfinished = ~until(F.col(value))
    return cur.withColumn(steps, F.when(unfinished, F.raise_error(
        F.lit(f"rows remain unfinished after {max_steps} steps"))).otherwise(F.col(steps)).cast("int"))
