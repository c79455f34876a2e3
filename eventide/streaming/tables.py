"""Durable result tables of streaming jobs, which later batches correct.

A table is a folder of Parquet files, partitioned by ``chunk``: a stretch of time or a
share of the keys.  A batch reads only the chunks that its records touch and writes
them anew, so its cost follows the batch and not the history.  Every update can run
twice: it is a union, a maximum or a recount of records told apart by their identity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.streaming.runner import run_to_end


@dataclass(frozen=True)
class ChunkedTable:
    """A table of ``columns`` (a schema string) below ``path``, created empty if it is not there.

    The first column is never null.  ``by`` names columns that partition the files as well.
    """

    spark: SparkSession
    path: str
    columns: str
    by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        self.spark.createDataFrame([], f"{self.columns}, chunk bigint").write.mode("append") \
            .partitionBy(*self.by, "chunk").parquet(self.path)

    def rows(self, chunks: Iterable[int] | None = None) -> DataFrame:
        """The rows of some chunks, or of all, with their ``chunk``."""
        table = self.spark.read.schema(f"{self.columns}, chunk bigint").parquet(self.path)
        table = table.where(F.col(table.columns[0]).isNotNull())
        return table if chunks is None else table.where(F.col("chunk").isin(*chunks))

    def result(self) -> DataFrame:
        return self.rows().drop("chunk")

    def replace(self, rows: DataFrame, emptied: Iterable[int] = ()) -> None:
        """Write the chunks that ``rows`` hold, each in place of what it held before.

        Chunks of ``emptied`` are written even if ``rows`` has nothing for them.
        """
        names = self.rows([]).columns
        if emptied:  # Spark only replaces chunks that get a row, so they get an empty one
            blank = self.spark.createDataFrame([(c,) for c in emptied], "chunk bigint")
            rows = rows.unionByName(blank, allowMissingColumns=True)
        (rows.select(names).hint("rebalance", *self.by, "chunk").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*self.by, "chunk").parquet(self.path))


def chunks_of(rows: DataFrame) -> set[int]:
    """The distinct chunks of ``rows``: at most one number per stretch of time or share of keys."""
    return {r["chunk"] for r in rows.select("chunk").distinct().collect()}


def every_batch(stream: DataFrame, job: str, update: Callable[[DataFrame, int], None], trigger: dict | None = None,
                keep: bool = True) -> None:
    """Call ``update`` with each micro-batch and its number, until the input ends.

    The batch is kept in memory meanwhile, unless ``update`` reads it only once and says so with ``keep``.

    With a ``trigger`` such as ``{"processingTime": "1 minute"}`` the job goes on until it
    is stopped.
    """
    def run(batch: DataFrame, number: int) -> None:
        if keep:
            batch = batch.persist()
        update(batch, number)
        if keep:
            batch.unpersist()

    run_to_end(stream.writeStream.foreachBatch(run).option("checkpointLocation", f"{job}/checkpoint")
               .trigger(**(trigger or {"availableNow": True})).start())


def share(*keys: str, of: int) -> Column:
    """The share of the keys, from 0 to ``of - 1``, that a key belongs to."""
    return F.pmod(F.xxhash64(*keys), F.lit(of)).alias("chunk")
