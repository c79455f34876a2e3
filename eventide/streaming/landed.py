"""Streams that land their rows, for batch operators over all that has landed.

Nothing is dropped as late, a stopped job resumes from its checkpoint, and no state
grows in memory.  Jobs whose results should follow the batch use ``tables`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventide.streaming.runner import run_to_end


def land(stream: DataFrame, job: str) -> DataFrame:
    """Append a stream's rows to the job's table until the input ends, and return the whole table."""
    run_to_end(stream.writeStream.format("parquet").option("path", f"{job}/landed")
               .option("checkpointLocation", f"{job}/checkpoint").outputMode("append")
               .trigger(availableNow=True).start())
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{job}/landed")
