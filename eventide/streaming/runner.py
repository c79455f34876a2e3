"""Running streaming jobs: working folders, bounded runs and idempotent batch writes.

A streaming job here is a function that builds a query from a source
stream and starts it against a sink folder and a checkpoint folder.  Both
folders live below one *job folder*; restarting on the same job folder
resumes exactly where the last run committed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

WORK_DIR_CONF = "spark.eventide.workDir"


def work_root(spark: SparkSession) -> str:
    """The shared working folder: ``spark.eventide.workDir``, or else ``spark.checkpoint.dir``.

    The first can be set on a running session.  On a local master with neither, a
    fresh temporary folder is made and set; on a cluster one of them is required.
    """
    root = spark.conf.get(WORK_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {WORK_DIR_CONF} to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="eventide-work-")
    spark.conf.set(WORK_DIR_CONF, root)
    return root


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh job folder below the working folder."""
    return f"{work_root(spark)}/jobs/{name}-{uuid.uuid4().hex[:12]}"


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = (),
                fmt: str = "parquet") -> None:
    """Write one micro-batch so that replaying the same batch id replaces, never duplicates.

    The batch id becomes the last partition column (``load_batch``) and the
    write replaces only the partitions this batch produces.
    """
    out = df.withColumn("load_batch", F.lit(batch_id).cast("bigint"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "load_batch").format(fmt).save(path))


def source_glob(root: str, table: str) -> str:
    """Path pattern for the files of ``table`` in a folder of landed tables."""
    return f"{root.rstrip('/')}/{table}*.parquet"
