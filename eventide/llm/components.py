"""Connected components of a large graph, and cutting of lineage on shared storage."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``, or a temporary one on a local master without it."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder is None and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return folder or tempfile.mkdtemp(prefix="checkpoints-")


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` and keep it in the shared folder, which outlives executors."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges(a, b)`` is linked to, as ``node, component``.

    Alternates two steps until every node has one edge, to its smallest node: link a
    node's larger neighbours to its smallest one, then its smaller neighbours.  Every step sends a row per edge
    and takes minimums with partial aggregation, so a node with many neighbours does
    not gather them in one place.  Nodes without edges are not returned.
    """
    def star(pairs: DataFrame) -> DataFrame:
        """Each pair ``u, v`` with ``hub``, the smallest of ``u`` and its neighbours."""
        return pairs.join(pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("hub")), "u")

    edges = cut(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct())
    while not edges.join(edges.select(F.col("v").alias("u")), "u", "left_semi").isEmpty() \
            or not edges.groupBy("u").count().where("count > 1").isEmpty():
        both = edges.union(edges.select("v", "u"))
        large = star(both).where("v > u and v > hub").select(F.col("v").alias("u"), F.col("hub").alias("v"))
        small = star(large)
        edges = cut(small.select(F.inline(F.array(F.struct("u", F.col("hub").alias("v")),
                                                  F.struct(F.col("v").alias("u"), F.col("hub").alias("v")))))
                    .where("u > v").distinct())
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select("v", "v")).distinct())
