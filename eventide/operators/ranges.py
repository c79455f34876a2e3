"""Counts and sums over a sliding stretch of time before each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def totals_before(df: DataFrame, keys: Sequence[str], ident: Sequence[str], ms: str, value: str, span_ms: int,
                  chunk_ms: int = HOUR_MS) -> DataFrame:
    """``keys, ident``, ``n`` and ``total``: the key's rows 1 to ``span_ms`` before each row, and the sum of ``value``.

    Rows are told apart by ``ident``; keys are not null.  Both ends of the range are looked up in running totals, which are kept per key and
    stretch of time and start from one total per earlier stretch.  A busy key is thus
    spread over many tasks, and the cost doesn't depend on the rows in a range.
    """
    keys, ident = list(keys), list(ident)
    t = F.col(ms).cast("bigint")
    ends = F.array(F.struct(t.alias("at"), F.lit(1).alias("sign")), F.struct((t - span_ms).alias("at"), F.lit(-1).alias("sign")))
    both = df.select(*keys, *ident, F.col(value).cast("bigint").alias("v"), F.inline(ends)) \
        .withColumn("part", F.floor(F.col("at") / chunk_ms))
    own = F.col("sign") == 1
    before = Window.partitionBy(*keys, "part").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = {"n": F.count_if(own), "total": F.sum(F.when(own, F.col("v")))}
    parts = both.groupBy(*keys, "part").agg(*(c.alias(k) for k, c in sums.items())).select(
        *keys, "part", *(F.sum(k).over(earlier).alias(f"{k}_earlier") for k in sums))
    running = both.withColumns({k: c.over(before) for k, c in sums.items()}).join(parts, [*keys, "part"])
    return running.groupBy(*keys, *ident).agg(*(
        F.sum(F.col("sign") * (F.coalesce(k, F.lit(0)) + F.coalesce(f"{k}_earlier", F.lit(0)))).alias(k) for k in sums))
