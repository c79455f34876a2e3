"""Count windows: per key, consecutive non-overlapping groups of ``n`` rows.

Rows are numbered per key in a caller-given order with ``positions`` (a
chunked row number, so a key holding a large share of the rows is still
spread over many tasks); group ``batch_no = position // n``.  Only the last
group of a key can be short: it is the key's pending state, never emitted
as a full group.  Each group holds at most ``n`` values, so collecting them
is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import positions
from eventide.operators.windows import exact_long_sum


def groups(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str], chunk: Column,
           n: int, extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """All groups, the unfinished last ones too: ``keys, batch_no, _size, _items`` and ``extra_aggs``."""
    p = positions(df, keys, order, chunk, "_pos")
    return p.groupBy(*keys, F.floor(F.col("_pos") / F.lit(n)).cast("bigint").alias("batch_no")).agg(
        F.count(F.lit(1)).alias("_size"),
        F.sort_array(F.collect_list(F.struct(F.col("_pos"), F.col(value).alias("v")))).alias("_items"),
        *extra_aggs,
    )


def count_window(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str], chunk: Column,
                 n: int = 10) -> DataFrame:
    """Full groups: ``keys, batch_no, values, total`` (exact 64-bit sum; overflow fails)."""
    g = groups(df, keys, value, order, chunk, n, [exact_long_sum(value, "group total").alias("total")])
    return g.where(F.col("_size") == n).select(
        *keys, "batch_no", F.transform("_items", lambda x: x["v"]).alias("values"), "total")


def count_window_pending(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str],
                         chunk: Column, n: int = 10) -> DataFrame:
    """Unfinished groups: ``keys, next_batch_no, pending`` for keys whose count is not a multiple of ``n``."""
    g = groups(df, keys, value, order, chunk, n)
    return g.where(F.col("_size") < n).select(
        *keys, F.col("batch_no").alias("next_batch_no"),
        F.transform("_items", lambda x: x["v"]).alias("pending"))


def count_window_bounds(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str],
                        chunk: Column, ident: Sequence[str], n: int) -> DataFrame:
    """Full groups with the ``ident`` columns of their first and last rows and the exact total."""
    p = positions(df, keys, order, chunk, "_pos")
    ids = F.struct(*[F.col(c) for c in ident])
    g = p.groupBy(*keys, F.floor(F.col("_pos") / F.lit(n)).cast("bigint").alias("batch_no")).agg(
        F.count(F.lit(1)).alias("_size"),
        F.min_by(ids, F.col("_pos")).alias("_first"),
        F.max_by(ids, F.col("_pos")).alias("_last"),
        exact_long_sum(value, "group total").alias("total"))
    cols = [F.col("_first").getField(c).alias(f"first_{c}") for c in ident] + \
           [F.col("_last").getField(c).alias(f"last_{c}") for c in ident]
    return g.where(F.col("_size") == n).select(*keys, "batch_no", *cols, "total")


def render_group(values: Column, total: Column) -> Column:
    """Text form of a group: ``'( v1 v2 ... vn,total)'``, each value preceded by a space."""
    body = F.aggregate(values, F.lit(""), lambda acc, x: F.concat(acc, F.lit(" "), x.cast("string")))
    return F.concat(F.lit("("), body, F.lit(","), total.cast("string"), F.lit(")"))
