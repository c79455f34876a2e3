"""Order-dependent building blocks that stay parallel when one key is huge.

A window function partitioned only by a key puts every row of that key in
one task, and an unpartitioned one puts the whole table there.  The
operators here use a two-level plan instead:

1. rows are cut into *chunks* by a column that never decreases along the
   order (a time bucket, an offset range), and the window runs per
   ``(keys, chunk)``;
2. one small summary row per ``(keys, chunk)`` carries what a later chunk
   needs (a count, a maximum, the first matching row), a second window runs
   over those summaries per key, and the result is joined back.

Level-2 windows see one row per non-empty chunk, so their size is bounded by
the time span divided by the chunk width, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _join_back(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join per-chunk ``summary`` onto ``rows`` by keys and chunk.

    Null keys match each other.  Keys that cannot be null are compared plainly, which lets
    Spark join the rows where the window has put them instead of shuffling them again.
    """
    renamed = summary
    cond = []
    tmp = []
    for i, k in enumerate(keys):
        alias = f"_jk{i}"
        renamed = renamed.withColumnRenamed(k, alias)
        cond.append(rows[k].eqNullSafe(renamed[alias]) if rows.schema[k].nullable else rows[k] == renamed[alias])
        tmp.append(alias)
    renamed = renamed.withColumnRenamed(CHUNK, "_jchunk")
    cond.append(rows[CHUNK] == renamed["_jchunk"])
    return rows.join(renamed, cond, "left").drop(*tmp, "_jchunk")


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
              name: str = "pos") -> DataFrame:
    """Add ``name``: the 0-based position of each row among its key's rows in ``order``.

    ``order`` must be unique within a key and ``chunk`` must not decrease
    along it.  Equivalent to ``row_number() - 1`` over ``partitionBy(keys)``,
    without sending a whole key to one task.
    """
    keys = list(keys)
    d = df.withColumn(CHUNK, chunk)
    local = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    d = d.withColumn("_local", F.row_number().over(local) - 1)
    counts = d.groupBy(*keys, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select(*keys, CHUNK, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    out = _join_back(d, base, keys)
    return out.withColumn(name, (F.col("_base") + F.col("_local")).cast("bigint")) \
              .drop(CHUNK, "_local", "_base")


def never_null(df: DataFrame, key: str, filler: str | int) -> DataFrame:
    """Leave out rows with a null ``key``, and declare the column free of nulls."""
    return df.where(F.col(key).isNotNull()).withColumn(key, F.coalesce(key, F.lit(filler).cast(df.schema[key].dataType)))


@dataclass(frozen=True)
class Near:
    """A neighbour to look up: the nearest row after (``next``) or before (``prev``) each row for which ``where`` holds.

    The result is a struct of the order columns followed by ``fields``.
    ``inclusive`` lets a row be its own neighbour.
    """

    direction: str = "next"
    fields: Sequence[str] = ()
    where: Column | None = None
    inclusive: bool = False


def neighbors(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
              wanted: dict[str, Near]) -> DataFrame:
    """Add one struct per entry of ``wanted``, each row's neighbour within its key and in ``order``.

    The struct is null when no such row exists.  The distance to the neighbour
    is unbounded: rows with no match inside their chunk take the first match of
    the nearest later (or earlier) chunk that has one.  All neighbours share
    one shuffle of the rows.
    """
    keys = list(keys)
    d = df.withColumn(CHUNK, chunk)
    for name, near in wanted.items():
        if near.direction not in ("next", "prev"):
            raise ValueError("direction must be 'next' or 'prev'")
        cand = F.struct(*[F.col(c) for c in dict.fromkeys([*order, *near.fields])])
        d = d.withColumn(f"_cand_{name}", cand if near.where is None else F.when(near.where, cand))
    local, edges, carries = {}, [], []
    for name, near in wanted.items():
        # Looking forward is a running frame over the reversed order: a frame
        # that ends at unboundedFollowing would be re-evaluated for every row.
        forward = near.direction == "next"
        rows = [F.col(c).desc() if forward else F.col(c).asc() for c in order]
        frame = Window.partitionBy(*keys, CHUNK).orderBy(*rows) \
            .rowsBetween(Window.unboundedPreceding, 0 if near.inclusive else -1)
        local[f"_local_{name}"] = F.last(f"_cand_{name}", ignorenulls=True).over(frame)
        edges.append((F.min if forward else F.max)(f"_cand_{name}").alias(f"_edge_{name}"))
        beyond = Window.partitionBy(*keys).orderBy(F.col(CHUNK).desc() if forward else F.col(CHUNK).asc()) \
            .rowsBetween(Window.unboundedPreceding, -1)
        carries.append(F.last(f"_edge_{name}", ignorenulls=True).over(beyond).alias(f"_carry_{name}"))
    summary = d.groupBy(*keys, CHUNK).agg(*edges).select(*keys, CHUNK, *carries)
    out = _join_back(d.withColumns(local), summary, keys)
    out = out.withColumns({name: F.coalesce(f"_local_{name}", f"_carry_{name}") for name in wanted})
    return out.drop(CHUNK, *[f"_{part}_{name}" for name in wanted for part in ("cand", "local", "carry")])


def neighbor(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
             fields: Sequence[str] = (), where: Column | None = None, direction: str = "next",
             inclusive: bool = False, name: str = "neighbor") -> DataFrame:
    """Add struct ``name``: one neighbour of each row, as ``neighbors`` finds it."""
    return neighbors(df, keys, order, chunk, {name: Near(direction, fields, where, inclusive)})


def prior_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
              value: str, name: str = "prior_max") -> DataFrame:
    """Add ``name``: the largest ``value`` among rows strictly before each row (null if none)."""
    keys = list(keys)
    d = df.withColumn(CHUNK, chunk)
    frame = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.max(value).over(frame))
    summary = d.groupBy(*keys, CHUNK).agg(F.max(value).alias("_cmax"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, CHUNK, F.max("_cmax").over(before).alias("_carry"))
    out = _join_back(d, carry, keys)
    return out.withColumn(name, F.greatest("_local", "_carry")).drop(CHUNK, "_local", "_carry")


def consecutive_runs(slots: DataFrame, keys: Sequence[str], slot: str, chunk_slots: int = 8640,
                     name: str = "streak", chunk: str | None = None) -> DataFrame:
    """Add ``run_start`` and ``name`` to distinct integer ``slots`` per key.

    A run is a maximal stretch of consecutive slot numbers of one key; the
    streak of a slot is its 1-based place in its run.  This is the classic
    gaps-and-islands problem, planned per ``(key, slot // chunk_slots)``
    with a small per-chunk stitch, so a key with very many slots is spread
    over many tasks.  ``chunk`` names a column that holds ``slot // chunk_slots``
    already; slots that are partitioned by it are not shuffled again.
    """
    keys = list(keys)
    s = F.col(slot)
    d = slots.withColumn(CHUNK, F.col(chunk) if chunk else F.floor(s / F.lit(chunk_slots)))
    w = Window.partitionBy(*keys, CHUNK).orderBy(slot)
    d = d.withColumn("_prev", F.lag(slot).over(w))
    d = d.withColumn("_start", F.when(F.col("_prev").isNotNull() & (F.col("_prev") != s - 1), s))
    d = d.withColumn("_run_local", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    summary = d.groupBy(*keys, CHUNK).agg(F.min(slot).alias("_first"), F.max(slot).alias("_last"),
                                          F.max("_start").alias("_lmax"))
    wk = Window.partitionBy(*keys).orderBy(CHUNK)
    prev_last = F.lag("_last").over(wk)
    summary = summary.withColumn(
        "_first_start",
        F.when(prev_last.isNull() | (prev_last != F.col("_first") - 1), F.col("_first")))
    summary = summary.withColumn(
        "_carry", F.max(F.coalesce("_lmax", "_first_start")).over(wk.rowsBetween(Window.unboundedPreceding, -1)))
    summary = summary.select(*keys, CHUNK, "_first_start", "_carry")
    out = _join_back(d, summary, keys)
    run_start = F.coalesce("_run_local", "_first_start", "_carry")
    return out.withColumn("run_start", run_start.cast("bigint")) \
              .withColumn(name, (s - F.col("run_start") + 1).cast("bigint")) \
              .drop(CHUNK, "_prev", "_start", "_run_local", "_first_start", "_carry")
