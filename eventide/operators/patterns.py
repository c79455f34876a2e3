"""Event-sequence patterns: "a followed by b" and that pair repeated.

Semantics (skip-till-next-match for the pair, strict contiguity between
repetitions):

* a *pair* is an event meeting ``first`` together with the first later event
  (in ``order``, within its key) meeting ``then``; events in between are
  skipped and several ``first`` events may share one ``then`` event;
* a *repetition* of ``times`` pairs requires each next pair's ``first`` event
  to be the key's event right after the previous pair's ``then`` event;
* ``within`` bounds each pair (``scope="pair"``), the whole match
  (``scope="match"``), or nothing (``within=None``).  Bounds are strict:
  ``end_ms - start_ms < within``.

Plan: the next ``then`` event and the event right before are found in one pass
of ``neighbors`` (chunked running frames, so neither a hot key nor an unkeyed
stream lands in one task), and pairs are rows.  A pair continues another when
the event before its start is the other's end, so repetitions meet by the identity
of that event, which spreads evenly whatever the key distribution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ordered import Near, neighbors


def _flag(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def pairs(events: DataFrame, keys: Sequence[str], order: Sequence[str], ms: str, first: Column,
          then: Column, chunk: Column, carry: Sequence[str] = ()) -> DataFrame:
    """One row per ``first`` event: ``keys, a, b, before`` where ``b`` is its next ``then`` event or null.

    ``a`` and ``b`` are structs of the ``order`` columns, ``ms`` and ``carry``.
    ``before`` identifies the event right before ``a`` if that is a ``then`` event.
    """
    keys = list(keys)
    fields = list(dict.fromkeys([ms, *carry]))
    cols = list(dict.fromkeys([*order, *fields]))
    e = events.withColumn("_is_a", _flag(first)).withColumn("_is_b", _flag(then))
    near = neighbors(e, keys, order, chunk, {"b": Near("next", fields, F.col("_is_b")),
                                             "before": Near("prev", ["_is_b"])})
    return near.where("_is_a").select(*keys, F.struct(*[F.col(c) for c in cols]).alias("a"), "b",
                                      F.when(F.col("before._is_b"), F.col("before")).alias("before"))


def followed_by(events: DataFrame, keys: Sequence[str], order: Sequence[str], ms: str, first: Column,
                then: Column, within_ms: int | None, chunk: Column, carry: Sequence[str] = ()) -> DataFrame:
    """Matched pairs ``keys, a, b, before`` with ``b.ms - a.ms < within_ms`` (any distance if None)."""
    p = pairs(events, keys, order, ms, first, then, chunk, carry).where(F.col("b").isNotNull())
    if within_ms is not None:
        p = p.where(F.col(f"b.{ms}") - F.col(f"a.{ms}") < F.lit(within_ms))
    return p


def timed_out(events: DataFrame, keys: Sequence[str], order: Sequence[str], ms: str, first: Column,
              then: Column, within_ms: int, chunk: Column, carry: Sequence[str] = ()) -> DataFrame:
    """``first`` events whose next ``then`` event is missing or ``within_ms`` or more later."""
    p = pairs(events, keys, order, ms, first, then, chunk, carry)
    late = F.col("b").isNull() | (F.col(f"b.{ms}") - F.col(f"a.{ms}") >= F.lit(within_ms))
    return p.where(late)


def chain(p: DataFrame, keys: Sequence[str], order: Sequence[str], ms: str, times: int,
          within_ms: int | None, scope: str = "pair") -> DataFrame:
    """Runs of ``times`` matched pairs ``p``, as ``followed_by`` returns them, with nothing between repetitions.

    Returns ``keys, pairs``.
    """
    keys = list(keys)

    def at(event: str, own: bool) -> Column:
        return F.struct(F.lit(own).alias("own"), F.struct(*(F.col(event).getField(c).alias(c) for c in order)).alias("event"))

    # Each pair goes to its end, where it waits, and to the event before its start, where it follows.
    runs = p.withColumn("pairs", F.array(F.struct("a", "b")))
    meeting = Window.partitionBy(*keys, "at.event")
    for _ in range(times - 1):
        both = runs.withColumn("at", F.explode(F.array(at("b", True), at("before", False))))
        following = F.first(F.when(~F.col("at.own"), F.col("pairs")), ignorenulls=True).over(meeting)
        runs = (both.where(F.col("at.own") | F.col("before").isNotNull()).withColumn("following", following)
                .where(F.col("at.own") & F.col("following").isNotNull())
                .withColumn("pairs", F.concat(F.array(F.struct("a", "b")), "following")).drop("at", "following"))
    out = runs.select(*keys, "pairs")
    if scope == "match" and within_ms is not None:
        span = F.element_at("pairs", -1)["b"][ms] - F.element_at("pairs", 1)["a"][ms]
        out = out.where(span < F.lit(within_ms))
    return out


def repeated(events: DataFrame, keys: Sequence[str], order: Sequence[str], ms: str, first: Column,
             then: Column, times: int, within_ms: int | None, chunk: Column, scope: str = "pair",
             carry: Sequence[str] = ()) -> DataFrame:
    """Runs of ``times`` pairs with nothing between repetitions.

    Returns ``keys, pairs`` where ``pairs`` is an array of ``times`` structs
    ``{a, b}`` in match order.
    """
    if scope not in ("pair", "match"):
        raise ValueError("scope must be 'pair' or 'match'")
    p = followed_by(events, keys, order, ms, first, then, within_ms, chunk, carry)
    return chain(p, keys, order, ms, times, within_ms, scope)


def match_map(start_values: Column, end_values: Column) -> Column:
    """A match as ``{'start': [...], 'end': [...]}``."""
    return F.create_map(F.lit("start"), start_values, F.lit("end"), end_values)


def tag_matches(named: dict[str, DataFrame]) -> DataFrame:
    """Several pattern outputs of the same shape as one, tagged with ``pattern``."""
    out = None
    for name, df in named.items():
        tagged = df.select(F.lit(name).alias("pattern"), *df.columns)
        out = tagged if out is None else out.unionByName(tagged)
    return out
