"""Positions of regular-expression matches, with built-in Spark functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN, CLOSE = "\x01", "\x02"
CONTEXT = 40
STRETCH = 256  # even, so that every stretch starts outside a match
SPAN = "array<struct<start: int, end: int, value: string, before: string>>"


def unmarked(text: Column) -> Column:
    """The text with nulls as empty and the two marking characters replaced, at the same length."""
    return F.translate(F.coalesce(text, F.lit("")), OPEN + CLOSE, "\x03\x03")


def mark(text: Column, pattern: str) -> Column:
    """Put marks around every leftmost, non-overlapping match."""
    return F.regexp_replace(text, pattern, f"{OPEN}$0{CLOSE}")


def spans(marked: Column) -> Column:
    """The marked parts of a text: start and end in code points, value, and the text just before.

    Adding to an array copies it, so parts are gone through in stretches of ``STRETCH``
    with an array each.
    """
    parts = F.split(marked, f"[{OPEN}{CLOSE}]")

    def start(at: Column, gap: Column, found: Column) -> Column:
        return F.struct(at.alias("at"), gap.alias("gap"), F.lit(0).alias("i"), found.alias("found"))

    def step(done: Column, part: Column) -> Column:
        end = done["at"] + F.char_length(part)
        span = F.struct(done["at"].alias("start"), end.alias("end"), part.alias("value"), done["gap"].alias("before"))
        return F.struct(end.alias("at"), F.right(part, F.lit(CONTEXT)).alias("gap"), (done["i"] + 1).alias("i"),
                        F.when(done["i"] % 2 == 1, F.concat(done["found"], F.array(span)))
                        .otherwise(done["found"]).alias("found"))

    def stretch(done: Column, first: Column) -> Column:
        own = F.aggregate(F.slice(parts, first, STRETCH), start(done["at"], done["gap"], F.array().cast(SPAN)), step)
        return F.transform(F.array(own), lambda x: start(x["at"], x["gap"], F.concat(done["found"], F.array(x["found"]))))[0]

    return F.flatten(F.aggregate(F.sequence(F.lit(1), F.size(parts), F.lit(STRETCH)),
                                 start(F.lit(0), F.lit(""), F.array().cast(f"array<{SPAN}>")), stretch, lambda done: done["found"]))


def spans_if(condition: Column, marked: Column) -> Column:
    """``spans`` where a cheap condition says that there can be any, else an empty array."""
    return F.when(condition, spans(marked)).otherwise(F.array().cast(SPAN))

