"""Text sinks.

Rows are rendered to a single string column and written with Spark's text
writer, which produces one file per task and never funnels output through
one writer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tuple_text(*cols: str | Column) -> Column:
    """``(f0,f1,...)``: a tuple rendered as text, fields joined by commas."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *[p.cast("string") for p in parts]), F.lit(")"))


def write_lines(df: DataFrame, path: str, text: str | Column = "value", mode: str = "errorifexists",
                partition_by: Sequence[str] = ()) -> None:
    """Write one text line per row.

    The default refuses to write into an existing folder; pass
    ``mode="overwrite"`` to replace it.
    """
    col = F.col(text) if isinstance(text, str) else text
    out = df.select(col.alias("value"), *partition_by)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def write_delimited(df: DataFrame, path: str, sep: str = " ", line_sep: str = "\n",
                    quote: bool = False, mode: str = "errorifexists") -> None:
    """Write columns separated by ``sep``, unquoted by default.

    With ``quote=True`` Spark's CSV writer quotes fields that need it.  Pass
    ``mode="overwrite"`` to replace an existing output folder.
    """
    if quote:
        df.write.mode(mode).csv(path, sep=sep, lineSep=line_sep)
        return
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in df.columns])
    df.select(line.alias("value")).write.mode(mode).option("lineSep", line_sep).text(path)
