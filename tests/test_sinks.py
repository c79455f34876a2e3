"""Sinks write what readers get back: unquoted delimited text and tuple lines."""

import os

from pyspark.sql import functions as F

from eventide.plans import lines as L
from eventide.sinks.text import tuple_text, write_delimited, write_lines


def _read_text(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def test_delimited_is_unquoted(spark, scratch):
    df = spark.createDataFrame([("Nora", 2), ("New York", 1)], "line string, n long")
    out = os.path.join(scratch, "counts")
    write_delimited(df, out, sep=" ")
    assert _read_text(spark, out) == ["New York 1", "Nora 2"]


def test_delimited_refuses_existing_folder_unless_asked(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "line string, n long")
    out = os.path.join(scratch, "once")
    write_delimited(df, out)
    try:
        write_delimited(df, out)
        raised = False
    except Exception:
        raised = True
    assert raised
    write_delimited(df, out, mode="overwrite")
    assert _read_text(spark, out) == ["a 1"]


def test_tuple_lines(spark, scratch):
    df = spark.createDataFrame([("June", "Category5", "Bat", 22, 2)], "m string, c string, p string, t long, n long")
    out = os.path.join(scratch, "tuples")
    write_lines(df, out, tuple_text("m", "c", "p", "t", "n"))
    assert _read_text(spark, out) == ["(June,Category5,Bat,22,2)"]


def test_prefix_count_job_round_trip(spark, scratch):
    # Made-up lines for the test: leading space, lower case, accented N, empty line.
    rows = [(i, "f", v) for i, v in enumerate(["Nora", "Omar", "Nora", "nora", "New York", "", " Nora", "Ñora"])]
    root = os.path.join(scratch, "tables")
    spark.createDataFrame(rows, "line_id long, file_name string, value string") \
        .write.parquet(os.path.join(root, "text_lines.parquet"))
    got = sorted((r.line, r.n) for r in L.prefix_count_job(spark, root, os.path.join(scratch, "out")).collect())
    assert got == [("New York", 1), ("Nora", 2)]
    counts = sorted((r.line, r.n) for r in L.count_by_line(spark, root).where(F.col("n") > 0).collect())
    assert ("", 1) in counts and (" Nora", 1) in counts
