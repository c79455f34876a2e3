"""Secrets in documents: strong patterns, and weak ones that are linked by their complements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import cut
from eventide.llm.spans import mark, spans_if, unmarked

KEYWORDS = "(?i:password|passwd|secret|token|api_?key)"
ASSIGN = KEYWORDS + r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
# Runs that are long enough; the runs' starts are the only places where a match can start.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
# Parts of a credential that say little alone.
WEAK_SECRET = r"(?<![A-Za-z0-9/+])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])"
ENDPOINT = r"(?i:https?|postgres|mysql|mongodb|redis|amqp|s3)://[A-Za-z0-9._-]+(?::[0-9]+)?"
KINDS = ("assign", "access", "hex")
SCOPE = 400


def _tagged(column: str, order: int) -> Column:
    return F.transform(column, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"),
                                                  s["end"].alias("end"), F.lit(column).alias("kind"),
                                                  s["value"].alias("value")))


def credentials(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Per document: ``base`` and ``linked``, arrays of secrets with place, kind and value.

    ``base`` holds what one pattern is enough for: assignments to a secret's name with
    a value of 8 characters or more, access identifiers, and hexadecimal runs of 32 or
    more; leftmost first and without overlaps per kind, sorted by start, then kind.

    ``linked`` holds weak parts: a 40-character key is reported when an access
    identifier stands within ``scope`` characters, and an endpoint when a reported key
    or another secret does too.  Parts are joined by document and by intervals of ``scope``
    characters, where few parts have room, so no join lists a document's pairs.

    Starts and ends count code points, ends are exclusive.  Null and empty texts have
    nothing.  ``doc_id`` is taken as unique; rows that repeat it share their links.
    """
    body = F.col("text")
    raw = docs.select("doc_id", unmarked(F.col("text")).alias("text")).select(
        "doc_id",
        spans_if(body.rlike(KEYWORDS), mark(body, ASSIGN)).alias("assign"),
        spans_if(body.contains("AKIA"), mark(body, ACCESS)).alias("access"),
        spans_if(body.rlike("[0-9]|[a-f]{32}"), mark(body, HEX)).alias("hex"),
        spans_if(body.rlike("[A-Za-z0-9/+]{40}"), mark(body, WEAK_SECRET)).alias("key"),
        spans_if(body.contains("://"), mark(body, ENDPOINT)).alias("endpoint"))
    long_value = F.filter("assign", lambda s: F.char_length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 8)
    found = cut(raw.withColumn("assign", long_value).select(
        "doc_id", F.array_sort(F.concat(*(_tagged(k, i) for i, k in enumerate(KINDS)))).alias("base"),
        F.concat(_tagged("key", 3), _tagged("endpoint", 4)).alias("weak")))

    def in_cells(parts: DataFrame) -> DataFrame:
        return parts.withColumn("cell", F.floor(F.col("start") / scope))

    def complements(weak: DataFrame, others: DataFrame) -> DataFrame:
        """Weak parts with others nearby, and whether an identifier and a secret are among these."""
        near = F.sequence(F.floor(F.col("start") / scope) - 1, F.floor(F.col("start") / scope) + 1)
        s, w = others.alias("s"), weak.withColumn("near", F.explode(near)).alias("w")
        together = ((F.col("s.doc_id") == F.col("w.doc_id")) & (F.col("s.cell") == F.col("w.near"))
                    & (F.abs(F.col("s.start") - F.col("w.start")) <= scope)
                    & ((F.col("s.end") <= F.col("w.start")) | (F.col("w.end") <= F.col("s.start"))))
        return (w.join(s, together).groupBy(*(f"w.{c}" for c in weak.columns))
                .agg(F.max(F.col("s.kind") == "access").alias("id"), F.max(F.col("s.kind") != "access").alias("secret")))

    strong, weak = found.select("doc_id", F.inline("base")), found.select("doc_id", F.inline("weak"))
    keys = complements(weak.where("kind = 'key'"), in_cells(strong)).where("id").select(weak.columns)
    endpoints = (complements(weak.where("kind = 'endpoint'"), in_cells(strong.unionByName(keys)))
                 .where("id and secret").select(weak.columns))
    linked = keys.unionByName(endpoints).groupBy("doc_id").agg(F.sort_array(F.collect_list(
        F.struct("start", "order", "end", "kind", "value"))).alias("linked"))
    return (found.join(linked, "doc_id", "left")
            .select("doc_id", "base", F.coalesce("linked", F.slice("weak", 1, 0)).alias("linked")))
