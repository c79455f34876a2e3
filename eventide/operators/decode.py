"""Decoders that turn raw payloads into typed rows.

Each decoder is a projection over the raw table: it adds typed columns and a
``reason`` column that is null for good rows.  ``good`` and ``bad`` split on
it, so the same decoding drives the typed output and the quarantine table.
Nothing here collects or loops: decoding is a per-row expression fused with
the scan.

Topic records may be landed more than once; ``dedupe_records`` keeps one row
per ``(topic, partition, offset)``.  Decoders project to narrow columns
before de-duplicating, so the shuffle carries ids and typed values rather
than payload bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.parsing import field, strict_int, utf8_text
from eventide.functions.timefn import epoch_ms

RECORD_KEY = ["topic", "partition", "offset"]
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Milliseconds that a timestamp of microseconds can hold.
MAX_EVENT_MS = (2 ** 63 - 1) // 1000
_WS = " \t\n\r\f\u000b"
# A flat object that begins with userId; its other fields are short names with texts free of escapes or whole numbers.
PLAIN_ACTIVITY = (r'\A\{ ?"userId" ?: ?(0|-?[1-9][0-9]{0,17})'
                  r'(?:,"(?!userId")[A-Za-z0-9_]{1,40}":(?:"[^"\\\x00-\x1F]{0,80}"|0|[1-9][0-9]{0,17})){0,20} ?\}\z')


def dedupe_records(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per topic record; landed copies of a record are identical rows."""
    return df.dropDuplicates(key or RECORD_KEY)


def good(df: DataFrame) -> DataFrame:
    return df.where(F.col("reason").isNull())


def bad(df: DataFrame) -> DataFrame:
    return df.where(F.col("reason").isNotNull())


# --- activity messages: {"userId": <64-bit integer>} -------------------------------------

def activity_fields(value: Column) -> tuple[Column, Column]:
    """``(userId, reason)`` for a binary JSON activity payload.

    Good payloads are UTF-8 JSON objects whose exact-case ``userId`` holds a
    JSON integer in 64-bit range; extra fields are ignored.  Reasons:
    ``null``, ``empty``, ``not_json`` (not text, not JSON, or JSON that is
    not an object) and ``no_user_id`` (missing, null, quoted, fractional,
    out of range or wrongly cased).
    """
    text = utf8_text(value)
    user = _user_id(text)
    return user, _activity_reason(value, text, user)


def _lone_object(text: Column) -> Column:
    """True if ``text`` is in braces and is one JSON value, without text after it."""
    trimmed = F.trim(text, F.lit(_WS))
    # Inside brackets, text after the object breaks the array or makes it longer.
    return (trimmed.startswith("{") & trimmed.endswith("}")
            & F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False)))


def _user_id(text: Column) -> Column:
    """The ``userId`` of a good payload, else null.  Only unusual payloads need the JSON parser."""
    plain = F.regexp_extract(text, PLAIN_ACTIVITY, 1).try_cast("bigint")
    return F.coalesce(plain, F.when(_lone_object(text), F.from_json(text, "userId bigint", STRICT_JSON).getField("userId")))


def _activity_reason(value: Column, text: Column, user: Column) -> Column:
    is_object = _lone_object(text) & F.from_json(text, "map<string,string>", STRICT_JSON).isNotNull()
    # Conditions run in order, so good rows never pay for the object-key scan.
    return (F.when(value.isNull(), F.lit("null"))
            .when(F.length(value) == 0, F.lit("empty"))
            .when(user.isNotNull(), F.lit(None).cast("string"))
            .when(text.isNull() | ~is_object, F.lit("not_json"))
            .otherwise(F.lit("no_user_id")))


def decode_activity_records(topic: DataFrame) -> DataFrame:
    """Activity envelope rows with ``userId``, ``ts``, ``t_ms`` and ``reason`` added.

    The payload is parsed once per record: the parse sits in a one-row
    ``inline`` so that filters on its result stay above it instead of being
    pushed down and re-parsing the payload.
    """
    text = utf8_text(F.col("value"))
    parsed = topic.select(
        "topic", "partition", "offset", "value", F.col("timestamp").alias("ts"),
        F.inline(F.array(F.struct(text.alias("_text"), _user_id(text).alias("userId")))))
    reason = _activity_reason(F.col("value"), F.col("_text"), F.col("userId"))
    return parsed.select("topic", "partition", "offset", "value", "ts", "userId", reason.alias("reason")) \
                 .withColumn("t_ms", epoch_ms(F.col("ts")))


def activity_times(topic: DataFrame) -> DataFrame:
    """``userId, t_ms`` of every activity envelope row, with a null ``userId`` where the payload is bad.

    Much cheaper than ``decode_activity_records``: no reason is worked out, and without a
    filter on the result no payload is parsed twice.
    """
    return topic.select(_user_id(utf8_text(F.col("value"))).alias("userId"), epoch_ms(F.col("timestamp")).alias("t_ms"))


def activity_rows(topic: DataFrame, dedupe: bool = True) -> DataFrame:
    """Good activity rows ``partition, offset, userId, ts, t_ms``, one per record.

    With ``dedupe=False`` landed copies are kept, which is cheaper and exact
    for anything that only asks whether a user was active.
    """
    rows = good(decode_activity_records(topic)).select("topic", "partition", "offset", "userId", "ts", "t_ms")
    if dedupe:
        rows = dedupe_records(rows)
    return rows.drop("topic")


def activity_rejects(topic: DataFrame) -> DataFrame:
    """Rejected activity records with their raw bytes and reason, one per record."""
    rows = bad(decode_activity_records(topic)).select("topic", "partition", "offset", "value", "reason")
    return dedupe_records(rows).drop("topic")


# --- readings: "epoch_ms,value" -------------------------------------------------------------

def reading_fields(value: Column) -> tuple[Column, Column, Column]:
    """``(event_ms, reading, reason)`` for a binary ``epoch_ms,reading`` payload."""
    text = utf8_text(value)
    event_ms = strict_int(field(text, 1), 64)
    reading = strict_int(field(text, 2), 32)
    reason = (F.when(value.isNull(), F.lit("null"))
              .when(F.length(value) == 0, F.lit("empty"))
              .when(text.isNull(), F.lit("not_text"))
              .when(event_ms.isNull() | ~event_ms.between(-MAX_EVENT_MS, MAX_EVENT_MS), F.lit("bad_time"))
              .when(reading.isNull(), F.lit("bad_reading")))
    return event_ms, reading, reason


def decode_reading_records(topic: DataFrame) -> DataFrame:
    """Readings envelope rows with ``sensor, arrival, event_ms, event_time, reading, reason``."""
    event_ms, reading, reason = reading_fields(F.col("value"))
    return topic.select(
        "topic", "partition", "offset", "value",
        F.col("key").cast("string").alias("sensor"),
        F.col("timestamp").alias("arrival"),
        event_ms.alias("event_ms"),
        reading.alias("reading"),
        reason.alias("reason"),
    ).withColumn("event_time", F.when(F.col("event_ms").between(-MAX_EVENT_MS, MAX_EVENT_MS),
                                      F.timestamp_millis("event_ms")))


def reading_rows(topic: DataFrame, dedupe: bool = True) -> DataFrame:
    """Good readings ``partition, offset, sensor, arrival, event_ms, event_time, reading``."""
    rows = good(decode_reading_records(topic)).select(
        "topic", "partition", "offset", "sensor", "arrival", "event_ms", "event_time", "reading")
    if dedupe:
        rows = dedupe_records(rows)
    return rows.drop("topic")


# --- symbols: one bare string per message ---------------------------------------------------

def symbol_rows(topic: DataFrame) -> DataFrame:
    """One event per symbol record: ``partition, offset, device, symbol, ts, t_ms``.

    Device and symbol are the key and value as text, unchanged and nulls kept.
    """
    rows = topic.select("topic", "partition", "offset",
                        F.col("key").cast("string").alias("device"),
                        F.col("value").cast("string").alias("symbol"),
                        F.col("timestamp").alias("ts"))
    return dedupe_records(rows).drop("topic").withColumn("t_ms", epoch_ms(F.col("ts")))


# --- line feeds ------------------------------------------------------------------------------

def pair_fields(text: Column) -> tuple[Column, Column, Column]:
    """``(key, value, reason)`` for a ``key,value`` line of 64-bit integers; later fields ignored."""
    key = strict_int(field(text, 1), 64)
    value = strict_int(field(text, 2), 64)
    reason = (F.when(field(text, 2).isNull(), F.lit("too_few_fields"))
              .when(key.isNull(), F.lit("bad_key"))
              .when(value.isNull(), F.lit("bad_value")))
    return key, value, reason


def decode_pairs(lines: DataFrame) -> DataFrame:
    """Good ``key,value`` lines as ``line_id, key, value`` (plus ``arrived`` when present)."""
    key, value, reason = pair_fields(F.col("value"))
    extra = [c for c in ("file_name", "arrived") if c in lines.columns]
    return lines.select("line_id", *extra, key.alias("key"), value.alias("value"), reason.alias("reason")) \
                .where(F.col("reason").isNull()).drop("reason")


def profit_fields(text: Column) -> dict[str, Column]:
    """Fields of a ``date,month,category,product,profit`` line; the date is never read."""
    profit = strict_int(field(text, 5), 32)
    reason = (F.when(field(text, 5).isNull(), F.lit("too_few_fields"))
              .when(profit.isNull(), F.lit("bad_profit")))
    return {"month": field(text, 2), "category": field(text, 3), "product": field(text, 4),
            "profit": profit, "n": F.lit(1), "reason": reason}


def decode_profit_records(lines: DataFrame) -> DataFrame:
    """Profit lines with typed fields and ``reason`` (null for good lines)."""
    f = profit_fields(F.col("value"))
    return lines.select("line_id", "file_name", "arrived", "value",
                        *[c.alias(name) for name, c in f.items()])


def decode_profit(lines: DataFrame) -> DataFrame:
    """Good profit lines: ``line_id, arrived, month, category, product, profit, n``."""
    return good(decode_profit_records(lines)).select(
        "line_id", "arrived", "month", "category", "product", "profit", "n")


def decode_numbers(lines: DataFrame) -> DataFrame:
    """One 32-bit integer per good line: ``line_id, arrived, value``."""
    value = strict_int(F.col("value"), 32)
    return lines.select("line_id", "arrived", value.alias("value")).where(F.col("value").isNotNull())
