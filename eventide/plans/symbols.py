"""Jobs over the symbol topic: ordered events and 'a then b' patterns.

Each record is one event; its symbol is the payload text compared exactly.
Events are ordered by ``(timestamp, partition, offset)``, per device or over
the whole topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import decode as dec
from eventide.operators import patterns as pt
from eventide.operators.ordered import never_null, positions
from eventide.sources import read_topic

TOPIC = "symbol_topic"
ORDER = ["ts", "partition", "offset"]
WITHIN_MS = 10_000
TIMES = 3
HOUR_MS = 3_600_000
# Chunk width for ordered scans: one pattern bound, so a pair spans at most two chunks.
CHUNK_MS = WITHIN_MS
# Chunk width for numbering the whole topic.
SEQ_CHUNK_MS = 60_000


def _events(spark: SparkSession, root: str) -> DataFrame:
    return dec.symbol_rows(read_topic(spark, root, TOPIC))


def _device_events(spark: SparkSession, root: str) -> DataFrame:
    return never_null(_events(spark, root), "device", "")


def _chunk(width: int = CHUNK_MS):
    return F.floor(F.col("t_ms") / F.lit(width))


def _is(symbol: str):
    return F.col("symbol") == F.lit(symbol)


def decode_symbols(spark: SparkSession, root: str) -> DataFrame:
    """One row per record with a gap-free global sequence number in event order."""
    ev = _events(spark, root)
    return positions(ev, [], ORDER, _chunk(SEQ_CHUNK_MS), "seq") \
        .select("partition", "offset", "device", "symbol", "ts", "seq")


def count_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Events per device and symbol; null device and null symbol are groups of their own."""
    return _events(spark, root).groupBy("device", "symbol").agg(F.count(F.lit(1)).alias("n"))


def _pair_columns(keys, p: DataFrame, with_map: bool) -> DataFrame:
    cols = [*keys,
            F.col("a.partition").alias("start_partition"), F.col("a.offset").alias("start_offset"),
            F.col("b.partition").alias("end_partition"), F.col("b.offset").alias("end_offset"),
            F.col("a.t_ms").alias("start_ms"), F.col("b.t_ms").alias("end_ms")]
    if with_map:
        cols.append(pt.match_map(F.array(F.col("a.symbol")), F.array(F.col("b.symbol"))).alias("match"))
    return p.select(*cols)


def _chain_columns(keys, m: DataFrame) -> DataFrame:
    first, last = F.element_at("pairs", 1), F.element_at("pairs", -1)
    return m.select(
        *keys,
        first["a"]["partition"].alias("start_partition"), first["a"]["offset"].alias("start_offset"),
        last["b"]["partition"].alias("end_partition"), last["b"]["offset"].alias("end_offset"),
        first["a"]["t_ms"].alias("start_ms"), last["b"]["t_ms"].alias("end_ms"),
        pt.match_map(F.transform("pairs", lambda x: x["a"]["symbol"]),
                     F.transform("pairs", lambda x: x["b"]["symbol"])).alias("match"))


def followed_by_pairs(ev: DataFrame, keys, within_ms: int | None = WITHIN_MS) -> DataFrame:
    return pt.followed_by(ev, keys, ORDER, "t_ms", _is("a"), _is("b"), within_ms, _chunk(),
                          carry=["partition", "offset", "symbol"])


def repeated_pairs(ev: DataFrame, keys, within_ms: int | None, scope: str = "pair",
                   times: int = TIMES) -> DataFrame:
    return pt.repeated(ev, keys, ORDER, "t_ms", _is("a"), _is("b"), times, within_ms, _chunk(),
                       scope=scope, carry=["partition", "offset", "symbol"])


def followed_by_unkeyed(spark: SparkSession, root: str) -> DataFrame:
    """Every 'a' with the next 'b' anywhere in the topic, within 10 seconds."""
    p = followed_by_pairs(_events(spark, root), [])
    return _pair_columns([], p, with_map=False)


def device_pairs(ev: DataFrame) -> DataFrame:
    """Every 'a' with its device's next 'b' within 10 seconds, as a match map; null devices are left out."""
    p = followed_by_pairs(never_null(ev, "device", ""), ["device"])
    return _pair_columns(["device"], p, with_map=True)


def followed_by_per_device(spark: SparkSession, root: str) -> DataFrame:
    """Per device, every 'a' with that device's next 'b' within 10 seconds, as a match map."""
    return device_pairs(_events(spark, root))


def repeated_pairs_per_device(spark: SparkSession, root: str) -> DataFrame:
    """Per device, 'a then b' three times in a row, each pair within 10 seconds."""
    return _chain_columns(["device"], repeated_pairs(_device_events(spark, root), ["device"], WITHIN_MS))


def repeated_pairs_match_scope(spark: SparkSession, root: str) -> DataFrame:
    """Per device, 'a then b' three times in a row, the whole match within 10 seconds."""
    m = repeated_pairs(_device_events(spark, root), ["device"], WITHIN_MS, scope="match")
    return _chain_columns(["device"], m)


def repeated_pairs_unbounded(spark: SparkSession, root: str) -> DataFrame:
    """Per device, 'a then b' three times in a row with no time bound."""
    return _chain_columns(["device"], repeated_pairs(_device_events(spark, root), ["device"], None))


def timed_out_starts(spark: SparkSession, root: str) -> DataFrame:
    """Per device, the 'a' events with no 'b' within 10 seconds and when the next 'b' came."""
    p = pt.timed_out(_device_events(spark, root), ["device"], ORDER, "t_ms", _is("a"), _is("b"),
                     WITHIN_MS, _chunk(), carry=["partition", "offset"])
    return p.select("device", F.col("a.partition").alias("partition"), F.col("a.offset").alias("offset"),
                    F.col("a.t_ms").alias("start_ms"), F.col("b.t_ms").alias("next_b_ms"))


def match_rows(ev: DataFrame, keys=()) -> DataFrame:
    """'pair' and 'thrice' matches of ``ev``, per key or over all events, as one output tagged with ``pattern``."""
    pairs = followed_by_pairs(ev, keys)
    runs = pt.chain(pairs, keys, ORDER, "t_ms", TIMES, WITHIN_MS)
    return pt.tag_matches({"pair": _pair_columns(keys, pairs, with_map=True), "thrice": _chain_columns(keys, runs)})


def symbol_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Unkeyed 'pair' and 'thrice' matches over the whole topic, one output."""
    return match_rows(_events(spark, root))


def pattern_counts_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Matches starting in each UTC hour per pattern, with their mean span."""
    m = symbol_patterns(spark, root)
    hour = (F.col("start_ms") - F.pmod("start_ms", F.lit(HOUR_MS))).alias("hour_start_ms")
    return m.groupBy("pattern", hour).agg(F.count(F.lit(1)).alias("matches"),
                                          F.avg(F.col("end_ms") - F.col("start_ms")).alias("mean_span_ms"))


# --- Reference SQL (DuckDB, tables as views under their own names) -----------------------------

SYMBOL_EVENTS_SQL = """
SELECT DISTINCT partition, "offset", decode(key) AS device, decode(value) AS symbol, timestamp AS ts,
       epoch_us(timestamp) // 1000 AS t_ms
FROM symbol_topic
"""

DECODE_SYMBOLS_SQL = f"""
SELECT partition, "offset", device, symbol, ts, row_number() OVER (ORDER BY ts, partition, "offset") - 1 AS seq
FROM ({SYMBOL_EVENTS_SQL})
"""

COUNT_BY_SYMBOL_SQL = f"SELECT device, symbol, count(*) AS n FROM ({SYMBOL_EVENTS_SQL}) GROUP BY ALL"


def _numbered(keyed: bool) -> str:
    part = "PARTITION BY device" if keyed else ""
    where = "WHERE device IS NOT NULL" if keyed else ""
    return f"""
SELECT *, row_number() OVER ({part} ORDER BY ts, partition, "offset") AS rn,
       min(CASE WHEN symbol = 'b' THEN rn0 END) OVER ({part} ORDER BY ts, partition, "offset"
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_b_rn
FROM (SELECT *, row_number() OVER ({part} ORDER BY ts, partition, "offset") AS rn0
      FROM ({SYMBOL_EVENTS_SQL}) {where})
"""


def _pairs_sql(keyed: bool, bound: str) -> str:
    dev = "a.device," if keyed else ""
    on_dev = "AND b.device = a.device" if keyed else ""
    return f"""
WITH e AS ({_numbered(keyed)})
SELECT {dev} a.rn AS arn, b.rn AS brn, a.partition AS start_partition, a."offset" AS start_offset,
       b.partition AS end_partition, b."offset" AS end_offset, a.t_ms AS start_ms, b.t_ms AS end_ms,
       a.symbol AS a_symbol, b.symbol AS b_symbol
FROM e AS a JOIN e AS b ON b.rn = a.next_b_rn {on_dev}
WHERE a.symbol = 'a' {bound}
"""


FOLLOWED_BY_UNKEYED_SQL = f"""
SELECT start_partition, start_offset, end_partition, end_offset, start_ms, end_ms
FROM ({_pairs_sql(False, "AND b.t_ms - a.t_ms < 10000")})
"""

FOLLOWED_BY_PER_DEVICE_SQL = f"""
SELECT device, start_partition, start_offset, end_partition, end_offset, start_ms, end_ms,
       MAP {{'start': [a_symbol], 'end': [b_symbol]}} AS match
FROM ({_pairs_sql(True, "AND b.t_ms - a.t_ms < 10000")})
"""


def _thrice_sql(keyed: bool, pair_bound: str, match_bound: str) -> str:
    dev = "p1.device," if keyed else ""
    same = "AND p2.device = p1.device" if keyed else ""
    same3 = "AND p3.device = p1.device" if keyed else ""
    return f"""
WITH p AS ({_pairs_sql(keyed, pair_bound)})
SELECT {dev} p1.start_partition, p1.start_offset, p3.end_partition, p3.end_offset, p1.start_ms, p3.end_ms,
       MAP {{'start': [p1.a_symbol, p2.a_symbol, p3.a_symbol], 'end': [p1.b_symbol, p2.b_symbol, p3.b_symbol]}} AS match
FROM p AS p1 JOIN p AS p2 ON p2.arn = p1.brn + 1 {same} JOIN p AS p3 ON p3.arn = p2.brn + 1 {same3}
WHERE TRUE {match_bound}
"""


REPEATED_PAIRS_PER_DEVICE_SQL = _thrice_sql(True, "AND b.t_ms - a.t_ms < 10000", "")
REPEATED_PAIRS_MATCH_SCOPE_SQL = _thrice_sql(True, "", "AND p3.end_ms - p1.start_ms < 10000")
REPEATED_PAIRS_UNBOUNDED_SQL = _thrice_sql(True, "", "")

TIMED_OUT_STARTS_SQL = f"""
WITH e AS ({_numbered(True)})
SELECT a.device, a.partition, a."offset", a.t_ms AS start_ms, b.t_ms AS next_b_ms
FROM e AS a LEFT JOIN e AS b ON b.rn = a.next_b_rn AND b.device = a.device
WHERE a.symbol = 'a' AND (b.t_ms IS NULL OR b.t_ms - a.t_ms >= 10000)
"""

SYMBOL_PATTERNS_SQL = f"""
SELECT 'pair' AS pattern, start_partition, start_offset, end_partition, end_offset, start_ms, end_ms,
       MAP {{'start': [a_symbol], 'end': [b_symbol]}} AS match
FROM ({_pairs_sql(False, "AND b.t_ms - a.t_ms < 10000")})
UNION ALL
SELECT 'thrice' AS pattern, * FROM ({_thrice_sql(False, "AND b.t_ms - a.t_ms < 10000", "")})
"""

SYMBOL_PATTERNS_KEYED_SQL = f"""
SELECT 'pair' AS pattern, * FROM ({FOLLOWED_BY_PER_DEVICE_SQL})
UNION ALL
SELECT 'thrice' AS pattern, * FROM ({REPEATED_PAIRS_PER_DEVICE_SQL})
"""

PATTERN_COUNTS_PER_HOUR_SQL = f"""
SELECT pattern, start_ms // 3600000 * 3600000 AS hour_start_ms, count(*) AS matches,
       avg(end_ms - start_ms) AS mean_span_ms
FROM ({SYMBOL_PATTERNS_SQL}) GROUP BY ALL
"""

FOLLOWED_BY_STREAM_PER_DEVICE_SQL = f"""
SELECT device, start_partition, start_offset, end_partition, end_offset, start_ms, end_ms
FROM ({_pairs_sql(True, "AND b.t_ms - a.t_ms < 10000")})
"""
