"""Small hand-built inputs with known answers, including odd rows."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from eventide.operators import count_window as cw
from eventide.operators import decode as dec
from eventide.operators import patterns as pt
from eventide.operators.iterate import iterate_until
from eventide.operators.lateness import mark_late
from eventide.operators.ordered import neighbor, positions, prior_max
from eventide.operators.routing import by_label, parity_rules, route
from eventide.operators.streaks import latest_streaks, streaks
from eventide.operators.windows import tumbling_rollup, tumbling_sum

BASE = 1_704_067_200_000  # 2024-01-01 UTC in epoch ms


def test_streaks_and_latest(spark):
    rows = [(1, 1000), (1, 9999), (2, 5000), (1, 10000), (1, 25000), (2, 21000), (1, 41000), (1, 50000)]
    df = spark.createDataFrame([(u, BASE + t) for u, t in rows], "userId long, t_ms long")
    s = streaks(df, ["userId"], "t_ms", 10_000, chunk_slots=2)
    got = sorted((r.userId, r.start_ms - BASE, r.end_ms - BASE, r.streak) for r in s.collect())
    assert got == [(1, 0, 9999, 1), (1, 10000, 19999, 2), (1, 20000, 29999, 3), (1, 40000, 49999, 1),
                   (1, 50000, 59999, 2), (2, 0, 9999, 1), (2, 20000, 29999, 1)]
    latest = sorted((r.userId, r.end_ms - BASE, r.streak) for r in latest_streaks(s, ["userId"]).collect())
    assert latest == [(1, 59999, 2), (2, 29999, 1)]


@pytest.mark.parametrize("chunk_slots", [1, 3, 1000])
def test_streaks_chunking_matches_plain_window(spark, chunk_slots):
    import random
    rnd = random.Random(7)
    slots = sorted({(u, rnd.randrange(0, 60)) for u in range(4) for _ in range(40)})
    df = spark.createDataFrame([(u, s * 1000) for u, s in slots], "userId long, t_ms long")
    got = {(r.userId, r.start_ms): r.streak for r in streaks(df, ["userId"], "t_ms", 1000, chunk_slots).collect()}
    expected = {}
    for u, s in slots:
        prev = expected.get((u, (s - 1) * 1000))
        expected[(u, s * 1000)] = (prev or 0) + 1
    assert got == expected


def _symbols(spark, text, step_ms=1):
    rows = [(i, 0, i, "dev", ch, BASE + i * step_ms) for i, ch in enumerate(text)]
    return spark.createDataFrame(rows, "seq long, partition int, offset long, device string, symbol string, t_ms long")


ORDER = ["t_ms", "partition", "offset"]


def _pairs(spark, text, step_ms=1, within=10_000):
    ev = _symbols(spark, text, step_ms)
    p = pt.followed_by(ev, ["device"], ORDER, "t_ms", F.col("symbol") == "a", F.col("symbol") == "b",
                       within, F.floor(F.col("t_ms") / 3), carry=["seq"])
    return sorted((r.a.seq, r.b.seq) for r in p.collect())


def _thrice(spark, text, step_ms=1, within=10_000, scope="pair"):
    ev = _symbols(spark, text, step_ms)
    m = pt.repeated(ev, ["device"], ORDER, "t_ms", F.col("symbol") == "a", F.col("symbol") == "b", 3,
                    within, F.floor(F.col("t_ms") / 2), scope=scope, carry=["seq"])
    return sorted(tuple(x for p in r.pairs for x in (p.a.seq, p.b.seq)) for r in m.collect())


@pytest.mark.parametrize("text,pairs,thrice", [
    ("abab", [(0, 1), (2, 3)], []),
    ("ababab", [(0, 1), (2, 3), (4, 5)], [(0, 1, 2, 3, 4, 5)]),
    ("abababab", [(0, 1), (2, 3), (4, 5), (6, 7)], [(0, 1, 2, 3, 4, 5), (2, 3, 4, 5, 6, 7)]),
    ("axbabab", [(0, 2), (3, 4), (5, 6)], [(0, 2, 3, 4, 5, 6)]),
    ("abxabab", [(0, 1), (3, 4), (5, 6)], []),
    ("abbabab", [(0, 1), (3, 4), (5, 6)], []),
    ("aababab", [(0, 2), (1, 2), (3, 4), (5, 6)], [(0, 2, 3, 4, 5, 6), (1, 2, 3, 4, 5, 6)]),
    ("abaabab", [(0, 1), (2, 4), (3, 4), (5, 6)], [(0, 1, 2, 4, 5, 6)]),
])
def test_pattern_cases(spark, text, pairs, thrice):
    assert _pairs(spark, text) == pairs
    assert _thrice(spark, text) == thrice


def test_pattern_bounds_and_scope(spark):
    assert _pairs(spark, "ab", step_ms=9999) == [(0, 1)]
    assert _pairs(spark, "ab", step_ms=10_000) == []
    assert _thrice(spark, "ababab", step_ms=4000, scope="pair") == [(0, 1, 2, 3, 4, 5)]
    assert _thrice(spark, "ababab", step_ms=4000, scope="match") == []
    assert _thrice(spark, "ababab", step_ms=400_000, within=None) == [(0, 1, 2, 3, 4, 5)]


def test_pattern_null_symbol_matches_nothing(spark):
    rows = [(0, 0, 0, "d", "a", BASE), (1, 0, 1, "d", None, BASE + 1), (2, 0, 2, "d", "b", BASE + 2)]
    ev = spark.createDataFrame(rows, "seq long, partition int, offset long, device string, symbol string, t_ms long")
    p = pt.followed_by(ev, ["device"], ORDER, "t_ms", F.col("symbol") == "a", F.col("symbol") == "b",
                       10_000, F.lit(0), carry=["seq"])
    assert [(r.a.seq, r.b.seq) for r in p.collect()] == [(0, 2)]


def test_count_window_groups_and_pending(spark):
    rows = [(1, v, v) for v in range(1, 24)] + [(2, v, 100 + v) for v in range(9)]
    df = spark.createDataFrame(rows, "key long, value long, line_id long")
    chunk = F.floor(F.col("line_id") / 5)
    full = cw.count_window(df, ["key"], "value", ["line_id"], chunk, 10)
    got = sorted((r.key, r.batch_no, list(r.values), r.total) for r in full.collect())
    assert got == [(1, 0, list(range(1, 11)), 55), (1, 1, list(range(11, 21)), 155)]
    text = sorted(r.t for r in full.select(cw.render_group(F.col("values"), F.col("total")).alias("t")).collect())
    assert text == ["( 1 2 3 4 5 6 7 8 9 10,55)", "( 11 12 13 14 15 16 17 18 19 20,155)"]
    pending = sorted((r.key, r.next_batch_no, list(r.pending))
                     for r in cw.count_window_pending(df, ["key"], "value", ["line_id"], chunk, 10).collect())
    assert pending == [(1, 2, [21, 22, 23]), (2, 0, list(range(9)))]


def test_count_window_overflow_fails(spark):
    big = 2 ** 62
    df = spark.createDataFrame([(1, big, i) for i in range(10)], "key long, value long, line_id long")
    with pytest.raises(Exception, match="64-bit"):
        cw.count_window(df, ["key"], "value", ["line_id"], F.lit(0), 10).collect()


def test_window_sum_and_lateness(spark):
    rows = [(1000, 1), (4999, 2), (5000, 4), (7000, 8), (3000, 100), (6000, 16), (12000, 32)]
    df = spark.createDataFrame([(i, BASE + t, v) for i, (t, v) in enumerate(rows)], "arrival long, event_ms long, v int")
    sums = sorted((r.start_ms - BASE, r.total) for r in tumbling_sum(df, [], "event_ms", "v", 5000).collect())
    assert sums == [(0, 103), (5000, 28), (10000, 32)]
    marked = mark_late(df, ["arrival"], "event_ms", 5000, 0, F.floor(F.col("arrival") / 2))
    late = sorted(r.event_ms - BASE for r in marked.where("late").collect())
    assert late == [3000]


def test_rollup_first_row_wins(spark):
    rows = [(100, 1, "June", "Category5", "Bat", 12), (900, 2, "June", "Category4", "Perfume", 10),
            (1500, 3, "July", "Category1", "Lamp", -4), (2000, 4, "June", "Category2", "Desk", 7)]
    df = spark.createDataFrame([(BASE + t, i, m, c, p, v) for t, i, m, c, p, v in rows],
                               "t_ms long, line_id long, month string, category string, product string, profit int")
    out = tumbling_rollup(df, ["month"], "t_ms", "profit", 2000, ["category", "product"], ["line_id"])
    got = sorted((r.month, r.start_ms - BASE, r.category, r.product, r.total, r.n, r.average) for r in out.collect())
    assert got == [("July", 0, "Category1", "Lamp", -4, 1, -4.0), ("June", 0, "Category5", "Bat", 22, 2, 11.0),
                   ("June", 2000, "Category2", "Desk", 7, 1, 7.0)]


def test_routing_parity(spark):
    df = spark.createDataFrame([(v,) for v in (454, 565, 0, -3, -4)], "value int")
    got = sorted((r.label, r.value) for r in by_label(route(df, parity_rules())).collect())
    assert got == [("even", -4), ("even", 0), ("even", 454), ("odd", -3), ("odd", 565)]


def test_iterate_until(spark):
    df = spark.createDataFrame([(v,) for v in list(range(6)) + [10]], "value long")
    out = iterate_until(df, "value", lambda v: v + 1, lambda v: v == 10, round_steps=3)
    assert sorted((r.value, r.steps) for r in out.collect()) == [(10, s) for s in (0, 5, 6, 7, 8, 9, 10)]
    stuck = spark.createDataFrame([(11,)], "value long")
    with pytest.raises(Exception, match="unfinished"):
        iterate_until(stuck, "value", lambda v: v + 1, lambda v: v == 10, max_steps=20).collect()


def test_decoders_on_odd_payloads(spark):
    # Payloads made up for the test, covering each rejection reason.
    payloads = ['{"userId":1,"x":2}', '{ "userId" : 5 }', "{bad", "{}", '{"userId":"7"}', '{"userid":3}',
                '{"userId":1.5}', "[1]", "", None, '{"userId":99999999999999999999}', '{"userId":1} x']
    df = spark.createDataFrame([(i, p.encode() if p is not None else None) for i, p in enumerate(payloads)],
                               "offset long, value binary")
    user, reason = dec.activity_fields(F.col("value"))
    got = [(r.u, r.r) for r in df.orderBy("offset").select(user.alias("u"), reason.alias("r")).collect()]
    assert got == [(1, None), (5, None), (None, "not_json"), (None, "no_user_id"), (None, "no_user_id"),
                   (None, "no_user_id"), (None, "no_user_id"), (None, "not_json"), (None, "empty"),
                   (None, "null"), (None, "no_user_id"), (None, "not_json")]
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(
        ["1,2,extra", "1", "x,2", "", " 3 , -4 ", "key,value", "1,2.0", "1,99999999999999999999"])],
        "line_id long, value string")
    pairs = sorted((r.line_id, r.key, r.value) for r in dec.decode_pairs(lines).collect())
    assert pairs == [(0, 1, 2), (4, 3, -4)]
    nums = spark.createDataFrame([(i, datetime(2024, 1, 1, tzinfo=timezone.utc), v) for i, v in enumerate(
        ["-3", "+7", "007", "-0", "1.5", "2147483648", "1e3", "0x1F", "٣", " 12 ", ""])],
        "line_id long, arrived timestamp, value string")
    got_nums = sorted((r.line_id, r.value) for r in dec.decode_numbers(nums).collect())
    assert got_nums == [(0, -3), (1, 7), (2, 7), (3, 0), (9, 12)]


def test_ordered_helpers_against_python(spark):
    import random
    rnd = random.Random(3)
    rows = [(k, i, rnd.randrange(0, 1000), rnd.random() < 0.3) for k in ("x", "y", None) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, o long, v long, flag boolean")
    chunk = F.floor(F.col("o") / 7)
    pos = {(r.k, r.o): r.pos for r in positions(df, ["k"], ["o"], chunk).collect()}
    nxt = {(r.k, r.o): (r.nb.o if r.nb else None)
           for r in neighbor(df, ["k"], ["o"], chunk, where=F.col("flag"), name="nb").collect()}
    pm = {(r.k, r.o): r.pm for r in prior_max(df, ["k"], ["o"], chunk, "v", "pm").collect()}
    for k in ("x", "y", None):
        mine = sorted((o, v, f) for kk, o, v, f in rows if kk == k)
        for idx, (o, v, f) in enumerate(mine):
            assert pos[(k, o)] == idx
            later = [oo for oo, _, ff in mine[idx + 1:] if ff]
            assert nxt[(k, o)] == (later[0] if later else None)
            before = [vv for _, vv, _ in mine[:idx]]
            assert pm[(k, o)] == (max(before) if before else None)


def test_records_from_timestamp(spark):
    from eventide.plans.topics import records_from_timestamp
    from eventide.sources.tables import ENVELOPE_SCHEMA
    t0 = datetime(2024, 3, 11, tzinfo=timezone.utc)
    stamp = lambda s: datetime.fromtimestamp(t0.timestamp() + s, tz=timezone.utc)
    # partition 0 crosses the instant and has a later record stamped before it;
    # partition 1 ends before the instant; offset 3 of partition 0 was landed twice
    rows = [(0, 1, -5), (0, 2, 1), (0, 3, -2), (0, 3, -2), (0, 4, 7), (1, 1, -9), (1, 2, -1)]
    df = spark.createDataFrame([(None, b"v", "t", p, o, stamp(s), 0) for p, o, s in rows], ENVELOPE_SCHEMA)
    got = sorted((r.partition, r.offset) for r in records_from_timestamp(df, t0).collect())
    assert got == [(0, 2), (0, 3), (0, 4)]
