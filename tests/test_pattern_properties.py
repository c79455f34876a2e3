"""Pattern operators agree with a plain-Python model on random symbol sequences."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators import patterns as pt

BASE = 1_704_067_200_000  # 2024-01-01 UTC in epoch ms
ORDER = ["t_ms", "partition", "offset"]

events = st.lists(st.tuples(st.sampled_from(["d1", "d2"]), st.sampled_from(["a", "b", "x"]),
                            st.integers(min_value=0, max_value=6000)), min_size=1, max_size=40)


def _model(rows, within, scope):
    """Pairs and three-in-a-row matches per device, by direct scanning."""
    pairs, runs = set(), set()
    for dev in {r[0] for r in rows}:
        seq = [r for r in rows if r[0] == dev]
        nb = [None] * len(seq)
        nxt = None
        for i in range(len(seq) - 1, -1, -1):
            nb[i] = nxt
            if seq[i][2] == "b":
                nxt = i
        for i, r in enumerate(seq):
            if r[2] == "a" and nb[i] is not None and seq[nb[i]][1] - r[1] < within:
                pairs.add((dev, r[3], seq[nb[i]][3]))
        for i in range(len(seq)):
            cur, got = i, []
            for _ in range(3):
                if cur >= len(seq) or seq[cur][2] != "a" or nb[cur] is None:
                    break
                b = nb[cur]
                if scope == "pair" and seq[b][1] - seq[cur][1] >= within:
                    break
                got.append((cur, b))
                cur = b + 1
            if len(got) == 3 and (scope != "match" or seq[got[-1][1]][1] - seq[got[0][0]][1] < within):
                runs.add((dev, seq[got[0][0]][3], seq[got[-1][1]][3]))
    return pairs, runs


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=events, within=st.sampled_from([1500, 4000]), scope=st.sampled_from(["pair", "match"]))
def test_patterns_match_model(spark, raw, within, scope):
    t, rows = BASE, []
    for i, (dev, sym, gap) in enumerate(raw):
        t += gap
        rows.append((dev, t, sym, i))
    df = spark.createDataFrame([(d, t, s, 0, o) for d, t, s, o in rows],
                               "device string, t_ms long, symbol string, partition int, offset long")
    chunk = F.floor(F.col("t_ms") / F.lit(1000))
    first, then = F.col("symbol") == "a", F.col("symbol") == "b"
    p = pt.followed_by(df, ["device"], ORDER, "t_ms", first, then, within, chunk)
    got_pairs = {(r.device, r.a.offset, r.b.offset) for r in p.collect()}
    m = pt.repeated(df, ["device"], ORDER, "t_ms", first, then, 3, within, chunk, scope=scope)
    got_runs = {(r.device, r.pairs[0].a.offset, r.pairs[-1].b.offset) for r in m.collect()}
    exp_pairs, exp_runs = _model(rows, within, scope)
    assert got_pairs == exp_pairs
    assert got_runs == exp_runs
