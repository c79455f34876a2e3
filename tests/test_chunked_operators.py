"""Sessions, sliding totals and funnels against plain Python, with chunks much shorter than the data."""

import random

import pytest
from eventide.operators.ranges import totals_before
from eventide.operators.sessions import sessions


@pytest.fixture(scope="module")
def points():
    """Rows ``id, key, t, v`` of a busy key and a quiet one, with equal times, long pauses and times before 1970."""
    rnd = random.Random(3)
    rows, t = [], -500
    for i in range(400):
        t += rnd.choice([0, 1, 3, 9, 10, 11, 60])
        rows.append((i, "busy" if rnd.random() < 0.9 else "quiet", t, rnd.randint(-5, 50)))
    rnd.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def table(spark, points):
    return spark.createDataFrame(points, "id bigint, key string, t bigint, v int").repartition(4).cache()


@pytest.mark.parametrize("chunk", [7, 40, 10_000])
def test_sessions(table, points, chunk):
    expected = []
    for key in ("busy", "quiet"):
        last = None
        for t in sorted(p[2] for p in points if p[1] == key):
            if last is None or t - last >= 11:
                expected.append([key, t, t, 0])
            expected[-1][2:] = t, expected[-1][3] + 1
            last = t
    got = sessions(table, ["key"], "t", 11, chunk).select("key", "start_ms", "end_ms", "n").collect()
    assert sorted(map(list, got)) == sorted(expected)


@pytest.mark.parametrize("chunk", [7, 40, 10_000])
def test_totals_before(table, points, chunk):
    expected = {}
    for i, key, t, _ in points:
        base = [v for _, k, u, v in points if k == key and t - 100 <= u < t]
        expected[i] = len(base), sum(base)
    got = totals_before(table, ["key"], ["id"], "t", "v", 100, chunk).collect()
    assert {r.id: (r.n, r.total) for r in got} == expected
