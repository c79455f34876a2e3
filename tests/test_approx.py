"""Approximate jobs stay within their stated error against exact answers."""

import math

from eventide.plans import activity as A
from eventide.plans import readings as R
from tests.conftest import data_dir


def test_distinct_users_estimate(spark):
    root = data_dir("sf0.01")
    approx = {r.start_ms: r.approx_users for r in A.approx_distinct_users_per_hour(spark, root).collect()}
    exact = {r.start_ms: (r.messages, r.users) for r in A.hourly_active_users(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for hour, (_, users) in exact.items():
        if users < 100:
            assert approx[hour] == users
        assert abs(approx[hour] - users) <= 0.05 * users


def test_heavy_users_bounds(spark):
    root = data_dir("sf0.01")
    counts = {r.userId: r.n for r in A.decode_activity(spark, root).groupBy("userId").count()
              .withColumnRenamed("count", "n").collect()}
    total = sum(counts.values())
    got = {r.userId: r.approx_messages for r in A.approx_heavy_users(spark, root).collect()}
    for user, n in counts.items():
        if n >= 0.01 * total:
            assert user in got
        if n < 0.005 * total:
            assert user not in got
    for user, est in got.items():
        assert abs(est - counts[user]) <= 0.001 * total


def test_reading_quantile_ranks(spark):
    root = data_dir("sf0.01")
    rows = R.readings(spark, root).select("event_ms", "reading").collect()
    hours: dict[int, list[int]] = {}
    for r in rows:
        hours.setdefault(r.event_ms - r.event_ms % 3_600_000, []).append(r.reading)
    for r in R.approx_reading_quantiles_per_hour(spark, root).collect():
        vals = sorted(hours[r.hour_start_ms])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - q * n) <= math.ceil(0.01 * n) for k in ranks)
