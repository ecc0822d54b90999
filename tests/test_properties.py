"""Property tests: operators equal brute force on random small inputs."""

from __future__ import annotations

import datetime
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ctrflow.operators.ewma import ewma_series
from ctrflow.operators.windows import window_sums

T0 = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(times=st.lists(st.integers(-300, 300), min_size=1, max_size=30),
       size=st.integers(1, 40), slide=st.integers(1, 40))
def test_window_sums_equal_enumeration(spark, times, size, slide):
    if slide > size:
        size, slide = slide, size
    base = int(T0.timestamp())
    rows = [(T0 + datetime.timedelta(seconds=t, microseconds=7), "a") for t in times]
    df = spark.createDataFrame(rows, "ts timestamp, ad_id string").withColumn("n", F.lit(1))
    got = {int(r.window_start.replace(tzinfo=datetime.timezone.utc).timestamp()): r.n
           for r in window_sums(df, "ts", size, slide, ["ad_id"], ["n"]).collect()}
    # Windows start at multiples of the slide since the epoch.
    expected = {}
    for t in times:
        at = base + t
        start = (at // slide) * slide
        while start > at - size:
            expected[start] = expected.get(start, 0) + 1
            start -= slide
    assert got == expected


@SETTINGS
@given(xs=st.lists(st.integers(0, 1), min_size=1, max_size=400),
       alpha=st.floats(0.05, 0.95))
def test_ewma_equals_loop(spark, xs, alpha):
    df = spark.createDataFrame([("k", n + 1, float(x)) for n, x in enumerate(xs)], "ad_id string, n long, x double")
    got = sorted(ewma_series(df, "ad_id", "n", "x", [alpha]).collect(), key=lambda r: r.n)
    c = i = 0.0
    for r, x in zip(got, xs):
        c = alpha * x + (1 - alpha) * c
        i = alpha * (1 - x) + (1 - alpha) * i
        assert math.isclose(r.click_ma, c, rel_tol=1e-9, abs_tol=1e-300)
        assert math.isclose(r.impression_ma, i, rel_tol=1e-9, abs_tol=1e-300)


@SETTINGS
@given(events=st.lists(st.tuples(st.sampled_from(["u1", "u2", "robot"]), st.integers(0, 4 * 3600)),
                       min_size=1, max_size=40),
       ttl=st.sampled_from([60, 600, 3600]))
def test_ttl_seen_rule_equals_loop(spark, events, ttl):
    from ctrflow.operators.matching import seen_within_flags

    rows = [("impressions", 0, k, T0, T0 + datetime.timedelta(seconds=t), user, "1", "impression")
            for k, (user, t) in enumerate(events)]
    schema = ("topic string, kafka_partition int, kafka_offset bigint, ts timestamp, "
              "logged_at timestamp, user_id string, ad_id string, kind string")
    df = spark.createDataFrame(rows, schema)
    got = {r.kafka_offset: r.seen for r in seen_within_flags(df, ttl).collect()}
    ordered = sorted(rows, key=lambda r: (r[4], r[0], r[1], r[2]))
    expected, last_at = {}, {}
    for r in ordered:
        prev = last_at.get(r[5])
        expected[r[2]] = prev is not None and prev >= r[4] - datetime.timedelta(seconds=ttl)
        last_at[r[5]] = r[4]
    assert got == expected


@SETTINGS
@given(imps=st.lists(st.one_of(st.none(), st.integers(0, 120)), min_size=0, max_size=15),
       clicks=st.lists(st.one_of(st.none(), st.integers(0, 120)), min_size=1, max_size=15),
       gap=st.sampled_from([1, 7, 20]))
def test_interval_rules_equal_brute_force(spark, imps, clicks, gap):
    from ctrflow.operators.matching import clicked_impressions, interval_clicks

    def at(t):
        return None if t is None else T0 + datetime.timedelta(seconds=t)

    rows = ([("impressions", 0, k, at(t), T0, "u", "1", "impression") for k, t in enumerate(imps)]
            + [("clicks", 0, k, at(t), T0, "u", "1", "click") for k, t in enumerate(clicks)])
    schema = ("topic string, kafka_partition int, kafka_offset bigint, ts timestamp, "
              "logged_at timestamp, user_id string, ad_id string, kind string")
    df = spark.createDataFrame(rows, schema)
    got_clicks = {r.kafka_offset: r.matched for r in interval_clicks(df, gap).collect()}
    want_clicks = {k: c is not None and any(i is not None and i <= c <= i + gap for i in imps)
                   for k, c in enumerate(clicks)}
    assert got_clicks == want_clicks
    got_imps = {r.kafka_offset: r.clicked for r in clicked_impressions(df, gap).collect()}
    want_imps = {k: i is not None and any(c is not None and i <= c <= i + gap for c in clicks)
                 for k, i in enumerate(imps)}
    assert got_imps == want_imps


@SETTINGS
@given(users=st.lists(st.sampled_from([f"user-{k}" for k in range(30)]), min_size=1, max_size=60),
       shards=st.sampled_from([None, 3]))
def test_bloom_flags_equal_sequential_filter_when_crowded(spark, users, shards):
    import hashlib

    from ctrflow.operators.matching import bloom_flags

    bits, hashes = 64, 3
    rows = [("clicks", 0, k, T0, T0 + datetime.timedelta(seconds=k // 3), u, "1", "click")
            for k, u in enumerate(users)]
    schema = ("topic string, kafka_partition int, kafka_offset bigint, ts timestamp, "
              "logged_at timestamp, user_id string, ad_id string, kind string")
    df = spark.createDataFrame(rows, schema)
    got = {r.kafka_offset: r.flagged for r in bloom_flags(df, bits, hashes, shards=shards).collect()}
    filters, expected = {}, {}
    for _, _, k, _, _, u, _, _ in sorted(rows, key=lambda r: (r[4], r[0], r[1], r[2])):
        d = hashlib.md5(u.encode("utf-8")).digest()
        h1, h2 = int.from_bytes(d[0:4], "big"), int.from_bytes(d[4:8], "big")
        pos = {(h1 + j * h2) % bits for j in range(hashes)}
        f = filters.setdefault(h1 % shards if shards else 0, set())
        expected[k] = pos <= f
        f |= pos
    assert got == expected
