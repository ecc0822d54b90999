"""Rates that fade with time, and Bloom filters that take turns, against plain loops."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from ctrflow.operators.ewma import ewma_by_time, ewma_series
from ctrflow.operators.matching import rotating_bloom_flags
from ctrflow.plans import decayed
from ctrflow.plans.common import events
from ctrflow.session import work_path
from ctrflow.sources.topics import ARRIVAL_ORDER, IDENTITY

COLUMNS = [*IDENTITY, "ts", "logged_at", "user_id", "ad_id", "kind"]


def fading(rows, alpha):
    """(click_ma, impression_ma) after each (seconds, x) of one series."""
    clicks = impressions = last = 0.0
    for at, x in rows:
        keep = (1 - alpha) ** (at - last)
        clicks, impressions, last = alpha * x + keep * clicks, alpha * (1 - x) + keep * impressions, at
        yield clicks, impressions


def timed(spark, series):
    rows = [(ad, n, round(at * 1e6), float(x)) for ad, values in series.items() for n, (at, x) in enumerate(values, 1)]
    return spark.createDataFrame(rows, "ad_id string, n long, us long, x double").withColumn("ts", F.timestamp_micros("us"))


@pytest.mark.parametrize("alpha,block_rows", [(0.001, 7), (0.001, 100_000), (0.5, 3)])
def test_weights_fade_with_time_like_in_a_loop(spark, alpha, block_rows):
    pick = random.Random(2)
    at = sorted(pick.choice([0, 5e4, 3e5, 2e6]) + pick.randrange(40) / 2 for _ in range(600))
    series = {"busy": [(t, int(pick.random() < 0.3)) for t in at], "one": [(9.5, 1)], "far": [(0, 1), (5e6, 0)]}
    found = ewma_by_time(timed(spark, series), "ad_id", "n", "ts", "x", alpha, block_rows).collect()
    want = {(ad, n): v for ad, values in series.items() for n, v in enumerate(fading(values, alpha), 1)}
    assert len(found) == len(want)
    for r in found:
        for got, expected in zip((r.click_ma, r.impression_ma), want[r.ad_id, r.n]):
            assert math.isclose(got, expected, rel_tol=1e-8, abs_tol=1e-40), r


def test_one_outcome_a_second_fades_like_one_outcome_and_doubling_changes_no_rate(spark):
    pick = random.Random(3)
    xs = [int(pick.random() < 0.4) for _ in range(300)]
    by_second = {r.n: r for r in ewma_by_time(timed(spark, {"a": list(enumerate(xs))}), "ad_id", "n", "ts", "x", 0.01).collect()}
    for r in ewma_series(timed(spark, {"a": list(enumerate(xs))}), "ad_id", "n", "x", [0.01]).collect():
        assert math.isclose(r.click_ma, by_second[r.n].click_ma, rel_tol=1e-9, abs_tol=1e-18)
    twice = ewma_by_time(timed(spark, {"a": [(n, x) for n, x in enumerate(xs) for _ in "12"]}), "ad_id", "n", "ts", "x", 0.01)
    last = twice.orderBy(F.desc("n")).first()
    assert math.isclose(last.click_ma / last.impression_ma, by_second[300].click_ma / by_second[300].impression_ma, rel_tol=1e-9)


def outcomes_of(rows, seen):
    """(ad, message, clicked) of events in order, given whether each one's user was seen."""
    for r, known in zip(rows, seen):
        for clicked in [False] * (r.kind == "impression") + [True] * known:
            yield r, clicked


def test_job_by_time_equals_a_loop(spark, small_dir):
    rows = events(spark, small_dir, COLUMNS).where("ts is not null").orderBy("ts", *IDENTITY).withColumn("us", F.unix_micros("ts")).collect()
    users, series, keys = set(), {}, {}
    seen = [r.user_id in users or users.add(r.user_id) is not None for r in rows]
    for r, clicked in outcomes_of(rows, seen):
        series.setdefault(r.ad_id, []).append((r.us / 1e6, clicked))
        keys.setdefault(r.ad_id, []).append((r.topic, r.kafka_partition, r.kafka_offset, clicked))
    want = {k: v for ad in series for k, v in zip(keys[ad], fading(series[ad], 0.001))}
    found = decayed.decayed_ctr_by_time(spark, small_dir).collect()
    assert len(found) == len(want)
    for r in found:
        clicks, impressions = want[r.topic, r.kafka_partition, r.kafka_offset, r.clicked]
        assert math.isclose(r.click_ma, clicks, rel_tol=1e-6, abs_tol=1e-18) and math.isclose(r.impression_ma, impressions, rel_tol=1e-6, abs_tol=1e-18)
        assert (r.ctr is None) == (impressions == 0)


def positions(user, bits, hashes):
    digest = hashlib.md5(user.encode()).digest()
    one, two = int.from_bytes(digest[:4], "big"), int.from_bytes(digest[4:8], "big")
    return {(one + j * two) % bits for j in range(hashes)}


def seen_by_turns(users, capacity, bits, hashes):
    """Replays the filters event by event; also returns how many bits each one had set."""
    seen, before, now, fill = [], set(), set(), []
    for number, user in enumerate(users):
        if number and number % capacity == 0:
            fill.append(len(now))
            before, now = now, set()
        mine = positions(user, bits, hashes)
        seen.append(mine <= now or (number >= capacity and mine <= before))
        now |= mine
    return seen, [*fill, len(now)]


def test_filters_take_turns_like_in_a_loop(spark):
    pick = random.Random(6)
    users = [f"user{int(pick.expovariate(0.02))}" for _ in range(1500)]
    numbered = spark.createDataFrame([(n, n // 200, u) for n, u in enumerate(users)], "number long, generation long, user_id string")
    flagged, fill = rotating_bloom_flags(numbered, bits=500, hashes=3)
    seen, full = seen_by_turns(users, 200, 500, 3)
    assert {r.number: r.seen for r in flagged.collect()} == dict(enumerate(seen))
    assert {r.generation: r.bits_set for r in fill.collect()} == dict(enumerate(full))


def test_rotating_job_forgets_users_and_writes_how_full_filters_are(spark, small_dir):
    table = work_path(spark, "fill")
    found = decayed.decayed_ctr_bloom_rotating(spark, small_dir, capacity=500, fill_table=table).collect()
    rows = events(spark, small_dir, COLUMNS).orderBy(*ARRIVAL_ORDER).collect()
    seen, full = seen_by_turns([r.user_id for r in rows], 500, 958_506, 7)
    number = {tuple(r[:3]): n for n, r in enumerate(rows)}
    want = {(r.topic, r.kafka_partition, r.kafka_offset, clicked) for r, clicked in outcomes_of(rows, seen)}
    assert {(r.topic, r.kafka_partition, r.kafka_offset, r.clicked) for r in found} == want and len(found) == len(want)
    assert all(r.generation == number[r.topic, r.kafka_partition, r.kafka_offset] // 500 for r in found)
    assert {r.generation: r.fill for r in spark.read.parquet(table).collect()} == {g: n / 958_506 for g, n in enumerate(full)}


def test_one_large_generation_equals_a_single_filter(spark, small_dir):
    one = decayed.decayed_ctr_bloom(spark, small_dir).collect()
    turns = decayed.decayed_ctr_bloom_rotating(spark, small_dir).drop("generation").collect()
    key = lambda r: (r.topic, r.kafka_partition, r.kafka_offset, r.clicked)
    assert list(map(tuple, sorted(one, key=key))) == list(map(tuple, sorted(turns, key=key)))
