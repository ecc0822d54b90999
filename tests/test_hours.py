"""Hour grids and hourly batches at their edges, and sketches with empty user ids."""

from __future__ import annotations

import datetime
import time

from pyspark.sql import functions as F

from ctrflow.plans import traffic
from ctrflow.plans.matching import hour_ends
from ctrflow.streaming.merge import arrival_hours, hour_batch


def test_hourly_batches_keep_every_message_when_the_drivers_clock_goes_back(spark, monkeypatch):
    start = 1793509200  # 2026-11-01 05:00 UTC; New York repeats an hour from 06:00 UTC on
    raw = spark.range(0, 240).select("id", F.timestamp_seconds(F.lit(start) + F.col("id") * 60).alias("logged_at")).cache()
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        ids = [r.id for hour in arrival_hours(raw) for r in hour_batch(raw, hour, hour).select("id").collect()]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert sorted(ids) == list(range(240))


def test_input_at_one_exact_hour_has_no_hour_grid(spark):
    at = spark.sql("select timestamp'2026-11-02 10:00:00' as t")
    later = spark.sql("select timestamp'2026-11-02 11:30:00' as t")
    assert hour_ends(at, at).count() == 0
    assert [r.hour_end for r in hour_ends(at, later).select(F.hour("hour_end").alias("hour_end")).collect()] == [11, 12]


def test_sketches_count_the_empty_user(spark, monkeypatch):
    when = datetime.datetime(2026, 11, 2, 10, 5)
    rows = [(f"u{i}" if i else "", "7", when) for i in range(60)] + [("", "8", when)]
    made = spark.createDataFrame(rows, "user_id string, ad_id string, ts timestamp")
    monkeypatch.setattr(traffic, "events", lambda *_: made)
    for query in (traffic.distinct_users_per_ad_approx, traffic.windowed_distinct_users_approx):
        assert {r.ad_id: r.approx_users for r in query(spark, "").collect()} == {"7": 60, "8": 1}
