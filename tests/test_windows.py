"""Sliding windows: a literal case and the count law on real tables."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from ctrflow.operators.windows import sliding_ctr, window_sums
from ctrflow.plans.common import events

T0 = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)


def _events(spark, rows):
    data = [(user, ad, kind, T0 + datetime.timedelta(seconds=s)) for user, ad, kind, s in rows]
    return spark.createDataFrame(data, "user_id string, ad_id string, kind string, ts timestamp")


def test_literal_windows(spark):
    ev = _events(spark, [("u1", "1", "impression", 0), ("u2", "1", "impression", 4),
                         ("u3", "2", "impression", 5), ("u1", "1", "click", 12),
                         ("u9", "3", "click", 13), ("u4", "1", "impression", 60)])
    rows = sliding_ctr(ev).collect()
    assert len(rows) == 36
    assert all(r.ad_id in ("1", "2") for r in rows)
    by = {(int((r.window_start - T0.replace(tzinfo=None)).total_seconds()), r.ad_id): r for r in rows}
    assert (by[(-55, "1")].impressions, by[(-55, "1")].clicks, by[(-55, "1")].ctr) == (2, 0, 0.0)
    assert (by[(-45, "1")].impressions, by[(-45, "1")].clicks, by[(-45, "1")].ctr) == (2, 1, 0.5)
    assert (by[(5, "1")].impressions, by[(5, "1")].clicks, by[(5, "1")].ctr) == (1, 1, 1.0)
    assert (by[(15, "1")].impressions, by[(15, "1")].clicks) == (1, 0)
    assert by[(0, "1")].impressions == 2
    assert sum(1 for k in by if k[1] == "2") == 12


def test_uneven_slide_matches_window_function(spark):
    ev = _events(spark, [("u", "a", "impression", s) for s in (0, 7, 13, 29, 31, 44)])
    ours = window_sums(ev.withColumn("n", F.lit(1)), "ts", 10, 4, ["ad_id"], ["n"])
    spark_windows = (ev.groupBy(F.window("ts", "10 seconds", "4 seconds"), "ad_id").count()
                     .select(F.col("window.start").alias("window_start"), "ad_id", "count"))
    a = sorted((r.window_start, r.n) for r in ours.collect())
    b = sorted((r.window_start, r["count"]) for r in spark_windows.collect())
    assert a == b
