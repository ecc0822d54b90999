"""Live jobs: clicks credited as they come, and programs that stop and resume."""

from __future__ import annotations

from collections import defaultdict

import pytest

from ctrflow.operators.matching import credit_clicks, in_delay_windows
from ctrflow.plans import decayed, matching
from ctrflow.session import work_path
from ctrflow.streaming import attribution, live
from compare import assert_same_rows


def credited_by_hand(rows):
    """Each impression's clicks: every click goes to the latest impression of the 20 s before it."""
    impressions = {r[:3]: [0, None] for r in rows if r[6] == "impression"}
    by_pair = defaultdict(list)
    for r in rows:
        if r[6] == "impression" and r[3] is not None:
            by_pair[r[4], r[5]].append(r)
    for topic, part, offset, ts, user, ad, kind in rows:
        near = [r for r in by_pair[user, ad] if kind == "click" and ts is not None and r[3] <= ts <= r[3] + 20_000_000]
        if near:
            best = impressions[min(near, key=lambda r: (-r[3], r[1], r[2]))[:3]]
            best[0], best[1] = best[0] + 1, ts if best[1] is None else min(best[1], ts)
    return {k: tuple(v) for k, v in impressions.items()}


def test_clicks_are_credited_like_by_hand(spark):
    import random
    pick = random.Random(4)
    # Events made up for the test: few users, ads and moments, so that ties abound.
    rows = [("impressions" if kind == "impression" else "clicks", pick.randint(0, 3), i,
             pick.choice([None] + [pick.randint(0, 12) * 10_000_000 + pick.choice([-1, 0, 1]) + 60_000_000] * 9),
             pick.choice(["u", "v"]), pick.choice(["7", " 7"]), kind)
            for i in range(600) for kind in [pick.choice(["impression", "click"])]]
    events = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, us long, user_id string, ad_id string, kind string") \
        .selectExpr("* except (us)", "timestamp_micros(us) ts", "timestamp_micros(coalesce(us, 5)) at")
    placed = events.select("*", in_delay_windows("at", 20).alias("window"))
    found = credit_clicks(placed).selectExpr("*", "unix_micros(first_click_ts) first_us").collect()
    assert len(found) == sum(r[6] == "impression" for r in rows)
    assert {(r.topic, r.kafka_partition, r.kafka_offset): (r.clicks, r.first_us) for r in found} == credited_by_hand(rows)


@pytest.mark.parametrize("batches", [2, 5])
def test_streamed_log_has_each_impression_once_and_every_matched_click(spark, small_dir, batches):
    log = attribution.click_attribution_stream(spark, small_dir, batches).toPandas()
    assert not log.duplicated(["topic", "kafka_partition", "kafka_offset"]).any()
    per_ad = log.groupby("ad_id").agg(impressions=("clicks", "size"), matched_clicks=("clicks", "sum")).reset_index()
    expected = matching.interval_matched_ctr(spark, small_dir).toPandas()[["ad_id", "impressions", "matched_clicks"]]
    assert_same_rows(per_ad, expected)


def test_live_decayed_program_resumes_with_its_users_and_averages(spark, small_dir):
    root = work_path(spark, "live-test")
    for seconds in (20_000, 20_000, None, None):
        live.launch(spark, "decayed", f"{root}/state", f"{root}/out", seconds, tables=small_dir)
    got = spark.read.parquet(f"{root}/out/rows").toPandas()
    expected = decayed.decayed_ctr(spark, small_dir).toPandas()
    assert_same_rows(got[expected.columns.tolist()], expected, rel=1e-9, abs_tol=1e-15)
    printed = sorted(r.value for r in spark.read.text(f"{root}/out/lines").collect())
    assert len(printed) == len(expected) and printed[0].startswith("Ad: ")
