"""Hourly merges end equal to the batch tables; re-merging changes nothing."""

from __future__ import annotations

from ctrflow.plans import messages
from ctrflow.plans.common import raw_messages
from ctrflow.session import work_path
from ctrflow.streaming import merge
from compare import assert_same_rows


def test_event_table_merge_equals_ingest(spark, small_dir):
    expected = messages.ingest_topic_records(spark, small_dir).toPandas()
    got = merge.event_table_merge(spark, small_dir).toPandas()
    assert_same_rows(got[expected.columns.tolist()], expected)


def test_repeated_batch_inserts_nothing(spark, small_dir):
    raw = raw_messages(spark, small_dir)
    hours = merge.arrival_hours(raw)
    target = work_path(spark, "merge-repeat")
    batch = merge._event_batch(raw, hours[0], hours[1])
    first = merge.merge_new_messages(spark, target, batch, hours[:2]).count()
    again = merge.merge_new_messages(spark, target, batch, hours[:2]).count()
    assert first > 0 and again == 0
    assert spark.read.parquet(target).count() == first


def test_a_batch_looks_up_only_messages_of_its_own_arrival_hours(spark):
    # Two impressions made up for the test: the second comes an hour late.
    rows = spark.createDataFrame([(0, "2026-11-02 12:00:05"), (1, "2026-11-02 13:00:05")], "kafka_offset long, at string").selectExpr(
        "'impressions' topic", "0 kafka_partition", "kafka_offset", "timestamp'2026-11-02 12:00:01' ts",
        "timestamp(at) logged_at", "binary('u,7') value", "'impression' kind")
    seen, results = work_path(spark, "late-seen"), work_path(spark, "late-results")
    for offset in (0, 1, 1):
        merge.merge_window_batch(spark, rows.where(f"kafka_offset = {offset}"), seen, results)
    assert spark.read.parquet(seen).select("arrival_hour").distinct().count() == 2
    assert [r.impressions for r in spark.read.parquet(results).collect()] == [2] * 12
