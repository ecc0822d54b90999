"""Streams replayed from the tables equal the batch jobs, restarts included."""

from __future__ import annotations

from pathlib import Path

from ctrflow.plans import decayed
from ctrflow.streaming import decayed as decayed_stream
from compare import assert_same_rows


def test_decayed_stream_with_restart_equals_batch(spark, small_dir):
    expected = decayed.decayed_ctr(spark, small_dir).toPandas()
    got = decayed_stream.checkpoint_resume(spark, small_dir, batches=6).toPandas()
    assert_same_rows(got[expected.columns.tolist()], expected, rel=1e-9, abs_tol=1e-15)


def test_bloom_stream_with_restart_equals_batch(spark, small_dir):
    expected = decayed.decayed_ctr_bloom(spark, small_dir).toPandas()
    got = decayed_stream.decayed_ctr_bloom_stream(spark, small_dir, batches=4).toPandas()
    assert_same_rows(got[expected.columns.tolist()], expected, rel=1e-9, abs_tol=1e-15)


def message_rows(spark, rows):
    """Impressions made up for the test, as (partition, offset, time, payload)."""
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, at string, text string").selectExpr(
        "'impressions' topic", "kafka_partition", "kafka_offset", "timestamp(at) ts", "timestamp(at) logged_at",
        "binary(text) value", "'impression' kind")


def test_lagging_partition_loses_nothing_and_a_repeated_batch_changes_nothing(spark):
    from ctrflow.session import work_path
    from ctrflow.sources.topics import stream_topic_files

    root = work_path(spark, "lagging")
    source, checkpoint = f"{root}/source", f"{root}/checkpoint"

    def stream(batch=None):
        if batch is not None:
            batch.coalesce(1).write.mode("append").parquet(source)
        query = decayed_stream.start_decayed_stream(stream_topic_files(spark, source), checkpoint, f"{root}/sink", alpha=0.5,
                                                    trigger={"availableNow": True}, report=f"{root}/report")
        query.awaitTermination()
        return query

    ahead = message_rows(spark, [(0, k, "2026-11-02 12:00:00", f"u{k},7") for k in range(3)])
    behind = message_rows(spark, [(1, k, "2026-11-02 11:30:00", f"u{k},7") for k in range(5)]
                          + [(0, 2, "2026-11-02 12:00:00", "u2,7")])
    # Both parts of the stream share one source, so they always see the same messages.
    assert len(stream(ahead).lastProgress["sources"]) == 1
    stream(behind)
    # As if the stream had ended right before it noted that micro-batch 1 was done.
    for name in ("1", ".1.crc"):
        Path(checkpoint.removeprefix("file:"), "commits", name).unlink(missing_ok=True)
    stream()
    stream(ahead)
    got = sorted((r.n, r.kafka_partition, r.kafka_offset, r.clicked, r.click_ma, r.impression_ma)
                 for r in spark.read.parquet(f"{root}/sink").collect())
    expected, clicks, impressions = [], 0.0, 0.0
    outcomes = [(0, k, False) for k in range(3)] + [(1, k, c) for k in range(5) for c in ((False, True) if k < 3 else (False,))]
    for n, (partition, offset, clicked) in enumerate(outcomes, 1):
        clicks, impressions = (clicks + clicked) / 2, (impressions + (not clicked)) / 2
        expected.append((n, partition, offset, clicked, clicks, impressions))
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    assert all(abs(a - b) < 1e-12 for g, e in zip(got, expected) for a, b in zip(g[4:], e[4:]))
    lines = [r.value for r in spark.read.text(f"{root}/report").collect()]
    assert len(lines) == len(expected) and lines.count("Ad: 7 Clickthrough: 0.0") == sum(e[4] == 0 for e in expected)


def test_filter_finds_the_first_to_set_a_position_among_events_of_one_moment(spark):
    from pyspark.sql import functions as F

    from ctrflow.operators.matching import bloom_flags
    from ctrflow.session import work_path

    # Events made up for the test: 200 users at four moments, with copies.
    events = spark.range(400).selectExpr("timestamp_seconds(id div 60 * 10) logged_at", "if(id % 2 = 0, 'impressions', 'clicks') topic",
                                         "int(id % 3) kafka_partition", "399 - id kafka_offset", "'7' ad_id", "'impression' kind",
                                         "concat('u', id % 200) user_id")
    events = events.unionAll(events.where("user_id < 'u15'"))
    step = decayed_stream.DecayedBatches(work_path(spark, "ties"), "unused", bloom=True, bits=500, hashes=3)
    found = [r.kafka_offset for r in step.first_to_set(events, 0).collect()]
    expected = bloom_flags(events, 500, 3).where(~F.col("flagged")).select("kafka_offset").distinct().collect()
    assert sorted(found) == sorted(r.kafka_offset for r in expected) and len(found) > 50
    assert step.first_to_set(events, 1).count() == 0


def test_users_are_kept_on_disk_whatever_the_session(spark):
    from ctrflow.session import STATE_STORE, state_partitions

    before = spark.conf.get(STATE_STORE)
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(STATE_STORE, in_memory)
    try:
        with state_partitions(spark):
            assert "RocksDB" in spark.conf.get(STATE_STORE)
        assert spark.conf.get(STATE_STORE) == in_memory
    finally:
        spark.conf.set(STATE_STORE, before)
