"""Writers: event and quarantine tables, topic folders and text reports."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ctrflow.__main__ import main
from ctrflow.functions.records import ad_field, payload_fields, user_field
from ctrflow.operators.messages import distinct_messages
from ctrflow.plans import messages, traffic
from ctrflow.plans.common import raw_messages
from ctrflow.sources.topics import IDENTITY


def test_landing_splits_every_message_once(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="ctrflow-land-")
    messages.land_topic_records(spark, odd_dir, f"{out}/events", f"{out}/quarantine")
    landed = spark.read.parquet(f"{out}/events")
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert {n for n in os.listdir(f"{out}/events") if n.startswith("kind=")} == {"kind=click", "kind=impression"}
    total = distinct_messages(raw_messages(spark, odd_dir).select(*IDENTITY)).count()
    assert landed.count() + quarantined.count() == total
    assert landed.select(*IDENTITY).intersect(quarantined.select(*IDENTITY)).count() == 0


def test_export_round_trip(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="ctrflow-export-")
    messages.export_topics(spark, odd_dir, f"{out}/topics")
    written = spark.read.parquet(f"{out}/topics")
    assert {r.out_topic for r in written.select("out_topic").distinct().collect()} == {"impressions", "clicks"}
    exported = messages.topic_export(spark, odd_dir)
    fields = payload_fields(F.col("value"))
    again = exported.select(*[F.col(c) for c in ["source_topic", "kafka_partition", "kafka_offset"]],
                            user_field(fields).alias("user_id"), ad_field(fields).alias("ad_id"))
    original = messages.split_and_tag_events(spark, odd_dir).withColumnRenamed("topic", "source_topic")
    diff = again.exceptAll(original.select("source_topic", "kafka_partition", "kafka_offset", "user_id", "ad_id"))
    assert diff.count() == 0


def test_report_text_sink_and_cli(spark, small_dir):
    out = tempfile.mkdtemp(prefix="ctrflow-report-")
    traffic.write_ctr_report(spark, small_dir, f"{out}/report")
    lines = [r.value for r in spark.read.text(f"{out}/report").collect()]
    assert lines and all(line.startswith("Ad: ") and " Clickthrough: " in line for line in lines)
    main(["ctr_by_ad", small_dir, f"{out}/ctr_by_ad"])
    assert spark.read.parquet(f"{out}/ctr_by_ad").count() == traffic.ctr_by_ad(spark, small_dir).count()


def test_overwriting_a_table_leaves_no_old_partitions(spark):
    from ctrflow.session import work_path
    from ctrflow.sources.sinks import write_table
    path = work_path(spark, "replaced")
    for kinds in (["a", "b"], ["b"]):
        write_table(spark.createDataFrame([(k, 1) for k in kinds], "kind string, n int"), path, partition_by=["kind"])
    assert [r.kind for r in spark.read.parquet(path).collect()] == ["b"]
