"""Plan checks: batch jobs stay in the JVM and never funnel data into one task."""

from __future__ import annotations

import pytest

from ctrflow.plans import  traffic


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = traffic.ctr_by_ad(spark, small_dir)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
             if "FileScan parquet" in line or "ReadSchema" in line]
    assert scans and all("logged_at" not in s for s in scans)


def test_large_tables_get_enough_partitions_to_remove_copies(spark, small_dir):
    from ctrflow.plans.common import distinct_partitions, raw_messages

    raw = raw_messages(spark, small_dir)
    assert distinct_partitions(raw) is None
    assert distinct_partitions(raw, partition_bytes=1000) > spark.sparkContext.defaultParallelism
