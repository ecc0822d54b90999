"""Payload parsing: literal cases, including malformed and odd payloads."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from ctrflow.operators.messages import malformed_messages, parsed, well_formed_events
from ctrflow.sources.topics import TOPIC_RECORD_SCHEMA

T0 = datetime.datetime(2026, 11, 2, 0, 0, 0, tzinfo=datetime.timezone.utc)


def _raw(spark, values, kind="impression"):
    rows = [("impressions", 0, i, T0, T0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).withColumn("kind", F.lit(kind))


def test_payload_fields(spark):
    values = [b"u,3", b"u,3,x", b"u, 3", b",3", b"u,,x", b"u", b"u,", b"", b",", b",,", None,
              b"u,07,web", "Éric,5".encode()]
    got = {r.kafka_offset: (r.user_id, r.ad_id, r.reason)
           for r in parsed(_raw(spark, values)).collect()}
    assert got[0] == ("u", "3", None)
    assert got[1] == ("u", "3", None)
    assert got[2] == ("u", " 3", None)
    assert got[3] == ("", "3", None)
    assert got[4] == ("u", "", None)
    for i in (5, 6, 7, 8, 9):
        assert got[i] == (None, None, "missing_ad"), i
    assert got[10] == (None, None, "null_value")
    assert got[11] == ("u", "07", None)
    assert got[12] == ("Éric", "5", None)


def test_invalid_utf8_is_replaced(spark):
    # Made-up payload with two undecodable bytes inside the user id.
    got = parsed(_raw(spark, [b"ab\xff\xfe-c,7"])).collect()[0]
    assert got.user_id == "ab��-c"
    assert got.ad_id == "7"


def test_copies_count_once_and_resends_stay(spark):
    rows = [("impressions", 0, 1, T0, T0, b"u,1"), ("impressions", 0, 1, T0, T0, b"u,1"),
            ("impressions", 0, 2, T0, T0, b"u,1"), ("impressions", 0, 3, T0, T0, b"u")]
    raw = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).withColumn("kind", F.lit("impression"))
    events = well_formed_events(raw, ["kafka_offset", "user_id", "ad_id"]).collect()
    assert sorted(r.kafka_offset for r in events) == [1, 2]
    bad = malformed_messages(raw).collect()
    assert [(r.kafka_offset, r.reason, r.value) for r in bad] == [(3, "missing_ad", "u")]


def test_fail_on_malformed(spark):
    import pytest
    from pyspark.errors import PySparkException

    ok = well_formed_events(_raw(spark, [b"u,1"]), ["ad_id"], on_malformed="fail").collect()
    assert [r.ad_id for r in ok] == ["1"]
    with pytest.raises(PySparkException):
        well_formed_events(_raw(spark, [b"u,1", b"u"]), ["ad_id"], on_malformed="fail").collect()
