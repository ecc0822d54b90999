"""Matching rules: literal cases and brute-force checks on real tables."""

from __future__ import annotations

import datetime
import hashlib

from pyspark.sql import functions as F
from ctrflow.operators.matching import (interval_outcomes, outcomes_from_flags,
                                        seen_flags, seen_within_flags)
from ctrflow.plans.common import events

T0 = datetime.datetime(2026, 11, 2, tzinfo=datetime.timezone.utc)
COLUMNS = ("topic string, kafka_partition int, kafka_offset bigint, ts timestamp, "
           "logged_at timestamp, user_id string, ad_id string, kind string")


def _events(spark, codes, user="u", step_s=1):
    rows = []
    for i, code in enumerate(codes):
        kind = "impression" if code[0] == "I" else "click"
        at = T0 + datetime.timedelta(seconds=i * step_s)
        rows.append(("impressions" if kind == "impression" else "clicks", 0, i, at, at, user, code[1:], kind))
    return spark.createDataFrame(rows, COLUMNS)


def _outcomes(df):
    ordered = df.orderBy("kafka_offset", "clicked").collect()
    return " ".join(f"{r.ad_id}{'T' if r.clicked else 'F'}" for r in ordered)


def test_seen_rule_cases(spark):
    cases = {
        ("I1",): "1F", ("I1", "C1"): "1F 1T", ("C1", "I1"): "1F 1T", ("C1",): "",
        ("I1", "I1"): "1F 1F 1T", ("I1", "C1", "C1"): "1F 1T 1T", ("I1", "C2"): "1F 2T",
        ("C1", "I2"): "2F 2T", ("C1", "C1"): "1T",
    }
    for codes, expected in cases.items():
        got = _outcomes(outcomes_from_flags(seen_flags(_events(spark, codes))))
        assert got == expected, (codes, got)


def test_ttl_rule_expires(spark):
    ev = _events(spark, ["I1", "C1", "C1"], step_s=4000)
    got = _outcomes(outcomes_from_flags(seen_within_flags(ev, 3600)))
    assert got == "1F"
    ev = _events(spark, ["I1", "C1"], step_s=3600)
    assert _outcomes(outcomes_from_flags(seen_within_flags(ev, 3600))) == "1F 1T"


def test_interval_rule(spark):
    rows = [("impressions", 0, 0, T0, T0, "u", "1", "impression"),
            ("clicks", 0, 1, T0 + datetime.timedelta(seconds=20), T0, "u", "1", "click"),
            ("clicks", 0, 2, T0 + datetime.timedelta(seconds=21), T0, "u", "1", "click"),
            ("clicks", 0, 3, T0 + datetime.timedelta(seconds=5), T0, "u", "2", "click"),
            ("clicks", 0, 4, None, T0, "u", "1", "click")]
    got = interval_outcomes(spark.createDataFrame(rows, COLUMNS), 20)
    assert sorted((r.kafka_offset, r.clicked) for r in got.collect()) == [(0, False), (1, True)]


def _sequential_seen(rows):
    seen_users, flags = set(), {}
    for r in rows:
        flags[(r.topic, r.kafka_partition, r.kafka_offset)] = r.user_id in seen_users
        seen_users.add(r.user_id)
    return flags


def _positions(user, bits, hashes):
    d = hashlib.md5(user.encode("utf-8")).digest()
    h1, h2 = int.from_bytes(d[0:4], "big"), int.from_bytes(d[4:8], "big")
    return [(h1 + j * h2) % bits for j in range(hashes)]


def _sequential_bloom(rows, bits, hashes):
    filled, flags = set(), {}
    for r in rows:
        pos = _positions(r.user_id, bits, hashes)
        flags[(r.topic, r.kafka_partition, r.kafka_offset)] = all(p in filled for p in pos)
        filled.update(pos)
    return flags
