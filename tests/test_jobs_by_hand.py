"""Jobs without reference SQL against plain Python over the same messages."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from ctrflow.plans import decayed, matching, messages, traffic


class Message(NamedTuple):
    at: int
    topic: str
    part: int
    offset: int
    ts: int | None
    kind: str
    text: str | None
    user: str | None
    ad: str | None

    @property
    def key(self):
        return self.topic, self.part, self.offset


def micros(column):
    return column.cast("timestamp[us]").cast("int64").to_pylist()


@pytest.fixture(scope="module")
def delivered(small_dir):
    """Distinct messages in order of arrival, parsed field by field."""
    found = set()
    for kind, name in (("impression", "impression_records"), ("click", "click_records")):
        t = pq.read_table(os.path.join(small_dir, f"{name}.parquet"))
        for topic, part, offset, ts, at, value in zip(*(t[c].to_pylist() for c in ("topic", "kafka_partition", "kafka_offset")),
                                                      micros(t["ts"]), micros(t["logged_at"]), t["value"].to_pylist()):
            text = None if value is None else value.decode("utf-8", "replace")
            fields = (text or "").rstrip(",").split(",")
            user, ad = fields[:2] if len(fields) > 1 else (None, None)
            found.add(Message(at, topic, part, offset, ts, kind, text, user, ad))
    return sorted(found, key=lambda m: (m.at, *m.key))


@pytest.fixture(scope="module")
def well_formed(delivered):
    return [m for m in delivered if m.ad is not None]


def seen_outcomes(rows):
    users = set()
    for m in rows:
        for clicked in [False] * (m.kind == "impression") + [True] * (m.user in users):
            yield m, clicked
        users.add(m.user)


def averages(outcomes, alpha=0.001):
    """(n, click_ma, impression_ma) of each outcome, by message and kind."""
    state, found = defaultdict(lambda: (0, 0.0, 0.0)), {}
    for m, clicked in outcomes:
        n, clicks, impressions = state[m.ad]
        state[m.ad] = found[*m.key, clicked] = (n + 1, alpha * clicked + (1 - alpha) * clicks,
                                                alpha * (not clicked) + (1 - alpha) * impressions)
    return found


def near_impressions(rows, seconds=20):
    shown = defaultdict(list)
    for m in rows:
        if m.kind == "impression" and m.ts is not None:
            shown[m.user, m.ad].append(m.ts)
    return lambda m: m.ts is not None and any(t <= m.ts <= t + seconds * 1_000_000 for t in shown[m.user, m.ad])


def window_rates(rows):
    """(impressions, clicks) per window start and ad, where there are impressions."""
    counts = defaultdict(Counter)
    for m in rows:
        if m.ts is not None:
            last = m.ts // 5_000_000 * 5_000_000
            for start in range(last - 55_000_000, last + 1, 5_000_000):
                counts[start, m.ad][m.kind] += 1
    return {k: (c["impression"], c["click"]) for k, c in counts.items() if c["impression"]}


def same_series(found, want):
    assert len(found) == len(want)
    for r in found:
        n, clicks, impressions = want[r.topic, r.kafka_partition, r.kafka_offset, r.clicked]
        assert r.n == n and math.isclose(r.click_ma, clicks, rel_tol=1e-9, abs_tol=1e-18)
        assert math.isclose(r.impression_ma, impressions, rel_tol=1e-9, abs_tol=1e-18)


def test_topic_source_and_ad_keys(spark, small_dir, delivered):
    source = messages.topic_source_replay(spark, small_dir).collect()
    assert {(r.topic, r.kafka_partition, r.kafka_offset): r.value for r in source} == {m.key: m.text for m in delivered}
    keys = messages.extract_ad_key(spark, small_dir).collect()
    assert len(keys) == len(source) == len(delivered)
    assert {(r.topic, r.kafka_partition, r.kafka_offset): r.ad_id for r in keys} == {m.key: m.ad for m in delivered}


def test_report_lines_of_known_rates(spark, small_dir, well_formed):
    shown, clicked = (Counter(m.ad for m in well_formed if m.kind == k) for k in ("impression", "click"))
    lines = {r.ad_id: r.line for r in traffic.ctr_report_lines(spark, small_dir).collect()}
    assert lines == {ad: f"Ad: {ad} Clickthrough: {clicked[ad] / n}" for ad, n in shown.items()}


def test_case_variants_and_repeated_clicks(spark, small_dir, well_formed):
    events = Counter(m.user for m in well_formed)
    forms = Counter(user.lower() for user in events)
    found = {(r.folded, r.user_id, r.events) for r in traffic.user_id_case_variants(spark, small_dir).collect()}
    assert found == {(u.lower(), u, n) for u, n in events.items() if forms[u.lower()] > 1}
    clicks = Counter((m.user, m.ad) for m in well_formed if m.kind == "click")
    assert {(r.user_id, r.ad_id): r.clicks for r in traffic.repeat_clicks(spark, small_dir).collect()} == {k: n for k, n in clicks.items() if n > 1}


def test_indicators_and_running_averages(spark, small_dir, well_formed):
    want = averages(seen_outcomes(well_formed))
    found = {(r.topic, r.kafka_partition, r.kafka_offset, r.clicked): (r.click_value, r.impression_value)
             for r in matching.outcome_indicators(spark, small_dir).collect()}
    assert found == {k: (1.0, 0.0) if k[3] else (0.0, 1.0) for k in want}
    same_series(decayed.ewma_running(spark, small_dir).collect(), want)


def test_decayed_rates_by_event_time_and_by_interval(spark, small_dir, well_formed):
    timed = sorted((m for m in well_formed if m.ts is not None), key=lambda m: (m.ts, *m.key))
    same_series(decayed.decayed_ctr_event_time(spark, small_dir).collect(), averages(seen_outcomes(timed)))
    near = near_impressions(well_formed)
    outcomes = [(m, m.kind == "click") for m in well_formed if m.kind == "impression" or near(m)]
    same_series(decayed.decayed_ctr_interval(spark, small_dir).collect(), averages(outcomes))


def test_decayed_report_prints_the_rate_or_null(spark, small_dir, well_formed):
    want = averages(seen_outcomes(well_formed))
    ads = {m.key: m.ad for m in well_formed}
    for r in decayed.decayed_ctr_report(spark, small_dir).collect():
        head, rate = r.line.rsplit(" ", 1)
        _, clicks, impressions = want[r.topic, r.kafka_partition, r.kafka_offset, r.clicked]
        assert head == f"Ad: {ads[r.topic, r.kafka_partition, r.kafka_offset]} Clickthrough:"
        assert rate == "null" if impressions == 0 else rate == "0.0" if clicks == 0 else math.isclose(float(rate), clicks / impressions, rel_tol=1e-9)


def test_bloom_errors_are_few_and_never_misses(spark, small_dir, well_formed):
    users, seen = set(), Counter()
    for m in well_formed:
        seen[m.kind] += m.user in users
        users.add(m.user)
    for r in matching.bloom_false_positives(spark, small_dir).collect():
        assert r.exact_seen == seen[r.kind] and r.bloom_seen == r.exact_seen + r.false_positives and r.false_positive_rate < 0.001
