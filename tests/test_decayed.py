"""Decayed CTR jobs against a sequential replay of the same messages."""

from __future__ import annotations

import math

from ctrflow.plans import decayed
from ctrflow.plans.common import events
from ctrflow.sources.topics import ARRIVAL_ORDER


def _replay(rows, alpha):
    seen, state, out = set(), {}, {}
    for r in rows:
        outs = []
        if r.kind == "impression":
            outs.append(False)
        if r.user_id in seen:
            outs.append(True)
        seen.add(r.user_id)
        for clicked in outs:
            n, c, i = state.get(r.ad_id, (0, 0.0, 0.0))
            x = 1.0 if clicked else 0.0
            n, c, i = n + 1, alpha * x + (1 - alpha) * c, alpha * (1 - x) + (1 - alpha) * i
            state[r.ad_id] = (n, c, i)
            out[(r.topic, r.kafka_partition, r.kafka_offset, clicked)] = (n, c, i)
    return out, state


def test_decayed_ctr_equals_sequential_replay(spark, small_dir):
    ev = events(spark, small_dir, ["topic", "kafka_partition", "kafka_offset", "logged_at",
                                   "user_id", "ad_id", "kind"])
    rows = ev.orderBy(*ARRIVAL_ORDER).collect()
    expected, final = _replay(rows, 0.001)
    got = decayed.decayed_ctr(spark, small_dir).collect()
    assert len(got) == len(expected)
    for r in got:
        n, c, i = expected[(r.topic, r.kafka_partition, r.kafka_offset, r.clicked)]
        assert r.n == n
        assert math.isclose(r.click_ma, c, rel_tol=1e-9, abs_tol=1e-18)
        assert math.isclose(r.impression_ma, i, rel_tol=1e-9, abs_tol=1e-18)
        assert (r.ctr is None) == (i == 0.0)
    latest = {r.ad_id: r for r in decayed.decayed_ctr_latest(spark, small_dir).collect()}
    assert set(latest) == set(final)
    for ad, (n, c, i) in final.items():
        assert latest[ad].outcomes == n
        assert math.isclose(latest[ad].click_ma, c, rel_tol=1e-9, abs_tol=1e-18)
        assert math.isclose(latest[ad].click_ma + latest[ad].impression_ma, 1 - 0.999 ** n, rel_tol=1e-9)
