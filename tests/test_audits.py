"""Audit and snapshot jobs against plain Python over the same events."""

from __future__ import annotations

import datetime
import hashlib
import math
from ctrflow.plans import decayed
from ctrflow.plans.common import events
from ctrflow.sources.topics import ARRIVAL_ORDER

COLUMNS = ["topic", "kafka_partition", "kafka_offset", "logged_at", "user_id", "ad_id", "kind"]


def _rows(spark, folder):
    return events(spark, folder, COLUMNS).orderBy(*ARRIVAL_ORDER).collect()


def _series(rows, alpha):
    seen, state, out = set(), {}, []
    for r in rows:
        outs = ([False] if r.kind == "impression" else []) + ([True] if r.user_id in seen else [])
        seen.add(r.user_id)
        for clicked in outs:
            n, c, i = state.get(r.ad_id, (0, 0.0, 0.0))
            x = 1.0 if clicked else 0.0
            state[r.ad_id] = (n + 1, alpha * x + (1 - alpha) * c, alpha * (1 - x) + (1 - alpha) * i)
            out.append((r, clicked, c, i, state[r.ad_id]))
    return out, state


def test_hourly_snapshot_is_last_value_before_each_hour(spark, small_dir):
    rows = _rows(spark, small_dir)
    series, _ = _series(rows, 0.001)
    got = decayed.decayed_ctr_hourly_snapshot(spark, small_dir).collect()
    assert got
    by_key = {(g.as_of, g.ad_id): g for g in got}
    for (as_of, ad), g in list(by_key.items())[:300]:
        before = [s for s in series if s[0].ad_id == ad and s[0].logged_at < as_of]
        n, c, i = before[-1][4]
        assert math.isclose(g.click_ma, c, rel_tol=1e-9, abs_tol=1e-18)
        assert math.isclose(g.impression_ma, i, rel_tol=1e-9, abs_tol=1e-18)


def test_alpha_sweep_and_fit(spark, mid_dir):
    rows = _rows(spark, mid_dir)
    sweep = {(r.ad_id, r.alpha): r for r in decayed.ewma_alpha_sweep(spark, mid_dir).collect()}
    _, final = _series(rows, 0.01)
    for ad, (n, c, i) in list(final.items())[:200]:
        assert sweep[(ad, 0.01)].outcomes == n
        assert math.isclose(sweep[(ad, 0.01)].click_ma, c, rel_tol=1e-9, abs_tol=1e-18)
    fit = {r.ad_id: r for r in decayed.ewma_alpha_fit(spark, mid_dir).collect()}
    per_ad, losses = {}, {}
    for alpha in decayed.FIT_ALPHAS:
        series, _ = _series(rows, alpha)
        for r, clicked, c_prev, i_prev, _state in series:
            x = 1.0 if clicked else 0.0
            total = c_prev + i_prev
            pred = 0.5 if total == 0 else c_prev / total
            acc = losses.setdefault((r.ad_id, alpha), [0.0, 0])
            acc[0] += (x - pred) ** 2
            acc[1] += 1
    for (ad, alpha), (s, n) in losses.items():
        per_ad.setdefault(ad, []).append((s / n, -alpha, n))
    expected = {ad: min(v) for ad, v in per_ad.items() if v[0][2] >= 100}
    assert set(fit) == set(expected)
    for ad, (loss, neg_alpha, n) in expected.items():
        assert fit[ad].outcomes == n
        assert math.isclose(fit[ad].loss, loss, rel_tol=1e-6)
        assert fit[ad].alpha == -neg_alpha
