"""Moving averages and ordering against plain sequential loops."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from ctrflow.operators.ewma import block_plan, ewma_in_order, ewma_latest, ewma_series


def _sequential(xs, alpha):
    c = i = 0.0
    out = []
    for x in xs:
        c = alpha * x + (1 - alpha) * c
        i = alpha * (1 - x) + (1 - alpha) * i
        out.append((c, i))
    return out


def _series(spark, seqs, alphas):
    rows = [(key, n + 1, float(x)) for key, xs in seqs.items() for n, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "ad_id string, n long, x double")
    return ewma_series(df, "ad_id", "n", "x", alphas, with_alpha=True).collect()


def test_blocks_are_small_enough():
    for alpha in (0.5, 0.1, 0.001, 1e-4):
        lam, rows, carried = block_plan(alpha)
        assert rows * lam <= 100 and rows * lam * carried >= 745


def test_literal_series(spark):
    got = sorted(_series(spark, {"a": [0, 0, 1, 0, 1]}, [0.5]), key=lambda r: r.n)
    expected = [(0.0, 0.5), (0.0, 0.75), (0.5, 0.375), (0.25, 0.6875), (0.625, 0.34375)]
    for r, (c, i) in zip(got, expected):
        assert math.isclose(r.click_ma, c, abs_tol=1e-15) and math.isclose(r.impression_ma, i, abs_tol=1e-15)


@pytest.mark.parametrize("alpha", [0.5, 0.1, 0.001])
def test_long_series_across_blocks(spark, alpha):
    rng = random.Random(7)
    seqs = {"hot": [int(rng.random() < 0.2) for _ in range(5000)],
            "cold": [1, 1, 0], "clicks_first": [1] + [0] * 40}
    got = _series(spark, seqs, [alpha])
    for r in got:
        c, i = _sequential(seqs[r.ad_id], alpha)[r.n - 1]
        assert math.isclose(r.click_ma, c, rel_tol=1e-9, abs_tol=1e-300), (r, c)
        assert math.isclose(r.impression_ma, i, rel_tol=1e-9, abs_tol=1e-300), (r, i)
        assert math.isclose(r.click_ma + r.impression_ma, 1 - (1 - alpha) ** r.n, rel_tol=1e-9)


def test_latest_from_ages(spark):
    rng = random.Random(3)
    xs = [int(rng.random() < 0.3) for _ in range(3000)]
    rows = [("a", len(xs) - k, float(x)) for k, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "ad_id string, age long, x double")
    got = {r.alpha: r for r in ewma_latest(df, "ad_id", "age", "x", [0.1, 0.001]).collect()}
    for alpha in (0.1, 0.001):
        c, i = _sequential(xs, alpha)[-1]
        assert got[alpha].outcomes == 3000
        assert math.isclose(got[alpha].click_ma, c, rel_tol=1e-12)
        assert math.isclose(got[alpha].impression_ma, i, rel_tol=1e-12)


@pytest.mark.parametrize("alpha", [0.5, 0.1, 0.001])
def test_series_in_order_of_time_equals_a_loop_and_writes_no_table(spark, alpha):
    rng = random.Random(5)
    rows = [(key, rng.choice([0, 1, 2, 50]) * 300_000_000 + rng.randrange(1000), i, rng.random() < 0.3)
            for key, size in (("busy", 4000), ("quiet", 3)) for i in range(size)]
    df = spark.createDataFrame(rows, "ad_id string, us long, id long, x boolean").withColumn("at", F.timestamp_micros("us"))
    series = ewma_in_order(df.drop("us"), ["ad_id"], ["at", "id"], "x", alpha)
    assert not series.inputFiles()
    got = {(r.ad_id, r.n): r for r in series.collect()}
    for key in ("busy", "quiet"):
        ordered = sorted(r for r in rows if r[0] == key)
        for n, (row, (c, i)) in enumerate(zip(ordered, _sequential([int(r[3]) for r in ordered], alpha)), 1):
            r = got.pop((key, n))
            assert r.id == row[2]
            assert math.isclose(r.click_ma, c, rel_tol=1e-9, abs_tol=1e-300) and math.isclose(r.impression_ma, i, rel_tol=1e-9, abs_tol=1e-300)
    assert not got
