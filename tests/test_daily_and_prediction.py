"""The nightly build's tables and books, exposure counts, and the click model."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ctrflow.plans import daily, matching, messages, prediction
from ctrflow.plans.common import events
from ctrflow.session import work_path


def test_lost_or_doubled_messages_break_the_books(spark, small_dir, monkeypatch):
    land = daily.land_topic_records

    def lossy(spark, folder, events_path, quarantine_path):
        """Loses one event on purpose."""
        land(spark, folder, f"{events_path}-all", quarantine_path)
        whole = spark.read.parquet(f"{events_path}-all")
        whole.where(F.col("kafka_offset") != whole.agg(F.min("kafka_offset")).scalar()).write.parquet(events_path)

    monkeypatch.setattr(daily, "land_topic_records", lossy)
    with pytest.raises(daily.BooksDoNotBalance, match="1 partitions have messages in neither"):
        daily.daily_ctr_build(spark, small_dir)


def test_impressions_never_grow_with_exposure(spark, mid_dir):
    rows = matching.ctr_by_exposure(spark, mid_dir).orderBy("exposure").collect()
    assert [r.exposure for r in rows] == list(range(1, len(rows) + 1))
    assert all(a.impressions >= b.impressions for a, b in zip(rows, rows[1:]))


def loss(rows, chance):
    return -sum(math.log(chance(r) if r.clicked else 1 - chance(r)) for r in rows) / len(rows)


def test_model_beats_the_constant_guess_and_knows_only_the_past(spark, mid_dir):
    model = work_path(spark, "model")
    rows = prediction.click_prediction(spark, mid_dir, model=model).collect()
    timed = events(spark, mid_dir, matching.MATCH_EVENT_COLUMNS).where("ts is not null")
    before = matching.clicked_impressions(timed.where(F.col("ts") < prediction.CUT))
    share = before.agg(F.avg(F.col("clicked").cast("double"))).first()[0]
    assert len(rows) == timed.where((F.col("ts") >= prediction.CUT) & (F.col("kind") == "impression")).count()
    assert loss(rows, lambda r: r.probability) < 0.99 * loss(rows, lambda r: share)
    new = spark.createDataFrame([("never met", "no such ad"), ("", "7")], "user_id string, ad_id string")
    assert all(0 < r.probability < 1 for r in prediction.score_impressions(new, model).collect())


def test_model_of_one_kind_of_outcome_still_scores(spark):
    # Impressions made up for the test; nobody clicks.
    shown = spark.range(50).selectExpr("'impressions' topic", "0 kafka_partition", "id kafka_offset", "timestamp_seconds(id * 60) ts",
                                       "concat('u', id % 5) user_id", "'7' ad_id", "'impression' kind")
    model = work_path(spark, "model")
    prediction.train_click_model(shown, model)
    assert all(0 < r.probability < 0.2 for r in prediction.score_impressions(shown.select("user_id", "ad_id"), model).collect())
