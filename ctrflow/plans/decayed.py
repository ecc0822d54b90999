"""Decayed click-through rate jobs.

Clicks are matched to users (by default with the seen-user rule), each
outcome becomes a 1/0 click indicator, and per ad two exponentially weighted
averages, of clicks and of impressions, are divided. The series is ordered
by the arrival of the producing message, with the impression outcome of a
message before its click outcome.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrflow.functions.hashing import DEFAULT_BITS, DEFAULT_CAPACITY, DEFAULT_HASHES
from ctrflow.functions.rates import report_line
from ctrflow.operators.ewma import decayed_rate, ewma_by_time, ewma_in_order, ewma_latest, ewma_series
from ctrflow.operators.matching import (bloom_flags, interval_outcomes, outcomes_from_flags,
                                        rotating_bloom_flags, seen_flags)
from ctrflow.operators.ordering import ordered_index
from ctrflow.plans.common import event_rows, events
from ctrflow.plans.matching import MATCH_EVENT_COLUMNS, hour_bounds, hours_between, seen_outcomes
from ctrflow.session import work_path
from ctrflow.sources.topics import ARRIVAL_ORDER, IDENTITY

ALPHA = 0.001
SERIES_COLUMNS = [*IDENTITY, "logged_at", "ad_id", "clicked", "n", "click_ma", "impression_ma", "ctr"]
SWEEP_ALPHAS = (0.1, 0.01, 0.001, 0.0001)
FIT_ALPHAS = (0.1, 0.03, 0.01, 0.003, 0.001, 0.0003)


def decayed_series(outcomes: DataFrame, alpha: float = ALPHA, order: Sequence[str] = ARRIVAL_ORDER,
                   scope: Sequence[str] = (), keep: Sequence[str] = ("logged_at",)) -> DataFrame:
    """The per-ad EWMA series of matched outcomes, one row per outcome.

    ``scope`` columns keep independent series per value (e.g. per consumer group).
    Of the other columns, the result has ``order``, ``clicked`` and ``keep``.
    """
    keys = [*scope, "ad_id"]
    series = ewma_in_order(outcomes.select(*dict.fromkeys([*keys, *order, "clicked", *keep])), keys, [*order, "clicked"], "clicked", alpha)
    return series.withColumn("ctr", decayed_rate())


def decayed_latest(outcomes: DataFrame, alphas: Sequence[float] = (ALPHA,),
                   order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Each ad's final averages and rate for each alpha.

    Outcomes are numbered from the end of each ad's series, so the final
    values are a plain weighted sum per ad.
    """
    newest_first = [F.col(c).desc() for c in [*order, "clicked"]]
    aged = ordered_index(outcomes.select(*order, "ad_id", "clicked"), newest_first,
                         group=["ad_id"], name="_age")
    latest = ewma_latest(aged.withColumn("_x", F.col("clicked").cast("double")),
                         "ad_id", "_age", "_x", alphas)
    return latest.withColumn("ctr", decayed_rate())


def decayed_ctr(spark: SparkSession, folder: str, alpha: float = ALPHA) -> DataFrame:
    """Decayed CTR series with the seen-user rule, one row per outcome."""
    return decayed_series(seen_outcomes(spark, folder), alpha).select(*SERIES_COLUMNS)


def decayed_ctr_latest(spark: SparkSession, folder: str, alpha: float = ALPHA) -> DataFrame:
    """Each ad's latest decayed CTR after all input."""
    return decayed_latest(seen_outcomes(spark, folder), [alpha]).select(
        "ad_id", "outcomes", "click_ma", "impression_ma", "ctr")


def decayed_ctr_report(spark: SparkSession, folder: str) -> DataFrame:
    """One ``Ad: <ad> Clickthrough: <rate>`` line per outcome."""
    return decayed_ctr(spark, folder).select(
        *IDENTITY, "clicked", report_line(F.col("ad_id"), F.col("ctr")).alias("line"))


def decayed_ctr_event_time(spark: SparkSession, folder: str, alpha: float = ALPHA) -> DataFrame:
    """Decayed CTR with matching and averaging ordered by event time."""
    order = ["ts", *IDENTITY]
    ev = events(spark, folder, MATCH_EVENT_COLUMNS).where(F.col("ts").isNotNull())
    outcomes = outcomes_from_flags(seen_flags(ev, order=order))
    return decayed_series(outcomes, alpha, order=order).select(*SERIES_COLUMNS)


def decayed_ctr_interval(spark: SparkSession, folder: str, alpha: float = ALPHA,
                         max_delay_s: int = 20) -> DataFrame:
    """Decayed CTR with clicks matched within ``max_delay_s`` of an impression."""
    outcomes = interval_outcomes(events(spark, folder, MATCH_EVENT_COLUMNS), max_delay_s)
    return decayed_series(outcomes, alpha).select(*SERIES_COLUMNS)


def decayed_ctr_bloom(spark: SparkSession, folder: str, alpha: float = ALPHA,
                      bits: int = DEFAULT_BITS, hashes: int = DEFAULT_HASHES) -> DataFrame:
    """Decayed CTR with the seen test made by one never-expiring Bloom filter."""
    rows = event_rows(spark, folder, [*IDENTITY, "logged_at", "user_id"])
    flagged = bloom_flags(events(spark, folder, MATCH_EVENT_COLUMNS), bits, hashes, candidates=rows)
    outcomes = outcomes_from_flags(flagged, flag="flagged")
    return decayed_series(outcomes, alpha).select(*SERIES_COLUMNS)


def decayed_ctr_bloom_rotating(spark: SparkSession, folder: str, alpha: float = ALPHA, capacity: int = DEFAULT_CAPACITY,
                               bits: int = DEFAULT_BITS, hashes: int = DEFAULT_HASHES,
                               fill_table: str | None = None) -> DataFrame:
    """Decayed CTR for endless runs: a new Bloom filter starts every ``capacity`` events.

    Only the current filter and the one before are asked, so their error
    stays that of a filter of ``capacity`` events, and users are forgotten
    after one to two generations. Each filter's share of bits set is written
    to ``fill_table``, by default a new folder under the checkpoint folder.
    """
    numbered = ordered_index(events(spark, folder, MATCH_EVENT_COLUMNS), ARRIVAL_ORDER, name="number")
    numbered = numbered.withColumn("generation", ((F.col("number") - 1) / capacity).cast("bigint"))
    flagged, fill = rotating_bloom_flags(numbered, bits, hashes)
    fill.write.mode("overwrite").parquet(fill_table or work_path(spark, "filter-fill"))
    return decayed_series(outcomes_from_flags(flagged), alpha, keep=["generation"]) \
        .select(*IDENTITY, "logged_at", "generation", "ad_id", "clicked", "n", "click_ma", "impression_ma", "ctr")


def decayed_ctr_by_time(spark: SparkSession, folder: str, alpha: float = ALPHA) -> DataFrame:
    """Decayed CTR whose weights fade per second of event time rather than per outcome.

    Busy and quiet ads then look back over the same stretch of time.
    """
    order = ["ts", *IDENTITY]
    ev = events(spark, folder, MATCH_EVENT_COLUMNS).where(F.col("ts").isNotNull())
    numbered = ordered_index(outcomes_from_flags(seen_flags(ev, order=order)), [*order, "clicked"], group=["ad_id"], name="n")
    series = ewma_by_time(numbered.withColumn("_x", F.col("clicked").cast("double")), "ad_id", "n", "ts", "_x", alpha)
    return series.select(*IDENTITY, "ts", "ad_id", "clicked", "click_ma", "impression_ma", decayed_rate().alias("ctr"))


def decayed_ctr_hourly_snapshot(spark: SparkSession, folder: str, alpha: float = ALPHA) -> DataFrame:
    """Each ad's latest decayed values at every hour boundary of arrival time."""
    series = decayed_series(seen_outcomes(spark, folder), alpha)
    hour_end = F.date_trunc("hour", "logged_at") + F.expr("INTERVAL 1 HOUR")
    last_in_hour = (series.groupBy("ad_id", hour_end.alias("as_of"))
                    .agg(F.max_by(F.struct("click_ma", "impression_ma", "ctr"), "n").alias("_v")))
    _, stop = hour_bounds(series.agg(F.min("logged_at")), series.agg(F.max("logged_at")))
    first_per_ad = last_in_hour.groupBy("ad_id").agg(F.min("as_of").alias("_from"))
    per_ad_grid = first_per_ad.select(
        "ad_id", F.explode(hours_between(F.col("_from"), stop)).alias("as_of"))
    carried = Window.partitionBy("ad_id").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    filled = (per_ad_grid.join(last_in_hour, ["ad_id", "as_of"], "left")
              .withColumn("_v", F.last("_v", ignorenulls=True).over(carried)))
    return filled.select("as_of", "ad_id", "_v.click_ma", "_v.impression_ma", "_v.ctr")


def ewma_running(spark: SparkSession, folder: str, alpha: float = ALPHA) -> DataFrame:
    """Running click and impression averages per ad over seen-rule outcomes."""
    series = decayed_series(seen_outcomes(spark, folder), alpha)
    return series.select(*IDENTITY, "clicked", "ad_id", "n", "click_ma", "impression_ma")


def ewma_latest_by_ad(spark: SparkSession, folder: str, alpha: float = ALPHA) -> DataFrame:
    """Final click and impression averages per ad."""
    return decayed_latest(seen_outcomes(spark, folder), [alpha]).select(
        "ad_id", "outcomes", "click_ma", "impression_ma")


def ewma_alpha_sweep(spark: SparkSession, folder: str, alphas: Sequence[float] = SWEEP_ALPHAS) -> DataFrame:
    """Latest decayed CTR per ad under several smoothing factors."""
    return decayed_latest(seen_outcomes(spark, folder), alphas).select(
        "ad_id", "alpha", "outcomes", "click_ma", "impression_ma", "ctr")


def ewma_alpha_fit(spark: SparkSession, folder: str, alphas: Sequence[float] = FIT_ALPHAS,
                   min_outcomes: int = 100) -> DataFrame:
    """Per ad, the alpha whose running rate best predicts the next click indicator.

    The prediction for an outcome is ``c / (c + i)`` of the averages before
    it (0.5 before the first); the averages before a row follow from the
    row's own values, ``c_prev = (c - alpha * x) / (1 - alpha)``, so no
    ordered window over the ad is needed.
    """
    outcomes = seen_outcomes(spark, folder)
    numbered = ordered_index(outcomes, [*ARRIVAL_ORDER, "clicked"], group=["ad_id"], name="n")
    x = F.col("clicked").cast("double")
    series = ewma_series(numbered.withColumn("_x", x), "ad_id", "n", "_x", list(alphas), with_alpha=True)
    prev_c = (F.col("click_ma") - F.col("alpha") * F.col("_x")) / (F.lit(1.0) - F.col("alpha"))
    prev_total = -F.expm1((F.col("n") - 1).cast("double") * F.log1p(-F.col("alpha")))
    prediction = F.when(F.col("n") == 1, F.lit(0.5)).otherwise(prev_c / prev_total)
    losses = (series.withColumn("_err", F.pow(F.col("_x") - prediction, 2))
              .groupBy("ad_id", "alpha").agg(F.avg("_err").alias("loss"), F.count("*").alias("outcomes"))
              .where(F.col("outcomes") >= min_outcomes))
    best = losses.groupBy("ad_id").agg(
        F.min(F.struct("loss", (-F.col("alpha")).alias("neg_alpha"), "outcomes")).alias("_b"))
    return best.select("ad_id", (-F.col("_b.neg_alpha")).alias("alpha"), F.col("_b.loss").alias("loss"),
                       F.col("_b.outcomes").alias("outcomes"))
