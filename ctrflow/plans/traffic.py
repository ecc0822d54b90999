"""Whole-input traffic reports per ad and per user.

All of these are aggregations keyed by ad or user. Spark aggregates them
partially on the map side before the shuffle, so a hot ad or a robot user
contributes one partial row per map task rather than all of its events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrflow.functions.rates import click_rate, report_line
from ctrflow.functions.records import canonical_ad
from ctrflow.operators.messages import indicator_columns
from ctrflow.plans.common import MESSAGES_AND_EVENTS_SQL, events
from ctrflow.sources.sinks import write_lines


def ctr_by_ad_from_events(ev: DataFrame) -> DataFrame:
    """Impressions, clicks and their ratio per ad over the whole input."""
    imp, clk = indicator_columns()
    return (ev.groupBy("ad_id")
            .agg(F.sum(imp).cast("bigint").alias("impressions"),
                 F.sum(clk).cast("bigint").alias("clicks"))
            .where(F.col("impressions") > 0)
            .withColumn("ctr", click_rate(F.col("clicks"), F.col("impressions"))))


def ctr_by_ad(spark: SparkSession, folder: str) -> DataFrame:
    """Click messages over impression messages per ad; no windows or matching."""
    return ctr_by_ad_from_events(events(spark, folder, ["ad_id", "kind"]))


def ctr_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``Ad: <ad> Clickthrough: <rate>`` for the whole-input rate of each ad."""
    return ctr_by_ad(spark, folder).select(
        "ad_id", report_line(F.col("ad_id"), F.col("ctr")).alias("line"))


def write_ctr_report(spark: SparkSession, folder: str, out_path: str) -> None:
    """Write the report lines to a text sink."""
    write_lines(ctr_report_lines(spark, folder), out_path)


def top_ads_by_ctr(spark: SparkSession, folder: str, k: int = 20,
                   min_impressions: int = 1000) -> DataFrame:
    """The ``k`` ads with the highest CTR among ads with enough impressions."""
    ranked = (ctr_by_ad(spark, folder).where(F.col("impressions") >= min_impressions)
              .orderBy(F.desc("ctr"), F.desc("impressions"), F.asc("ad_id")).limit(k))
    order = Window.orderBy(F.desc("ctr"), F.desc("impressions"), F.asc("ad_id"))
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"),
                         "ad_id", "impressions", "clicks", "ctr")


def ad_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions, clicks, distinct users and CTR per ad and UTC day."""
    return daily_totals(events(spark, folder, ["ts", "user_id", "ad_id", "kind"]))


def daily_totals(ev: DataFrame) -> DataFrame:
    """The daily summary of an event table; events without a time belong to no day."""
    imp, clk = indicator_columns()
    return (ev.where(F.col("ts").isNotNull()).groupBy(F.to_date("ts").alias("day"), "ad_id")
            .agg(F.sum(imp).cast("bigint").alias("impressions"),
                 F.sum(clk).cast("bigint").alias("clicks"),
                 F.countDistinct("user_id").alias("users"))
            .withColumn("ctr", click_rate(F.col("clicks"), F.col("impressions"))))


def ad_traffic_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each ad's events and share of all well-formed events."""
    per_ad = events(spark, folder, ["ad_id"]).groupBy("ad_id").agg(F.count("*").alias("events"))
    total = per_ad.agg(F.sum("events")).scalar()
    return per_ad.withColumn("share", F.col("events").cast("double") / total.cast("double"))


def user_event_counts(ev: DataFrame) -> DataFrame:
    """Impressions, clicks and events per user."""
    imp, clk = indicator_columns()
    return (ev.groupBy("user_id")
            .agg(F.sum(imp).cast("bigint").alias("impressions"),
                 F.sum(clk).cast("bigint").alias("clicks"))
            .withColumn("events", F.col("impressions") + F.col("clicks")))


def user_frequency_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many users have one impression, two, three and so on."""
    imps = events(spark, folder, ["user_id", "kind"]).where(F.col("kind") == "impression")
    per_user = imps.groupBy("user_id").agg(F.count("*").alias("impressions"))
    return per_user.groupBy("impressions").agg(F.count("*").alias("users"))


def top_users_by_events(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most active users by well-formed events."""
    counts = user_event_counts(events(spark, folder, ["user_id", "kind"]))
    top = counts.orderBy(F.desc("events"), F.asc("user_id")).limit(k)
    order = Window.orderBy(F.desc("events"), F.asc("user_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "user_id", "impressions", "clicks", "events")


def _variants(per_value: DataFrame, value_col: str, folded_col: str) -> DataFrame:
    """Rows whose folded form is shared by at least two distinct values."""
    per_form = Window.partitionBy(folded_col)
    return (per_value.withColumn("_n", F.count("*").over(per_form))
            .where(F.col("_n") >= 2).select(folded_col, value_col, "events"))


def ad_key_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Ad ids that differ only by surrounding spaces or leading zeros."""
    per_ad = events(spark, folder, ["ad_id"]).groupBy("ad_id").agg(F.count("*").alias("events"))
    return _variants(per_ad.withColumn("canonical", canonical_ad(F.col("ad_id"))),
                     "ad_id", "canonical")


def user_id_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """User ids that are equal except for letter case."""
    per_user = events(spark, folder, ["user_id"]).groupBy("user_id").agg(F.count("*").alias("events"))
    return _variants(per_user.withColumn("folded", F.lower("user_id")), "user_id", "folded")


def _sketched_user():
    """The user id as a sketch counts it: never empty, since sketches skip empty strings."""
    return F.concat(F.lit("u"), F.col("user_id"))


def distinct_users_per_ad_approx(spark: SparkSession, folder: str,
                                 lg_nominal_entries: int = 12) -> DataFrame:
    """Distinct users per ad from a theta sketch of fixed size per ad.

    A sketch keeps at most ``2**lg_nominal_entries`` hashes, is exact while
    fewer distinct users than that were seen, and merges partial sketches
    across tasks, so a hot ad costs no more memory than a cold one.
    """
    ev = events(spark, folder, ["user_id", "ad_id"])
    return (ev.groupBy("ad_id")
            .agg(F.theta_sketch_agg(_sketched_user(), lg_nominal_entries).alias("_s"))
            .select("ad_id", F.round(F.theta_sketch_estimate("_s")).cast("bigint").alias("approx_users")))


def windowed_distinct_users_approx(spark: SparkSession, folder: str,
                                   lg_nominal_entries: int = 12) -> DataFrame:
    """Approximate distinct users per ad and UTC hour of event time."""
    ev = events(spark, folder, ["ts", "user_id", "ad_id"]).where(F.col("ts").isNotNull())
    return (ev.groupBy(F.date_trunc("hour", "ts").alias("hour_start"), "ad_id")
            .agg(F.theta_sketch_agg(_sketched_user(), lg_nominal_entries).alias("_s"))
            .select("hour_start", "ad_id",
                    F.round(F.theta_sketch_estimate("_s")).cast("bigint").alias("approx_users")))


def orphan_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad, clicks whose user never had an impression of that ad."""
    imp, clk = indicator_columns()
    pairs = (events(spark, folder, ["user_id", "ad_id", "kind"])
             .groupBy("ad_id", "user_id")
             .agg(F.sum(imp).alias("_imps"), F.sum(clk).alias("_clicks")))
    return (pairs.where(F.col("_clicks") > 0).groupBy("ad_id")
            .agg(F.sum("_clicks").cast("bigint").alias("clicks"),
                 F.sum(F.when(F.col("_imps") == 0, F.col("_clicks")).otherwise(0))
                 .cast("bigint").alias("orphans")))


def repeat_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Users who clicked one ad more than once: count and time span of the clicks."""
    clicks = events(spark, folder, ["ts", "user_id", "ad_id", "kind"]).where(F.col("kind") == "click")
    return (clicks.groupBy("user_id", "ad_id")
            .agg(F.count("*").alias("clicks"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"))
            .where(F.col("clicks") > 1)
            .withColumn("span_s", (F.unix_micros("last_ts") - F.unix_micros("first_ts"))
                        .cast("double") / F.lit(1e6)))


# Reference SQL (DuckDB) for the traffic reports.
CTR_BY_AD_SQL = MESSAGES_AND_EVENTS_SQL + """
SELECT ad_id, count(*) FILTER (WHERE kind = 'impression') AS impressions,
       count(*) FILTER (WHERE kind = 'click') AS clicks,
       count(*) FILTER (WHERE kind = 'click') / count(*) FILTER (WHERE kind = 'impression') AS ctr
FROM events GROUP BY ad_id HAVING count(*) FILTER (WHERE kind = 'impression') > 0
"""

TOP_ADS_BY_CTR_SQL = MESSAGES_AND_EVENTS_SQL + """
, per_ad AS (
  SELECT ad_id, count(*) FILTER (WHERE kind = 'impression') AS impressions,
         count(*) FILTER (WHERE kind = 'click') AS clicks
  FROM events GROUP BY ad_id
)
SELECT CAST(row_number() OVER (ORDER BY clicks / impressions DESC, impressions DESC, ad_id) AS INTEGER) AS rank,
       ad_id, impressions, clicks, clicks / impressions AS ctr
FROM per_ad WHERE impressions >= 1000
ORDER BY rank LIMIT 20
"""

AD_DAILY_SUMMARY_SQL = MESSAGES_AND_EVENTS_SQL + """
SELECT CAST(ts AS DATE) AS day, ad_id,
       count(*) FILTER (WHERE kind = 'impression') AS impressions,
       count(*) FILTER (WHERE kind = 'click') AS clicks,
       count(DISTINCT user_id) AS users,
       CASE WHEN count(*) FILTER (WHERE kind = 'impression') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE kind = 'click') / count(*) FILTER (WHERE kind = 'impression') END AS ctr
FROM events WHERE ts IS NOT NULL GROUP BY ALL
"""

AD_TRAFFIC_SHARE_SQL = MESSAGES_AND_EVENTS_SQL + """
SELECT ad_id, count(*) AS events, count(*) / sum(count(*)) OVER () AS share
FROM events GROUP BY ad_id
"""

USER_FREQUENCY_DISTRIBUTION_SQL = MESSAGES_AND_EVENTS_SQL + """
SELECT impressions, count(*) AS users FROM (
  SELECT user_id, count(*) AS impressions FROM events WHERE kind = 'impression' GROUP BY user_id
) GROUP BY impressions
"""

TOP_USERS_BY_EVENTS_SQL = MESSAGES_AND_EVENTS_SQL + """
, per_user AS (
  SELECT user_id, count(*) FILTER (WHERE kind = 'impression') AS impressions,
         count(*) FILTER (WHERE kind = 'click') AS clicks, count(*) AS events
  FROM events GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank,
       user_id, impressions, clicks, events
FROM per_user ORDER BY rank LIMIT 100
"""

AD_KEY_VARIANTS_SQL = MESSAGES_AND_EVENTS_SQL + """
, per_ad AS (
  SELECT ad_id, count(*) AS events,
         CASE WHEN ltrim(trim(ad_id, ' '), '0') = '' AND trim(ad_id, ' ') <> '' THEN '0'
              ELSE ltrim(trim(ad_id, ' '), '0') END AS canonical
  FROM events GROUP BY ad_id
)
SELECT canonical, ad_id, events FROM per_ad
WHERE canonical IN (SELECT canonical FROM per_ad GROUP BY canonical HAVING count(*) >= 2)
"""

ORPHAN_CLICKS_SQL = MESSAGES_AND_EVENTS_SQL + """
, pairs AS (
  SELECT ad_id, user_id, count(*) FILTER (WHERE kind = 'impression') AS imps,
         count(*) FILTER (WHERE kind = 'click') AS clicks
  FROM events GROUP BY ad_id, user_id
)
SELECT ad_id, sum(clicks)::BIGINT AS clicks, sum(CASE WHEN imps = 0 THEN clicks ELSE 0 END)::BIGINT AS orphans
FROM pairs WHERE clicks > 0 GROUP BY ad_id
"""
