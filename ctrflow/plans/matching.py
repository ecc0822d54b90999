"""Click matching jobs: the seen-user rule, its variants, and their audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrflow.functions.hashing import DEFAULT_BITS, DEFAULT_HASHES
from ctrflow.functions.rates import click_rate
from ctrflow.operators.matching import (bloom_flags, click_delays, clicked_impressions,
                                        first_position_times, interval_clicks, interval_outcomes,
                                        outcomes_from_flags, seen_flags, seen_within_flags)
from ctrflow.operators.messages import parsed
from ctrflow.operators.ordering import ordered_index
from ctrflow.plans.common import MESSAGES_AND_EVENTS_SQL, event_rows, events, raw_messages
from ctrflow.sources.topics import ARRIVAL_ORDER, IDENTITY

MATCH_EVENT_COLUMNS = [*IDENTITY, "ts", "logged_at", "user_id", "ad_id", "kind"]
OUTCOME_COLUMNS = [*IDENTITY, "user_id", "ad_id", "clicked"]
MAX_DELAY_S = 20
TTL_S = 3600


def seen_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes of the seen-user rule in arrival order, with event columns."""
    ev = events(spark, folder, MATCH_EVENT_COLUMNS)
    firsts_from = event_rows(spark, folder, [*IDENTITY, "logged_at", "user_id"])
    return outcomes_from_flags(seen_flags(ev, candidates=firsts_from))


def match_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Any earlier event of the same user makes the current event a click."""
    return seen_outcomes(spark, folder).select(*OUTCOME_COLUMNS)


def match_seen_ttl(spark: SparkSession, folder: str, ttl_s: int = TTL_S) -> DataFrame:
    """The seen-user rule with memory that expires after ``ttl_s`` of arrival time."""
    flagged = seen_within_flags(events(spark, folder, MATCH_EVENT_COLUMNS), ttl_s)
    return outcomes_from_flags(flagged).select(*OUTCOME_COLUMNS)


def match_interval(spark: SparkSession, folder: str, max_delay_s: int = MAX_DELAY_S) -> DataFrame:
    """Clicks matched to an impression of the same user and ad within the delay."""
    return interval_outcomes(events(spark, folder, MATCH_EVENT_COLUMNS), max_delay_s).select(*OUTCOME_COLUMNS)


def outcome_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Seen-rule outcomes with complementary 1.0 / 0.0 click and impression values."""
    click_value = F.col("clicked").cast("double")
    return seen_outcomes(spark, folder).select(
        *IDENTITY, "clicked", click_value.alias("click_value"),
        (F.lit(1.0) - click_value).alias("impression_value"))


def interval_matched_ctr(spark: SparkSession, folder: str, max_delay_s: int = MAX_DELAY_S) -> DataFrame:
    """Per ad CTR counting only clicks matched within the delay."""
    ev = events(spark, folder, MATCH_EVENT_COLUMNS)
    imps = ev.where(F.col("kind") == "impression").groupBy("ad_id").agg(F.count("*").alias("impressions"))
    matched = (interval_clicks(ev, max_delay_s).where(F.col("matched"))
               .groupBy("ad_id").agg(F.count("*").alias("matched_clicks")))
    return (imps.join(matched, "ad_id", "left")
            .select("ad_id", "impressions",
                    F.coalesce("matched_clicks", F.lit(0)).cast("bigint").alias("matched_clicks"))
            .withColumn("ctr", click_rate(F.col("matched_clicks"), F.col("impressions"))))


def unique_click_ctr(spark: SparkSession, folder: str, max_delay_s: int = MAX_DELAY_S) -> DataFrame:
    """Per ad share of impressions clicked by the same user within the delay."""
    flagged = clicked_impressions(events(spark, folder, MATCH_EVENT_COLUMNS), max_delay_s)
    return (flagged.groupBy("ad_id")
            .agg(F.count("*").alias("impressions"),
                 F.count_if(F.col("clicked")).alias("clicked_impressions"))
            .withColumn("ctr", click_rate(F.col("clicked_impressions"), F.col("impressions"))))


def wilson_bounds(successes, trials, z: float = 1.959963984540054):
    """Wilson score interval of a proportion: ``(low, high)`` columns."""
    n = trials.cast("double")
    p = successes.cast("double") / n
    z2 = z * z
    centre = (p + F.lit(z2) / (2 * n)) / (1 + F.lit(z2) / n)
    spread = (F.lit(z) / (1 + F.lit(z2) / n)) * F.sqrt(p * (1 - p) / n + F.lit(z2) / (4 * n * n))
    return centre - spread, centre + spread


def unique_click_ctr_interval(spark: SparkSession, folder: str, max_delay_s: int = MAX_DELAY_S) -> DataFrame:
    """Per ad share of clicked impressions with its Wilson 95 % interval.

    The interval narrows with traffic, so ads with few impressions can be
    compared with busy ones without over-reading a lucky rate.
    """
    shares = unique_click_ctr(spark, folder, max_delay_s)
    low, high = wilson_bounds(F.col("clicked_impressions"), F.col("impressions"))
    return shares.select("ad_id", "impressions", "clicked_impressions", "ctr",
                         low.alias("ctr_low"), high.alias("ctr_high"))


def ctr_by_exposure(spark: SparkSession, folder: str, max_delay_s: int = MAX_DELAY_S) -> DataFrame:
    """Impressions and clicked impressions by how often the user had been shown the ad.

    The first impression of an ad to a user is exposure 1, and so on by event
    time. A message sent again at another offset was seen once. Unknown users
    (empty ids) and impressions without a time take no part. Numbers come from
    a range-partitioned order, so a robot that sees one ad all day does not
    gather in one task.
    """
    known = parsed(raw_messages(spark, folder)).where(F.col("reason").isNull() & (F.col("user_id") != "") & F.col("ts").isNotNull())
    once = known.select("topic", "kafka_partition", "ts", "value", "user_id", "ad_id", "kind").distinct()
    shown = clicked_impressions(once.drop("value"), max_delay_s).select("user_id", "ad_id", "ts", "clicked")
    return (ordered_index(shown, ["ts"], group=["user_id", "ad_id"], name="exposure").groupBy("exposure")
            .agg(F.count("*").alias("impressions"), F.count_if("clicked").alias("clicked_impressions"))
            .withColumn("ctr", click_rate(F.col("clicked_impressions"), F.col("impressions"))))


def click_delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per whole second of delay since the latest matching impression."""
    clicks = click_delays(events(spark, folder, MATCH_EVENT_COLUMNS))
    delay_s = F.floor(F.col("delay_us") / F.lit(1_000_000)).cast("bigint")
    return (clicks.where(F.col("delay_us").isNotNull())
            .groupBy(delay_s.alias("delay_s")).agg(F.count("*").alias("clicks")))


def seen_rule_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad, clicks credited by the seen-user rule beyond the interval rule."""
    ev = events(spark, folder, MATCH_EVENT_COLUMNS)
    seen = (outcomes_from_flags(seen_flags(ev)).where(F.col("clicked"))
            .groupBy("ad_id").agg(F.count("*").alias("clicks_seen")))
    interval = (interval_clicks(ev).where(F.col("matched"))
                .groupBy("ad_id").agg(F.count("*").alias("clicks_interval")))
    both = seen.join(interval, "ad_id", "full")
    return both.select("ad_id",
                       F.coalesce("clicks_seen", F.lit(0)).cast("bigint").alias("clicks_seen"),
                       F.coalesce("clicks_interval", F.lit(0)).cast("bigint").alias("clicks_interval")) \
        .withColumn("excess", F.col("clicks_seen") - F.col("clicks_interval"))


def click_before_impression(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad, clicks arriving before every impression of the same user and ad.

    Arrival time is cut into hours. Inside each (user, ad, hour) a window
    tells whether an impression came earlier in that hour; a table with one
    row per (user, ad, hour) tells whether one came in an earlier hour and
    whether the pair has one at all. A hot pair is thus split by hour, and
    the summary table grows with the time span, not with traffic.
    """
    ev = events(spark, folder, ["logged_at", *IDENTITY, "user_id", "ad_id", "kind"])
    pair_hour = ["user_id", "ad_id", "_hour"]
    both = ev.select("user_id", "ad_id", F.date_trunc("hour", "logged_at").alias("_hour"),
                     F.struct(*ARRIVAL_ORDER).alias("_key"),
                     (F.col("kind") == "impression").cast("int").alias("_imp"))
    earlier_in_hour = Window.partitionBy(*pair_hour).orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    clicks = (both.select("*", F.max("_imp").over(earlier_in_hour).alias("_imp_before"))
              .where(F.col("_imp") == 0))
    hours = both.groupBy(*pair_hour).agg(F.max("_imp").alias("_has_imp"))
    by_pair = Window.partitionBy("user_id", "ad_id")
    hours = hours.select(*pair_hour,
                         F.max("_has_imp").over(by_pair.orderBy("_hour")
                                                .rowsBetween(Window.unboundedPreceding, -1)).alias("_imp_earlier"),
                         F.max("_has_imp").over(by_pair).alias("_imp_any"))
    early = ((F.coalesce(F.col("_imp_before"), F.lit(0)) == 0)
             & (F.coalesce(F.col("_imp_earlier"), F.lit(0)) == 0) & (F.col("_imp_any") == 1))
    return (clicks.join(hours, pair_hour).where(early)
            .groupBy("ad_id").agg(F.count("*").alias("early_clicks")))


def matching_state_growth(spark: SparkSession, folder: str) -> DataFrame:
    """New and cumulative distinct users per hour of arrival."""
    ev = events(spark, folder, ["logged_at", "user_id"])
    hours = ev.select(F.date_trunc("hour", "logged_at").alias("hour_start")).distinct()
    new = (ev.groupBy("user_id").agg(F.min("logged_at").alias("_first"))
           .groupBy(F.date_trunc("hour", "_first").alias("hour_start"))
           .agg(F.count("*").alias("new_users")))
    running = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return (hours.join(new, "hour_start", "left")
            .select("hour_start", F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"))
            .withColumn("total_users", F.sum("new_users").over(running).cast("bigint")))


def bloom_seen_flag(spark: SparkSession, folder: str, bits: int = DEFAULT_BITS,
                    hashes: int = DEFAULT_HASHES) -> DataFrame:
    """The never-expiring Bloom filter's seen-before flag for every event."""
    ev = events(spark, folder, [*IDENTITY, "logged_at", "user_id"])
    rows = event_rows(spark, folder, [*IDENTITY, "logged_at", "user_id"])
    return bloom_flags(ev, bits, hashes, candidates=rows).select(*IDENTITY, "user_id", "flagged")


def bloom_sharded_seen_flag(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Seen-before flags with one Bloom filter per user shard."""
    ev = events(spark, folder, [*IDENTITY, "logged_at", "user_id"])
    rows = event_rows(spark, folder, [*IDENTITY, "logged_at", "user_id"])
    return bloom_flags(ev, shards=shards, candidates=rows).select(*IDENTITY, "user_id", "shard", "flagged")


def bloom_false_positives(spark: SparkSession, folder: str) -> DataFrame:
    """Per kind, events the Bloom test flags although the user had no earlier event."""
    ev = events(spark, folder, [*IDENTITY, "logged_at", "user_id", "kind"])
    rows = event_rows(spark, folder, [*IDENTITY, "logged_at", "user_id"])
    both = bloom_flags(seen_flags(ev, candidates=rows), candidates=rows)
    fp = F.count_if(F.col("flagged") & ~F.col("seen"))
    return (both.groupBy("kind")
            .agg(F.count("*").alias("events"), F.count_if("seen").alias("exact_seen"),
                 F.count_if("flagged").alias("bloom_seen"), fp.alias("false_positives"))
            .withColumn("false_positive_rate",
                        F.try_divide(F.col("false_positives").cast("double"),
                                     (F.col("events") - F.col("exact_seen")).cast("double"))))


def bloom_sharded_false_positives(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Per shard of the sharded Bloom flag: events, exact and Bloom seen counts, false positives.

    Shows how evenly users spread over shards and which shard's filter
    fills first, for choosing the number of shards for a target error.
    """
    ev = events(spark, folder, [*IDENTITY, "logged_at", "user_id"])
    rows = event_rows(spark, folder, [*IDENTITY, "logged_at", "user_id"])
    both = bloom_flags(seen_flags(ev, candidates=rows), shards=shards, candidates=rows)
    fp = F.count_if(F.col("flagged") & ~F.col("seen"))
    return (both.groupBy("shard")
            .agg(F.count("*").alias("events"), F.count_if("seen").alias("exact_seen"),
                 F.count_if("flagged").alias("bloom_seen"), fp.alias("false_positives"))
            .withColumn("false_positive_rate",
                        F.try_divide(F.col("false_positives").cast("double"),
                                     (F.col("events") - F.col("exact_seen")).cast("double"))))


def hour_bounds(first: DataFrame, last: DataFrame):
    """The hour after ``first`` and the first whole hour at or after ``last``.

    Both arguments are one-row, one-column frames used as scalar subqueries.
    """
    start = F.date_trunc("hour", first.scalar()) + F.expr("INTERVAL 1 HOUR")
    last_ts = last.scalar()
    stop = F.when(F.date_trunc("hour", last_ts) == last_ts, last_ts) \
        .otherwise(F.date_trunc("hour", last_ts) + F.expr("INTERVAL 1 HOUR"))
    return start, stop


def hours_between(start, stop):
    """The hours from ``start`` to ``stop``; null, so no row when exploded, if ``stop`` comes first."""
    return F.when(start <= stop, F.sequence(start, stop, F.expr("INTERVAL 1 HOUR")))


def hour_ends(first: DataFrame, last: DataFrame) -> DataFrame:
    """One row per whole hour between the bounds of :func:`hour_bounds`."""
    start, stop = hour_bounds(first, last)
    return first.sparkSession.range(1).select(
        F.explode(hours_between(start, stop)).alias("hour_end"))


def bloom_saturation_by_hour(spark: SparkSession, folder: str, bits: int = DEFAULT_BITS,
                             hashes: int = DEFAULT_HASHES) -> DataFrame:
    """Filter bits set before each hour end, and the false-positive rate that implies."""
    ev = events(spark, folder, ["logged_at", "user_id"])
    firsts = first_position_times(ev, "logged_at", bits, hashes)
    per_hour = (firsts.groupBy((F.date_trunc("hour", "first_set") + F.expr("INTERVAL 1 HOUR"))
                               .alias("hour_end")).agg(F.count("*").alias("_new")))
    grid = hour_ends(ev.agg(F.min("logged_at")), ev.agg(F.max("logged_at")))
    running = Window.orderBy("hour_end").rowsBetween(Window.unboundedPreceding, 0)
    fill = F.col("bits_set").cast("double") / F.lit(float(bits))
    return (grid.join(per_hour, "hour_end", "left")
            .withColumn("bits_set", F.sum(F.coalesce("_new", F.lit(0))).over(running).cast("bigint"))
            .select("hour_end", "bits_set", fill.alias("fill"), F.pow(fill, F.lit(float(hashes))).alias("expected_fp")))


# Reference SQL (DuckDB) for the matching jobs.
MATCH_SEEN_SQL = MESSAGES_AND_EVENTS_SQL + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY logged_at, topic, kafka_partition, kafka_offset) > 1 AS seen
  FROM events
)
SELECT topic, kafka_partition, kafka_offset, user_id, ad_id, false AS clicked FROM ranked WHERE kind = 'impression'
UNION ALL
SELECT topic, kafka_partition, kafka_offset, user_id, ad_id, true AS clicked FROM ranked WHERE seen
"""

MATCH_INTERVAL_SQL = MESSAGES_AND_EVENTS_SQL + """
SELECT topic, kafka_partition, kafka_offset, user_id, ad_id, false AS clicked FROM events WHERE kind = 'impression'
UNION ALL
SELECT c.topic, c.kafka_partition, c.kafka_offset, c.user_id, c.ad_id, true AS clicked
FROM events c WHERE c.kind = 'click' AND EXISTS (
  SELECT 1 FROM events i WHERE i.kind = 'impression' AND i.user_id = c.user_id AND i.ad_id = c.ad_id
    AND i.ts <= c.ts AND c.ts <= i.ts + INTERVAL 20 SECOND)
"""

MATCH_SEEN_TTL_SQL = MESSAGES_AND_EVENTS_SQL + """
, ranked AS (
  SELECT *, lag(logged_at) OVER (PARTITION BY user_id
                                 ORDER BY logged_at, topic, kafka_partition, kafka_offset) AS prev_at
  FROM events
), flagged AS (
  SELECT *, coalesce(prev_at >= logged_at - INTERVAL 3600 SECOND, false) AS seen FROM ranked
)
SELECT topic, kafka_partition, kafka_offset, user_id, ad_id, false AS clicked FROM flagged WHERE kind = 'impression'
UNION ALL
SELECT topic, kafka_partition, kafka_offset, user_id, ad_id, true AS clicked FROM flagged WHERE seen
"""

CLICK_DELAY_HISTOGRAM_SQL = MESSAGES_AND_EVENTS_SQL + """
, latest AS (
  SELECT c.topic, c.kafka_partition, c.kafka_offset, c.ts AS cts,
         (SELECT max(i.ts) FROM events i WHERE i.kind = 'impression' AND i.user_id = c.user_id
            AND i.ad_id = c.ad_id AND i.ts <= c.ts) AS its
  FROM events c WHERE c.kind = 'click' AND c.ts IS NOT NULL
)
SELECT CAST(floor((epoch_us(cts) - epoch_us(its)) / 1000000) AS BIGINT) AS delay_s, count(*) AS clicks
FROM latest WHERE its IS NOT NULL GROUP BY 1
"""

UNIQUE_CLICK_CTR_SQL = MESSAGES_AND_EVENTS_SQL + """
SELECT i.ad_id, count(*) AS impressions,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM events c WHERE c.kind = 'click' AND c.user_id = i.user_id AND c.ad_id = i.ad_id
           AND i.ts <= c.ts AND c.ts <= i.ts + INTERVAL 20 SECOND)) AS clicked_impressions,
       clicked_impressions / impressions AS ctr
FROM events i WHERE i.kind = 'impression' GROUP BY i.ad_id
"""

CTR_BY_EXPOSURE_SQL = MESSAGES_AND_EVENTS_SQL + """
, shown AS (
  SELECT DISTINCT topic, kafka_partition, ts, value, parts[1] AS user_id, parts[2] AS ad_id
  FROM fields WHERE kind = 'impression' AND text IS NOT NULL AND len(parts) >= 2 AND parts[1] <> '' AND ts IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id ORDER BY ts) AS exposure,
         EXISTS (SELECT 1 FROM events c WHERE c.kind = 'click' AND c.user_id = s.user_id AND c.ad_id = s.ad_id
                   AND s.ts <= c.ts AND c.ts <= s.ts + INTERVAL 20 SECOND) AS clicked
  FROM shown s
)
SELECT exposure, count(*) AS impressions, count(*) FILTER (WHERE clicked) AS clicked_impressions,
       clicked_impressions / impressions AS ctr
FROM numbered GROUP BY exposure
"""

UNIQUE_CLICK_CTR_INTERVAL_SQL = "WITH shares AS (" + UNIQUE_CLICK_CTR_SQL.strip() + """
)
SELECT ad_id, impressions, clicked_impressions, ctr,
       (ctr + 1.959963984540054 ^ 2 / (2 * impressions)) / (1 + 1.959963984540054 ^ 2 / impressions)
         - 1.959963984540054 / (1 + 1.959963984540054 ^ 2 / impressions)
           * sqrt(ctr * (1 - ctr) / impressions + 1.959963984540054 ^ 2 / (4 * impressions * impressions)) AS ctr_low,
       (ctr + 1.959963984540054 ^ 2 / (2 * impressions)) / (1 + 1.959963984540054 ^ 2 / impressions)
         + 1.959963984540054 / (1 + 1.959963984540054 ^ 2 / impressions)
           * sqrt(ctr * (1 - ctr) / impressions + 1.959963984540054 ^ 2 / (4 * impressions * impressions)) AS ctr_high
FROM shares
"""

CLICK_BEFORE_IMPRESSION_SQL = MESSAGES_AND_EVENTS_SQL + """
, first_imp AS (
  SELECT user_id, ad_id, min((logged_at, topic, kafka_partition, kafka_offset)) AS f
  FROM events WHERE kind = 'impression' GROUP BY ALL
)
SELECT c.ad_id, count(*) AS early_clicks
FROM events c JOIN first_imp USING (user_id, ad_id)
WHERE c.kind = 'click' AND (c.logged_at, c.topic, c.kafka_partition, c.kafka_offset) < f
GROUP BY c.ad_id
"""

MATCHING_STATE_GROWTH_SQL = MESSAGES_AND_EVENTS_SQL + """
, hours AS (SELECT DISTINCT date_trunc('hour', logged_at) AS hour_start FROM events)
, firsts AS (SELECT date_trunc('hour', min(logged_at)) AS hour_start FROM events GROUP BY user_id)
, new AS (SELECT hour_start, count(*) AS new_users FROM firsts GROUP BY ALL)
SELECT h.hour_start, coalesce(n.new_users, 0)::BIGINT AS new_users,
       sum(coalesce(n.new_users, 0)) OVER (ORDER BY h.hour_start)::BIGINT AS total_users
FROM hours h LEFT JOIN new n USING (hour_start)
"""

_INTERVAL_MATCHED_SQL = """
, matched AS (
  SELECT c.ad_id, c.topic, c.kafka_partition, c.kafka_offset FROM events c
  WHERE c.kind = 'click' AND EXISTS (
    SELECT 1 FROM events i WHERE i.kind = 'impression' AND i.user_id = c.user_id AND i.ad_id = c.ad_id
      AND i.ts <= c.ts AND c.ts <= i.ts + INTERVAL 20 SECOND)
)
"""

INTERVAL_MATCHED_CTR_SQL = MESSAGES_AND_EVENTS_SQL + _INTERVAL_MATCHED_SQL + """
, imps AS (SELECT ad_id, count(*) AS impressions FROM events WHERE kind = 'impression' GROUP BY ad_id)
, mc AS (SELECT ad_id, count(*) AS matched_clicks FROM matched GROUP BY ad_id)
SELECT i.ad_id, i.impressions, coalesce(m.matched_clicks, 0)::BIGINT AS matched_clicks,
       coalesce(m.matched_clicks, 0) / i.impressions AS ctr
FROM imps i LEFT JOIN mc m USING (ad_id)
"""

SEEN_RULE_INFLATION_SQL = MESSAGES_AND_EVENTS_SQL + _INTERVAL_MATCHED_SQL + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY logged_at, topic, kafka_partition, kafka_offset) > 1 AS seen
  FROM events
), s AS (SELECT ad_id, count(*) AS clicks_seen FROM ranked WHERE seen GROUP BY ad_id)
, m AS (SELECT ad_id, count(*) AS clicks_interval FROM matched GROUP BY ad_id)
SELECT ad_id, coalesce(clicks_seen, 0)::BIGINT AS clicks_seen,
       coalesce(clicks_interval, 0)::BIGINT AS clicks_interval,
       (coalesce(clicks_seen, 0) - coalesce(clicks_interval, 0))::BIGINT AS excess
FROM s FULL JOIN m USING (ad_id)
"""
