"""Message-level jobs: landing, quarantine, export, replay and stream health.

These jobs work on distinct messages (copies of a delivery removed) and
report on the topics themselves: which payloads are malformed, which
messages were re-sent or arrived late, and how complete each partition is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.operators.messages import (decoded_messages, distinct_messages,
                                        malformed_messages, message_ad_keys)
from ctrflow.operators.ordering import ordered_index
from ctrflow.plans.common import MESSAGES_AND_EVENTS_SQL, events, raw_messages
from ctrflow.sources.sinks import topic_messages, write_table, write_topic_folder
from ctrflow.sources.topics import ARRIVAL_ORDER, IDENTITY

INGEST_COLUMNS = [*IDENTITY, "ts", "logged_at", "user_id", "ad_id", "kind"]


def topic_source_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Both topics as one typed source: one row per message, text decoded."""
    return decoded_messages(raw_messages(spark, folder)).select(
        *IDENTITY, "ts", "logged_at", "value")


def extract_ad_key(spark: SparkSession, folder: str) -> DataFrame:
    """The second payload field of every message, or null when it has none."""
    return message_ad_keys(raw_messages(spark, folder)).select(*IDENTITY, "ad_id")


def split_and_tag_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every well-formed message split into user and ad and tagged by kind."""
    return events(spark, folder, [*IDENTITY, "user_id", "ad_id", "kind"])


def ingest_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """The clean event table: one typed row per well-formed message."""
    return events(spark, folder, INGEST_COLUMNS)


def malformed_record_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose payload yields no user and ad, with the reason."""
    return malformed_messages(raw_messages(spark, folder)).select(
        *IDENTITY, "logged_at", "value", "reason")


def land_topic_records(spark: SparkSession, folder: str, events_path: str,
                       quarantine_path: str) -> None:
    """Write the event table partitioned by kind and the quarantine table.

    Every distinct message lands in exactly one of the two tables.
    """
    write_table(ingest_topic_records(spark, folder), events_path, partition_by=["kind"])
    write_table(malformed_record_quarantine(spark, folder), quarantine_path, partition_by=["reason"])


def topic_export(spark: SparkSession, folder: str) -> DataFrame:
    """Events as outgoing messages: topic by kind, value ``user,ad``."""
    out = topic_messages(events(spark, folder, [*IDENTITY, "user_id", "ad_id", "kind"]))
    return out.select(F.col("topic").alias("source_topic"), "kafka_partition", "kafka_offset",
                      "out_topic", F.col("out_value").alias("value"))


def export_topics(spark: SparkSession, folder: str, out_path: str) -> None:
    """Write the exported messages to a folder partitioned by topic."""
    out = topic_messages(events(spark, folder, [*IDENTITY, "user_id", "ad_id", "kind"]))
    write_topic_folder(out, out_path)


def union_event_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions and clicks merged in arrival order with their position."""
    ev = events(spark, folder, [*IDENTITY, "logged_at", "user_id", "ad_id", "kind"])
    return ordered_index(ev, ARRIVAL_ORDER, name="position").select(
        *IDENTITY, "logged_at", "user_id", "ad_id", "kind", "position")


def late_messages(spark: SparkSession, folder: str, max_lag_s: float = 60.0) -> DataFrame:
    """Messages appended more than ``max_lag_s`` after their event time."""
    msgs = distinct_messages(raw_messages(spark, folder).select(*IDENTITY, "ts", "logged_at"))
    lateness = (F.unix_micros("logged_at") - F.unix_micros("ts")).cast("double") / F.lit(1e6)
    return (msgs.where(F.col("ts").isNotNull())
            .withColumn("lateness_s", lateness)
            .where(F.col("lateness_s") > F.lit(float(max_lag_s)))
            .select(*IDENTITY, "ts", "logged_at", "lateness_s"))


def resent_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads with the same event time appended at several offsets of a partition."""
    msgs = distinct_messages(raw_messages(spark, folder).select(*IDENTITY, "ts", "value"))
    return (msgs.where(F.col("ts").isNotNull() & F.col("value").isNotNull())
            .groupBy("topic", "kafka_partition", "ts", "value")
            .agg(F.min("kafka_offset").alias("first_offset"), F.count("*").alias("copies"))
            .where(F.col("copies") > 1)
            .select("topic", "kafka_partition", "first_offset", "ts", "copies"))


def topic_rate_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and payload bytes per topic and minute of arrival."""
    msgs = distinct_messages(raw_messages(spark, folder).select(
        *IDENTITY, "logged_at", F.coalesce(F.octet_length("value"), F.lit(0)).alias("size")))
    return (msgs.groupBy("topic", F.date_trunc("minute", "logged_at").alias("minute_start"))
            .agg(F.count("*").alias("messages"), F.sum("size").cast("bigint").alias("bytes")))


def partition_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """First and last offset, messages present and offsets missing per partition."""
    ids = distinct_messages(raw_messages(spark, folder).select(*IDENTITY))
    return (ids.groupBy("topic", "kafka_partition")
            .agg(F.min("kafka_offset").alias("first_offset"),
                 F.max("kafka_offset").alias("last_offset"),
                 F.count("*").alias("messages"))
            .withColumn("missing", F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")))


# Reference SQL (DuckDB) for the message-level jobs.
SPLIT_AND_TAG_EVENTS_SQL = MESSAGES_AND_EVENTS_SQL + """
SELECT topic, kafka_partition, kafka_offset, user_id, ad_id, kind FROM events
"""

MALFORMED_RECORD_QUARANTINE_SQL = MESSAGES_AND_EVENTS_SQL + """
SELECT topic, kafka_partition, kafka_offset, logged_at, text AS value,
       CASE WHEN text IS NULL THEN 'null_value' ELSE 'missing_ad' END AS reason
FROM fields WHERE text IS NULL OR len(parts) < 2
"""

UNION_EVENT_STREAMS_SQL = MESSAGES_AND_EVENTS_SQL + """
SELECT topic, kafka_partition, kafka_offset, logged_at, user_id, ad_id, kind,
       row_number() OVER (ORDER BY logged_at, topic, kafka_partition, kafka_offset) AS position
FROM events
"""

LATE_MESSAGES_SQL = MESSAGES_AND_EVENTS_SQL + """
SELECT topic, kafka_partition, kafka_offset, ts, logged_at,
       (epoch_us(logged_at) - epoch_us(ts)) / 1e6 AS lateness_s
FROM messages WHERE ts IS NOT NULL AND (epoch_us(logged_at) - epoch_us(ts)) / 1e6 > 60
"""

RESENT_MESSAGES_SQL = MESSAGES_AND_EVENTS_SQL + """
SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, ts, count(*) AS copies
FROM messages WHERE ts IS NOT NULL AND value IS NOT NULL
GROUP BY topic, kafka_partition, ts, value HAVING count(*) > 1
"""

TOPIC_RATE_PER_MINUTE_SQL = MESSAGES_AND_EVENTS_SQL + """
SELECT topic, date_trunc('minute', logged_at) AS minute_start, count(*) AS messages,
       sum(coalesce(octet_length(value), 0))::BIGINT AS bytes
FROM messages GROUP BY ALL
"""

PARTITION_OFFSET_GAPS_SQL = MESSAGES_AND_EVENTS_SQL + """
SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       count(*) AS messages, max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing
FROM messages GROUP BY ALL
"""
