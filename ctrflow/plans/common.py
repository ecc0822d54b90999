"""Shared loading steps of the query plans.

Every plan takes a session and the folder that holds the tables, reads the
topic tables with their explicit schemas and derives what it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ctrflow.operators.messages import EVENT_COLUMNS, well_formed_events, well_formed_rows
from ctrflow.session import apply_sql_settings
from ctrflow.sources.topics import read_topic_folder

# Of the stored tables; about a million messages.
DISTINCT_BYTES = 32 << 20


def raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Both topic tables of ``folder`` as raw message rows."""
    apply_sql_settings(spark)
    return read_topic_folder(spark, folder)


def distinct_partitions(raw: DataFrame, partition_bytes: int = DISTINCT_BYTES) -> int | None:
    """In how many partitions copies of messages are removed; None leaves a small input to Spark.

    Merging partitions by their compressed size would give a task several
    million messages to hold at once.
    """
    size = int(raw._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    partitions = size // partition_bytes
    return partitions if partitions > raw.sparkSession.sparkContext.defaultParallelism else None


def events(spark: SparkSession, folder: str, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Distinct well-formed events of ``folder`` with the given columns."""
    raw = raw_messages(spark, folder)
    return well_formed_events(raw, columns, partitions=distinct_partitions(raw))


def event_rows(spark: SparkSession, folder: str, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Well-formed events of ``folder`` with copies of messages left in."""
    return well_formed_rows(raw_messages(spark, folder), columns)


# Reference SQL (DuckDB dialect) for the parsing every plan starts from, over
# views named after the tables. ``messages`` has one row per identity with the
# decoded text: valid UTF-8 as is, otherwise each undecodable byte (rendered
# as \xHH by the cast) replaced with U+FFFD. ``events`` keeps well-formed
# payloads, split on commas after trailing commas are trimmed.
MESSAGES_AND_EVENTS_SQL = r"""
WITH raw AS (
  SELECT topic, kafka_partition, kafka_offset, ts, logged_at, value, 'impression' AS kind
  FROM impression_records
  UNION ALL
  SELECT topic, kafka_partition, kafka_offset, ts, logged_at, value, 'click' AS kind
  FROM click_records
), messages AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset)
         topic, kafka_partition, kafka_offset, ts, logged_at, value, kind,
         CASE WHEN value IS NULL THEN NULL
              WHEN try(decode(value)) IS NOT NULL THEN decode(value)
              ELSE regexp_replace(value::VARCHAR, '\\x[0-9A-F][0-9A-F]', chr(65533), 'g')
         END AS text
  FROM raw
), fields AS (
  SELECT *, string_split(rtrim(text, ','), ',') AS parts FROM messages
), events AS (
  SELECT topic, kafka_partition, kafka_offset, ts, logged_at, kind,
         parts[1] AS user_id, parts[2] AS ad_id
  FROM fields
  WHERE text IS NOT NULL AND len(parts) >= 2
)
"""
