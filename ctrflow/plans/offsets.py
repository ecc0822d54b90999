"""Consumer offset jobs: resume points, backlog and commit regressions.

A consumer group resumes a topic partition at the offset of its latest
commit. The tables of resume points are one row per group and partition, a
size set by the topic layout rather than by traffic, so they are broadcast
to the message side; partitions are few and would make a shuffle join skew
badly. The broadcast is guarded by a row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrflow.operators.matching import first_events, outcomes_from_flags
from ctrflow.operators.messages import distinct_messages
from ctrflow.plans.common import MESSAGES_AND_EVENTS_SQL, events, raw_messages
from ctrflow.plans.decayed import decayed_series
from ctrflow.plans.matching import MATCH_EVENT_COLUMNS
from ctrflow.sources.topics import (ARRIVAL_ORDER, CLICK_TOPIC, IDENTITY, IMPRESSION_TOPIC, OFFSETS_TABLE,
                                    read_consumer_offsets, table_path)

PARTITION_KEYS = ["topic", "kafka_partition"]
GROUP_PARTITION_KEYS = ["consumer_group", "topic", "kafka_partition"]
BROADCAST_ROW_LIMIT = 200_000


def distinct_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Offset commits with repeated rows removed."""
    return read_consumer_offsets(spark, table_path(folder, OFFSETS_TABLE)).distinct()


def resume_offsets(commits: DataFrame) -> DataFrame:
    """Per group and partition, the offset of the latest commit (ties: larger offset)."""
    latest = F.max_by("committed_offset", F.struct("committed_at", "committed_offset"))
    return (commits.where(F.col("topic").isin(IMPRESSION_TOPIC, CLICK_TOPIC))
            .groupBy(*GROUP_PARTITION_KEYS).agg(latest.alias("resume_offset")))


def _small(df: DataFrame) -> DataFrame:
    """Broadcast a per-partition table when its row count is small enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROW_LIMIT else df


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Resume offset, end offset and unread messages per group and partition."""
    resume = _small(resume_offsets(distinct_commits(spark, folder)))
    ids = distinct_messages(raw_messages(spark, folder).select(*IDENTITY))
    ends = ids.groupBy(*PARTITION_KEYS).agg((F.max("kafka_offset") + 1).alias("end_offset"))
    pending = (ids.join(resume, PARTITION_KEYS)
               .where(F.col("kafka_offset") >= F.col("resume_offset"))
               .groupBy(*GROUP_PARTITION_KEYS).agg(F.count("*").alias("pending")))
    return (resume.join(ends, PARTITION_KEYS, "left")
            .join(pending, GROUP_PARTITION_KEYS, "left")
            .select(*GROUP_PARTITION_KEYS, "resume_offset", "end_offset",
                    F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending")))


def resume_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed messages each group would read after a restart."""
    resume = _small(resume_offsets(distinct_commits(spark, folder)))
    ev = events(spark, folder, [*IDENTITY, "logged_at", "user_id", "ad_id"])
    return (ev.join(resume, PARTITION_KEYS)
            .where(F.col("kafka_offset") >= F.col("resume_offset"))
            .select("consumer_group", *IDENTITY, "logged_at", "user_id", "ad_id"))


def offset_commit_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Commits whose offset is below the commit just before them."""
    commits = distinct_commits(spark, folder)
    order = Window.partitionBy(*GROUP_PARTITION_KEYS).orderBy("committed_at", "committed_offset")
    return (commits.withColumn("previous_offset", F.lag("committed_offset").over(order))
            .where(F.col("committed_offset") < F.col("previous_offset"))
            .select(*GROUP_PARTITION_KEYS, "committed_at", "committed_offset", "previous_offset"))


# Reference SQL (DuckDB) for the offset jobs.
_RESUME_SQL = """
, commits AS (SELECT DISTINCT * FROM consumer_offsets)
, resume AS (
  SELECT consumer_group, topic, kafka_partition,
         arg_max(committed_offset, (committed_at, committed_offset)) AS resume_offset
  FROM commits WHERE topic IN ('impressions', 'clicks') GROUP BY ALL
)
"""

CONSUMER_LAG_SQL = MESSAGES_AND_EVENTS_SQL + _RESUME_SQL + """
SELECT r.consumer_group, r.topic, r.kafka_partition, r.resume_offset,
       (SELECT max(m.kafka_offset) + 1 FROM messages m
         WHERE m.topic = r.topic AND m.kafka_partition = r.kafka_partition) AS end_offset,
       (SELECT count(*) FROM messages m WHERE m.topic = r.topic
         AND m.kafka_partition = r.kafka_partition AND m.kafka_offset >= r.resume_offset) AS pending
FROM resume r
"""

RESUME_BACKLOG_SQL = MESSAGES_AND_EVENTS_SQL + _RESUME_SQL + """
SELECT r.consumer_group, e.topic, e.kafka_partition, e.kafka_offset, e.logged_at, e.user_id, e.ad_id
FROM events e JOIN resume r USING (topic, kafka_partition)
WHERE e.kafka_offset >= r.resume_offset
"""

OFFSET_COMMIT_REGRESSIONS_SQL = """
WITH commits AS (SELECT DISTINCT * FROM consumer_offsets), ordered AS (
  SELECT *, lag(committed_offset) OVER (PARTITION BY consumer_group, topic, kafka_partition
                                        ORDER BY committed_at, committed_offset) AS previous_offset
  FROM commits
)
SELECT consumer_group, topic, kafka_partition, committed_at, committed_offset, previous_offset
FROM ordered WHERE committed_offset < previous_offset
"""


def replay_from_offsets(spark: SparkSession, folder: str, alpha: float = 0.001) -> DataFrame:
    """Decayed CTR of each group restarting without state, against a full replay.

    Each consumer group reads its backlog (messages at or after its resume
    offsets) with empty matching and averaging state. Every outcome of that
    restart is shown with the value the full replay gives the same outcome.

    Who was seen in a backlog was also seen in all messages, so the outcomes
    of a restart are among those of the full replay: its series is worked out
    first, and each restart takes its outcomes from there.
    """
    resume = _small(resume_offsets(distinct_commits(spark, folder)))
    ev = events(spark, folder, MATCH_EVENT_COLUMNS)
    in_backlog = F.col("kafka_offset") >= F.col("resume_offset")
    readers = (ev.join(resume, PARTITION_KEYS).where(in_backlog).drop("resume_offset")
               .unionByName(ev.withColumn("consumer_group", F.lit(None).cast("string"))))
    # The readers to which a message brings a user's first event; null stands for the full replay.
    firsts = (first_events(readers, ["consumer_group", "user_id"], keep=["consumer_group"]).groupBy(*IDENTITY)
              .agg(F.array_sort(F.collect_list("consumer_group")).alias("new_to"),
                   F.bool_or(F.col("consumer_group").isNull()).alias("new")))
    flagged = ev.join(firsts, IDENTITY, "left").withColumn("seen", ~F.coalesce("new", F.lit(False)))
    full = decayed_series(outcomes_from_flags(flagged), alpha, keep=["new_to"])
    new_to_group = F.coalesce(F.array_contains("new_to", F.col("consumer_group")), F.lit(False))
    restarted = (full.select(*ARRIVAL_ORDER, "ad_id", "clicked", "new_to", F.col("n").alias("full_n"), F.col("ctr").alias("full_ctr"))
                 .join(resume, PARTITION_KEYS).where(in_backlog & ~(F.col("clicked") & new_to_group)))
    return (decayed_series(restarted, alpha, scope=["consumer_group"], keep=["full_n", "full_ctr"])
            .select("consumer_group", *IDENTITY, "logged_at", "ad_id", "clicked", "n",
                    "click_ma", "impression_ma", "ctr", "full_n", "full_ctr",
                    (F.col("ctr") - F.col("full_ctr")).alias("ctr_difference")))
