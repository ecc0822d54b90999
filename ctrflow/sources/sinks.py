"""Sinks: tables, text reports and topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrflow.functions.records import join_payload


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write a result as a parquet table, optionally partitioned.

    Overwriting replaces the whole table, also partitions that ``df`` lacks.
    """
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_lines(df: DataFrame, path: str, column: str = "line", mode: str = "overwrite") -> None:
    """Write one text line per row of ``column``."""
    df.select(F.col(column).cast("string")).write.mode(mode).text(path)


def topic_messages(events: DataFrame, impression_topic: str = "impressions",
                   click_topic: str = "clicks") -> DataFrame:
    """Events as outgoing messages: the topic by kind, the value ``user,ad``."""
    return events.select(
        "*",
        F.when(F.col("kind") == "click", F.lit(click_topic))
        .otherwise(F.lit(impression_topic)).alias("out_topic"),
        join_payload(F.col("user_id"), F.col("ad_id")).alias("out_value"),
    )


def write_topic_folder(messages: DataFrame, path: str) -> None:
    """Messages to a folder with one sub-folder per topic."""
    (messages.select("out_topic", F.col("out_value").alias("value"))
     .write.mode("overwrite").partitionBy("out_topic").parquet(path))


def write_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Messages to a Kafka cluster; needs the Spark Kafka connector."""
    (messages.select(F.col("out_topic").alias("topic"), F.col("out_value").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())
