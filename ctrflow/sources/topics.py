"""Topic message tables: explicit schemas, batch and stream readers.

Each topic is stored as one row per delivered message. A message is
identified by ``(topic, kafka_partition, kafka_offset)``; repeated rows with
the same identity are copies of one delivery. Readers never infer a schema,
so a changed file layout fails loudly instead of silently re-typing columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("kafka_partition", T.IntegerType(), False),
    T.StructField("kafka_offset", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("logged_at", T.TimestampType(), False),
    T.StructField("value", T.BinaryType(), True),
])

CONSUMER_OFFSET_SCHEMA = T.StructType([
    T.StructField("consumer_group", T.StringType(), False),
    T.StructField("topic", T.StringType(), False),
    T.StructField("kafka_partition", T.IntegerType(), False),
    T.StructField("committed_offset", T.LongType(), False),
    T.StructField("committed_at", T.TimestampType(), False),
    T.StructField("instance", T.StringType(), False),
])

# Message identity and the arrival order used by the order-dependent jobs.
IDENTITY = ["topic", "kafka_partition", "kafka_offset"]
ARRIVAL_ORDER = ["logged_at", "topic", "kafka_partition", "kafka_offset"]

IMPRESSION = "impression"
CLICK = "click"
IMPRESSION_TOPIC = "impressions"
CLICK_TOPIC = "clicks"

IMPRESSION_TABLE = "impression_records"
CLICK_TABLE = "click_records"
OFFSETS_TABLE = "consumer_offsets"


def table_path(folder: str, table: str) -> str:
    """Path of one parquet table in a folder of tables."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def topic_paths(folder: str) -> tuple[str, str]:
    """Impression and click table paths in a folder of tables."""
    return table_path(folder, IMPRESSION_TABLE), table_path(folder, CLICK_TABLE)


def read_topic_table(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """One topic table with its event kind, read with the explicit schema."""
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path).withColumn("kind", F.lit(kind))


def read_topics(spark: SparkSession, impressions_path: str, clicks_path: str) -> DataFrame:
    """Both topic tables as one message table; the kind comes from the table."""
    return read_topic_table(spark, impressions_path, IMPRESSION).unionByName(
        read_topic_table(spark, clicks_path, CLICK))


def read_topic_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Both topic tables of a folder of tables."""
    return read_topics(spark, *topic_paths(folder))


def read_consumer_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Offset commits of the consumer groups, read with the explicit schema."""
    return spark.read.schema(CONSUMER_OFFSET_SCHEMA).parquet(path)


def stream_topic_files(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """A folder of message files as a stream, oldest file first.

    The rows carry the kind column next to the message columns. Each trigger
    takes ``files_per_trigger`` files, so a folder written in arrival order is
    replayed in arrival order over many micro-batches.
    """
    schema = T.StructType(TOPIC_RECORD_SCHEMA.fields + [T.StructField("kind", T.StringType(), True)])
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", "false")
            .parquet(path))


def stream_from_kafka(spark: SparkSession, bootstrap_servers: str,
                      topics: tuple[str, str] = (IMPRESSION_TOPIC, CLICK_TOPIC),
                      starting_offsets: str = "latest") -> DataFrame:
    """Both topics from a Kafka cluster, shaped like the message tables.

    Needs the Spark Kafka connector on the classpath. The broker append time
    stands in for both the event time and the arrival time, as the payload
    carries no time of its own.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", ",".join(topics))
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("ts"),
        F.col("timestamp").alias("logged_at"),
        F.col("value"),
        F.when(F.col("topic") == topics[1], F.lit(CLICK)).otherwise(F.lit(IMPRESSION)).alias("kind"),
    )
