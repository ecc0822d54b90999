"""The nightly build: four tables from the raw topics, and books that balance.

Each table is replaced as a whole, so running a night again leaves the same
tables. The build fails if a message is in none of them or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.plans.common import raw_messages
from ctrflow.plans.messages import land_topic_records
from ctrflow.plans.traffic import daily_totals
from ctrflow.plans.windowed import SLIDE_S, WINDOW_S, windowed_ctr_from_events
from ctrflow.session import work_path
from ctrflow.sources.sinks import write_table
from ctrflow.sources.topics import CLICK_TOPIC, IMPRESSION_TOPIC

PARTITION = ["topic", "kafka_partition"]


class BooksDoNotBalance(RuntimeError):
    """Some messages were lost or counted twice on the way into the tables."""


def partition_books(raw: DataFrame, events: DataFrame, quarantine: DataFrame) -> DataFrame:
    """What became of the messages of each topic partition, by the tables as written."""
    read = raw.groupBy(*PARTITION).agg(F.count("*").alias("records"), F.countDistinct("kafka_offset").alias("messages"))
    set_aside = quarantine.groupBy(*PARTITION).agg(F.count("*").alias("malformed"))
    kept = events.groupBy(*PARTITION).agg(F.count("*").alias("events"), F.count_if(F.col("ts").isNull()).alias("untimed"))
    return read.join(set_aside, PARTITION, "left").join(kept, PARTITION, "left") \
        .fillna(0, ["malformed", "events", "untimed"]) \
        .select(*PARTITION, "records", "messages", "malformed", "events", "untimed")


def broken_laws(books: DataFrame, rates: DataFrame, totals: DataFrame) -> list[str]:
    """What does not add up between the books, the windowed rates and the daily totals."""
    timed = {r.topic: r.n for r in books.groupBy("topic").agg(F.sum(F.col("events") - F.col("untimed")).alias("n")).collect()}
    impressions, clicks = timed.get(IMPRESSION_TOPIC, 0), timed.get(CLICK_TOPIC, 0)
    by_day = totals.agg(F.coalesce(F.sum("impressions"), F.lit(0)), F.coalesce(F.sum("clicks"), F.lit(0))).first()
    by_window = rates.agg(F.coalesce(F.sum("impressions"), F.lit(0))).first()[0]
    lost = books.where(F.col("messages") != F.col("malformed") + F.col("events")).count()
    found = {
        f"{lost} partitions have messages in neither or both of the event and quarantine tables": lost == 0,
        f"daily totals have {by_day[0]} impressions, the events {impressions}": by_day[0] == impressions,
        f"daily totals have {by_day[1]} clicks, the events {clicks}": by_day[1] == clicks,
        f"windows have {by_window} impressions, the events {impressions} in {WINDOW_S // SLIDE_S} windows each":
            by_window == impressions * (WINDOW_S // SLIDE_S),
    }
    return [law for law, holds in found.items() if not holds]


def daily_ctr_build(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write events, quarantine, windowed rates and daily totals, and return the balanced books.

    ``target`` is the folder of the tables, by default a new one under the
    checkpoint folder. Rates and totals are made from the event table, so
    the topics are parsed for the first two tables only.
    """
    target = target or work_path(spark, "daily-build")
    land_topic_records(spark, folder, f"{target}/events", f"{target}/quarantine")
    events, quarantine = (spark.read.parquet(f"{target}/{name}") for name in ("events", "quarantine"))
    write_table(windowed_ctr_from_events(events), f"{target}/windowed_rates")
    write_table(daily_totals(events), f"{target}/daily_totals")
    write_table(partition_books(raw_messages(spark, folder), events, quarantine), f"{target}/books")
    books, rates, totals = (spark.read.parquet(f"{target}/{name}") for name in ("books", "windowed_rates", "daily_totals"))
    broken = broken_laws(books, rates, totals)
    if broken:
        raise BooksDoNotBalance("; ".join(broken))
    return books
