"""A log of impressions with the clicks credited to each, kept from the live topics.

Both topics are read as one stream, whose events are kept by hour of event
time. Once all messages up to a moment must have come, neither a click nor a
later impression can change who gets which clicks before it: those impressions
are settled and appended to the log, each once. A message may come as late as
the given delay, and a click before its impression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.operators.matching import MICROS, credit_clicks, in_delay_windows
from ctrflow.plans.common import raw_messages
from ctrflow.plans.matching import MAX_DELAY_S
from ctrflow.session import work_path
from ctrflow.sources.topics import IDENTITY, stream_topic_files
from ctrflow.streaming.open_events import LONG_AGO, SettlingBatches
from ctrflow.streaming.replay import files_per_trigger, stage_end_of_input, stage_messages
from ctrflow.streaming.windowed import lateness_bound_s

REPLAY_BATCHES = 8
LOG_COLUMNS = [*IDENTITY, "ts", "user_id", "ad_id", "clicks", "first_click_ts"]


class AttributionBatches(SettlingBatches):
    """Settles the impressions whose clicks can no longer change.

    A message without an event time matches nothing; its arrival decides when
    it is settled.
    """

    columns = LOG_COLUMNS[:-2]

    def __init__(self, tables: str, log: str, delay_s: int, max_delay_s: int = MAX_DELAY_S) -> None:
        super().__init__(tables, delay_s)
        self.log, self.max_delay_s = log, max_delay_s

    def event_time(self):
        return F.coalesce("ts", "logged_at")

    def settled_until(self, newest_us: int | None) -> int:
        """The start of the first window that messages may still change, given the newest time read."""
        width = self.max_delay_s * MICROS
        return LONG_AGO if newest_us is None else (newest_us - self.delay_us) // width * width - width

    def needed(self, since: int, until: int) -> tuple[int, int]:
        return since, until + self.max_delay_s * MICROS

    def settle(self, events: DataFrame, since: int, until: int, number: int) -> None:
        start = F.unix_micros("window.start")
        # Copies of a message are equal rows, so they meet in the group of their user, ad and window.
        placed = (events.withColumn("window", in_delay_windows("at", self.max_delay_s))
                  .where((start >= since) & (start < until))
                  .repartition("window", "user_id", "ad_id").distinct())
        credit_clicks(placed, self.max_delay_s).select(*LOG_COLUMNS).write.mode("overwrite").parquet(f"{self.log}/batch={number}")


def start_attribution_stream(messages: DataFrame, checkpoint: str, log: str, delay_s: int,
                             max_delay_s: int = MAX_DELAY_S, trigger: dict | None = None):
    """Start the log of any message stream; returns the running query.

    Every micro-batch writes the impressions that it settles to a folder of
    its own under ``log``, so one that runs again repeats nothing.
    """
    step = AttributionBatches(f"{checkpoint}/tables", log, delay_s, max_delay_s)
    return (messages.writeStream.foreachBatch(lambda batch, number: step(batch, number))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def click_attribution_stream(spark: SparkSession, folder: str, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Every impression of the replayed topics with the clicks credited to it.

    The delay covers the latest message of the tables, so that
    all of them count.
    """
    raw = raw_messages(spark, folder)
    delay_s = lateness_bound_s(raw)
    root = work_path(spark, "attribution")
    files = stage_messages(raw, f"{root}/source", batches)
    end = raw.agg(F.max(F.greatest("ts", "logged_at"))).scalar() + F.make_interval(secs=F.lit(delay_s + 3 * MAX_DELAY_S))
    stage_end_of_input(spark, f"{root}/source", end)
    messages = stream_topic_files(spark, f"{root}/source", files_per_trigger(files, batches))
    start_attribution_stream(messages, f"{root}/checkpoint", f"{root}/log", delay_s,
                             trigger={"availableNow": True}).awaitTermination()
    return spark.read.parquet(f"{root}/log").select(*LOG_COLUMNS)
