"""Streaming decayed CTR: each micro-batch goes through the batch operators.

The users seen so far are keyed state of the stream: a micro-batch looks up
its own users and reads no others. Small tables beside the checkpoint carry
what else it must know of earlier ones: the highest offset read from each
topic partition, each ad's averages, and the positions set in the Bloom
filter where one replaces the users. State, tables and sink have a version
per micro-batch, so one that runs again loses and repeats nothing.

Offsets rise within a topic partition. A message is a copy exactly when its
offset is not above the highest one read, however far its partition lags
behind the others.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.functions.hashing import DEFAULT_BITS, DEFAULT_HASHES, filter_positions
from ctrflow.functions.rates import report_line
from ctrflow.operators.ewma import decayed_rate
from ctrflow.operators.matching import outcomes_from_flags
from ctrflow.operators.messages import well_formed_rows
from ctrflow.plans.common import raw_messages
from ctrflow.plans.decayed import ALPHA, SERIES_COLUMNS, decayed_series
from ctrflow.session import state_partitions, work_path
from ctrflow.sources.topics import ARRIVAL_ORDER, stream_topic_files
from ctrflow.streaming.kept_tables import KeptTable
from ctrflow.streaming.replay import files_per_trigger, stage_messages

REPLAY_BATCHES = 12
PARTITION = ["topic", "kafka_partition"]
EVENT = [*ARRIVAL_ORDER, "ad_id", "kind"]


def arrivals(messages: DataFrame, new_users: bool = True) -> DataFrame:
    """The well-formed events of a message stream, and once for each user a row with ``is_new`` and only the user.

    That row comes in the micro-batch of the user's first event. Both parts
    read the same source at the same offsets.
    """
    events = well_formed_rows(messages, [*EVENT, "user_id"]).withColumn("is_new", F.lit(False))
    if not new_users:
        return events
    users = well_formed_rows(messages, ["user_id"]).dropDuplicates(["user_id"])
    return events.unionByName(users.withColumn("is_new", F.lit(True)), allowMissingColumns=True)


def first_of_new_users(rows: DataFrame) -> DataFrame:
    """The first event of each user that has a row with ``is_new``."""
    first = F.min(F.when(~F.col("is_new"), F.struct(*EVENT))).alias("_first")
    return rows.groupBy("user_id").agg(first, F.max("is_new").alias("_new")).filter(F.col("_new") & F.col("_first").isNotNull()) \
        .select("_first.*")


def seen_unless(events: DataFrame, unseen: DataFrame) -> DataFrame:
    """Each event once, with ``seen``: whether it is missing from ``unseen``.

    One shuffle by message removes copies and finds the unseen ones.
    """
    return events.select(*EVENT, F.lit(True).alias("seen")).unionByName(unseen.select(*EVENT, F.lit(False).alias("seen"))) \
        .groupBy(*EVENT).agg(F.min("seen").alias("seen"))


class DecayedBatches:
    """Turns micro-batches of messages into outcomes with their ads' averages.

    The micro-batches are those of :func:`arrivals`, with new users unless a Bloom filter replaces them.
    """

    def __init__(self, tables: str, sink: str, alpha: float = ALPHA, bloom: bool = False,
                 bits: int = DEFAULT_BITS, hashes: int = DEFAULT_HASHES, report: str | None = None) -> None:
        self.tables = tables
        self.offsets = KeptTable(f"{tables}/offsets", "topic string, kafka_partition int", "kafka_offset bigint")
        self.positions = KeptTable(f"{tables}/positions", "position bigint")
        self.averages = KeptTable(f"{tables}/averages", "ad_id string", "n bigint, click_ma double, impression_ma double")
        self.sink, self.report = sink, report
        self.alpha, self.bloom, self.bits, self.hashes = alpha, bloom, bits, hashes

    def __call__(self, batch: DataFrame, number: int) -> None:
        # Kept, as each further pass would go through the stream's state again.
        batch = batch.persist()
        try:
            read = self.offsets.before(batch.sparkSession, number).withColumnRenamed("kafka_offset", "_read")
            unread = batch.join(read, PARTITION, "left") \
                .filter(F.col("_read").isNull() | (F.col("kafka_offset") > F.col("_read"))).drop("_read")
            unseen = self.first_to_set(unread, number) if self.bloom else first_of_new_users(unread)
            self.write_series(outcomes_from_flags(seen_unless(unread.filter(~F.col("is_new")), unseen)), number)
            self.offsets.write(batch.filter(~F.col("is_new")).groupBy(*PARTITION).agg(F.max("kafka_offset").alias("kafka_offset")), number)
        finally:
            batch.unpersist()

    def first_to_set(self, events: DataFrame, number: int) -> DataFrame:
        """The events that one Bloom filter over all events has not seen: the first to set one of its positions.

        The time at which a position is first set is a plain minimum. Only
        events of those times are then compared in their full order.
        """
        position = F.explode(filter_positions(F.col("user_id"), self.bits, self.hashes)).alias("position")
        before = self.positions.before(events.sparkSession, number)
        times = events.select("logged_at", position).join(before, "position", "left_anti") \
            .groupBy("position").agg(F.min("logged_at").alias("logged_at")).persist()
        try:
            self.positions.write(times, number)
            path = f"{self.tables}/unseen/{number}"
            events.join(times.select("logged_at").distinct(), "logged_at", "left_semi").select(*EVENT, position) \
                .join(times, ["position", "logged_at"]).groupBy("position").agg(F.min(F.struct(*EVENT)).alias("_first")) \
                .select("_first.*").distinct().write.mode("overwrite").parquet(path)
        finally:
            times.unpersist()
        return events.sparkSession.read.schema(events.select(*EVENT).schema).parquet(path)

    def write_series(self, outcomes: DataFrame, number: int) -> None:
        """Appends the outcomes; an average that starts at 0 here adds to what is left of the earlier one."""
        carried = self.averages.before(outcomes.sparkSession, number) \
            .select("ad_id", F.col("n").alias("_n"), F.col("click_ma").alias("_clicks"), F.col("impression_ma").alias("_impressions"))
        left = F.exp(F.col("n") * math.log1p(-self.alpha))
        series = decayed_series(outcomes, self.alpha).join(carried, "ad_id", "left").withColumns({
            "click_ma": F.col("click_ma") + F.coalesce("_clicks", F.lit(0.0)) * left,
            "impression_ma": F.col("impression_ma") + F.coalesce("_impressions", F.lit(0.0)) * left,
            "n": F.col("n") + F.coalesce("_n", F.lit(0))}).withColumn("ctr", decayed_rate())
        path = f"{self.sink}/batch={number}"
        series.select(*SERIES_COLUMNS).write.mode("overwrite").parquet(path)
        written = outcomes.sparkSession.read.schema(series.select(*SERIES_COLUMNS).schema).parquet(path)
        if self.report:
            written.select(report_line(F.col("ad_id"), F.col("ctr"))).write.mode("overwrite").text(f"{self.report}/batch={number}")
        averages = [F.max_by(c, "n").alias(c) for c in ("click_ma", "impression_ma")]
        self.averages.write(written.groupBy("ad_id").agg(F.max("n").alias("n"), *averages), number)


def start_decayed_stream(messages: DataFrame, checkpoint: str, sink: str, alpha: float = ALPHA,
                         bloom: bool = False, trigger: dict | None = None, report: str | None = None):
    """Start the decayed CTR on any message stream (Kafka or file replay).

    Outcomes are appended to a parquet table at ``sink`` and, if ``report``
    names a folder, as lines of text there. Returns the running query.
    Arrival order within a micro-batch comes from the message columns, across
    micro-batches from the source.
    """
    step = DecayedBatches(f"{checkpoint}/tables", sink, alpha, bloom, report=report)
    with state_partitions(messages.sparkSession):
        return (arrivals(messages, new_users=not bloom).writeStream
                .foreachBatch(lambda batch, number: step(batch, number))
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "1 second"})).start())


def run_decayed_stream(spark: SparkSession, source: str, checkpoint: str, sink: str, alpha: float = ALPHA,
                       bloom: bool = False, per_trigger: int = 1, report: str | None = None) -> None:
    """Process every file now in ``source`` and stop; what was kept stays in ``checkpoint``."""
    start_decayed_stream(stream_topic_files(spark, source, per_trigger), checkpoint, sink, alpha, bloom,
                         {"availableNow": True}, report).awaitTermination()


def run_decayed_for(messages: DataFrame, checkpoint: str, sink: str, seconds: float,
                    alpha: float = ALPHA, bloom: bool = False, report: str | None = None) -> None:
    """Run the stream for ``seconds``, then stop; a later run with the same checkpoint resumes."""
    query = start_decayed_stream(messages, checkpoint, sink, alpha, bloom, report=report)
    query.awaitTermination(seconds)
    query.stop()


def replay_with_restart(spark: SparkSession, folder: str, cut: str, bloom: bool, batches: int) -> DataFrame:
    """Streams what was logged before ``cut``, stops, and resumes with the rest."""
    raw = raw_messages(spark, folder)
    root = work_path(spark, "decayed-stream")
    source, checkpoint, sink = f"{root}/source", f"{root}/checkpoint", f"{root}/sink"
    late = F.col("logged_at") >= F.to_timestamp(F.lit(cut))
    half = max(1, batches // 2)
    for part in (raw.where(~late), raw.where(late)):
        files = stage_messages(part, source, half)
        run_decayed_stream(spark, source, checkpoint, sink, bloom=bloom, per_trigger=files_per_trigger(files, half))
    return spark.read.parquet(sink).select(*SERIES_COLUMNS)


def decayed_ctr_stream(spark: SparkSession, folder: str, cut: str = "2026-11-02 12:00:00",
                       batches: int = REPLAY_BATCHES) -> DataFrame:
    """Both topics replayed as a stream with one restart; every emitted outcome."""
    return replay_with_restart(spark, folder, cut, False, batches)


def checkpoint_resume(spark: SparkSession, folder: str, cut: str = "2026-11-02 12:00:00",
                      batches: int = REPLAY_BATCHES) -> DataFrame:
    """Stop the decayed stream at the cut and resume it from its checkpoint."""
    return replay_with_restart(spark, folder, cut, False, batches)


def decayed_ctr_bloom_stream(spark: SparkSession, folder: str, cut: str = "2026-11-02 12:00:00",
                             batches: int = REPLAY_BATCHES) -> DataFrame:
    """The decayed stream with one Bloom filter as its memory of users, with one restart."""
    return replay_with_restart(spark, folder, cut, True, batches)
