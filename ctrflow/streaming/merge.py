"""Incremental upserts fed in hourly batches of arrivals.

Tables are parquet folders partitioned by hour, so a batch rewrites or
appends only the partitions it touches and reads only the partitions it
can collide with. A message's identity always comes with the same append
time, so looking up known identities needs only the batch's own arrival
hours. A batch that was already merged finds all of its messages known and
changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.operators.messages import EVENT_COLUMNS, distinct_messages, well_formed_events, well_formed_rows
from ctrflow.operators.windows import window_sums, with_indicators
from ctrflow.functions.rates import click_rate
from ctrflow.plans.common import raw_messages
from ctrflow.session import path_exists, work_path
from ctrflow.sources.topics import IDENTITY


def _one_hour():
    return F.expr("INTERVAL 1 HOUR")


def arrival_hours(raw: DataFrame) -> list:
    """The whole hours of append time present in the input, in order, in seconds since 1970.

    Numbers stay the same in any time zone of the driver, unlike its datetimes.

    One value per hour of the input's time span, so the list stays small.
    """
    hours = raw.select(F.date_trunc("hour", "logged_at").alias("h")).distinct().orderBy("h")
    return [r.s for r in hours.select(F.unix_seconds("h").alias("s")).collect()]


def _at(hour: int):
    return F.timestamp_seconds(F.lit(hour))


def hour_batch(raw: DataFrame, first_hour, last_hour) -> DataFrame:
    """Messages appended from ``first_hour`` up to the end of ``last_hour``."""
    return raw.where((F.col("logged_at") >= _at(first_hour))
                     & (F.col("logged_at") < _at(last_hour) + _one_hour()))


def merge_new_messages(spark: SparkSession, target: str, batch: DataFrame, hours: Sequence) -> DataFrame:
    """Append the batch's messages whose identity is not in ``target`` yet.

    ``batch`` has the identity and ``arrival_hour`` columns; ``hours`` are
    the arrival hours it covers, used to prune the lookup. Returns the rows
    that were new.
    """
    if path_exists(spark, target):
        known = (spark.read.parquet(target)
                 .where(F.col("arrival_hour").isin([_at(h) for h in hours]))
                 .select(*IDENTITY))
        new = batch.join(known, IDENTITY, "left_anti")
    else:
        new = batch
    path = work_path(spark, "merge-batch")
    new.write.parquet(path)
    staged = spark.read.parquet(path)
    staged.write.mode("append").partitionBy("arrival_hour").parquet(target)
    return staged


def _event_batch(raw: DataFrame, first_hour, last_hour) -> DataFrame:
    return (well_formed_events(hour_batch(raw, first_hour, last_hour), EVENT_COLUMNS)
            .withColumn("arrival_hour", F.date_trunc("hour", "logged_at")))


def event_table_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the event table by merging overlapping hourly batches.

    Each batch holds its hour and the hour before; the last batch is merged
    twice. The final table has each well-formed message exactly once.
    """
    raw = raw_messages(spark, folder)
    hours = arrival_hours(raw)
    target = work_path(spark, "event-table")
    plan = [(hours[max(0, k - 1)], hours[k]) for k in range(len(hours))]
    plan.append(plan[-1])
    for first, last in plan:
        batch_hours = [h for h in hours if first <= h <= last]
        merge_new_messages(spark, target, _event_batch(raw, first, last), batch_hours)
    return spark.read.parquet(target).select(*EVENT_COLUMNS)


def windowed_ctr_merge(spark: SparkSession, folder: str, size_s: int = 60,
                       slide_s: int = 5) -> DataFrame:
    """Keep a windowed CTR table current by merging hourly batches of arrivals.

    Per batch: messages not seen before are appended to a table of seen
    messages partitioned by hour of event time; then every result partition
    (hour of window start) that the batch's event times touch is rebuilt
    from that table and overwritten. Late messages thus update windows
    written by earlier batches, and rerunning any batch, also after a crash
    between its two writes, leaves the same table.
    """
    landed = work_path(spark, "windowed-merge-arrivals")
    # Parsed and laid out by hour once, so that a batch does not read the others' arrivals.
    (_window_rows(raw_messages(spark, folder)).repartitionByRange("arrival_hour", "kafka_offset")
     .write.partitionBy("arrival_hour").parquet(landed))
    arrivals = spark.read.parquet(landed)
    hours = sorted(r.s for r in arrivals.select(F.unix_seconds("arrival_hour").alias("s")).distinct().collect())
    seen_table = work_path(spark, "windowed-merge-seen")
    results = work_path(spark, "windowed-merge-results")
    for hour in hours:
        _merge_window_rows(spark, arrivals.where(F.col("arrival_hour") == _at(hour)), seen_table, results, size_s, slide_s)
    table = spark.read.parquet(results)
    return (table.where(F.col("impressions") > 0)
            .select("window_start", "window_end", "ad_id", "impressions", "clicks",
                    click_rate(F.col("clicks"), F.col("impressions")).alias("ctr")))


def merge_window_batch(spark: SparkSession, batch_raw: DataFrame, seen_table: str, results: str,
                       size_s: int = 60, slide_s: int = 5) -> None:
    """Merge one batch of raw messages into the seen table and the window counts."""
    _merge_window_rows(spark, _window_rows(batch_raw), seen_table, results, size_s, slide_s)


def _window_rows(raw: DataFrame) -> DataFrame:
    """What the windows need of well-formed messages, with copies left in."""
    return (well_formed_rows(raw, [*IDENTITY, "ts", "ad_id", "kind", "logged_at"]).where(F.col("ts").isNotNull())
            .withColumn("arrival_hour", F.date_trunc("hour", "logged_at")).drop("logged_at"))


def _merge_window_rows(spark: SparkSession, rows: DataFrame, seen_table: str, results: str, size_s: int, slide_s: int) -> None:
    batch = rows.withColumn("ts_hour", F.date_trunc("hour", "ts"))
    # The windows that hold an event start in its hour or, early in an hour, in the one before.
    first_hour = F.date_trunc("hour", F.col("ts") - F.make_interval(secs=F.lit(size_s)))
    # A few rows for each hour of the time span.
    found = batch.select(*[F.unix_seconds(c).alias(name) for name, c in
                           [("last", F.col("ts_hour")), ("first", first_hour), ("arrival", F.col("arrival_hour"))]]).distinct().collect()
    if not found:
        return
    _append_unseen(spark, seen_table, batch, sorted({r.arrival for r in found}))
    touched = sorted({h for r in found for h in (r.first, r.last)})
    sources = sorted({h for t in touched for h in (t, t + 3600)})
    in_touched = [_at(h) for h in touched]
    seen = (spark.read.parquet(seen_table).where(F.col("ts_hour").isin([_at(h) for h in sources]))
            .where(F.col("ts_hour").isin(in_touched) | first_hour.isin(in_touched)))
    (window_sums(with_indicators(seen), "ts", size_s, slide_s, ["ad_id"], ["impressions", "clicks"])
     .withColumn("part_hour", F.date_trunc("hour", "window_start"))
     .where(F.col("part_hour").isin(in_touched))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part_hour").parquet(results))


def _append_unseen(spark: SparkSession, seen_table: str, batch: DataFrame, arrival_hours: Sequence) -> None:
    """Append the batch's messages whose identity is not in the seen table yet.

    Copies of a message share its append time, so only the batch's own
    arrival hours need to be looked up.
    """
    new = distinct_messages(batch)
    if path_exists(spark, seen_table):
        known = (spark.read.parquet(seen_table)
                 .where(F.col("arrival_hour").isin([_at(h) for h in arrival_hours]))
                 .select(*IDENTITY))
        new = new.join(known, IDENTITY, "left_anti")
    new.write.mode("append").partitionBy("ts_hour", "arrival_hour").parquet(seen_table)
