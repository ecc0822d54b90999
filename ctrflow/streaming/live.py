"""The rate jobs as programs that are launched, run for a while, stop, and are launched again.

A launch reads the topics from where the last one stopped. Given stored topic
tables, it takes what arrived in the next so many seconds of their append
times, and without a run time all that is left. Given a Kafka cluster,
arrivals are as fast as the clock, so it runs for that many seconds. Open
windows, known users and averages wait in the checkpoint folder in between.

    python -m ctrflow.streaming.live windowed --tables /data/tables --seconds 180 \\
        --checkpoint /shared/ckpt --output /shared/out
    python -m ctrflow.streaming.live decayed --kafka broker:9092 --seconds 60 \\
        --checkpoint /shared/ckpt --output /shared/out

``output`` gets the rows in ``rows`` and the report in ``lines``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.functions.rates import report_line
from ctrflow.plans.common import raw_messages
from ctrflow.session import build_session, path_exists, work_path
from ctrflow.sources.topics import IDENTITY, stream_from_kafka, stream_topic_files
from ctrflow.streaming.decayed import start_decayed_stream
from ctrflow.streaming.replay import files_per_trigger, stage_end_of_input, stage_messages
from ctrflow.streaming.windowed import WINDOW_S, start_window_batches

RUN_S = 180
LAUNCH_BATCHES = 6
# Messages come in order of arrival; this keeps those that arrive at the same moment together.
ARRIVAL_DELAY = "1 second"


def take_arrivals(spark: SparkSession, tables: str, checkpoint: str, seconds: float | None) -> int:
    """Hands the next ``seconds`` of arrivals to the stream's folder; returns the number of its files.

    Where each launch stops is kept as a table. A launch that fails before it
    has noted that hands the same messages over again; the jobs count a
    message once. Without ``seconds``, markers follow that close all windows.
    """
    raw = raw_messages(spark, tables)
    stops = f"{checkpoint}/stops"
    start = raw.agg(F.unix_micros(F.min("logged_at"))) if not path_exists(spark, stops) \
        else spark.read.parquet(stops).agg(F.max("stop_us"))
    start_us = start.first()[0]
    last_us = raw.agg(F.unix_micros(F.max("logged_at"))).first()[0]
    if start_us is None or last_us is None:
        return 0
    stop_us = last_us + 1 if seconds is None else start_us + round(seconds * 1_000_000)
    arrived = F.unix_micros("logged_at")
    files = stage_messages(raw.where((arrived >= start_us) & (arrived < stop_us)), f"{checkpoint}/arrivals", LAUNCH_BATCHES)
    if seconds is None:
        stage_end_of_input(spark, f"{checkpoint}/arrivals", F.timestamp_micros(F.lit(last_us)) + F.make_interval(secs=F.lit(2 * WINDOW_S)))
    spark.createDataFrame([(stop_us,)], "stop_us long").write.mode("append").parquet(stops)
    return files


def start_windowed_rates(messages: DataFrame, checkpoint: str, output: str, trigger: dict):
    """The rates of windows over arrival time; each window is printed when it closes."""
    def write(closed: DataFrame, number: int) -> None:
        rows = closed.select("window_start", "window_end", "ad_id", "ctr", report_line(F.col("ad_id"), F.col("ctr")).alias("line"))
        rows.write.mode("overwrite").parquet(f"{output}/rows/batch={number}")
        rows.sparkSession.read.schema(rows.schema).parquet(f"{output}/rows/batch={number}") \
            .select("line").write.mode("overwrite").text(f"{output}/lines/batch={number}")

    return start_window_batches(messages, checkpoint, write, ARRIVAL_DELAY, trigger, time_col="logged_at")


def start_decayed_rates(messages: DataFrame, checkpoint: str, output: str, trigger: dict):
    """The decayed rates; each outcome is printed as it is processed."""
    return start_decayed_stream(messages, checkpoint, f"{output}/rows", trigger=trigger, report=f"{output}/lines")


JOBS = {"windowed": start_windowed_rates, "decayed": start_decayed_rates}


def launch(spark: SparkSession, job: str, checkpoint: str, output: str, seconds: float | None = RUN_S,
           tables: str | None = None, kafka: str | None = None) -> None:
    """Runs a job over ``seconds`` of arrivals from a folder of topic tables or a Kafka cluster, and stops."""
    if (tables is None) == (kafka is None):
        raise ValueError("name either a folder of tables or a Kafka cluster")
    state = f"{checkpoint}/{job}"
    if tables is None:
        query = JOBS[job](stream_from_kafka(spark, kafka), state, output, {"processingTime": "1 second"})
        query.awaitTermination(seconds)
        query.stop()
        return
    files = take_arrivals(spark, tables, checkpoint, seconds)
    if files:
        messages = stream_topic_files(spark, f"{checkpoint}/arrivals", files_per_trigger(files, LAUNCH_BATCHES))
        JOBS[job](messages, state, output, {"availableNow": True}).awaitTermination()


def launch_twice(spark: SparkSession, folder: str, job: str, seconds: float) -> DataFrame:
    """What two launches print together: one of ``seconds``, one for the rest."""
    root = work_path(spark, f"live-{job}")
    for run_time in (seconds, None):
        launch(spark, job, f"{root}/checkpoint", f"{root}/output", run_time, tables=folder)
    return spark.read.parquet(f"{root}/output/rows")


def live_windowed_run(spark: SparkSession, folder: str, seconds: float = RUN_S) -> DataFrame:
    """The windowed rates printed by a launch of ``seconds`` of arrivals and one for the rest."""
    return launch_twice(spark, folder, "windowed", seconds).select("window_start", "window_end", "ad_id", "ctr", "line")


def live_decayed_run(spark: SparkSession, folder: str, seconds: float = RUN_S) -> DataFrame:
    """The decayed rates printed by a launch of ``seconds`` of arrivals and one for the rest."""
    return launch_twice(spark, folder, "decayed", seconds) \
        .select(*IDENTITY, "clicked", "ad_id", "ctr", report_line(F.col("ad_id"), F.col("ctr")).alias("line"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ctrflow.streaming.live", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder with impression_records.parquet and click_records.parquet")
    source.add_argument("--kafka", help="bootstrap servers")
    parser.add_argument("--seconds", type=float, default=None, help="run time; by default until the tables or the process end")
    parser.add_argument("--checkpoint", required=True, help="shared folder; a later launch with the same one resumes")
    parser.add_argument("--output", required=True)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    launch(build_session(master=args.master), args.job, args.checkpoint, args.output, args.seconds, args.tables, args.kafka)


if __name__ == "__main__":
    main()
