"""Sliding and tumbling window counts, and the windowed click-through rate.

Windows of ``size`` seconds start every ``slide`` seconds at multiples of the
slide since the epoch and hold times in ``[start, start + size)``. A row falls
in ``size / slide`` windows, so copying every row into each of its windows
(what ``window()`` does) multiplies the input by that factor before any
aggregation. Here rows are first counted per pane of ``gcd(size, slide)``
seconds, with map-side partial aggregation, and only the pane counts, which
grow with ads times time rather than with traffic, are spread over windows
and summed. The copies are made where they are summed, so they are never
shuffled. The result is identical and the copy step no longer scales with
the input.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrflow.functions.rates import click_rate
from ctrflow.operators.messages import indicator_columns

MICROS = 1_000_000
# A block of windows is so many times as long as a window, so few panes belong to two blocks.
BLOCK_WINDOWS = 10


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding toward minus infinity."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("bigint")


def window_sums(df: DataFrame, time_col: str, size_s: int, slide_s: int,
                keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` per sliding window and ``keys``.

    Output: ``window_start``, ``window_end``, the keys and the summed
    measures, for every window and key with at least one row. Rows with a
    null time fall in no window.
    """
    if slide_s <= 0 or size_s <= 0 or slide_s > size_s:
        raise ValueError("need 0 < slide <= size")
    pane_s = math.gcd(size_s, slide_s)
    pane_us, slide_us, size_us = pane_s * MICROS, slide_s * MICROS, size_s * MICROS
    panes = (df.where(F.col(time_col).isNotNull())
             .groupBy(floor_div(F.unix_micros(F.col(time_col)), pane_us).alias("_pane"), *keys)
             .agg(*[F.sum(m).alias(m) for m in measures]))
    # Window k starts at k * slide; it holds the pane p when
    # k * slide <= p * pane and (p + 1) * pane <= k * slide + size.
    pane_start = F.col("_pane") * F.lit(pane_us)
    first_k = -floor_div(-(pane_start + F.lit(pane_us) - F.lit(size_us)), slide_us)
    last_k = floor_div(pane_start, slide_us)
    # Panes, not windows, are shuffled: a task gets all panes of a key and a block of windows.
    block = BLOCK_WINDOWS * -(-size_s // slide_s)
    placed = panes.select(*keys, *measures, first_k.alias("_first"), last_k.alias("_last")).select(
        "*", F.explode(F.sequence(floor_div(F.col("_first"), block), floor_div(F.col("_last"), block))).alias("_block"))
    start_k = F.col("_block") * F.lit(block)
    own = F.sequence(F.greatest("_first", start_k), F.least(F.col("_last"), start_k + F.lit(block - 1)))
    spread = placed.repartition("_block", *keys).select("*", F.explode(own).alias("_k"))
    summed = spread.groupBy("_block", "_k", *keys).agg(*[F.sum(m).alias(m) for m in measures])
    start = F.timestamp_micros(F.col("_k") * F.lit(slide_us))
    return summed.select(
        start.alias("window_start"),
        (start + F.expr(f"INTERVAL {size_s} SECONDS")).alias("window_end"),
        *keys, *[F.col(m).cast("bigint").alias(m) for m in measures])


def with_indicators(events: DataFrame) -> DataFrame:
    """Events with 1/0 ``impressions`` and ``clicks`` columns from the kind."""
    imp, clk = indicator_columns()
    return events.select("*", imp.alias("impressions"), clk.alias("clicks"))


def sliding_ctr(events: DataFrame, time_col: str = "ts", size_s: int = 60,
                slide_s: int = 5, key: str = "ad_id") -> DataFrame:
    """Windowed CTR per ad: one row per window and ad with an impression.

    Clicks and impressions are counted independently in the windows of their
    own time, so the rate can exceed 1. It is never clamped.
    """
    counted = window_sums(with_indicators(events.select(time_col, key, "kind")),
                          time_col, size_s, slide_s, [key], ["impressions", "clicks"])
    return (counted.where(F.col("impressions") > 0)
            .withColumn("ctr", click_rate(F.col("clicks"), F.col("impressions"))))


def sliding_counts_by_kind(events: DataFrame, time_col: str = "ts", size_s: int = 60,
                           slide_s: int = 5, key: str = "ad_id") -> DataFrame:
    """Events per window, ad and kind (only nonzero counts)."""
    counted = window_sums(events.select(time_col, key, "kind", F.lit(1).alias("n")),
                          time_col, size_s, slide_s, [key, "kind"], ["n"])
    return counted.select("window_start", "window_end", key, "kind", "n")


def windowed_counts_left_join(events: DataFrame, time_col: str = "ts", size_s: int = 60,
                              slide_s: int = 5, key: str = "ad_id") -> DataFrame:
    """Impression counts per window left-joined with click counts.

    Both sides are window counts grouped by the same keys, so the join is
    co-partitioned on ``(window_start, key)``; windows without clicks keep a
    null click count and windows without impressions have no row.
    """
    counts = sliding_counts_by_kind(events, time_col, size_s, slide_s, key)
    imps = counts.where(F.col("kind") == "impression").select(
        "window_start", "window_end", key, F.col("n").alias("impressions"))
    clks = counts.where(F.col("kind") == "click").select(
        "window_start", key, F.col("n").alias("clicks"))
    return imps.join(clks, ["window_start", key], "left").select(
        "window_start", "window_end", key, "impressions", "clicks")


def tumbling_ctr(events: DataFrame, unit: str = "hour", time_col: str = "ts",
                 key: str = "ad_id", start_name: str = "hour_start") -> DataFrame:
    """CTR per ad in fixed, non-overlapping windows of one ``unit``."""
    imp, clk = indicator_columns()
    return (events.where(F.col(time_col).isNotNull())
            .groupBy(F.date_trunc(unit, F.col(time_col)).alias(start_name), key)
            .agg(F.sum(imp).cast("bigint").alias("impressions"),
                 F.sum(clk).cast("bigint").alias("clicks"))
            .where(F.col("impressions") > 0)
            .withColumn("ctr", click_rate(F.col("clicks"), F.col("impressions"))))
