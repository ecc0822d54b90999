"""Exponentially weighted moving averages per key, computed in parallel.

With ``beta = 1 - alpha`` and the n-th value ``x[n]`` of a key's series,

    c[n] = alpha * x[n] + beta * c[n-1],   c[0] = 0,
    so c[n] = alpha * sum_j beta**(n-j) * x[j].

The recurrence looks sequential, but it is linear, so it splits into blocks
of ``B`` consecutive rows. Within block b (rows r = 1..B),

    c = alpha * beta**r * (E[b-1] + P[r]),   P[r] = sum_{i<=r} beta**-i * x[i],

where ``E[b-1]`` is the unscaled state at the end of the previous block and
``P`` is a running window sum over one block only. ``B`` is chosen so that
``beta**-B = e**100``: the block sums cannot overflow, and a block's state
shrinks by ``e**-100`` per later block, so the state entering a block is a
sum over at most the 8 blocks before it (older terms are below the smallest
double). That carry is a small aggregation over one row per block.

Every step is a built-in window or aggregate, partitioned by (key, block) or
by block summaries, so a hot key is spread over as many tasks as it has
blocks, and the result does not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_EXPONENT = 100.0
SMALLEST_EXPONENT = 745.0


def block_plan(alpha: float) -> tuple[float, int, int]:
    """``(lambda, block rows, carried blocks)`` for a smoothing factor."""
    if not 0.0 < alpha < 1.0:
        raise ValueError("alpha must be in (0, 1)")
    lam = -math.log1p(-alpha)
    rows = max(1, int(BLOCK_EXPONENT / lam))
    carried = max(1, math.ceil(SMALLEST_EXPONENT / (rows * lam)))
    return lam, rows, carried


def ewma_series(df: DataFrame, key: str | Sequence[str], index: str, x: str,
                alphas: Sequence[float], with_alpha: bool = False) -> DataFrame:
    """Adds ``click_ma`` and ``impression_ma``: EWMAs of ``x`` and ``1 - x``.

    ``index`` is the 1-based place of each row in its key's series and
    ``x`` is 1.0 or 0.0. With several alphas (or ``with_alpha``) each row is
    repeated per alpha with an ``alpha`` column.
    """
    keys = [key] if isinstance(key, str) else list(key)
    parts = []
    for alpha in alphas:
        lam, rows, carried = block_plan(alpha)
        parts.append(df.select(
            "*", F.lit(alpha).alias("alpha"), F.lit(lam).alias("_lam"),
            F.lit(rows).cast("bigint").alias("_B"), F.lit(carried).alias("_D"),
            ((F.col(index) - 1) / F.lit(rows)).cast("bigint").alias("_blk")))
    frame = parts[0]
    for part in parts[1:]:
        frame = frame.unionByName(part)
    frame = frame.withColumn("_r", F.col(index) - F.col("_blk") * F.col("_B"))

    group = ["alpha", *keys, "_blk"]
    xc = F.col(x).cast("double")
    grow = F.exp(F.col("_lam") * F.col("_r"))
    running = Window.partitionBy(*group).orderBy("_r").rowsBetween(Window.unboundedPreceding, 0)
    scanned = frame.select("*", F.sum(xc * grow).over(running).alias("_pc"),
                           F.sum((F.lit(1.0) - xc) * grow).over(running).alias("_pi"))

    # End-of-block states in closed form, exp(-lam * len) * sum(x * exp(lam * r)),
    # from the same (reused) shuffle as the scan, without a second sort.
    ends = (frame.groupBy(*group)
            .agg(F.max("_r").alias("_len"), F.first("_lam").alias("_lam"),
                 F.first("_B").alias("_B"), F.first("_D").alias("_D"),
                 F.sum(xc * grow).alias("_sc"), F.sum((F.lit(1.0) - xc) * grow).alias("_si")))
    ends = ends.select("alpha", *keys, "_blk", "_lam", "_B", "_D",
                       (F.exp(-F.col("_lam") * F.col("_len")) * F.col("_sc")).alias("_tc"),
                       (F.exp(-F.col("_lam") * F.col("_len")) * F.col("_si")).alias("_ti"))
    spread = ends.select("alpha", *keys, "_lam", "_B", "_tc", "_ti", "_blk",
                         F.explode(F.sequence(F.lit(0), F.col("_D") - 1)).alias("_d"))
    decay = F.exp(-F.col("_lam") * F.col("_B") * F.col("_d"))
    carry = (spread.groupBy("alpha", *keys, (F.col("_blk") + 1 + F.col("_d")).alias("_blk"))
             .agg(F.sum(F.col("_tc") * decay).alias("_ec"), F.sum(F.col("_ti") * decay).alias("_ei")))

    shrink = F.exp(-F.col("_lam") * F.col("_r"))
    out = (scanned.join(carry, group, "left")
           .withColumn("click_ma", F.col("alpha") * shrink * (F.coalesce("_ec", F.lit(0.0)) + F.col("_pc")))
           .withColumn("impression_ma", F.col("alpha") * shrink * (F.coalesce("_ei", F.lit(0.0)) + F.col("_pi")))
           .drop("_lam", "_B", "_D", "_blk", "_r", "_pc", "_pi", "_ec", "_ei"))
    if len(alphas) == 1 and not with_alpha:
        out = out.drop("alpha")
    return out


def ewma_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], x: str, alpha: float,
                  span_s: int = 300) -> DataFrame:
    """Adds ``n``, each row's 1-based place in its key's series, ``click_ma`` and ``impression_ma``.

    ``order`` starts with a time and is unique within a key. Each key's rows
    are shuffled once, by spans of ``span_s`` seconds, so a busy key has as
    many groups as it has spans. A span is numbered and summed up in blocks;
    what earlier blocks leave to it comes from a table of one row per block.
    """
    lam, rows, carried = block_plan(alpha)
    width = span_s * 1_000_000
    at = F.unix_micros(order[0])
    span = [*keys, "_span"]
    # Every column is part of the order, so that both uses below read the same shuffle.
    rest = [c for c in df.columns if c not in (*keys, *order)]
    place = F.row_number().over(Window.partitionBy(*span).orderBy(*order, *rest))
    frame = (df.withColumn("_span", F.coalesce(((at - F.pmod(at, F.lit(width))) / width).cast("bigint"), F.lit(-(1 << 62))))
             .withColumn("_place", place)
             .withColumn("_blk", ((F.col("_place") - 1) / rows).cast("int")))
    age = (F.col("_place") - F.col("_blk") * rows) * lam
    xc = F.col(x).cast("double")
    grown = {"_c": xc * F.exp(age), "_i": (F.lit(1.0) - xc) * F.exp(age)}

    blocks = frame.groupBy(*span, "_blk").agg(F.count("*").alias("_rows"), *[F.sum(v).alias(n) for n, v in grown.items()])
    series = Window.partitionBy(*keys).orderBy("_span", "_blk")
    blocks = (blocks.withColumn("_end", F.sum("_rows").over(series))
              .withColumn("_stretch", ((F.col("_end") - 1) / rows).cast("bigint"))
              .withColumn("_age", (F.col("_end") - F.col("_stretch") * rows) * lam))
    # Weights grow from the start of a stretch of ``rows`` rows; earlier stretches count e**-100 each.
    in_stretch = Window.partitionBy(*keys, "_stretch").orderBy("_end").rowsBetween(Window.unboundedPreceding, 0)
    by_stretch = Window.partitionBy(*keys).orderBy("_stretch")
    for name in grown:
        value = F.col(name) * F.exp(F.col("_age") - F.col("_rows") * lam)
        total = F.sum(value).over(in_stretch)
        for back in range(1, carried + 1):
            total += F.coalesce(F.sum(value).over(by_stretch.rangeBetween(-back, -back)), F.lit(0.0)) * math.exp(-back * rows * lam)
        blocks = blocks.withColumn(f"{name}_left", total * F.exp(-F.col("_age")))
    left = F.struct("_blk", (F.col("_end") - F.col("_rows")).alias("before"),
                    *[F.lag(f"{name}_left", 1, 0.0).over(series).alias(name) for name in grown])
    left = blocks.select(*span, left.alias("_left")).groupBy(*span).agg(F.array_sort(F.collect_list("_left")).alias("_left"))

    running = Window.partitionBy(*span, "_blk").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    own = F.element_at("_left", F.col("_blk") + 1)

    def average(name: str) -> Column:
        return F.lit(alpha) * F.exp(-age) * (own[name] + F.col(f"{name}_here"))

    return (frame.select("*", *[F.sum(v).over(running).alias(f"{name}_here") for name, v in grown.items()])
            .join(left, span)
            .withColumns({"n": own["before"] + F.col("_place") - F.col("_blk") * rows,
                          "click_ma": average("_c"), "impression_ma": average("_i")})
            .drop("_span", "_place", "_blk", "_left", "_c_here", "_i_here"))


def ewma_by_time(df: DataFrame, key: str, index: str, time: str, x: str, alpha: float,
                 block_rows: int = 100_000) -> DataFrame:
    """Adds ``click_ma`` and ``impression_ma``, whose weights fade per second of ``time``.

    With ``d`` seconds since the key's previous row, a value is
    ``alpha * x + (1 - alpha)**d * previous``, so each earlier row counts
    ``exp(-lam * (t - t_j))``. Time is cut into spans over which weights shrink by
    ``e**-100``, and a span's rows into blocks of ``block_rows`` by their
    place in the series, ``index``. A row adds up its own block, the earlier
    blocks of its span (one row each) and the ends of the spans before it.
    A busy key thus has as many tasks as blocks, however little time they cover.
    """
    lam, _, _ = block_plan(alpha)
    span_us = int(BLOCK_EXPONENT / lam * 1e6)
    spans = math.ceil(SMALLEST_EXPONENT / BLOCK_EXPONENT)
    at = F.unix_micros(time)
    since = F.pmod(at, F.lit(span_us))
    frame = (df.withColumn("_span", ((at - since) / span_us).cast("bigint"))
             .withColumn("_blk", ((F.col(index) - 1) / block_rows).cast("bigint"))
             .withColumn("_age", since / 1e6 * lam))
    xc = F.col(x).cast("double")
    grown = {"_c": xc * F.exp("_age"), "_i": (F.lit(1.0) - xc) * F.exp("_age")}
    running = Window.partitionBy(key, "_span", "_blk").orderBy(index).rowsBetween(Window.unboundedPreceding, 0)
    scanned = frame.select("*", *[F.sum(v).over(running).alias(f"{n}_here") for n, v in grown.items()])

    blocks = frame.groupBy(key, "_span", "_blk").agg(*[F.sum(v).alias(n) for n, v in grown.items()])
    earlier = Window.partitionBy(key, "_span").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select(key, "_span", "_blk", *[F.coalesce(F.sum(n).over(earlier), F.lit(0.0)).alias(f"{n}_before") for n in grown])
    carry = (blocks.groupBy(key, "_span").agg(*[F.sum(n).alias(n) for n in grown])
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(spans))).alias("_later"))
             .groupBy(key, (F.col("_span") + F.col("_later")).alias("_span"))
             .agg(*[F.sum(F.col(n) * F.exp(F.col("_later") * (-span_us / 1e6 * lam))).alias(f"{n}_carried") for n in grown]))

    def average(name: str) -> Column:
        total = F.col(f"{name}_here") + F.col(f"{name}_before") + F.coalesce(f"{name}_carried", F.lit(0.0))
        return F.lit(alpha) * F.exp(-F.col("_age")) * total

    return (scanned.join(before, [key, "_span", "_blk"]).join(carry, [key, "_span"], "left")
            .withColumns({"click_ma": average("_c"), "impression_ma": average("_i")})
            .drop("_span", "_blk", "_age", *[f"{n}_{part}" for n in grown for part in ("here", "before", "carried")]))


def ewma_latest(df: DataFrame, key: str, age: str, x: str, alphas: Sequence[float]) -> DataFrame:
    """Final averages per key and alpha from each row's ``age`` (1 = last row).

    ``c = alpha * sum(x * beta**(age - 1))``: a plain aggregate with partial
    aggregation, whose terms only shrink, so it cannot overflow.
    """
    aggs = [F.count("*").alias("outcomes")]
    xc = F.col(x).cast("double")
    for i, alpha in enumerate(alphas):
        lam = -math.log1p(-alpha)
        w = F.exp(F.lit(-lam) * (F.col(age) - 1).cast("double"))
        aggs += [(F.lit(alpha) * F.sum(xc * w)).alias(f"_c{i}"),
                 (F.lit(alpha) * F.sum((F.lit(1.0) - xc) * w)).alias(f"_i{i}")]
    per_key = df.groupBy(key).agg(*aggs)
    rows = [per_key.select(key, F.lit(alpha).alias("alpha"), "outcomes",
                           F.col(f"_c{i}").alias("click_ma"), F.col(f"_i{i}").alias("impression_ma"))
            for i, alpha in enumerate(alphas)]
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


def decayed_rate(click_ma: str = "click_ma", impression_ma: str = "impression_ma"):
    """Click average over impression average; null when the latter is 0."""
    return F.when(F.col(impression_ma) != 0, F.col(click_ma) / F.col(impression_ma))
