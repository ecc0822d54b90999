"""Matching clicks to impressions by user.

The seen-user rule: an event is *seen* when its user had any earlier event
in arrival order. An impression yields ``(ad, false)`` and, when seen, also
``(ad, true)``; a click yields ``(ad, true)`` only when seen. Being seen is
the same as not being the user's first event, so the rule needs only each
user's first event: a ``min`` per user, which Spark aggregates partially on
the map side, so a robot user with millions of events adds one partial row
per task. The first events are then matched back by message identity, a key
with no hot values, instead of by user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctrflow.functions.hashing import DEFAULT_BITS, DEFAULT_HASHES, filter_positions, shard_of
from ctrflow.operators.windows import floor_div
from ctrflow.sources.topics import ARRIVAL_ORDER, IDENTITY

MICROS = 1_000_000


def first_events(ev: DataFrame, group: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Identity of the first event of each group in ``order`` (ending with the identity), and the ``keep`` part of the group."""
    first = F.min(F.struct(*order)).alias("_first")
    return ev.groupBy(*group).agg(first).select(*keep, *[F.col(f"_first.{c}").alias(c) for c in IDENTITY])


def seen_flags(ev: DataFrame, order: Sequence[str] = ARRIVAL_ORDER, user: str = "user_id",
               scope: Sequence[str] = (), candidates: DataFrame | None = None) -> DataFrame:
    """Adds ``seen``: whether the user had an earlier event in ``order``.

    ``scope`` columns split the input into independent runs (for example one
    per consumer group), each with its own memory of users. ``candidates``
    may hold the same events with copies of messages left in; the first
    events are taken from it, which spares a de-duplication shuffle.
    """
    source = ev if candidates is None else candidates
    firsts = (source.groupBy(*scope, user).agg(F.min(F.struct(*order)).alias("_first"))
              .select(*scope, *[F.col(f"_first.{c}").alias(c) for c in IDENTITY])
              .withColumn("_is_first", F.lit(True)))
    return (ev.join(firsts, [*scope, *IDENTITY], "left")
            .withColumn("seen", F.col("_is_first").isNull())
            .drop("_is_first"))


def seen_within_flags(ev: DataFrame, ttl_s: int, time_col: str = "logged_at",
                      order: Sequence[str] = ARRIVAL_ORDER, user: str = "user_id") -> DataFrame:
    """Adds ``seen``: whether the user had an earlier event at most ``ttl_s`` before.

    Time is cut into buckets of ``ttl_s``. An event that is not first in its
    (user, bucket) has an earlier event less than ``ttl_s`` before it. For a
    first one, only the previous bucket can hold an event within ``ttl_s``,
    and the latest event there decides. Both facts come from one partial
    aggregate per (user, bucket), so no user is gathered in one task.
    """
    ttl_us = ttl_s * MICROS
    bucketed = ev.withColumn("_bucket", floor_div(F.unix_micros(F.col(time_col)), ttl_us))
    per_bucket = (bucketed.groupBy(user, "_bucket")
                  .agg(F.min(F.struct(*order)).alias("_first"),
                       F.max(F.unix_micros(F.col(time_col))).alias("_last_us")))
    previous = per_bucket.select(user, (F.col("_bucket") + 1).alias("_bucket"),
                                 F.col("_last_us").alias("_prev_last_us"))
    firsts = (per_bucket.join(previous, [user, "_bucket"], "left")
              .select(*[F.col(f"_first.{c}").alias(c) for c in IDENTITY],
                      F.unix_micros(F.col(f"_first.{time_col}")).alias("_first_us"),
                      "_prev_last_us"))
    firsts = firsts.select(
        *IDENTITY, F.lit(True).alias("_is_first"),
        (F.col("_prev_last_us").isNotNull()
         & (F.col("_prev_last_us") >= F.col("_first_us") - F.lit(ttl_us))).alias("_prev_close"))
    return (ev.join(firsts, IDENTITY, "left")
            .withColumn("seen", F.col("_is_first").isNull() | F.coalesce(F.col("_prev_close"), F.lit(False)))
            .drop("_is_first", "_prev_close"))


def outcomes_from_flags(flagged: DataFrame, flag: str = "seen") -> DataFrame:
    """One row per outcome: impressions give false (and true when seen), seen clicks true."""
    outcomes = (F.when(F.col("kind") == "impression",
                       F.when(F.col(flag), F.array(F.lit(False), F.lit(True)))
                       .otherwise(F.array(F.lit(False))))
                .otherwise(F.when(F.col(flag), F.array(F.lit(True)))
                           .otherwise(F.array().cast("array<boolean>"))))
    return flagged.withColumn("clicked", F.explode(outcomes))


def asof_latest(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str,
                right_time: str, out: str = "match_us", backward: bool = True,
                bucket_s: int = 60) -> DataFrame:
    """For each left row, the nearest right time on one side of its own time.

    ``backward``: the latest right time at or before the left time; else the
    earliest right time at or after it. Rows match on ``keys``; null times
    never match. ``out`` is in epoch microseconds, null when nothing matches.

    Time is cut into buckets. Inside a (keys, bucket) group the left and
    right rows are ordered together and a running max finds the match; a
    match from an earlier bucket comes from a table with one row per (keys,
    bucket), carried forward per key. No pairs are formed, and a hot key is
    split into as many tasks as it has buckets.
    """
    sign = 1 if backward else -1
    bucket_us = bucket_s * MICROS
    lt = F.lit(sign) * F.unix_micros(F.col(left_time))
    rt = F.lit(sign) * F.unix_micros(F.col(right_time))
    lefts = left.withColumn("_t", lt).withColumn("_side", F.lit(1))
    lefts = lefts.withColumn("_b", floor_div(F.col("_t"), bucket_us))
    rights = (right.where(F.col(right_time).isNotNull())
              .select(*keys, rt.alias("_t"), F.lit(0).alias("_side"))
              .withColumn("_b", floor_div(F.col("_t"), bucket_us)))

    both = lefts.where(F.col("_t").isNotNull()).unionByName(rights, allowMissingColumns=True)
    running = (Window.partitionBy(*keys, "_b").orderBy("_t", "_side")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_bucket = (both.withColumn("_near", F.max(F.when(F.col("_side") == 0, F.col("_t"))).over(running))
                 .where(F.col("_side") == 1))

    per_bucket = (rights.groupBy(*keys, "_b").agg(F.max("_t").alias("_bmax"))
                  .unionByName(in_bucket.select(*keys, "_b").distinct()
                               .withColumn("_bmax", F.lit(None).cast("bigint")))
                  .groupBy(*keys, "_b").agg(F.max("_bmax").alias("_bmax")))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, "_b", F.max("_bmax").over(earlier).alias("_prev"))

    matched = (in_bucket.join(carried, [*keys, "_b"], "left")
               .withColumn(out, F.lit(sign) * F.coalesce(F.col("_near"), F.col("_prev")))
               .drop("_t", "_side", "_b", "_near", "_prev"))
    unmatched_time = (lefts.where(F.col("_t").isNull())
                      .withColumn(out, F.lit(None).cast("bigint"))
                      .drop("_t", "_side", "_b"))
    return matched.unionByName(unmatched_time)


def asof_within(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str,
                right_time: str, max_gap_s: float, out: str = "match_us",
                backward: bool = True) -> DataFrame:
    """Like :func:`asof_latest`, but only right times within ``max_gap_s``.

    Buckets are ``max_gap_s`` wide and every right row is also placed in the
    next bucket, so a left row finds every candidate inside its own bucket:
    one shuffle and one window, no carried table. ``out`` is null when no
    right time lies within the gap.
    """
    sign = 1 if backward else -1
    width = max(int(max_gap_s * MICROS), 1)
    lt = F.lit(sign) * F.unix_micros(F.col(left_time))
    rt = F.lit(sign) * F.unix_micros(F.col(right_time))
    lefts = (left.withColumn("_t", lt).withColumn("_side", F.lit(1))
             .withColumn("_b", floor_div(F.col("_t"), width)))
    rights = (right.where(F.col(right_time).isNotNull())
              .select(*keys, rt.alias("_t"), F.lit(0).alias("_side"))
              .withColumn("_b", F.explode(F.array(floor_div(F.col("_t"), width),
                                                  floor_div(F.col("_t"), width) + 1))))
    both = lefts.where(F.col("_t").isNotNull()).unionByName(rights, allowMissingColumns=True)
    running = (Window.partitionBy(*keys, "_b").orderBy("_t", "_side")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    near = F.max(F.when(F.col("_side") == 0, F.col("_t"))).over(running)
    matched = (both.select("*", near.alias("_near")).where(F.col("_side") == 1)
               .withColumn(out, F.when(F.col("_t") - F.col("_near") <= F.lit(width),
                                       F.lit(sign) * F.col("_near")))
               .drop("_t", "_side", "_b", "_near"))
    no_time = (lefts.where(F.col("_t").isNull()).withColumn(out, F.lit(None).cast("bigint"))
               .drop("_t", "_side", "_b"))
    return matched.unionByName(no_time)


def interval_clicks(ev: DataFrame, max_delay_s: int = 20) -> DataFrame:
    """Clicks with ``matched``: an impression of the same user and ad at most
    ``max_delay_s`` before (or at) the click's event time."""
    imps = ev.where(F.col("kind") == "impression").select("user_id", "ad_id", F.col("ts").alias("_its"))
    clicks = ev.where(F.col("kind") == "click")
    found = asof_within(clicks, imps, ["user_id", "ad_id"], "ts", "_its", max_delay_s, "_imp_us")
    return found.withColumn("matched", F.col("_imp_us").isNotNull()).drop("_imp_us")


def click_delays(ev: DataFrame, bucket_s: int = 60) -> DataFrame:
    """Clicks with ``delay_us``: time since the latest impression of the same
    user and ad at or before the click, however long ago (null if none)."""
    imps = ev.where(F.col("kind") == "impression").select("user_id", "ad_id", F.col("ts").alias("_its"))
    clicks = ev.where(F.col("kind") == "click")
    with_latest = asof_latest(clicks, imps, ["user_id", "ad_id"], "ts", "_its", "_imp_us",
                              backward=True, bucket_s=bucket_s)
    return with_latest.withColumn("delay_us", F.unix_micros(F.col("ts")) - F.col("_imp_us")).drop("_imp_us")


def interval_outcomes(ev: DataFrame, max_delay_s: int = 20) -> DataFrame:
    """Every impression as false, and each click matched within the delay as true."""
    imps = ev.where(F.col("kind") == "impression").withColumn("clicked", F.lit(False))
    matched = (interval_clicks(ev, max_delay_s).where(F.col("matched"))
               .drop("matched").withColumn("clicked", F.lit(True)))
    return imps.unionByName(matched)


def clicked_impressions(ev: DataFrame, max_delay_s: int = 20) -> DataFrame:
    """Impressions with ``clicked``: a click of the same user and ad at most
    ``max_delay_s`` after (or at) the impression's event time."""
    clicks = ev.where(F.col("kind") == "click").select("user_id", "ad_id", F.col("ts").alias("_cts"))
    imps = ev.where(F.col("kind") == "impression")
    found = asof_within(imps, clicks, ["user_id", "ad_id"], "ts", "_cts", max_delay_s, "_click_us",
                        backward=False)
    return found.withColumn("clicked", F.col("_click_us").isNotNull()).drop("_click_us")


def in_delay_windows(at: str, max_delay_s: int) -> Column:
    """The two windows that hold an event at the time ``at``, each of twice the delay.

    The first half of a window holds the impressions that are settled in it;
    the clicks and later impressions that bear on them lie in the whole window.
    """
    return F.window(at, f"{2 * max_delay_s} seconds", f"{max_delay_s} seconds")


def credit_clicks(placed: DataFrame, max_delay_s: int = 20) -> DataFrame:
    """One row per impression: its columns, ``clicks`` credited to it and ``first_click_ts``.

    A click goes to the latest impression of its user and ad that is at most
    ``max_delay_s`` older; of several at one time, to that with the smallest
    partition and offset. ``placed`` holds the events (identity, ts,
    ``at``, user_id, ad_id, kind) once in each of the windows of
    :func:`in_delay_windows`, in the column ``window``. ``at`` is the event time or, where that is
    missing and so nothing matches, any other.

    A group is one user's and ad's events in one window, so no group grows
    with the length of the run, and both steps share its shuffle.
    """
    group = ["window", "user_id", "ad_id"]
    is_click = F.col("kind") == "click"
    # Of equally late impressions, the one to choose comes last, right before the clicks.
    so_far = Window.partitionBy(*group).orderBy("ts", is_click, F.col("kafka_partition").desc(), F.col("kafka_offset").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.struct(*IDENTITY, "ts")
    latest = F.last(F.when(~is_click & F.col("ts").isNotNull(), own), ignorenulls=True).over(so_far)
    near = F.unix_micros("ts") - F.unix_micros("_to.ts") <= max_delay_s * MICROS
    credited = placed.where(~is_click | F.col("ts").isNotNull()).withColumn("_latest", latest) \
        .withColumn("_to", F.when(is_click, F.col("_latest")).otherwise(own)).where(~is_click | near)
    settled = ~is_click & (F.unix_micros("at") < F.unix_micros("window.start") + max_delay_s * MICROS)
    return (credited.groupBy(*group, *[F.col(f"_to.{c}").alias(c) for c in [*IDENTITY, "ts"]])
            .agg(F.count_if(is_click).alias("clicks"), F.min(F.when(is_click, credited["ts"])).alias("first_click_ts"),
                 F.bool_or(settled).alias("_settled"))
            .where("_settled")
            .select(*IDENTITY, "ts", "user_id", "ad_id", "clicks", "first_click_ts"))


def bloom_flags(ev: DataFrame, bits: int = DEFAULT_BITS, hashes: int = DEFAULT_HASHES,
                shards: int | None = None, order: Sequence[str] = ARRIVAL_ORDER,
                user: str = "user_id", candidates: DataFrame | None = None) -> DataFrame:
    """Adds ``flagged``: the never-expiring Bloom filter's seen-before answer.

    The filter before an event holds exactly the positions of all earlier
    events, because adding a key whose positions are already set changes
    nothing. So an event is *not* flagged exactly when it is the first event
    to set one of its positions. Only a user's first event can be one, so
    positions are expanded for first events only; the first setter of each
    position is a ``min`` per position (at most ``bits`` rows per shard,
    aggregated partially), and the set of first setters is matched back by
    identity.
    With ``shards``, each shard of users has its own filter. ``candidates``
    may hold the same events with copies left in, as for :func:`seen_flags`.
    """
    source = ev if candidates is None else candidates
    # All events of a user share its positions, so only each user's first
    # event can be the first to set a position.
    order_only = [c for c in order if c not in IDENTITY]
    firsts = (source.groupBy(user).agg(F.min(F.struct(*order)).alias("_f"))
              .select(user, *[F.col(f"_f.{c}").alias(c) for c in order]))
    positioned = firsts.select(*IDENTITY, *order_only,
                               F.explode(F.array_distinct(filter_positions(F.col(user), bits, hashes)))
                               .alias("_pos"),
                               *([shard_of(F.col(user), shards).alias("shard")] if shards else []))
    group = ["shard", "_pos"] if shards else ["_pos"]
    setters = (first_events(positioned, group, order).distinct()
               .withColumn("_sets_bit", F.lit(True)))
    flagged = (ev.join(setters, IDENTITY, "left")
               .withColumn("flagged", F.col("_sets_bit").isNull())
               .drop("_sets_bit"))
    if shards:
        flagged = flagged.withColumn("shard", shard_of(F.col(user), shards))
    return flagged


def rotating_bloom_flags(numbered: DataFrame, bits: int = DEFAULT_BITS, hashes: int = DEFAULT_HASHES,
                         user: str = "user_id") -> tuple[DataFrame, DataFrame]:
    """Seen-before flags by filters that take turns, and how full each one got.

    ``numbered`` events have a unique ``number`` and the ``generation`` whose
    filter they enter. An event is ``seen`` when all its positions were set
    by earlier events of its generation, or all by the generation before.
    As with one filter, an event adds to its own filter exactly when it is
    the first to set one of its positions, which only a user's first event of
    the generation can be. So only those few are held against the filter before.
    """
    firsts = numbered.groupBy("generation", user).agg(F.min("number").alias("number"))
    positioned = firsts.select("generation", "number", F.explode(F.array_distinct(
        filter_positions(F.col(user), bits, hashes))).alias("position"))
    setters = positioned.groupBy("generation", "position").agg(F.min("number").alias("number"))
    previous = setters.select((F.col("generation") + 1).alias("generation"), "position", F.lit(True).alias("_was_set"))
    unseen = (positioned.join(setters.select("number").distinct(), "number", "left_semi")
              .join(previous, ["generation", "position"], "left")
              .groupBy("number").agg(F.bool_and(F.col("_was_set").isNotNull()).alias("_known"))
              .where(~F.col("_known")).select("number", F.lit(True).alias("_unseen")))
    flagged = numbered.join(unseen, "number", "left").withColumn("seen", F.col("_unseen").isNull()).drop("_unseen")
    fill = setters.groupBy("generation").agg(F.count("*").alias("bits_set")) \
        .withColumn("fill", F.col("bits_set") / F.lit(float(bits)))
    return flagged, fill


def first_position_times(ev: DataFrame, time_col: str = "logged_at", bits: int = DEFAULT_BITS,
                         hashes: int = DEFAULT_HASHES, user: str = "user_id") -> DataFrame:
    """Each filter position with the time it was first set.

    A position is first set by some user's first event, so the per-user
    earliest time is expanded, not every event.
    """
    firsts = ev.groupBy(user).agg(F.min(time_col).alias(time_col))
    return (firsts.select(F.col(time_col), F.explode(filter_positions(F.col(user), bits, hashes)).alias("pos"))
            .groupBy("pos").agg(F.min(time_col).alias("first_set")))
