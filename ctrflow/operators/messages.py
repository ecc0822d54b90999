"""From raw topic rows to distinct messages and well-formed events.

Parsing is a pure function of the payload, and copies of a message are equal
rows, so every job parses and projects first and removes copies afterwards:
the de-duplication shuffle then carries a few short columns instead of
payloads of up to several kilobytes. The shuffle is keyed by the message
identity, which has no hot values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrflow.functions.records import (ad_field, decode_utf8, malformed_reason,
                                       payload_fields, user_field)
from ctrflow.sources.topics import IDENTITY

EVENT_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "ts", "logged_at",
                 "user_id", "ad_id", "kind"]


def parsed(raw: DataFrame) -> DataFrame:
    """Adds ``text`` (decoded payload), ``user_id``, ``ad_id`` and ``reason``.

    ``reason`` is null for a well-formed payload, else ``null_value`` or
    ``missing_ad``; ``user_id`` and ``ad_id`` are null unless well formed.
    """
    text = decode_utf8(F.col("value"))
    with_text = raw.withColumn("text", text).withColumn("_fields", payload_fields(F.col("text")))
    reason = malformed_reason(F.col("text"), F.col("_fields"))
    return (with_text
            .withColumn("reason", reason)
            .withColumn("user_id", F.when(F.col("reason").isNull(), user_field(F.col("_fields"))))
            .withColumn("ad_id", F.when(F.col("reason").isNull(), ad_field(F.col("_fields"))))
            .drop("_fields"))


def distinct_messages(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per message identity.

    Rows with the same identity are copies, so removing equal rows removes
    them. The rows are hash-partitioned by identity first: the distinct step
    then needs no second shuffle and runs as a hash aggregate (a
    ``first()``-per-column de-duplication would fall back to sorting), and
    joins on the identity later reuse the partitioning. A task holds all rows
    of its partition, so large inputs should come with a number of ``partitions``.
    """
    return (df.repartition(partitions, *IDENTITY) if partitions else df.repartition(*IDENTITY)).distinct()


def well_formed_events(raw: DataFrame, columns: Sequence[str] = EVENT_COLUMNS,
                       on_malformed: str = "drop", partitions: int | None = None) -> DataFrame:
    """Distinct well-formed messages with the requested event columns.

    Re-sent messages at other offsets are distinct messages and stay.
    ``on_malformed="fail"`` makes the job fail on the first payload without
    a user and an ad instead of leaving it out.
    """
    cols = list(dict.fromkeys([*IDENTITY, *columns]))
    rows = parsed(raw)
    if on_malformed == "fail":
        rows = rows.withColumn("reason", F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("malformed payload ("), F.col("reason"), F.lit(") at "),
                                   F.concat_ws("/", *[F.col(c).cast("string") for c in IDENTITY])))))
    elif on_malformed != "drop":
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    events = rows.where(F.col("reason").isNull()).select(*cols)
    return distinct_messages(events, partitions).select(*columns)


def well_formed_rows(raw: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Well-formed rows with copies of a message kept.

    For order statistics over the arrival key (a first event, a first
    setter) copies change nothing, since they share the key; reading these
    rows skips the de-duplication shuffle.
    """
    return parsed(raw).where(F.col("reason").isNull()).select(*columns)


def malformed_messages(raw: DataFrame) -> DataFrame:
    """Distinct messages whose payload yields no user and ad, with the reason."""
    bad = parsed(raw).where(F.col("reason").isNotNull()).select(
        *IDENTITY, "logged_at", F.col("text").alias("value"), "reason")
    return distinct_messages(bad)


def decoded_messages(raw: DataFrame) -> DataFrame:
    """Distinct messages with the payload decoded to text, untrimmed."""
    return distinct_messages(raw.select(*IDENTITY, "ts", "logged_at",
                                        decode_utf8(F.col("value")).alias("value")))


def message_ad_keys(raw: DataFrame) -> DataFrame:
    """Distinct messages with their second payload field, or null."""
    fields = payload_fields(decode_utf8(F.col("value")))
    return distinct_messages(raw.select(*IDENTITY, ad_field(fields).alias("ad_id")))


def indicator_columns(kind_col: str = "kind") -> list:
    """1/0 impression and click indicators of an event kind."""
    return [
        F.when(F.col(kind_col) == "impression", 1).otherwise(0).alias("is_impression"),
        F.when(F.col(kind_col) == "click", 1).otherwise(0).alias("is_click"),
    ]
