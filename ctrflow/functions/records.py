"""Column expressions for topic message payloads.

A payload is UTF-8 text ``<user id>,<ad id>``. It is split on every comma with
no trimming, and, as a JVM ``String.split`` does, trailing empty fields are
dropped, so ``u`` and ``u,`` carry no ad while ``u,,x`` carries the empty ad.
Fields after the second are ignored. All functions here are built-in Spark
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_VALUE = "null_value"
MISSING_AD = "missing_ad"


def decode_utf8(value: Column) -> Column:
    """Binary payload to text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def payload_fields(text: Column) -> Column:
    """At most the first three comma-separated fields, trailing empties dropped.

    Trimming trailing commas first gives the JVM split rule; the limit of three
    keeps long payloads from being cut into many pieces when only two matter.
    """
    return F.split(F.rtrim(text, F.lit(",")), ",", 3)


def user_field(fields: Column) -> Column:
    """First field; only meaningful when the record is well formed."""
    return F.get(fields, 0)


def ad_field(fields: Column) -> Column:
    """Second field, or null when there is none."""
    return F.get(fields, 1)


def malformed_reason(text: Column, fields: Column) -> Column:
    """Why a payload yields no user and ad, or null when it is well formed."""
    return (F.when(text.isNull(), F.lit(NULL_VALUE))
            .when(F.size(fields) < 2, F.lit(MISSING_AD)))


def canonical_ad(ad_id: Column) -> Column:
    """Ad id with ASCII spaces trimmed at both ends and leading zeros removed.

    A value made only of zeros keeps one zero.
    """
    trimmed = F.btrim(ad_id, F.lit(" "))
    no_zeros = F.regexp_replace(trimmed, "^0+", "")
    return F.when((no_zeros == "") & (trimmed != ""), F.lit("0")).otherwise(no_zeros)


def join_payload(user_id: Column, ad_id: Column) -> Column:
    """The text payload of an event: user and ad joined by one comma."""
    return F.concat(user_id, F.lit(","), ad_id)
