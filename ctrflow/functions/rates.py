"""Rates and the report line format of the CTR jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def click_rate(clicks: Column, impressions: Column) -> Column:
    """Clicks over impressions as a double; a missing click count is 0.

    Null when impressions is 0 or null, never an error (ANSI mode is on).
    """
    return F.try_divide(F.coalesce(clicks, F.lit(0)).cast("double"), impressions.cast("double"))


def format_rate(rate: Column) -> Column:
    """A double as the JVM prints it: the shortest text that reads back to it.

    Plain notation with at least one fractional digit between 1e-3 and 1e7
    (``0.2``, ``1.0``), otherwise mantissa and exponent (``1.0E-4``). Spark's
    cast of a double to text gives exactly this form. Null becomes ``null``.
    """
    return F.coalesce(rate.cast("string"), F.lit("null"))


def report_line(ad_id: Column, rate: Column) -> Column:
    """``Ad: <ad> Clickthrough: <rate>``, one line per ad and rate."""
    return F.concat(F.lit("Ad: "), ad_id, F.lit(" Clickthrough: "), format_rate(rate))
