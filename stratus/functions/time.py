"""Clock parsing and calendar features as Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F


def parse_crawl_time(text: Column) -> Column:
    """Read the collector's ISO clock text (UTC, no offset) as a timestamp.

    Fractional seconds are optional. Unparseable text gives NULL instead of
    failing the job under ANSI mode. The session time zone must be UTC.
    """
    return F.try_to_timestamp(text)


def utc_date(ts: Column) -> Column:
    """UTC calendar day of a timestamp (not the city's local day)."""
    return F.to_date(ts)


def utc_hour(ts: Column) -> Column:
    return F.hour(ts).cast("int")


def calendar_columns(date: Column) -> dict[str, Column]:
    """Calendar and cyclic-season features of a date column.

    ``day_of_week`` counts Monday as 0 through Sunday as 6, ``week_of_year``
    is the ISO-8601 week, and the day-of-year cycle divides by 365 in leap
    years too, so 31 December of a leap year lands just past a full turn.
    """
    month = F.month(date).cast("int")
    doy = F.dayofyear(date).cast("int")
    dow = F.weekday(date).cast("int")
    two_pi = 2.0 * math.pi
    return {
        "month": month,
        "day_of_year": doy,
        "day_of_week": dow,
        "week_of_year": F.weekofyear(date).cast("int"),
        "quarter": F.quarter(date).cast("int"),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0).cast("int"),
        "month_sin": F.sin(F.lit(two_pi) * month / 12.0),
        "month_cos": F.cos(F.lit(two_pi) * month / 12.0),
        "doy_sin": F.sin(F.lit(two_pi) * doy / 365.0),
        "doy_cos": F.cos(F.lit(two_pi) * doy / 365.0),
    }
