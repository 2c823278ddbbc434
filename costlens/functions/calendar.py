"""Calendar columns derived from a usage date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def year_month(date: Column) -> Column:
    """``yyyy-MM`` text of a date; NULL for a NULL date."""
    return F.date_format(date, "yyyy-MM")


def month_start(date: Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(date, "month")


def weekday(date: Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(date)


def quarter_label(date: Column) -> Column:
    """``Q1``-``Q4`` of the date, without year."""
    return F.concat(F.lit("Q"), F.quarter(date).cast("string"))


def utc_day(ts: Column) -> Column:
    """Calendar day (UTC) of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def seconds_since_day_start(ts: Column, date: Column) -> Column:
    """Seconds from 00:00 UTC of ``date`` to the instant ``ts``."""
    return F.unix_seconds(ts) - F.unix_date(date).cast("long") * 86400


def with_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Derive ``is_weekend``, ``month`` and ``quarter`` from the usage date.

    Existing columns of those names are replaced; a NULL date gives NULL in all three.
    """
    d = F.col(date_col)
    return df.withColumns(
        {
            "is_weekend": weekday(d) >= 5,
            "month": F.month(d),
            "quarter": quarter_label(d),
        }
    )
