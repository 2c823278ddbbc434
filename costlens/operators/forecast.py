"""Forecasts of daily spend, each made only from what was known when its month began.

The plan says how spend varies over weekdays, seasons and events; recent spend says how high it
is.  A series' level is the median of spend against plan over the last days before the month.
Resources start and stop often, so a few days tell more than a long history, and the median
leaves outliers aside.  The day just before the month is left out: its records have not arrived.

Late and restated records are dated back, so the table of today is not what a forecaster saw.
Each arrival is therefore booked as a change of a day's spend in the month from which it was known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.calendar import month_start, utc_day, year_month
from costlens.functions.numeric import CENTS, cents_to_amount, with_cents
from costlens.operators.records import REVERSAL, version_changes

SERIES = ("team", "resource_category")
#: Days before a month that set a series' level, the last of them left out.
LEVEL_DAYS = 10
#: Days before a month whose mean is the flat forecast to compare with.
FLAT_DAYS = 28


def known_spend(records: DataFrame) -> DataFrame:
    """Changes (``cents``) of the spend of each series and day by the first month (``known_from``) that began knowing them.

    The sum over ``known_from`` up to a month is the spend as known when it began; the sum over
    all is the spend of the valid records.
    """
    changes = version_changes(with_cents(records), (*SERIES, "date", CENTS)).where(F.col("date").isNotNull())
    known_from = F.add_months(month_start(utc_day(F.col("posted_at"))), 1)
    cents = F.when(F.col("entry") == REVERSAL, -F.col(CENTS)).otherwise(F.col(CENTS))
    return changes.groupBy(*SERIES, "date", known_from.alias("known_from")).agg(F.coalesce(F.sum(cents), F.lit(0)).alias("cents"))


def _month_after(date: Column, days: int) -> Column:
    """The first of the month that starts within ``days`` (at most 28) after ``date``, else NULL."""
    month = month_start(F.date_add(date, days))
    return F.when(month > date, month)


def _before_month(known: DataFrame, days: int) -> DataFrame:
    """Spend of the last ``days`` before each month, as known when the month began."""
    before = known.withColumn("month", _month_after(F.col("date"), days)).where("known_from <= month")
    return before.groupBy(*SERIES, "date", "month").agg(F.sum("cents").alias("cents"))


def series_levels(known: DataFrame, plan: DataFrame) -> DataFrame:
    """``level``: spend against plan of every series before each month; days without spend count as 0.

    It is the median weighted by plan, which has the least absolute error over those days.
    """
    month = _month_after(F.col("date"), LEVEL_DAYS)
    days = plan.withColumn("month", month).where(F.date_add("date", 1) < F.col("month"))
    days = days.join(_before_month(known, LEVEL_DAYS), [*SERIES, "date", "month"], "left")
    ratio = F.coalesce("cents", F.lit(0)) / F.col("planned_cost")
    own = Window.partitionBy(*SERIES, "month")
    up_to = own.orderBy("ratio").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("ratio", ratio).withColumns({"weight": F.sum("planned_cost").over(up_to), "all": F.sum("planned_cost").over(own)})
    return days.where(F.col("weight") * 2 >= F.col("all")).groupBy(*SERIES, "month").agg(F.greatest(F.min("ratio"), F.lit(0.0)).alias("level"))


def forecast(known: DataFrame, plan: DataFrame, start: str) -> DataFrame:
    """``predicted_cost`` of every series and day of ``plan`` from ``start`` on.

    ``plan`` is the planned daily cost of each series, in any unit; it must begin a month earlier.
    """
    ahead = plan.where(F.col("date") >= F.lit(start).cast("date")).withColumn("month", month_start(F.col("date")))
    out = ahead.join(series_levels(known, plan), [*SERIES, "month"], "left")
    cost = F.coalesce(F.col("level") * F.col("planned_cost"), F.lit(0.0)) / 100
    return out.select("date", *SERIES, F.round(cost, 2).alias("predicted_cost"))


def forecast_accuracy(predicted: DataFrame, known: DataFrame) -> DataFrame:
    """Per series and month: forecast and actual spend, the sum of daily errors, and that of a flat forecast.

    The flat forecast is the mean daily spend of the last 28 days, as known when the month began.
    """
    actual = known.groupBy(*SERIES, "date").agg(F.sum("cents").alias("cents"))
    flat = _before_month(known, FLAT_DAYS).groupBy(*SERIES, "month").agg((F.sum("cents") / (FLAT_DAYS * 100.0)).alias("flat"))
    days = predicted.withColumn("month", month_start(F.col("date")))
    days = days.join(actual, [*SERIES, "date"], "left").join(flat, [*SERIES, "month"], "left")
    spent = cents_to_amount(F.coalesce("cents", F.lit(0)))
    error = lambda guess: F.round(F.sum(F.abs(guess - spent)), 2)
    return days.groupBy(year_month(F.col("month")).alias("year_month"), *SERIES).agg(
        F.round(F.sum("predicted_cost"), 2).alias("predicted_cost"),
        F.round(F.sum(spent), 2).alias("actual_cost"),
        error(F.col("predicted_cost")).alias("absolute_error"),
        error(F.coalesce("flat", F.lit(0.0))).alias("flat_absolute_error"),
    )
