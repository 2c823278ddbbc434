"""Planning factors estimated from actual cost records.

Each estimate is a grouped aggregate to a handful of rows (weekdays, months,
teams) and a reference over those rows (Monday's mean, the overall mean); the growth
fit uses Spark's ``regr_slope`` over daily totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.calendar import weekday
from costlens.functions.numeric import CENTS, money_mean, with_cents


def _priced(facts: DataFrame) -> DataFrame:
    facts = with_cents(facts)
    return facts.where(F.col("date").isNotNull() & F.col(CENTS).isNotNull())


def _over_all(x: Column) -> Column:
    """An aggregate over all of the few rows that are left after grouping."""
    return x.over(Window.partitionBy(F.lit(0)))


def calibrate_weekday_factors(facts: DataFrame) -> DataFrame:
    """Mean cost per weekday (Monday 0) and its ratio to Monday's mean, to 4 places."""
    rows = _priced(facts).withColumn("weekday", weekday(F.col("date")))
    means = rows.groupBy("weekday").agg(money_mean().alias("mean_cost"))
    monday = _over_all(F.max(F.when(F.col("weekday") == 0, F.col("mean_cost"))))
    return means.select(
        F.col("weekday").cast("int"),
        "mean_cost",
        F.round(F.try_divide(F.col("mean_cost"), monday), 4).alias("factor"),
    )


def calibrate_seasonal_factors(facts: DataFrame) -> DataFrame:
    """Mean cost per month of the usage date (years merged) relative to the overall mean."""
    rows = _priced(facts).withColumn("month", F.month("date"))
    means = rows.groupBy("month").agg(money_mean().alias("mean_cost"), F.sum(CENTS).alias("cents"), F.count(CENTS).alias("n"))
    overall = _over_all(F.sum("cents")) / (_over_all(F.sum("n")) * F.lit(100.0))
    return means.select(
        F.col("month").cast("int"),
        "mean_cost",
        F.round(F.try_divide(F.col("mean_cost"), overall), 4).alias("factor"),
    )


def calibrate_team_growth(facts: DataFrame, origin: str = "2023-01-01") -> DataFrame:
    """Annual growth per team from an OLS fit of ln(daily spend) on years since ``origin``.

    Days with a total of 0 or less are left out; ``annual_growth = exp(slope) - 1``,
    NULL with fewer than 2 days or a single distinct day.
    """
    rows = _priced(facts).where(F.col("team").isNotNull())
    daily = rows.groupBy("team", "date").agg(F.sum(CENTS).alias("cents")).where(F.col("cents") > 0)
    pts = daily.select(
        "team",
        (F.datediff(F.col("date"), F.to_date(F.lit(origin))) / 365.0).alias("x"),
        F.log(F.col("cents") / F.lit(100.0)).alias("y"),
    )
    fit = pts.groupBy("team").agg(
        F.count(F.lit(1)).alias("days_used"),
        F.regr_slope("y", "x").alias("b"),
        F.var_pop("x").alias("vx"),
    )
    growth = F.when((F.col("days_used") >= 2) & (F.col("vx") > 0), F.exp("b") - 1)
    return fit.select("team", F.col("days_used").cast("long"), growth.alias("annual_growth"))
