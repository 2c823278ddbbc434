"""Next year's budgets, drawn up from what was really spent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.calendar import year_month
from costlens.functions.numeric import CENTS, with_cents
from costlens.operators.planning import planned_cost
from costlens.plans.joins import attach, materialize

SERIES = ("team", "resource_category")


def next_year_budgets(
    records: DataFrame, growth: DataFrame, seasonal: DataFrame, weekdays: DataFrame, spikes: DataFrame, year: int
) -> DataFrame:
    """Monthly plan for the year after ``year`` of every team and category with records in ``year``.

    Each series' budget is set so that the plan of ``year`` adds up to what the series spent, and then
    goes on with the planned growth, seasons, weekdays and events.  ``monthly_base`` is the budget
    as it stands at the start of the new year, ``planned_cost`` the plan of each month.  A series with
    more credits than costs has a budget of 0.  ``records`` are clean ones; those without a date,
    team or category belong to no budget, and a NULL cost is 0.
    """
    first, following, end = (dt.date(y, 1, 1) for y in (year, year + 1, year + 2))
    used = with_cents(records).where((F.year("date") == year) & F.col("team").isNotNull() & F.col("resource_category").isNotNull())
    spent, _ = materialize(used.groupBy(*SERIES).agg(F.greatest(F.coalesce(F.sum(CENTS), F.lit(0)), F.lit(0)).alias("cents")), count=False)
    # The plan of a budget of 30 a month shows how a budget of any size is spread.
    unit = planned_cost(spent.withColumn("monthly_base", F.lit(30.0)), growth, seasonal, weekdays, spikes, str(first), (end - first).days)
    months = unit.groupBy(*SERIES, year_month(F.col("date")).alias("year_month")).agg(F.sum("planned_cost").alias("unit"))
    months, _ = materialize(months, count=False)
    whole = months.where(F.col("year_month") < str(following)[:7]).groupBy(*SERIES).agg(F.sum("unit").alias("whole"))
    base = spent.join(whole, list(SERIES)).join(growth.select("team", "annual_growth"), "team")
    base = base.select(*SERIES, (F.col("cents") / 100.0 / F.col("whole")).alias("share"), "annual_growth")
    grown = F.pow(1 + F.col("annual_growth"), F.lit((following - first).days / 365.0))
    out = attach(months.where(F.col("year_month") >= str(following)[:7]), base, list(SERIES))
    return out.select(*SERIES, "year_month", (F.col("share") * 30 * grown).alias("monthly_base"), (F.col("share") * F.col("unit")).alias("planned_cost"))
