"""Why spend changed from one month to the next: resources, billed days or daily cost."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.calendar import year_month
from costlens.functions.numeric import CENTS, with_cents
from costlens.plans.joins import attach, materialize

SERIES = ("team", "resource_category")


def cost_change_drivers(facts: DataFrame) -> DataFrame:
    """Split each series' change of monthly spend into four parts that add up to it.

    A month is compared with the series' preceding month that has rows, so each but the first
    gives a row.  Resources billed in only one of the two months are ``started_cost`` and
    ``stopped_cost``.  For the others, ``billed_days_cost`` is the change in billed days at the old
    daily cost, and ``daily_rate_cost`` the rest.  Keys are compared exactly, and NULL is a value of
    its own.  Rows without a date are left out, a NULL cost is 0.

    The rows are reduced to one per resource and month at once, with the billed days as bits
    of a number; every month then also counts as the month before the next one.
    """
    billed = F.bit_count(F.bit_or(F.expr("shiftleft(1L, day(date))")))
    months = with_cents(facts).where(F.col("date").isNotNull()).groupBy(*SERIES, "resource_name", year_month(F.col("date")).alias("year_month"))
    months = months.agg(F.coalesce(F.sum(CENTS), F.lit(0)).alias("cents"), billed.alias("days"))
    months, _ = materialize(months, count=False)

    ordered = Window.partitionBy(*SERIES).orderBy("year_month")
    order = months.select(*SERIES, "year_month").distinct().select(
        *[F.col(c).alias(f"_{c}") for c in SERIES],
        F.col("year_month").alias("_month"),
        F.lead("year_month").over(ordered).alias("next"),
        (F.row_number().over(ordered) > 1).alias("has_previous"),
    )
    same = (months["year_month"] == F.col("_month")) & reduce(and_, (months[c].eqNullSafe(F.col(f"_{c}")) for c in SERIES))
    months = attach(months, order, same)

    values = F.struct("cents", "days")
    now = F.when(F.col("has_previous"), F.struct(F.col("year_month"), values.alias("now"), F.lit(None).alias("before")))
    then = F.when(F.col("next").isNotNull(), F.struct(F.col("next").alias("year_month"), F.lit(None).alias("now"), values.alias("before")))
    both = months.select(*SERIES, "resource_name", F.explode(F.array_compact(F.array(now, then))).alias("m")).select(*SERIES, "resource_name", "m.*")
    pairs = both.groupBy(*SERIES, "year_month", "resource_name").agg(
        F.max("now.cents").alias("c"), F.max("now.days").alias("d"), F.max("before.cents").alias("c0"), F.max("before.days").alias("d0")
    )
    at_old_rate = lambda days: days * F.col("c0") / F.col("d0")
    # Every part is NULL for resources it does not concern, and sums leave those out.
    parts = {
        "total_cost": F.col("c"),
        "prev_month_cost": F.col("c0"),
        "started_cost": F.when(F.col("c0").isNull(), F.col("c")),
        "stopped_cost": F.when(F.col("c").isNull(), -F.col("c0")),
        "billed_days_cost": at_old_rate(F.col("d") - F.col("d0")),
        "daily_rate_cost": F.col("c") - at_old_rate(F.col("d")),
    }
    dollars = lambda x: F.round(F.coalesce(F.sum(x), F.lit(0)) / F.lit(100.0), 6)
    return pairs.groupBy(*SERIES, "year_month").agg(*[dollars(x).alias(name) for name, x in parts.items()])
