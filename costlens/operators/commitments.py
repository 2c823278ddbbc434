"""How much constant daily spend to commit to in return for a discount.

A commitment of C a day costs ``(1 - discount) * C`` on every day, used or not, and what is used
beyond it costs the full price.  Raising C by a cent saves a cent on the days that use more
and costs ``1 - discount`` cents on all days.  So it pays as long as more than that share of the
days use more, and the best C is the usage of one day: the one at that rank, highest first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.numeric import CENTS, with_cents

GROUP = ("billing_account", "resource_category")


def best_commitments(records: DataFrame, first_day: dt.date, last_day: dt.date, discount_pct: int = 30) -> DataFrame:
    """The cheapest constant commitment of each account and category over a period.

    ``records`` are the valid cost records.  Days without records, and with more credits than
    costs, use nothing.  A NULL category is a group of its own.  All amounts are for the whole
    period except ``daily_commitment``; it is 0 where no commitment saves anything.
    """
    n_days = (last_day - first_day).days + 1
    # Days may be missing at the low end only, so ranks from the top need no calendar.
    rank = n_days * (100 - discount_pct) // 100 + 1
    daily = with_cents(records).where(F.col("date").between(F.lit(first_day), F.lit(last_day)))
    daily = daily.groupBy(*GROUP, "date").agg(F.greatest(F.coalesce(F.sum(CENTS), F.lit(0)), F.lit(0)).alias("used"))
    by_usage = Window.partitionBy(*GROUP).orderBy(F.desc("used"), "date")
    daily = daily.withColumn("place", F.row_number().over(by_usage))
    level = F.coalesce(F.max(F.when(F.col("place") == rank, F.col("used"))), F.lit(0))
    above = F.coalesce(F.sum(F.when(F.col("place") < rank, F.col("used"))), F.lit(0)) - level * (rank - 1)
    totals = daily.groupBy(*GROUP).agg(level.alias("level"), above.alias("above"), F.sum("used").alias("list"))
    # In hundredths of a cent, so that the discounted price is a whole number.
    saved = F.col("list") * 100 - F.col("level") * n_days * (100 - discount_pct) - F.col("above") * 100
    totals = totals.withColumn("saved", F.when(F.col("level") > 0, saved).otherwise(0))
    dollars = lambda x: F.round(x / F.lit(10000.0), 2)
    return totals.select(
        *GROUP,
        dollars(F.when(F.col("saved") > 0, F.col("level") * 100).otherwise(0)).alias("daily_commitment"),
        dollars(F.col("list") * 100).alias("list_cost"),
        dollars(F.col("list") * 100 - F.col("saved")).alias("committed_cost"),
        dollars(F.col("saved")).alias("savings"),
    )
