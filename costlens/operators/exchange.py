"""Amounts in one currency: every cost at the exchange rate of its usage day.

Rates are missing on weekends and holidays, so a day takes the latest rate on or before it.  Cost
lines are many but have few different currencies and days.  Those pairs are matched with the
rates in one ordered pass per currency, and the result is then joined to the lines by equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.plans.joins import attach

USD = "USD"


def rates_in_force(days: DataFrame, rates: DataFrame) -> DataFrame:
    """``rate_date`` and ``usd_per_unit`` of the latest rate on or before each (``currency``, ``date``).

    Days before a currency's first rate, and currencies without any, are left out.
    """
    known = rates.select("currency", F.col("rate_date").alias("date"), F.struct("rate_date", "usd_per_unit").alias("rate"))
    asked = days.select("currency", "date").distinct()
    both = asked.withColumn("rate", F.lit(None).cast(known.schema["rate"].dataType)).withColumn("asked", F.lit(True))
    both = both.union(known.withColumn("asked", F.lit(False)))
    # The default frame takes in all rows of the same day, so a day's own rate counts.
    up_to_day = Window.partitionBy("currency").orderBy("date")
    both = both.withColumn("rate", F.max("rate").over(up_to_day))
    return both.where(F.col("asked") & F.col("rate").isNotNull()).select("currency", "date", "rate.*")


def with_usd(costs: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate_date``, ``usd_per_unit`` and ``cost_usd`` to costs with a ``currency`` and a ``date``.

    USD needs no rate and has 1.0.  Without a rate for exactly that currency, or without a date,
    all but USD stays NULL: no amount is taken for dollars by default.
    """
    foreign = costs.where((F.col("currency") != USD) & F.col("date").isNotNull())
    out = attach(costs, rates_in_force(foreign, rates), ["currency", "date"], "left")
    in_usd = F.coalesce(F.col("currency") == USD, F.lit(False))
    per_unit = F.when(in_usd, 1.0).otherwise(F.col("usd_per_unit"))
    return out.withColumns(
        {
            "rate_date": F.when(~in_usd, F.col("rate_date")),
            "usd_per_unit": per_unit,
            "cost_usd": F.col("cost") * per_unit,
        }
    )
