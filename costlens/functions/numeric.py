"""Money arithmetic.

Costs are kept as whole cents (``cost_cents``, a ``long``) next to the rounded
``cost`` double.  Sums of cents are exact, so totals do not depend on the
order in which partitions are combined, and a sum turned back into dollars
with one division is the double nearest to the true total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CENTS = "cost_cents"


def to_cents(cost: Column) -> Column:
    """Cost rounded to the cent (half away from zero), as a whole number of cents."""
    return F.round(F.round(cost, 2) * 100).cast("long")


def with_cents(df: DataFrame, cost: str = "cost") -> DataFrame:
    """Round ``cost`` to 2 decimals and add its value in cents.

    Idempotent: a frame that already carries ``cost_cents`` is returned as is.
    """
    if CENTS in df.columns:
        return df
    df = df.withColumn(CENTS, to_cents(F.col(cost)))
    return df.withColumn(cost, F.col(CENTS) / F.lit(100.0))


def cents_to_amount(cents: Column) -> Column:
    return cents / F.lit(100.0)


def money_sum(cents: str | Column = CENTS) -> Column:
    """Exact sum of cents as dollars; NULL when every input is NULL."""
    c = F.col(cents) if isinstance(cents, str) else cents
    return F.sum(c) / F.lit(100.0)


def money_mean(cents: str | Column = CENTS) -> Column:
    """Mean of the non-NULL costs, from the exact sum of cents (one rounding)."""
    c = F.col(cents) if isinstance(cents, str) else cents
    return F.sum(c) / (F.count(c) * F.lit(100.0))


def round2(x: Column) -> Column:
    """Round to 2 decimals, halves away from zero."""
    return F.round(x, 2)


def pct_change(current: Column, previous: Column) -> Column:
    """``round((current - previous) * 100 / previous, 2)``; NULL when previous is NULL or 0."""
    return F.round(F.try_divide((current - previous) * 100, previous), 2)


def pct_of(part: Column, whole: Column) -> Column:
    """``round(part * 100 / whole, 2)``; NULL when whole is NULL or 0."""
    return F.round(F.try_divide(part * 100, whole), 2)
