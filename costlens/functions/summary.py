"""Cost rows summed up beforehand, for reports that would otherwise read the cost table again and again.

A summary has one row per combination of its keys, with exact sums and counts of what it stands
for.  The measures below give the same result over a summary as over the cost rows, so a view takes either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.numeric import CENTS, money_mean, with_cents

_ROWS, _COSTS, _SQUARES, _UTILIZATION, _UTILIZATIONS = "_rows", "_costs", "_squares", "_utilization", "_utilizations"


def summarize(facts: DataFrame, keys: Sequence[str | Column], **counts: Column) -> DataFrame:
    """One row per ``keys``; ``counts`` names conditions whose rows are counted as well."""
    cents = F.col(CENTS).cast("decimal(19,0)")
    return with_cents(facts).groupBy(*keys).agg(
        F.sum(CENTS).alias(CENTS),
        F.count("*").alias(_ROWS),
        F.count(CENTS).alias(_COSTS),
        F.sum(cents * cents).alias(_SQUARES),
        F.sum("utilization").alias(_UTILIZATION),
        F.count("utilization").alias(_UTILIZATIONS),
        *[F.count_if(rule).alias(name) for name, rule in counts.items()],
    )


def is_summary(df: DataFrame) -> bool:
    return _ROWS in df.columns


def row_count(df: DataFrame) -> Column:
    return F.coalesce(F.sum(_ROWS), F.lit(0)) if is_summary(df) else F.count(F.lit(1))


def count_where(df: DataFrame, name: str, rule: Column) -> Column:
    """Rows that fulfil ``rule``, which a summary has counted under ``name``."""
    return F.coalesce(F.sum(name), F.lit(0)) if is_summary(df) else F.count_if(rule)


def cost_count(df: DataFrame) -> Column:
    return F.sum(_COSTS) if is_summary(df) else F.count(CENTS)


def mean_cost(df: DataFrame) -> Column:
    """Mean of the non-NULL costs, from the exact sum of cents."""
    return F.sum(CENTS) / (F.sum(_COSTS) * F.lit(100.0)) if is_summary(df) else money_mean()


def mean_utilization(df: DataFrame) -> Column:
    return F.try_divide(F.sum(_UTILIZATION), F.sum(_UTILIZATIONS)) if is_summary(df) else F.avg("utilization")


def cost_deviation(df: DataFrame) -> Column:
    """Sample deviation of cost; NULL for a single one."""
    if not is_summary(df):
        return F.stddev_samp("cost")
    n, total = F.sum(_COSTS).cast("decimal(18,0)"), F.sum(CENTS).cast("decimal(19,0)")
    # n times the squares minus the squared total: exact, so equal costs give exactly 0
    spread = (n * F.sum(_SQUARES).cast("decimal(20,0)") - total * total).cast("double")
    return F.sqrt(F.try_divide(spread, n.cast("double") * (n - 1).cast("double"))) / F.lit(100.0)
