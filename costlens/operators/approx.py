"""Approximate summaries: quantiles, distinct counts and top spenders.

Quantiles use Spark's ``percentile_approx`` (a mergeable quantile summary per
group, rank error about ``1/accuracy``) and distinct counts HyperLogLog++
(``approx_count_distinct``); both combine partially on the map side, so a hot
group is summarised in parallel instead of being collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.calendar import year_month
from costlens.functions.numeric import CENTS, money_sum, with_cents

SERIES = ("team", "resource_category")
RESOURCE = ("team", "resource_category", "resource_name")


def approx_cost_quantiles(
    facts: DataFrame,
    quantiles: tuple[float, ...] = (0.5, 0.95, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Median, 95th and 99th percentile record cost per series, approximate; ``n`` exact."""
    facts = with_cents(facts)
    rows = facts.where(F.col(CENTS).isNotNull() & F.col("team").isNotNull() & F.col("resource_category").isNotNull())
    agg = rows.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("cost", list(quantiles), accuracy).alias("_q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select(*SERIES, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_active_resources_monthly(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct resources per team and usage month, with the exact row count."""
    rows = facts.where(F.col("team").isNotNull() & F.col("date").isNotNull() & F.col("resource_name").isNotNull())
    return rows.groupBy("team", year_month(F.col("date")).alias("year_month")).agg(
        F.approx_count_distinct("resource_name", rsd).alias("active_resources"),
        F.count(F.lit(1)).alias("record_count"),
    )


def approx_top_resources(facts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` resources with the highest total spend, in one aggregation pass.

    The per-resource sums are combined partially on the map side, so only
    one partial row per resource and task is shuffled; the totals returned
    are exact, which is within any allowed approximation error.
    """
    facts = with_cents(facts)
    rows = facts.where(F.col("resource_name").isNotNull() & F.col(CENTS).isNotNull())
    totals = rows.groupBy(*RESOURCE).agg(money_sum().alias("approx_total"))
    return totals.orderBy(
        F.col("approx_total").desc(), *[F.col(c).asc_nulls_last() for c in RESOURCE]
    ).limit(n)
