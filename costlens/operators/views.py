"""The seven cost views and their variants.

Each view aggregates first (map-side partial aggregation collapses hot teams
before the shuffle) and only then applies windows, whose partitions are the
already-aggregated series, so no task ever holds the raw rows of one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.calendar import month_start, year_month
from costlens.functions.numeric import (
    CENTS,
    money_sum,
    pct_change,
    pct_of,
    round2,
    with_cents,
)
from costlens.functions.summary import mean_cost, mean_utilization, row_count
from costlens.plans.joins import materialize

SERIES = ("team", "resource_category")


def _asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def running_total(
    daily: DataFrame,
    series: Sequence[str],
    order: Sequence[str],
    cents: str = "total_cents",
) -> Column:
    """Cumulative sum of ``cents`` per series (ROWS frame), as dollars."""
    w = (
        Window.partitionBy(*series)
        .orderBy(*_asc(*order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(cents).over(w) / F.lit(100.0)


def daily_cost_summary(facts: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Daily spend, mean utilization and running total per series.

    One row per (date, *keys, quarter); the running total runs over the
    series' days in date order (NULL date last, then quarter) and never resets.
    """
    facts = with_cents(facts)
    daily = facts.groupBy("date", *keys, "quarter").agg(
        F.sum(CENTS).alias("total_cents"),
        mean_utilization(facts).alias("avg_utilization"),
    )
    return daily.select(
        "date",
        *keys,
        "quarter",
        (F.col("total_cents") / F.lit(100.0)).alias("total_cost"),
        "avg_utilization",
        running_total(daily, keys, ("date", "quarter")).alias("running_total_cost"),
    )


def resource_daily_running_total(facts: DataFrame) -> DataFrame:
    """Daily spend and running total per individual resource.

    Two meters of one resource on one day add up.  The window is partitioned
    by resource, so the work spreads over as many tasks as there are resources.
    """
    facts = with_cents(facts)
    keys = ("team", "resource_category", "resource_name")
    daily = facts.groupBy(*keys, "date").agg(
        F.sum(CENTS).alias("total_cents"),
        F.avg("utilization").alias("avg_utilization"),
    )
    return daily.select(
        *keys,
        "date",
        (F.col("total_cents") / F.lit(100.0)).alias("total_cost"),
        "avg_utilization",
        running_total(daily, keys, ("date",)).alias("running_total_cost"),
    )


def _previous_present(
    monthly: DataFrame, series: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``prev_month_cost`` (previous row of the series) and ``mom_pct_change``."""
    w = Window.partitionBy(*series).orderBy(*_asc(*order))
    prev = F.lag("total_cost").over(w)
    return monthly.withColumn("prev_month_cost", prev).withColumn(
        "mom_pct_change", pct_change(F.col("total_cost"), F.col("prev_month_cost"))
    )


def monthly_cost_trend(facts: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Monthly spend per series with the previous present month and the change.

    Months missing from a series are skipped, not filled, so the previous row
    may be older than one month.  Partial months are not scaled.
    """
    facts = with_cents(facts)
    monthly = facts.groupBy(
        month_start(F.col("date")).alias("month_start"),
        year_month(F.col("date")).alias("year_month"),
        "quarter",
        *keys,
    ).agg(
        money_sum().alias("total_cost"),
        mean_utilization(facts).alias("avg_utilization"),
    )
    out = _previous_present(monthly, keys, ("month_start", "quarter"))
    return out.select(
        "month_start",
        "year_month",
        "quarter",
        *keys,
        "total_cost",
        "avg_utilization",
        "prev_month_cost",
        "mom_pct_change",
    )


def team_monthly_trend(facts: DataFrame) -> DataFrame:
    """Monthly spend per team, all categories together, with the previous present month."""
    facts = with_cents(facts)
    monthly = facts.groupBy(
        "team", month_start(F.col("date")).alias("month_start")
    ).agg(
        money_sum().alias("total_cost"),
        F.avg("utilization").alias("avg_utilization"),
    )
    out = _previous_present(monthly, ("team",), ("month_start",))
    return out.select(
        "team",
        "month_start",
        year_month(F.col("month_start")).alias("year_month"),
        "total_cost",
        "avg_utilization",
        "prev_month_cost",
        "mom_pct_change",
    )


def account_monthly_chargeback(facts: DataFrame) -> DataFrame:
    """Monthly spend and record count per billing account, with the change."""
    facts = with_cents(facts)
    monthly = facts.groupBy(
        "billing_account", year_month(F.col("date")).alias("year_month")
    ).agg(money_sum().alias("total_cost"), F.count(F.lit(1)).alias("record_count"))
    out = _previous_present(monthly, ("billing_account",), ("year_month",))
    return out.select(
        "billing_account",
        "year_month",
        "total_cost",
        "record_count",
        "prev_month_cost",
        "mom_pct_change",
    )


def category_month_changes(facts: DataFrame) -> DataFrame:
    """Per-category change of the newest month, all teams summed.

    The newest month is the greatest ``year_month`` over all rows; NULL dates
    are ignored.
    """
    facts = with_cents(facts).where(F.col("date").isNotNull())
    monthly = facts.groupBy(
        "resource_category", year_month(F.col("date")).alias("year_month")
    ).agg(money_sum().alias("total_cost"))
    out = _previous_present(monthly, ("resource_category",), ("year_month",))
    out, _ = materialize(out, count=False)
    newest = out.agg(F.max("year_month").alias("year_month"))
    return out.join(newest, "year_month").select(
        "resource_category", "year_month", "total_cost", "mom_pct_change"
    )


def team_cost_share(
    facts: DataFrame,
    keys: Sequence[str] = SERIES,
    period: Sequence[str] = ("quarter",),
) -> DataFrame:
    """Each series' percent of the spend of its period, all series together.

    The default period is the stored quarter, which has no year: the same
    quarter of different years is one period.  The period totals are a window
    over the already aggregated (series, period) rows.
    """
    facts = with_cents(facts)
    agg = facts.groupBy(*keys, *period).agg(F.sum(CENTS).alias("total_cents"))
    period_cents = F.sum("total_cents").over(Window.partitionBy(*period))
    return agg.select(
        *keys,
        *period,
        (F.col("total_cents") / F.lit(100.0)).alias("total_cost"),
        pct_of(F.col("total_cents"), period_cents).alias("pct_of_quarter_spend"),
    )


def team_cost_share_by_year(facts: DataFrame) -> DataFrame:
    """Team cost share with quarters of different years kept apart."""
    facts = with_cents(facts).withColumn("year", F.year("date"))
    out = team_cost_share(facts, SERIES, ("year", "quarter"))
    return out.select(
        "team", "resource_category", "year", "quarter", "total_cost", "pct_of_quarter_spend"
    )


def efficiency_label(
    avg_utilization: Column,
    avg_cost: Column,
    low_util: float = 40,
    high_util: float = 80,
    waste_cost: float = 300,
    heavy_cost: float = 500,
) -> Column:
    """First matching rule wins; NULL means fall through to ``Normal``."""
    return (
        F.when((avg_utilization < low_util) & (avg_cost > waste_cost), "Overprovisioned")
        .when((avg_utilization > high_util) & (avg_cost > heavy_cost), "Optimized-HighLoad")
        .when((avg_utilization > high_util) & (avg_cost <= heavy_cost), "Efficient")
        .otherwise("Normal")
    )


EFFICIENCY_LABELS = ("Overprovisioned", "Optimized-HighLoad", "Efficient", "Normal")


def utilization_efficiency(
    facts: DataFrame,
    low_util: float = 40,
    high_util: float = 80,
    waste_cost: float = 300,
    heavy_cost: float = 500,
    by: Sequence[str] = (),
) -> DataFrame:
    """Label each resource by its mean cost per row and mean utilization.

    ``avg_daily_cost`` is the mean over rows, not over distinct days; nothing
    is rounded.  ``by`` prepends grouping columns (for example a month).
    """
    facts = with_cents(facts)
    keys = (*by, "team", "resource_category", "resource_name")
    agg = facts.groupBy(*keys).agg(
        mean_cost(facts).alias("avg_daily_cost"),
        mean_utilization(facts).alias("avg_utilization"),
        money_sum().alias("total_cost"),
    )
    return agg.withColumn(
        "efficiency_label",
        efficiency_label(
            F.col("avg_utilization"),
            F.col("avg_daily_cost"),
            low_util,
            high_util,
            waste_cost,
            heavy_cost,
        ),
    )


def utilization_efficiency_monthly(facts: DataFrame) -> DataFrame:
    """Efficiency label of each resource for each usage month."""
    facts = with_cents(facts).withColumn("year_month", year_month(F.col("date")))
    return utilization_efficiency(facts, by=("year_month",))


def weekend_vs_weekday(facts: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Mean and total cost and row count per series, split by the stored weekend flag."""
    facts = with_cents(facts)
    return facts.groupBy(*keys, "is_weekend").agg(
        round2(mean_cost(facts)).alias("avg_cost"),
        round2(money_sum()).alias("total_cost"),
        row_count(facts).alias("record_count"),
    )


def _daily_spend(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    facts = with_cents(facts)
    return facts.groupBy(*by, "date").agg(
        money_sum().alias("total_daily_spend"),
        row_count(facts).alias("resource_count"),
    )


def _spend_order() -> list[Column]:
    return [F.col("total_daily_spend").desc_nulls_last(), F.col("date").asc_nulls_last()]


def top_expensive_days(facts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` usage days with the highest total spend over all teams.

    ``resource_count`` counts rows of the day.  Ties go to the earlier date.
    """
    return _daily_spend(facts).orderBy(*_spend_order()).limit(n)


def top_expensive_days_by_team(facts: DataFrame, n: int = 10) -> DataFrame:
    """For each team, its ``n`` days of highest spend, ranked from 1."""
    daily = _daily_spend(facts, ("team",))
    w = Window.partitionBy("team").orderBy(*_spend_order())
    ranked = daily.withColumn("day_rank", F.row_number().over(w)).where(
        F.col("day_rank") <= n
    )
    return ranked.select("team", "day_rank", "date", "total_daily_spend", "resource_count")


def resource_idle_days(facts: DataFrame, idle_below: float = 5) -> DataFrame:
    """Days a resource was billed while its mean utilization was below ``idle_below`` percent.

    Two meters of one resource on one day count as one day: utilization is
    averaged and cost summed per resource and day first.  One row per
    resource and usage month that has idle days.
    """
    facts = with_cents(facts).where(F.col("date").isNotNull())
    keys = ("team", "resource_category", "resource_name")
    daily = facts.groupBy(*keys, "date").agg(
        F.avg("utilization").alias("util"), F.sum(CENTS).alias("cents")
    )
    idle = daily.where(F.col("util") < idle_below)
    return idle.groupBy(*keys, year_month(F.col("date")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("idle_days"),
        (F.coalesce(F.sum("cents"), F.lit(0)) / F.lit(100.0)).alias("idle_cost"),
    )


def cost_per_utilization_point(facts: DataFrame) -> DataFrame:
    """Monthly spend per percent point of mean utilization, per resource.

    A continuous waste measure next to the four efficiency labels: a
    resource costing $900 a month at 3% mean utilization costs $300 per
    point, one at 90% costs $10.  Utilization outside 0-100 is a data error
    and is left out of the mean (its cost still counts); the measure is NULL
    when the mean is 0 or undefined.
    """
    facts = with_cents(facts).where(F.col("date").isNotNull())
    keys = ("team", "resource_category", "resource_name")
    valid = F.when(F.col("utilization").between(0, 100), F.col("utilization"))
    agg = facts.groupBy(*keys, year_month(F.col("date")).alias("year_month")).agg(
        F.sum(CENTS).alias("_cents"),
        F.avg(valid).alias("avg_utilization"),
        F.count(F.lit(1)).alias("record_count"),
    )
    per_point = F.try_divide(F.col("_cents") / F.lit(100.0), F.col("avg_utilization"))
    return agg.select(
        *keys,
        "year_month",
        (F.col("_cents") / F.lit(100.0)).alias("total_cost"),
        "avg_utilization",
        "record_count",
        round2(F.when(F.col("avg_utilization") > 0, per_point)).alias("cost_per_point"),
    )
