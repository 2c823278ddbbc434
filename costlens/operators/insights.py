"""The four insight queries that feed the spend digest.

Each takes an optional ``by`` (for example ``("billing_account",)``): with it,
the query is computed within every group and top-k limits become a per-group
``row_number`` (planned as a window group limit, so no group is fully sorted).
Without it, a top-k is a global ``orderBy().limit()`` (take-ordered).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.numeric import money_sum, with_cents
from costlens.plans.joins import materialize


def _top(df: DataFrame, order: list[Column], n: int, by: Sequence[str], rank: str) -> DataFrame:
    if not by:
        return df.orderBy(*order).limit(n)
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def latest_month_changes(trend: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (category, month, total, change) rows of the newest month of a trend.

    The newest month is the greatest non-NULL ``year_month`` (within each ``by``
    group).  The team is not shown, so equal rows of two teams collapse into one.
    """
    cols = ["resource_category", "year_month", "total_cost", "mom_pct_change"]
    # the trend is small and used twice: stored once, it costs one read of the cost table
    trend, _ = materialize(trend.select(*by, *cols), count=False)
    newest = trend.groupBy(*by).agg(F.max("year_month").alias("year_month"))
    rows = trend.join(newest, [*by, "year_month"])
    out = rows.select(*by, *cols).distinct()
    return out.orderBy(*[F.col(c).asc_nulls_last() for c in (*by, "resource_category", "total_cost", "mom_pct_change")])


def top_critical_anomalies(anomalies: DataFrame, n: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` costliest CRITICAL anomaly rows, ranked by cost, not z-score."""
    order = [
        F.col("cost").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ("team", "resource_category", "resource_name", "z_score")],
    ]
    crit = anomalies.where(F.col("severity") == "CRITICAL").select(
        *by, "team", "resource_category", "resource_name", "cost", "severity", "z_score"
    )
    out = _top(crit, order, n, by, "anomaly_rank")
    if by:
        out = out.select(*by, "anomaly_rank", "team", "resource_category", "resource_name", "cost", "severity", "z_score")
    return out


def top_spending_teams(facts: DataFrame, n: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` teams with the highest all-time spend (team as stored)."""
    facts = with_cents(facts)
    totals = facts.groupBy(*by, "team").agg(money_sum().alias("total"))
    order = [F.col("total").desc_nulls_last(), F.col("team").asc_nulls_last()]
    out = _top(totals, order, n, by, "team_rank")
    if by:
        out = out.select(*by, "team_rank", "team", "total")
    return out


def top_overprovisioned(efficiency: DataFrame, n: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` Overprovisioned resources with the highest mean daily cost."""
    waste = efficiency.where(F.col("efficiency_label") == "Overprovisioned").select(
        *by, "resource_name", "team", "avg_daily_cost", "avg_utilization"
    )
    order = [
        F.col("avg_daily_cost").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ("resource_name", "team", "avg_utilization")],
    ]
    out = _top(waste, order, n, by, "waste_rank")
    if by:
        out = out.select(*by, "waste_rank", "resource_name", "team", "avg_daily_cost", "avg_utilization")
    return out
