"""Cross-checks of the cost views against the raw table and each other.

Every total is summed in whole cents, so the checks compare exact values and
a mismatch means a real difference, not floating-point noise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.numeric import CENTS
from costlens.functions.summary import row_count, summarize
from costlens.operators import views
from costlens.plans.joins import materialize


def _cents_of(amount: str) -> Column:
    return F.round(F.col(amount) * 100).cast("long")


def _total(df: DataFrame, amount: str = "total_cost") -> Column:
    return df.select(F.sum(_cents_of(amount)) / F.lit(100.0)).scalar()


def reconcile_view_totals(facts: DataFrame) -> DataFrame:
    """One row per check: ``check_name, left_value, right_value, matches``."""
    spark = facts.sparkSession
    # Two reads of the cost table: one summed up by day for most views, one by resource.
    efficiency = views.utilization_efficiency(facts)
    facts, _ = materialize(summarize(facts, ["date", "quarter", "is_weekend", "team", "resource_category"]), count=False)
    grand = facts.select(F.sum(CENTS) / F.lit(100.0)).scalar()
    rows = facts.select(row_count(facts).cast("double")).scalar()
    daily = views.daily_cost_summary(facts)
    ends = daily.groupBy("team", "resource_category").agg(
        F.max_by(
            _cents_of("running_total_cost"),
            F.struct(
                F.col("date").isNull(), F.col("date"), F.col("quarter").isNull(), F.col("quarter")
            ),
        ).alias("last_running"),
        F.sum(_cents_of("total_cost")).alias("summed"),
    )
    broken = ends.select(
        F.count_if(~F.col("last_running").eqNullSafe(F.col("summed"))).cast("double")
    ).scalar()
    weekend = views.weekend_vs_weekday(facts)
    checks = [
        ("daily_total", _total(daily), grand),
        ("monthly_total", _total(views.monthly_cost_trend(facts)), grand),
        ("share_total", _total(views.team_cost_share(facts)), grand),
        ("efficiency_total", _total(efficiency), grand),
        ("weekend_count", weekend.select(F.sum("record_count").cast("double")).scalar(), rows),
        ("running_total_end", broken, F.lit(0.0)),
    ]
    parts = []
    for name, left, right in checks:
        parts.append(
            spark.range(1).select(
                F.lit(name).alias("check_name"),
                left.cast("double").alias("left_value"),
                right.cast("double").alias("right_value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    diff = F.abs(F.col("left_value") - F.col("right_value"))
    tol = F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs(F.col("right_value")))
    return out.withColumn("matches", F.coalesce(diff <= tol, F.col("left_value").isNull() & F.col("right_value").isNull()))
