"""Load counts, cost profiles and data-quality rules.

Each check is a single aggregate pass of ``count_if`` expressions over its
input; the one-row results are unpivoted into ``(name, value)`` rows, so a
report costs one scan per input however many rules it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.numeric import CENTS, money_mean, money_sum, round2, with_cents
from costlens.functions.summary import count_where, row_count
from costlens.operators.anomalies import SEVERITIES
from costlens.operators.views import EFFICIENCY_LABELS

QUARTERS = ("Q1", "Q2", "Q3", "Q4")


def _counts(df: DataFrame, rules: dict[str, Column], name: str, value: str) -> DataFrame:
    """One aggregate of ``count_if`` per rule, unpivoted to one row per rule."""
    row = df.agg(*[count_where(df, rule, cond).cast("long").alias(rule) for rule, cond in rules.items()])
    return row.unpivot([], list(rules), name, value)


def load_summary(facts: DataFrame, anomalies: DataFrame, efficiency: DataFrame) -> DataFrame:
    """Four headline counts: raw records, anomalies, critical anomalies, overprovisioned."""
    raw = facts.agg(row_count(facts).alias("Raw records")).unpivot(
        [], ["Raw records"], "metric", "value"
    )
    anomaly = _counts(
        anomalies,
        {"Anomalies (WARN+)": F.lit(True), "Anomalies CRITICAL": F.col("severity") == "CRITICAL"},
        "metric",
        "value",
    )
    waste = _counts(
        efficiency,
        {"Overprovisioned": F.col("efficiency_label") == "Overprovisioned"},
        "metric",
        "value",
    )
    return raw.unionByName(anomaly).unionByName(waste)


def team_cost_profile(facts: DataFrame) -> DataFrame:
    """Minimum, mean, maximum and total cost of a record per team (as stored)."""
    facts = with_cents(facts)
    return facts.groupBy("team").agg(
        round2(F.min(CENTS) / F.lit(100.0)).alias("min_cost"),
        round2(money_mean()).alias("mean_cost"),
        round2(F.max(CENTS) / F.lit(100.0)).alias("max_cost"),
        round2(money_sum()).alias("total_cost"),
    )


def monthly_total_spend(facts: DataFrame) -> DataFrame:
    """Total cost per stored month number, years merged."""
    facts = with_cents(facts)
    return facts.groupBy("month").agg(round2(money_sum()).alias("total_cost"))


def table_rules() -> dict[str, Column]:
    """What counts as a violation in a row of the cost table."""
    return {
        "date_null": F.col("date").isNull(),
        "team_null": F.col("team").isNull(),
        "resource_category_null": F.col("resource_category").isNull(),
        "resource_name_null": F.col("resource_name").isNull(),
        "cost_null": F.col("cost").isNull(),
        "cost_not_positive": F.col("cost") <= 0,
        "utilization_out_of_range": (F.col("utilization") < 0) | (F.col("utilization") > 100),
        "month_out_of_range": F.col("month").isNull() | ~F.col("month").between(1, 12),
        "quarter_invalid": F.col("quarter").isNull() | ~F.col("quarter").isin(*QUARTERS),
    }


def quality_report(
    facts: DataFrame,
    shares: DataFrame,
    anomalies: DataFrame,
    efficiency: DataFrame,
    weekend: DataFrame,
) -> DataFrame:
    """Violations of every rule the cost table and its views must keep, one row per rule.

    ``facts`` may be a summary that has counted the :func:`table_rules`.
    """
    parts = [
        _counts(with_cents(facts), table_rules(), "rule", "violations"),
        _counts(
            shares,
            {"share_out_of_range": (F.col("pct_of_quarter_spend") < 0) | (F.col("pct_of_quarter_spend") > 100)},
            "rule",
            "violations",
        ),
        _counts(anomalies, {"severity_invalid": ~F.col("severity").isin(*SEVERITIES)}, "rule", "violations"),
        _counts(efficiency, {"label_invalid": ~F.col("efficiency_label").isin(*EFFICIENCY_LABELS)}, "rule", "violations"),
        _counts(weekend, {"weekend_flag_invalid": F.col("is_weekend").isNull()}, "rule", "violations"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
