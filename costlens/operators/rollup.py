"""Spend and resource counts at every level of detail, for drill-down."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.calendar import year_month
from costlens.functions.numeric import CENTS, with_cents

#: Dimension and the flag that tells a total over it from a stored NULL.
DIMENSIONS = {
    "year_month": "all_months",
    "billing_account": "all_accounts",
    "team": "all_teams",
    "resource_category": "all_categories",
}


def cost_rollup(facts: DataFrame) -> DataFrame:
    """Totals over every choice of dimensions, from none to all four.

    A column that a row totals over is NULL and its flag true.  Resources are counted exactly: the
    rows are first reduced to one per resource and combination, then to one per resource and
    subtotal, after which counting distinct resources is counting rows.  Even the grand total
    arrives partly combined.
    """
    dims = list(DIMENSIONS)
    rows = with_cents(facts).withColumn("year_month", year_month(F.col("date")))
    rows = rows.groupBy(*dims, "resource_name").agg(F.sum(CENTS).alias("cents"), F.count("*").alias("n"))
    kept = [[*c, "resource_name"] for k in range(len(dims) + 1) for c in combinations(dims, k)]
    flags = [(F.grouping(d) == 1).alias(flag) for d, flag in DIMENSIONS.items()]
    each = rows.groupingSets(kept, *dims, "resource_name").agg(*flags, F.sum("cents").alias("cents"), F.sum("n").alias("n"))
    return each.groupBy(*dims, *DIMENSIONS.values()).agg(
        F.coalesce(F.sum("cents") / F.lit(100.0), F.lit(0.0)).alias("total_cost"),
        F.sum("n").alias("record_count"),
        F.count("resource_name").alias("resource_count"),
    )
