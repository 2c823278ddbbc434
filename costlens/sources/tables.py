"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table.

Reads are lazy: Spark prunes columns and pushes filters into the Parquet scan
of whatever the calling operator needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costlens.functions.numeric import with_cents

COST_USAGE = "cost_usage"
COST_EXPORT_LINES = "cost_export_lines"
TEAM_BUDGETS = "team_budgets"
TEAM_GROWTH = "team_growth"
SEASONAL_FACTORS = "seasonal_factors"
WEEKDAY_FACTORS = "weekday_factors"
PLANNED_SPIKES = "planned_spikes"
EXCHANGE_RATES = "exchange_rates"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def cost_records(spark: SparkSession, root: str) -> DataFrame:
    """The delivered cost records exactly as stored (costs not rounded)."""
    return read_table(spark, root, COST_USAGE)


def cost_facts(spark: SparkSession, root: str) -> DataFrame:
    """Cost records with ``cost`` rounded to the cent and ``cost_cents`` added.

    Every row counts, repeated deliveries and restatements included: this is
    the table the cost views are defined over.
    """
    return with_cents(cost_records(spark, root))
