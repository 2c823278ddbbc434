"""The clean cost table: every record once, in its valid version, under its team's official name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.operators.ownership import with_official_team, with_recovered_owner
from costlens.operators.records import current_cost_records
from costlens.plans.joins import materialize
from costlens.sources.versioned import replace_table

CLEAN_COLUMNS = (
    "record_id", "date", "team", "team_source", "resource_category", "resource_name", "cost",
    "utilization", "is_weekend", "month", "quarter", "billing_account", "ingested_at",
)


def clean_records(records: DataFrame, names: DataFrame) -> DataFrame:
    """The valid versions of delivered ``records`` with their owners, costs rounded to the cent.

    ``names`` has the official ``team`` names.  Delivering records again changes nothing.
    """
    matched = with_official_team(current_cost_records(records), names).withColumn("cost", F.round("cost", 2))
    matched, _ = materialize(matched, count=False)
    return with_recovered_owner(matched).select(*CLEAN_COLUMNS)


def write_clean_table(records: DataFrame, names: DataFrame, table_dir: str, review_dir: str) -> DataFrame:
    """Replace the clean table and return it; records without date, team, category or cost also go to review."""
    spark = records.sparkSession
    clean = spark.read.parquet(replace_table(clean_records(records, names), table_dir))
    incomplete = F.greatest(*[F.col(c).isNull() for c in ("date", "team", "resource_category", "cost")])
    replace_table(clean.where(incomplete), review_dir)
    return clean
