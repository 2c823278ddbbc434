"""Loading cost exports in several currencies into one table in US dollars.

Lines with an amount in dollars make up the cost table; the others are kept in quarantine until
their rate, date or amount is known.  Both are parts of one table version, so they always come
from the same load and are replaced together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.parsing import PARSERS
from costlens.operators.exchange import with_usd
from costlens.sources.validation import distinct_lines
from costlens.sources.versioned import committed_versions, replace_table

USD_SCHEMA = (
    "line_id bigint, date date, team string, resource_category string, resource_name string, "
    "currency string, cost double, rate_date date, usd_per_unit double, cost_usd double"
)
PART = "part"
LOADED, QUARANTINED = "costs", "quarantine"
_PARSED = ("date", "team", "resource_category", "resource_name", "cost")


def typed_lines(lines: DataFrame) -> DataFrame:
    """The values of export lines as the cost table has them; a value that does not cast is NULL."""
    return lines.select("line_id", *[PARSERS[c](F.col(c)).alias(c) for c in _PARSED], "currency")


def load_in_usd(lines: DataFrame, rates: DataFrame, table_dir: str) -> DataFrame:
    """Convert every line to dollars and write it to the new version of the table; returns all lines.

    A line that was sent twice counts once.  :func:`usd_costs` and :func:`quarantined_lines`
    read the two parts.
    """
    spark = lines.sparkSession
    columns = [c.split()[0] for c in USD_SCHEMA.split(", ")]
    # Lines are converted before copies are dropped: the rates in question are then found without that shuffle.
    converted = with_usd(typed_lines(lines), rates).select(*columns)
    part = F.when(F.col("cost_usd").isNull(), QUARANTINED).otherwise(LOADED)
    written = replace_table(distinct_lines(converted).withColumn(PART, part), table_dir, parts=(PART,))
    return _read(spark, written).drop(PART)


def _read(spark: SparkSession, version: str) -> DataFrame:
    return spark.read.schema(f"{USD_SCHEMA}, {PART} string").parquet(version)


def _current(spark: SparkSession, table_dir: str, part: str) -> DataFrame:
    versions = committed_versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no committed version of {table_dir}")
    return _read(spark, f"{table_dir}/{versions[-1]}").where(F.col(PART) == part).drop(PART)


def usd_costs(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cost table: lines of the last load that have an amount in dollars."""
    return _current(spark, table_dir, LOADED)


def quarantined_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lines of the last load without an amount in dollars."""
    return _current(spark, table_dir, QUARANTINED)
