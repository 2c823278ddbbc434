"""Read-only snapshots of the cost table.

A snapshot is a version folder ``version=<label>`` partitioned by the
``year_month`` of the usage date.  Publishing a label that already exists
fails before anything is written (``errorifexists``), and a published
version is never touched again, so readers of an older version are isolated
from every later load.  Filtering a snapshot on ``year_month`` prunes
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.calendar import year_month
from costlens.sources.csv_load import TABLE_COLUMNS


def snapshot_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/version={version}"


def publish_snapshot(facts: DataFrame, root: str, version: str) -> str:
    """Freeze the nine table columns of ``facts`` as snapshot ``version``; returns its path."""
    path = snapshot_path(root, version)
    frozen = facts.select(*TABLE_COLUMNS).withColumn("year_month", year_month(F.col("date")))
    frozen.write.mode("errorifexists").partitionBy("year_month").parquet(path)
    return path


def read_snapshot(spark: SparkSession, root: str, version: str) -> DataFrame:
    """The rows of a published snapshot with the nine table columns."""
    return spark.read.parquet(snapshot_path(root, version)).select(*TABLE_COLUMNS)


def snapshot_summary(spark: SparkSession, root: str, version: str) -> DataFrame:
    """Row count and total cost per ``year_month`` partition of a snapshot."""
    snap = spark.read.parquet(snapshot_path(root, version))
    cents = F.round(F.col("cost") * 100).cast("long")
    return snap.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("record_count"),
        (F.sum(cents) / F.lit(100.0)).alias("total_cost"),
    )
