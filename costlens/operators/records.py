"""Record versions: repeated deliveries, restatements and the current record.

A cost record may arrive twice as an identical copy, or be restated later
with the same ``record_id`` and a later ``ingested_at``.  The valid version
is the latest arrival: ``max_by`` over the rows of a ``record_id``.  Spark sorts
rows to aggregate whole records, and few records have several versions, so the
rows are dealt out by key first and sorted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.calendar import year_month
from costlens.functions.numeric import CENTS, with_cents

RECORD_COLUMNS = (
    "record_id",
    "date",
    "team",
    "resource_category",
    "resource_name",
    "cost",
    "utilization",
    "is_weekend",
    "month",
    "quarter",
    "billing_account",
    "ingested_at",
)

RECORD_SCHEMA = (
    "record_id bigint, date date, team string, resource_category string, resource_name string, "
    "cost double, utilization int, is_weekend boolean, month int, quarter string, "
    "billing_account string, ingested_at timestamp"
)


def latest_versions(
    records: DataFrame, keys: tuple[str, ...] = ("record_id",), order: str = "ingested_at"
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order``, columns as stored."""
    others = [c for c in records.columns if c not in keys]
    latest = records.repartition(*keys).groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
    cols = [F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in records.columns]
    return latest.select(*cols)


def current_cost_records(records: DataFrame) -> DataFrame:
    """The valid version of every cost record (cost not rounded)."""
    return latest_versions(records.select(*RECORD_COLUMNS))


CHARGE, REVERSAL = "charge", "reversal"


def version_changes(records: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """What each arrival changes: it adds a version of a record and takes back the one before.

    Every version gives a row with ``entry`` 'charge' and its values of ``columns``; every version
    but a record's first also a 'reversal' with those of the version just before.  ``posted_at`` is
    when the version arrived, so the rows up to a moment tell what was known then.  Identical
    repeats count once.
    """
    versions = records.select("record_id", F.col("ingested_at").alias("posted_at"), F.struct(*columns).alias("values"))
    versions = versions.repartition("record_id").dropDuplicates(["record_id", "posted_at"])
    before = F.lag("values").over(Window.partitionBy("record_id").orderBy("posted_at"))
    entry = lambda kind, values: F.struct(F.lit(kind).alias("entry"), values.alias("values"))
    both = versions.withColumn("before", before).select(
        "record_id",
        "posted_at",
        F.explode(F.array_compact(F.array(entry(CHARGE, F.col("values")), F.when(F.col("before").isNotNull(), entry(REVERSAL, F.col("before")))))).alias("e"),
    )
    return both.select("record_id", "posted_at", "e.entry", "e.values.*")


def duplicate_cost_rows(records: DataFrame) -> DataFrame:
    """Records delivered more than once: copies, distinct versions, first and last arrival.

    Two aggregates: copies per (record_id, ingested_at), then per record_id;
    both combine partially before their shuffle.
    """
    per_version = records.groupBy("record_id", "ingested_at").agg(F.count(F.lit(1)).alias("n"))
    per_record = per_version.groupBy("record_id").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return per_record.where(F.col("copies") > 1).select(
        "record_id",
        F.col("copies").cast("long"),
        F.col("versions").cast("long"),
        "first_ingested_at",
        "last_ingested_at",
    )


def restatement_impact(records: DataFrame) -> DataFrame:
    """Per usage month, how far restated records moved the month's total spend.

    Each record's first and latest arrival are found in one hash aggregate
    keyed by ``record_id`` (``min_by``/``max_by`` over the arrival time, then
    the cost in cents and the date, so identical copies and ties never make
    the result depend on row order).  The month is the latest version's usage
    month.  ``change_pct`` is the change against the first-arrival total,
    NULL when that total is 0 or NULL.
    """
    r = with_cents(records.select("record_id", "date", "cost", "ingested_at"))
    key = F.struct("ingested_at", CENTS, "date")
    per = r.groupBy("record_id").agg(
        F.min_by(F.col(CENTS), key).alias("first_cents"),
        F.max_by(F.col(CENTS), key).alias("latest_cents"),
        F.max_by(F.col("date"), key).alias("date"),
        F.min("ingested_at").alias("first_at"),
        F.max("ingested_at").alias("last_at"),
    )
    months = per.groupBy(year_month(F.col("date")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("last_at") > F.col("first_at")).alias("restated_records"),
        F.sum("first_cents").alias("_first"),
        F.sum("latest_cents").alias("_latest"),
    )
    delta = F.col("_latest") - F.col("_first")
    return months.select(
        "year_month",
        "records",
        "restated_records",
        (F.col("_first") / F.lit(100.0)).alias("first_total"),
        (F.col("_latest") / F.lit(100.0)).alias("latest_total"),
        (delta / F.lit(100.0)).alias("change"),
        F.round(F.try_divide(delta * 100, F.col("_first")), 2).alias("change_pct"),
    )
