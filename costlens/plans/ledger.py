"""The ledger of monthly charges: closed months never change, late news is booked in an open one.

A month's books close some days into the next month.  Every arrival of a cost record charges
its new version and takes the previous one back; both go to the month of their usage day while its
books are open, and to the earliest open month after that.

The ledger is only added to.  Each run writes the rows that are not in it yet as one batch, which
counts once it is complete, so a run that is stopped or repeated books nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.calendar import month_start, utc_day, year_month
from costlens.functions.numeric import CENTS, cents_to_amount, with_cents
from costlens.operators.records import REVERSAL, version_changes
from costlens.plans.workspace import run_label
from costlens.sources import fs
from costlens.sources.versioned import replace_table

#: The books of a month close at the end of this day of the next month (UTC).
CLOSING_DAY = 5
LEDGER_SCHEMA = (
    "record_id bigint, posted_at timestamp, entry string, booking_month string, date date, "
    "billing_account string, team string, resource_category string, resource_name string, amount double"
)
KEY = ("record_id", "posted_at", "entry")


def earliest_open_month(posted_at: Column) -> Column:
    """First day of the earliest month whose books are open at a moment."""
    return month_start(F.date_sub(utc_day(posted_at), CLOSING_DAY))


def ledger_entries(records: DataFrame) -> DataFrame:
    """All charges and reversals of delivered ``records`` with the month that each is booked in."""
    stored = ("date", "billing_account", "team", "resource_category", "resource_name")
    changes = version_changes(with_cents(records), (*stored, CENTS))
    # The greatest of two ignores a missing date.
    month = year_month(F.greatest(month_start(F.col("date")), earliest_open_month(F.col("posted_at"))))
    cents = F.coalesce(F.col(CENTS), F.lit(0))
    amount = cents_to_amount(F.when(F.col("entry") == REVERSAL, -cents).otherwise(cents))
    return changes.select(*KEY, month.alias("booking_month"), *stored, amount.alias("amount"))


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    batches = [f"{ledger_dir}/{b}" for b in fs.list_dirs(spark, ledger_dir) if fs.exists(spark, f"{ledger_dir}/{b}/_SUCCESS")]
    if not batches:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(*batches)


def book_charges(records: DataFrame, ledger_dir: str, statement_dir: str) -> DataFrame:
    """Add what ``records`` brings to the ledger, renew the statement, and return the whole ledger.

    The statement has the ``total`` of each booking month, billing account and team.
    """
    spark = records.sparkSession
    booked = read_ledger(spark, ledger_dir).select(*KEY)
    new = ledger_entries(records).join(booked, list(KEY), "left_anti")
    new.write.mode("errorifexists").parquet(f"{ledger_dir}/batch={run_label()}")
    ledger = read_ledger(spark, ledger_dir)
    cents = F.round(F.col("amount") * 100).cast("long")
    statement = ledger.groupBy("booking_month", "billing_account", "team").agg((F.sum(cents) / F.lit(100.0)).alias("total"))
    replace_table(statement, statement_dir)
    return ledger
