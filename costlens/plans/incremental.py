"""Incremental upsert of arriving cost records, keyed by ``record_id``.

The cost table is kept merge-on-read: the increments (the records of one
arrival day each) are written as immutable delta batches, and the table is
the latest version per ``record_id`` over all deltas.  Because "latest
``ingested_at`` wins" is a maximum, applying increments in any order or size,
or applying one twice, gives the same table; an older arrival can never
overwrite a newer one.

An applied-increments log records which arrival days are in the table, with the
number and a checksum of their records, so a day that was merged while records
still arrived is merged again.  A run writes all pending days (those not in the
log as they are now) as one committed batch and only then appends them to the log.  A run stopped in between leaves either no
committed batch or one whose rows come again on restart; equal rows collapse
in the merge, so nothing is added twice.  Reading the table is one aggregate
over the deltas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.calendar import utc_day
from costlens.operators.records import RECORD_COLUMNS, RECORD_SCHEMA, latest_versions
from costlens.plans.joins import broadcast_if_small, materialize
from costlens.plans.workspace import run_label
from costlens.sources import fs

INCREMENT = "arrival_day"


def _log_path(table_dir: str) -> str:
    return f"{table_dir}/_applied"


LOG_SCHEMA = f"{INCREMENT} date, records bigint, mark bigint"


def applied_increments(spark: SparkSession, table_dir: str) -> DataFrame:
    if not fs.exists(spark, _log_path(table_dir)):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(_log_path(table_dir))


def merge_increments(arrivals: DataFrame, table_dir: str) -> DataFrame:
    """Merge the arrival-day increments of ``arrivals`` that are new or have changed.

    Returns the merged table (one row per ``record_id``, columns as stored).
    """
    spark = arrivals.sparkSession
    tagged = arrivals.select(*RECORD_COLUMNS).withColumn(INCREMENT, utc_day(F.col("ingested_at")))
    days = tagged.groupBy(INCREMENT).agg(
        F.count("*").alias("records"), F.bit_xor(F.xxhash64(*RECORD_COLUMNS)).alias("mark")
    )
    # a day that was merged while its records still arrived has another count or mark now
    days, n_days = materialize(days.join(applied_increments(spark, table_dir), [INCREMENT, "records", "mark"], "left_anti"))
    if n_days:
        pending = tagged.join(broadcast_if_small(days.select(INCREMENT), n_days), INCREMENT, "left_semi")
        # within an increment only the latest version of a record matters
        pending = latest_versions(pending, keys=("record_id", INCREMENT))
        pending.write.mode("errorifexists").parquet(f"{table_dir}/deltas/batch={run_label()}")
        days.select(INCREMENT, "records", "mark").write.mode("append").parquet(_log_path(table_dir))
    return read_table(spark, table_dir)


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current table: latest version per record over the base and all deltas."""
    batches = [
        f"{table_dir}/deltas/{b}"
        for b in fs.list_dirs(spark, f"{table_dir}/deltas")
        if fs.exists(spark, f"{table_dir}/deltas/{b}/_SUCCESS")
    ]
    if not batches:
        return spark.createDataFrame([], RECORD_SCHEMA)
    deltas = spark.read.schema(f"{RECORD_SCHEMA}, {INCREMENT} date").parquet(*batches)
    return latest_versions(deltas.select(*RECORD_COLUMNS))
