"""The streaming cost jobs.

Each job reads arrivals from ``source`` (a folder new Parquet files land in),
keeps its progress in ``work/_checkpoint`` and its output under ``work``, runs
everything available, and returns its current result as a batch DataFrame.
Running it again after a stop resumes from the checkpoint: input is neither
lost nor repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.functions.calendar import seconds_since_day_start, year_month
from costlens.functions.numeric import CENTS, round2, to_cents, with_cents
from costlens.operators.records import RECORD_COLUMNS, RECORD_SCHEMA, latest_versions
from costlens.plans import incremental
from costlens.plans.joins import attach
from costlens.sources.csv_load import TABLE_COLUMNS, typed_costs
from costlens.sources.validation import RULE_COLUMNS, has_violation, line_violations
from costlens.streaming.common import (
    EXPORT_LINE_SCHEMA,
    cost_stream,
    keyed_updates,
    latest_per_key,
    read_batches,
    read_stream,
    run_available,
    write_batch,
)

LATE_LIMIT_DAYS = 90
DAY = 86400


def _ckpt(work: str) -> str:
    return f"{work.rstrip('/')}/_checkpoint"


def ingest_costs(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Append arriving records, cost rounded to the cent, to the cost table exactly once.

    The file sink commits each batch in its metadata log together with the
    checkpoint, so a restart neither loses nor repeats rows.
    """
    table = f"{work}/cost_table"
    arrivals = cost_stream(spark, source, max_files)
    out = arrivals.withColumn("cost", to_cents(F.col("cost")) / F.lit(100.0)).select(*RECORD_COLUMNS)
    run_available(out.writeStream.format("parquet").option("path", table), _ckpt(work))
    return spark.read.schema(RECORD_SCHEMA).parquet(table)


def validate_export(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Validate export lines as they arrive; good lines to the cost table, bad ones quarantined.

    Re-sent lines are dropped with streaming deduplication on ``line_id``, so
    a line is checked once even when its copies arrive in different batches.
    """
    lines = read_stream(spark, source, EXPORT_LINE_SCHEMA, max_files).dropDuplicates(["line_id"])
    quarantine, table = f"{work}/quarantine", f"{work}/cost_table"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(line_violations(batch), quarantine, batch_id)
        good = batch.where(~has_violation(batch)).select(*TABLE_COLUMNS)
        write_batch(typed_costs(good), table, batch_id)
        batch.unpersist()

    run_available(lines.writeStream.foreachBatch(sink), _ckpt(work))
    schema = "line_id bigint, file_name string, line_no int, rule string, raw_value string"
    return read_batches(spark, quarantine, schema).select(*RULE_COLUMNS)


def _in_time(arrivals: DataFrame) -> DataFrame:
    """Rows with a usage date that arrived at most 90 days after its start."""
    late = seconds_since_day_start(F.col("ingested_at"), F.col("date")) > LATE_LIMIT_DAYS * DAY
    return arrivals.where(F.col("date").isNotNull() & ~late)


def daily_spend(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Daily spend per team and category, kept current as records (also late ones) arrive.

    A streaming aggregation whose state is one row per day and series, so it
    does not grow with the records.  Rows arriving more than 90 days after their
    usage day are excluded.  There is no watermark: a single record with a usage
    date in the future would push it past records that arrive on time.
    """
    arrivals = with_cents(cost_stream(spark, source, max_files))
    in_time = _in_time(arrivals)
    agg = in_time.groupBy("date", "team", "resource_category").agg(
        F.sum(CENTS).alias("cents"), F.count(F.lit(1)).alias("record_count")
    )
    root = f"{work}/daily"
    run_available(agg.writeStream.outputMode("update").foreachBatch(keyed_updates(root)), _ckpt(work))
    cur = latest_per_key(
        spark, root, "date date, team string, resource_category string, cents bigint, record_count bigint",
        ("date", "team", "resource_category"),
    )
    return cur.select(
        "date", "team", "resource_category",
        (F.col("cents") / F.lit(100.0)).alias("total_cost"), "record_count",
    )


def monthly_spend(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Monthly spend, row count and mean utilization per team and category, kept current.

    The state is one row per month and series; as for :func:`daily_spend`, no
    watermark can drop records that arrive on time.
    """
    arrivals = with_cents(cost_stream(spark, source, max_files))
    in_time = _in_time(arrivals)
    agg = in_time.groupBy(
        "team", "resource_category", year_month(F.col("date")).alias("year_month")
    ).agg(
        F.sum(CENTS).alias("cents"),
        F.count(F.lit(1)).alias("record_count"),
        F.avg("utilization").alias("avg_utilization"),
    )
    root = f"{work}/monthly"
    run_available(agg.writeStream.outputMode("update").foreachBatch(keyed_updates(root)), _ckpt(work))
    cur = latest_per_key(
        spark, root,
        "team string, resource_category string, year_month string, cents bigint, record_count bigint, avg_utilization double",
        ("team", "resource_category", "year_month"),
    )
    return cur.select(
        "team", "resource_category", "year_month",
        (F.col("cents") / F.lit(100.0)).alias("total_cost"), "record_count", "avg_utilization",
    )


def top_expensive_days(spark: SparkSession, source: str, work: str, max_files: int | None = None, n: int = 10) -> DataFrame:
    """The ``n`` costliest usage days, from per-day totals kept current; late rows count."""
    arrivals = with_cents(cost_stream(spark, source, max_files))
    agg = arrivals.groupBy("date").agg(F.sum(CENTS).alias("cents"), F.count(F.lit(1)).alias("resource_count"))
    root = f"{work}/days"
    run_available(agg.writeStream.outputMode("update").foreachBatch(keyed_updates(root)), _ckpt(work))
    cur = latest_per_key(spark, root, "date date, cents bigint, resource_count bigint", ("date",))
    daily = cur.select("date", (F.col("cents") / F.lit(100.0)).alias("total_daily_spend"), "resource_count")
    return daily.orderBy(F.col("total_daily_spend").desc_nulls_last(), F.col("date").asc_nulls_last()).limit(n)


def late_arrivals(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """How late records arrive per usage month: rows, rows 2+ days late, their cost, worst delay."""
    arrivals = with_cents(cost_stream(spark, source, max_files)).where(F.col("date").isNotNull())
    delay = F.floor(seconds_since_day_start(F.col("ingested_at"), F.col("date")) / DAY)
    late = delay >= 2
    agg = arrivals.groupBy(year_month(F.col("date")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(late).alias("late_rows"),
        F.sum(F.when(late, F.col(CENTS))).alias("late_cents"),
        F.max(delay).alias("max_delay_days"),
    )
    root = f"{work}/lateness"
    run_available(agg.writeStream.outputMode("update").foreachBatch(keyed_updates(root)), _ckpt(work))
    cur = latest_per_key(
        spark, root,
        "year_month string, total_rows bigint, late_rows bigint, late_cents bigint, max_delay_days bigint",
        ("year_month",),
    )
    return cur.select(
        "year_month", "total_rows", "late_rows",
        (F.coalesce(F.col("late_cents"), F.lit(0)) / F.lit(100.0)).alias("late_cost"),
        F.col("max_delay_days").cast("int"),
    )


def cost_upsert(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Merge arriving records into the current-records table by ``record_id``, latest arrival winning.

    Each batch keeps its latest row per record and is written as a delta named
    by its batch id (a replay rewrites the same delta); the table is the
    latest version per record over all deltas.
    """
    table = f"{work}/current"
    arrivals = cost_stream(spark, source, max_files).select(*RECORD_COLUMNS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        latest_versions(batch).write.mode("overwrite").parquet(f"{table}/deltas/batch={batch_id:012d}")

    run_available(arrivals.writeStream.foreachBatch(sink), _ckpt(work))
    return incremental.read_table(spark, table)


# ---------------------------------------------------------------- alerts against prior history

MOMENTS_SCHEMA = (
    "team string, resource_category string, n bigint, s1 decimal(38,0), s2 decimal(38,0), "
    "last_ts timestamp, ln bigint, ls1 decimal(38,0), ls2 decimal(38,0)"
)
SERIES = ["team", "resource_category"]
ALERT_COLUMNS = (
    "record_id", "ingested_at", "date", "team", "resource_category", "resource_name",
    "cost", "prior_rows", "baseline_mean", "z_score", "severity",
)


def _moments(n: Column, s1: Column, s2: Column) -> tuple[Column, Column]:
    """Mean and sample deviation (dollars) from exact counts and sums of cents and squared cents."""
    mean = s1.cast("double") / (n * F.lit(100.0))
    num = (n.cast("decimal(20,0)") * s2 - s1 * s1).cast("double")
    var = F.try_divide(num, (n * (n - 1)).cast("double")) / F.lit(10000.0)
    return mean, F.sqrt(F.greatest(var, F.lit(0.0)))


def _alerts_batch(batch: DataFrame, state: DataFrame, warn: float, critical: float, min_rows: int) -> tuple[DataFrame, DataFrame]:
    rows = with_cents(batch).where(
        F.col("team").isNotNull() & F.col("resource_category").isNotNull() & F.col(CENTS).isNotNull()
    ).withColumn("_c2", F.col(CENTS).cast("decimal(38,0)") * F.col(CENTS).cast("decimal(38,0)"))
    groups = rows.groupBy(*SERIES, "ingested_at").agg(
        F.count(F.lit(1)).alias("gn"),
        F.sum(F.col(CENTS).cast("decimal(38,0)")).alias("gs1"),
        F.sum("_c2").alias("gs2"),
    )
    w = Window.partitionBy(*SERIES).orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("decimal(38,0)")
    groups = groups.select(
        *SERIES, "ingested_at", "gn", "gs1", "gs2",
        F.coalesce(F.sum("gn").over(w), F.lit(0)).alias("pn"),
        F.coalesce(F.sum("gs1").over(w), zero).alias("ps1"),
        F.coalesce(F.sum("gs2").over(w), zero).alias("ps2"),
    )
    g = attach(groups, state, SERIES, how="left")
    same = F.col("ingested_at") == F.col("last_ts")
    base_n = F.coalesce(F.col("n"), F.lit(0)) - F.when(same, F.col("ln")).otherwise(0)
    base_s1 = F.coalesce(F.col("s1"), zero) - F.when(same, F.col("ls1")).otherwise(zero)
    base_s2 = F.coalesce(F.col("s2"), zero) - F.when(same, F.col("ls2")).otherwise(zero)
    prior = g.select(
        *SERIES, "ingested_at",
        (base_n + F.col("pn")).alias("prior_n"),
        (base_s1 + F.col("ps1")).alias("prior_s1"),
        (base_s2 + F.col("ps2")).alias("prior_s2"),
    )
    judged = rows.join(prior, [*SERIES, "ingested_at"])
    m, s = _moments(F.col("prior_n"), F.col("prior_s1"), F.col("prior_s2"))
    judged = judged.withColumns({"_m": m, "_s": s})
    cost = F.col("cost")
    alerts = judged.where(
        (F.col("prior_n") >= min_rows) & (F.col("_s") > 0) & (cost > F.col("_m") + warn * F.col("_s"))
    ).select(
        "record_id", "ingested_at", "date", *SERIES, "resource_name", "cost",
        F.col("prior_n").cast("long").alias("prior_rows"),
        round2(F.col("_m")).alias("baseline_mean"),
        round2((cost - F.col("_m")) / F.col("_s")).alias("z_score"),
        F.when(cost > F.col("_m") + critical * F.col("_s"), "CRITICAL").otherwise("WARNING").alias("severity"),
    )
    # new state: old moments plus the batch's, and the moments of each series' newest timestamp
    tot = groups.groupBy(*SERIES).agg(
        F.sum("gn").alias("bn"), F.sum("gs1").alias("bs1"), F.sum("gs2").alias("bs2"),
        F.max_by(F.struct("ingested_at", "gn", "gs1", "gs2"), F.col("ingested_at")).alias("_last"),
    )
    merged = state.join(tot, SERIES, "full")
    has_batch = F.col("bn").isNotNull()
    carry = has_batch & (F.col("_last.ingested_at") == F.col("last_ts"))
    new_state = merged.select(
        *SERIES,
        (F.coalesce(F.col("n"), F.lit(0)) + F.coalesce(F.col("bn"), F.lit(0))).alias("n"),
        (F.coalesce(F.col("s1"), zero) + F.coalesce(F.col("bs1"), zero)).alias("s1"),
        (F.coalesce(F.col("s2"), zero) + F.coalesce(F.col("bs2"), zero)).alias("s2"),
        F.when(has_batch, F.col("_last.ingested_at")).otherwise(F.col("last_ts")).alias("last_ts"),
        F.when(carry, F.col("ln") + F.col("_last.gn")).when(has_batch, F.col("_last.gn")).otherwise(F.col("ln")).alias("ln"),
        F.when(carry, F.col("ls1") + F.col("_last.gs1")).when(has_batch, F.col("_last.gs1")).otherwise(F.col("ls1")).alias("ls1"),
        F.when(carry, F.col("ls2") + F.col("_last.gs2")).when(has_batch, F.col("_last.gs2")).otherwise(F.col("ls2")).alias("ls2"),
    )
    return alerts, new_state


def cost_alerts(
    spark: SparkSession,
    source: str,
    work: str,
    max_files: int | None = None,
    warn: float = 2.0,
    critical: float = 3.0,
    min_rows: int = 30,
) -> DataFrame:
    """Flag each arriving record far above its series' history known before it arrived.

    The history of a series is kept as exact moments (count, sum of cents and
    of squared cents) in a state table written per batch; each batch judges
    its rows against the stored moments plus those of the batch's strictly
    earlier arrivals, so the verdict does not depend on batch boundaries.
    Records must arrive in ``ingested_at`` order.
    """
    alerts_root, state_root = f"{work}/alerts", f"{work}/moments"

    def sink(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, state_root, MOMENTS_SCHEMA).where(F.col("_batch") < batch_id)
        if earlier.isEmpty():
            state = spark.createDataFrame([], MOMENTS_SCHEMA)
        else:
            last = earlier.agg(F.max("_batch")).first()[0]
            state = earlier.where(F.col("_batch") == last).drop("_batch")
        alerts, new_state = _alerts_batch(batch, state, warn, critical, min_rows)
        write_batch(alerts, alerts_root, batch_id)
        write_batch(new_state, state_root, batch_id)

    run_available(cost_stream(spark, source, max_files).writeStream.foreachBatch(sink), _ckpt(work))
    schema = (
        "record_id bigint, ingested_at timestamp, date date, team string, resource_category string, "
        "resource_name string, cost double, prior_rows bigint, baseline_mean double, z_score double, severity string"
    )
    return read_batches(spark, alerts_root, schema).select(*ALERT_COLUMNS)

