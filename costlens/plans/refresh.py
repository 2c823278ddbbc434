"""The daily refresh: reload the cost table, snapshot it, export the views, write the digest.

Every step writes to a location fixed by the run key and records a marker
when it has committed; a rerun, or a run resumed after a stop, skips the
committed steps and overwrites any half-written output of the others, so the
artifacts and their row counts are always the same and rows are never
doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.numeric import with_cents
from costlens.functions.summary import summarize
from costlens.operators import anomalies, digest, insights, profile, views
from costlens.plans.joins import materialize
from costlens.plans.workspace import run_label
from costlens.sources import fs
from costlens.sources.csv_load import TABLE_COLUMNS, load_cost_table
from costlens.sources.export import export_frames, write_csv
from costlens.sources.snapshot import publish_snapshot, read_snapshot
from costlens.sources.versioned import read_current, replace_table

#: What a refresh makes from a snapshot.
REPORTS = (
    "VW_DAILY_COST_SUMMARY",
    "VW_MONTHLY_COST_TREND",
    "VW_TEAM_COST_SHARE",
    "VW_COST_ANOMALIES",
    "VW_UTILIZATION_EFFICIENCY",
    "VW_WEEKEND_VS_WEEKDAY",
    "VW_TOP_EXPENSIVE_DAYS",
    "digest",
)


def cost_views(facts: DataFrame) -> dict[str, DataFrame]:
    """The seven cost views under their ``VW_`` names; each reads the facts by itself."""
    return _views(facts, facts, anomalies.cost_anomalies(facts))


def _views(daily: DataFrame, resources: DataFrame, found: DataFrame) -> dict[str, DataFrame]:
    return {
        "VW_DAILY_COST_SUMMARY": views.daily_cost_summary(daily),
        "VW_MONTHLY_COST_TREND": views.monthly_cost_trend(daily),
        "VW_TEAM_COST_SHARE": views.team_cost_share(daily),
        "VW_COST_ANOMALIES": found,
        "VW_UTILIZATION_EFFICIENCY": views.utilization_efficiency(resources),
        "VW_WEEKEND_VS_WEEKDAY": views.weekend_vs_weekday(daily),
        "VW_TOP_EXPENSIVE_DAYS": views.top_expensive_days(daily),
    }


def _reports(facts: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The seven cost views and the one-row spend digest, for when all of them are written.

    The cost rows are read three times in all: summed up by day and by resource, and searched for
    anomalies.  The reports are made from what these reads found.
    """
    facts = with_cents(facts)
    daily, _ = materialize(summarize(facts, ("date", "quarter", "is_weekend", *views.SERIES)), count=False)
    resources, _ = materialize(summarize(facts, (*views.SERIES, "resource_name")), count=False)
    found, _ = materialize(anomalies.cost_anomalies(facts, sort=False, summary=daily), count=False)
    lines = digest.digest_lines(
        insights.latest_month_changes(views.monthly_cost_trend(daily)),
        insights.top_spending_teams(daily),
        insights.top_critical_anomalies(found),
        insights.top_overprovisioned(views.utilization_efficiency(resources)),
    )
    return _views(daily, resources, anomalies.highest_first(found)), digest.spend_digest(lines)


def register_views(facts: DataFrame) -> list[str]:
    """Expose the seven views to SQL (``spark.sql("SELECT * FROM VW_...")``)."""
    found = cost_views(facts)
    for name, df in found.items():
        df.createOrReplaceTempView(name)
    return list(found)


def load_and_publish(
    spark: SparkSession, export: str, table_dir: str, snapshot_root: str, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Load a cost export, expose the seven views to SQL and publish a snapshot for exporters.

    Returns the loaded table and its load counts (``metric``, ``value``).  A strict load that
    fails raises before anything is replaced or published.
    """
    facts = load_cost_table(spark, export, table_dir, strict)
    register_views(facts)
    publish_snapshot(facts, snapshot_root, run_label())
    counts = profile.load_summary(facts, spark.table("VW_COST_ANOMALIES"), spark.table("VW_UTILIZATION_EFFICIENCY"))
    return facts, counts


def export_views(spark: SparkSession, snapshot_root: str, version: str, out_root: str) -> DataFrame:
    """Export the seven views of a published snapshot as headed CSV folders.

    Returns ``(view_name, row_count)``.
    """
    facts = read_snapshot(spark, snapshot_root, version)
    counts = export_frames(_reports(facts)[0], out_root)
    return spark.createDataFrame(list(counts.items()), "view_name string, row_count bigint")


def _done(spark: SparkSession, run_dir: str, step: str) -> bool:
    return fs.exists(spark, f"{run_dir}/_steps/{step}/_SUCCESS")


def _mark(spark: SparkSession, run_dir: str, step: str, rows: int) -> None:
    spark.createDataFrame([(step, rows)], "step string, row_count bigint").write.mode(
        "overwrite"
    ).json(f"{run_dir}/_steps/{step}")


def _step_counts(spark: SparkSession, run_dir: str) -> DataFrame:
    return spark.read.schema("step string, row_count bigint").json(f"{run_dir}/_steps/*")


def nightly_refresh(spark: SparkSession, records: DataFrame, run_dir: str) -> DataFrame:
    """Run the refresh for one run key (``run_dir``) and return ``(artifact, row_count)``."""
    table_dir = f"{run_dir}/cost_table"
    snap_root = f"{run_dir}/snapshots"
    if not _done(spark, run_dir, "cost_table"):
        facts = with_cents(records).select(*TABLE_COLUMNS)
        path = replace_table(facts, table_dir)
        _mark(spark, run_dir, "cost_table", spark.read.parquet(path).count())
    if not _done(spark, run_dir, "snapshot"):
        # each try publishes under a label of its own, so a stopped one is never in the way
        version = run_label()
        publish_snapshot(read_current(spark, table_dir), snap_root, version)
        spark.createDataFrame([(version,)], "version string").write.mode("overwrite").json(
            f"{run_dir}/_snapshot_version"
        )
        _mark(spark, run_dir, "snapshot", 0)
    version = spark.read.json(f"{run_dir}/_snapshot_version").first()["version"]
    if not all(_done(spark, run_dir, step) for step in REPORTS):
        frames, brief = _reports(read_snapshot(spark, snap_root, version))
        for name, df in frames.items():
            if not _done(spark, run_dir, name):
                _mark(spark, run_dir, name, write_csv(df, f"{run_dir}/exports/{name}"))
        if not _done(spark, run_dir, "digest"):
            brief.coalesce(1).write.mode("overwrite").text(f"{run_dir}/digest")
            _mark(spark, run_dir, "digest", spark.read.text(f"{run_dir}/digest", wholetext=True).count())
    counts = _step_counts(spark, run_dir).where(F.col("step") != "snapshot")
    return counts.select(F.col("step").alias("artifact"), "row_count")
