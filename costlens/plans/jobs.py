"""Runnable jobs: each reads a folder of cost tables and returns one report.

A job takes the Spark session and the folder holding ``cost_usage.parquet``
and the planning tables, composes the operators and returns a lazy DataFrame.
These are the entry points a scheduler calls; the operators they compose take
DataFrames and can be reused on any cost table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.calendar import month_start, with_calendar
from costlens.functions.summary import summarize
from costlens.operators import (
    anomalies,
    approx,
    budgeting,
    calibration,
    commitments,
    digest,
    drivers,
    forecast,
    insights,
    levels,
    planning,
    profile,
    reconcile,
    records,
    rollup,
    views,
)
from costlens.plans import clean, incremental, ledger, refresh
from costlens.plans.joins import materialize
from costlens.plans.workspace import job_dir, run_label
from costlens.sources import export, fs, snapshot, usd_load, validation
from costlens.sources.csv_load import TABLE_COLUMNS
from costlens.sources.tables import (
    COST_EXPORT_LINES,
    EXCHANGE_RATES,
    PLANNED_SPIKES,
    SEASONAL_FACTORS,
    TEAM_BUDGETS,
    TEAM_GROWTH,
    WEEKDAY_FACTORS,
    cost_facts,
    cost_records,
    read_table,
)
from costlens.sources.versioned import replace_table


def daily_cost_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily spend, mean utilization and running total per team and category."""
    return views.daily_cost_summary(cost_facts(spark, root))


def monthly_cost_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spend per team and category with month-over-month change."""
    return views.monthly_cost_trend(cost_facts(spark, root))


def team_cost_share(spark: SparkSession, root: str) -> DataFrame:
    """Percent of quarter spend per team and category, quarters merged across years."""
    return views.team_cost_share(cost_facts(spark, root))


def cost_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Cost rows far above their team and category baseline."""
    return anomalies.cost_anomalies(cost_facts(spark, root))


def utilization_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Efficiency label per resource."""
    return views.utilization_efficiency(cost_facts(spark, root))


def weekend_vs_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Weekend and weekday cost per team and category."""
    return views.weekend_vs_weekday(cost_facts(spark, root))


def top_expensive_days(spark: SparkSession, root: str) -> DataFrame:
    """The ten costliest usage days."""
    return views.top_expensive_days(cost_facts(spark, root))


# ---------------------------------------------------------------- view variants


def resource_daily_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Daily spend and running total per individual resource."""
    return views.resource_daily_running_total(cost_facts(spark, root))


def team_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spend per team with month-over-month change."""
    return views.team_monthly_trend(cost_facts(spark, root))


def account_monthly_chargeback(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spend per billing account with month-over-month change."""
    return views.account_monthly_chargeback(cost_facts(spark, root))


def category_month_changes(spark: SparkSession, root: str) -> DataFrame:
    """Newest-month change per category, all teams summed."""
    return views.category_month_changes(cost_facts(spark, root))


def team_cost_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Percent of quarter spend with the quarters of each year kept apart."""
    return views.team_cost_share_by_year(cost_facts(spark, root))


def utilization_efficiency_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Efficiency label of each resource per usage month."""
    return views.utilization_efficiency_monthly(cost_facts(spark, root))


def top_expensive_days_by_team(spark: SparkSession, root: str) -> DataFrame:
    """Ten costliest days of each team."""
    return views.top_expensive_days_by_team(cost_facts(spark, root))


def calendar_fields(spark: SparkSession, root: str) -> DataFrame:
    """Weekend flag, month and quarter recomputed from each record's usage date."""
    recs = cost_records(spark, root).select("record_id", "date")
    return with_calendar(recs).select("record_id", "date", "is_weekend", "month", "quarter")


# ---------------------------------------------------------------- anomalies


def resource_cost_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Anomalies against each resource's own baseline."""
    return anomalies.resource_cost_anomalies(cost_facts(spark, root))


def monthly_anomaly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Warning and critical anomaly counts per usage month."""
    found = anomalies.cost_anomalies(cost_facts(spark, root), sort=False)
    return anomalies.monthly_anomaly_counts(found)


def iterative_clean_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Series baselines after repeatedly removing critical outliers."""
    return anomalies.iterative_clean_baseline(cost_facts(spark, root))


# ---------------------------------------------------------------- insights


def _trend(facts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return views.monthly_cost_trend(facts, keys=(*by, "team", "resource_category"))


def latest_month_changes(spark: SparkSession, root: str) -> DataFrame:
    """Newest-month changes as fed to the spend brief."""
    return insights.latest_month_changes(_trend(cost_facts(spark, root)))


def top_critical_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Five costliest critical anomalies."""
    found = anomalies.cost_anomalies(cost_facts(spark, root), sort=False)
    return insights.top_critical_anomalies(found)


def top_spending_teams(spark: SparkSession, root: str) -> DataFrame:
    """Three highest-spending teams."""
    return insights.top_spending_teams(cost_facts(spark, root))


def top_overprovisioned(spark: SparkSession, root: str) -> DataFrame:
    """Three costliest overprovisioned resources."""
    return insights.top_overprovisioned(views.utilization_efficiency(cost_facts(spark, root)))


ACCOUNT = ("billing_account",)


def latest_month_changes_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Newest-month changes within each billing account."""
    facts = cost_facts(spark, root)
    return insights.latest_month_changes(_trend(facts, ACCOUNT), by=ACCOUNT)


def top_critical_anomalies_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Five costliest critical anomalies within each billing account."""
    found = anomalies.cost_anomalies(cost_facts(spark, root), by=ACCOUNT, sort=False)
    return insights.top_critical_anomalies(found, by=ACCOUNT)


def top_spending_teams_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Three highest-spending teams within each billing account."""
    return insights.top_spending_teams(cost_facts(spark, root), by=ACCOUNT)


def top_overprovisioned_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Three costliest overprovisioned resources within each billing account."""
    eff = views.utilization_efficiency(cost_facts(spark, root), by=ACCOUNT)
    return insights.top_overprovisioned(eff, by=ACCOUNT)


# ---------------------------------------------------------------- profile and digest


def _monthly_summary(facts: DataFrame, by: tuple[str, ...] = (), **counts: Column) -> DataFrame:
    """The cost rows summed up by month, series and resource: all that the reports need but single anomalies.

    ``date`` is the first day of the month.
    """
    keys = [*by, month_start(F.col("date")).alias("date"), "quarter", "is_weekend", "team", "resource_category", "resource_name"]
    return materialize(summarize(facts, keys, **counts), count=False)[0]


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Raw, anomaly, critical and overprovisioned counts."""
    facts = cost_facts(spark, root)
    summary = _monthly_summary(facts)
    found, _ = materialize(anomalies.cost_anomalies(facts, sort=False, summary=summary).select("severity"), count=False)
    return profile.load_summary(summary, found, views.utilization_efficiency(summary))


def team_cost_profile(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, mean, maximum and total record cost per team."""
    return profile.team_cost_profile(cost_facts(spark, root))


def monthly_total_spend(spark: SparkSession, root: str) -> DataFrame:
    """Total cost per month number."""
    return profile.monthly_total_spend(cost_facts(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations of each table and view rule."""
    facts = cost_facts(spark, root)
    summary = _monthly_summary(facts, **profile.table_rules())
    return profile.quality_report(
        summary,
        views.team_cost_share(summary),
        anomalies.cost_anomalies(facts, sort=False, summary=summary),
        views.utilization_efficiency(summary),
        views.weekend_vs_weekday(summary),
    )


def _digest_inputs(facts: DataFrame, summary: DataFrame, by: tuple[str, ...] = ()) -> tuple[DataFrame, ...]:
    found = anomalies.cost_anomalies(facts, by=by, sort=False, summary=summary)
    return (
        insights.latest_month_changes(_trend(summary, by), by=by),
        insights.top_spending_teams(summary, by=by),
        insights.top_critical_anomalies(found, by=by),
        insights.top_overprovisioned(views.utilization_efficiency(summary, by=by), by=by),
    )


def digest_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the spend brief by section and position."""
    facts = cost_facts(spark, root)
    return digest.digest_lines(*_digest_inputs(facts, _monthly_summary(facts)))


def build_spend_digest(spark: SparkSession, root: str) -> DataFrame:
    """The text metrics brief."""
    return digest.spend_digest(digest_lines(spark, root))


def spend_digest_by_account(spark: SparkSession, root: str) -> DataFrame:
    """One brief per billing account, from that account's records only."""
    facts = cost_facts(spark, root)
    summary = _monthly_summary(facts, ACCOUNT)
    lines = digest.digest_lines(*_digest_inputs(facts, summary, ACCOUNT), by=ACCOUNT)
    return digest.spend_digest(lines, by=ACCOUNT, groups=summary.select(*ACCOUNT))


# ---------------------------------------------------------------- planning


def _planning(spark: SparkSession, root: str) -> tuple[DataFrame, ...]:
    return tuple(
        read_table(spark, root, t)
        for t in (TEAM_BUDGETS, TEAM_GROWTH, SEASONAL_FACTORS, WEEKDAY_FACTORS, PLANNED_SPIKES)
    )


def event_multiplier(spark: SparkSession, root: str) -> DataFrame:
    """Planned-event multiplier of every cost record."""
    recs = cost_records(spark, root).select("record_id", "date", "team", "resource_category")
    spikes = read_table(spark, root, PLANNED_SPIKES)
    return planning.with_event_multiplier(recs, spikes)


def series_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every day of 2024-01-01 plus 365 days for every cost series."""
    return planning.series_calendar(planning.cost_series(cost_records(spark, root)), "2024-01-01", 365)


def expected_daily_cost(spark: SparkSession, root: str) -> DataFrame:
    """Expected daily spend per budget row for 365 days from 2024-01-01."""
    out = planning.expected_cost(*_planning(spark, root), start="2024-01-01", days=365)
    return out.drop("day_index")


PERIOD_START = "2023-01-01"
PERIOD_DAYS = 731


def budget_vs_actual_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly actual against expected spend, 2023-2024."""
    expected = planning.expected_cost(*_planning(spark, root), start=PERIOD_START, days=PERIOD_DAYS)
    return planning.budget_vs_actual_monthly(cost_facts(spark, root), expected)


def budget_vs_actual_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily actual against expected spend, 2023-2024."""
    expected = planning.expected_cost(*_planning(spark, root), start=PERIOD_START, days=PERIOD_DAYS)
    return planning.budget_vs_actual_daily(cost_facts(spark, root), expected)


def planned_event_impact(spark: SparkSession, root: str) -> DataFrame:
    """Spend during each planned event and mean cost inside vs outside it."""
    return planning.planned_event_impact(cost_facts(spark, root), read_table(spark, root, PLANNED_SPIKES))


def planning_tables_check(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations of the planning tables."""
    return planning.planning_tables_check(*_planning(spark, root), cost_records(spark, root))


def unplanned_cost_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Cost anomalies that no planned event explains."""
    found = anomalies.cost_anomalies(cost_facts(spark, root), sort=False)
    tagged = planning.with_event_multiplier(found, read_table(spark, root, PLANNED_SPIKES))
    out = tagged.where(F.col("event_multiplier") == 1.0).select(*anomalies.ANOMALY_COLUMNS)
    return out.orderBy(F.col("cost").desc(), *[F.col(c).asc_nulls_last() for c in ("date", "team", "resource_category", "resource_name")])


def plan_spend_commitments(spark: SparkSession, root: str) -> DataFrame:
    """The daily commitment that would have saved most in 2024, per billing account and category."""
    current = records.current_cost_records(cost_records(spark, root))
    return commitments.best_commitments(current, dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def cost_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What made each series' monthly spend change: resources, billed days or daily cost."""
    return drivers.cost_change_drivers(cost_facts(spark, root))


def cost_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a series' daily spend moved to a lasting new level."""
    return levels.level_shifts(records.current_cost_records(cost_records(spark, root)))


def cost_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Spend and resource counts by month, account, team and category with all subtotals."""
    return rollup.cost_rollup(cost_facts(spark, root))


def plan_next_year_budgets(spark: SparkSession, root: str) -> DataFrame:
    """The budgets of 2025 by month, from the spend of 2024; the bases go to the job's budget table."""
    _, growth, *factors = _planning(spark, root)
    cleaned = clean.clean_records(cost_records(spark, root), growth)
    out, _ = materialize(budgeting.next_year_budgets(cleaned, growth, *factors, year=2024), count=False)
    budgets = out.select("team", "resource_category", "monthly_base").distinct()
    replace_table(budgets, f"{job_dir(spark, 'plan_next_year_budgets', root)}/team_budgets_2025")
    return out


FORECAST_START = "2024-01-01"
ACCURACY_END = "2025-01-01"


def forecast_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    """Daily spend of every budgeted series for 2024 and January 2025, forecast month by month.

    The errors of 2024 go to the accuracy table of the job's folder.
    """
    budgets, *factors = _planning(spark, root)
    # Only the shape of the plan counts; its height comes from recent spend.
    shape = budgets.withColumn("monthly_base", F.lit(30.0))
    plan, _ = materialize(planning.planned_cost(shape, *factors, start="2023-12-01", days=428).drop("day_index"), count=False)
    known, _ = materialize(forecast.known_spend(cost_records(spark, root)), count=False)
    predicted, _ = materialize(forecast.forecast(known, plan, FORECAST_START), count=False)
    accuracy = forecast.forecast_accuracy(predicted.where(F.col("date") < F.lit(ACCURACY_END).cast("date")), known)
    replace_table(accuracy, f"{job_dir(spark, 'forecast_daily_spend', root)}/accuracy")
    return predicted


# ---------------------------------------------------------------- record versions


def current_cost_records(spark: SparkSession, root: str) -> DataFrame:
    """The latest arrival of every cost record."""
    return records.current_cost_records(cost_records(spark, root))


def duplicate_cost_rows(spark: SparkSession, root: str) -> DataFrame:
    """Records delivered more than once."""
    return records.duplicate_cost_rows(cost_records(spark, root))


def merge_cost_updates(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the cost records by arrival day into a merge-on-read table."""
    table_dir = job_dir(spark, "merge_cost_updates", root)
    return incremental.merge_increments(cost_records(spark, root), table_dir)


def clean_cost_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record once, under its team's official name; open cases also go to a review table."""
    out = job_dir(spark, "clean_cost_records", root)
    names = read_table(spark, root, TEAM_GROWTH)
    return clean.write_clean_table(cost_records(spark, root), names, f"{out}/clean", f"{out}/review")


def book_monthly_charges(spark: SparkSession, root: str) -> DataFrame:
    """Book all arrivals into the charge ledger and renew the monthly statement; the whole ledger."""
    out = job_dir(spark, "book_monthly_charges", root)
    return ledger.book_charges(cost_records(spark, root), f"{out}/ledger", f"{out}/statement")


# ---------------------------------------------------------------- approximate summaries


def approx_cost_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate cost percentiles per team and category."""
    return approx.approx_cost_quantiles(cost_facts(spark, root))


def approx_active_resources_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct resources per team and month."""
    return approx.approx_active_resources_monthly(cost_records(spark, root))


def approx_top_resources(spark: SparkSession, root: str) -> DataFrame:
    """The twenty costliest resources."""
    return approx.approx_top_resources(cost_facts(spark, root))


# ---------------------------------------------------------------- calibration and checks


def calibrate_weekday_factors(spark: SparkSession, root: str) -> DataFrame:
    """Weekday factors relative to Monday from actual costs."""
    return calibration.calibrate_weekday_factors(cost_facts(spark, root))


def calibrate_seasonal_factors(spark: SparkSession, root: str) -> DataFrame:
    """Monthly factors relative to the overall mean from actual costs."""
    return calibration.calibrate_seasonal_factors(cost_facts(spark, root))


def calibrate_team_growth(spark: SparkSession, root: str) -> DataFrame:
    """Annual growth per team fitted to daily spend."""
    return calibration.calibrate_team_growth(cost_facts(spark, root))


def reconcile_view_totals(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of the views with the raw table."""
    return reconcile.reconcile_view_totals(cost_facts(spark, root))


# ---------------------------------------------------------------- loads, snapshots, exports


def validate_cost_export(spark: SparkSession, root: str) -> DataFrame:
    """Validate the export lines: load the good ones, quarantine the bad ones."""
    out = job_dir(spark, "validate_cost_export", root)
    lines = read_table(spark, root, COST_EXPORT_LINES)
    return validation.validate_export(lines, f"{out}/cost_table", f"{out}/quarantine")


def load_costs_in_usd(spark: SparkSession, root: str) -> DataFrame:
    """Load the export lines in dollars; lines without a dollar amount go to quarantine."""
    lines, rates = (read_table(spark, root, t) for t in (COST_EXPORT_LINES, EXCHANGE_RATES))
    return usd_load.load_in_usd(lines, rates, job_dir(spark, "load_costs_in_usd", root))


def publish_cost_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Publish the loaded cost table as a new snapshot; per-month counts of what was frozen."""
    snaps = f"{job_dir(spark, 'snapshots', root)}"
    version = run_label()
    snapshot.publish_snapshot(cost_facts(spark, root), snaps, version)
    return snapshot.snapshot_summary(spark, snaps, version)


def export_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish a snapshot and export the seven views from it as CSV."""
    base = job_dir(spark, "export_views", root)
    version = run_label()
    snapshot.publish_snapshot(cost_facts(spark, root), f"{base}/snapshots", version)
    return refresh.export_views(spark, f"{base}/snapshots", version, f"{base}/csv/{version}")


def export_cost_records_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the cost records as a headed CSV export; the number of lines written."""
    path = f"{job_dir(spark, 'export_cost_records_csv', root)}/{run_label()}"
    recs = cost_records(spark, root).select(*TABLE_COLUMNS)
    written = export.write_csv(recs, path)
    return spark.createDataFrame([(written,)], "records_written bigint")


def nightly_cost_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Reload, snapshot, export and digest; resumable, and run anew when the input files change."""
    run_dir = job_dir(spark, "nightly_cost_refresh", fs.fingerprint(spark, f"{root}/cost_usage.parquet"))
    return refresh.nightly_refresh(spark, cost_records(spark, root), run_dir)


# ---------------------------------------------------------------- further reports


def budget_burn_rate(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-date actual against planned spend per budgeted series and day, 2023-2024."""
    expected = planning.expected_cost(*_planning(spark, root), start=PERIOD_START, days=PERIOD_DAYS)
    return planning.budget_burn_rate(planning.budget_vs_actual_daily(cost_facts(spark, root), expected))


def anomaly_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive days of abnormally high daily spend per team and category."""
    return anomalies.anomaly_streaks(cost_facts(spark, root))


def resource_idle_days(spark: SparkSession, root: str) -> DataFrame:
    """Billed days of resources running below 5% utilization, per month."""
    return views.resource_idle_days(cost_facts(spark, root))


def restatement_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per usage month, first-arrival against latest-arrival spend of the delivered records."""
    return records.restatement_impact(cost_records(spark, root))


def budget_overrun_months(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive months over plan by more than 10% per team and category, 2023-2024."""
    expected = planning.expected_cost(*_planning(spark, root), start=PERIOD_START, days=PERIOD_DAYS)
    return planning.budget_overrun_runs(planning.budget_vs_actual_monthly(cost_facts(spark, root), expected))


def cost_per_utilization_point(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spend per percent point of mean utilization, per resource."""
    return views.cost_per_utilization_point(cost_facts(spark, root))
