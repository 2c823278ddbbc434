"""Forecasts from what was known at each month's start; all records are made up."""

import datetime as dt

import pytest

from costlens.operators.forecast import forecast, forecast_accuracy, known_spend
from costlens.operators.records import version_changes
from costlens.plans import jobs
from costlens.plans.workspace import job_dir
from costlens.sources.versioned import read_current
from helpers import fact, facts_df

PLAN = "date date, team string, resource_category string, planned_cost double"


def day(text):
    return dt.date.fromisoformat(text)


def plan(spark, first, days, factor=lambda d: 1.0, team="A"):
    dates = [day(first) + dt.timedelta(i) for i in range(days)]
    return spark.createDataFrame([(d, team, "Compute", factor(d)) for d in dates], PLAN)


def test_changes_add_up_to_what_was_known(spark):
    late = dt.datetime(2024, 3, 1)  # the very start of March: not known when March began
    rows = [fact("2024-01-30", rid=1, cost=10.0), fact("2024-01-30", rid=1, cost=4.0, team="B", ingested=late), fact("2024-01-30", rid=2, cost=None)]
    changes = version_changes(facts_df(spark, rows * 2), ("team", "cost"))
    assert sorted((r.record_id, r.entry, r.team, r.cost) for r in changes.where("record_id = 1").collect()) == [(1, "charge", "A", 10.0), (1, "charge", "B", 4.0), (1, "reversal", "A", 10.0)]
    known = {(r.team, str(r.known_from), r.cents) for r in known_spend(facts_df(spark, rows * 2)).collect()}
    assert known == {("A", "2024-02-01", 1000), ("A", "2024-04-01", -1000), ("B", "2024-04-01", 400)}


def test_level_is_the_median_of_recent_days_against_plan(spark):
    weekend = lambda d: 0.5 if d.weekday() >= 5 else 1.0
    days = [day("2024-01-01") + dt.timedelta(i) for i in range(29)]  # the last two days never arrive
    rows = [fact(str(d), rid=i, cost=100.0 * weekend(d) * (7 if d.day == 25 else 1)) for i, d in enumerate(days)]
    got = forecast(known_spend(facts_df(spark, rows)), plan(spark, "2024-01-01", 60, weekend), "2024-02-01")
    assert {(r.date, r.predicted_cost) for r in got.collect()} == {(day("2024-02-01") + dt.timedelta(i), 100.0 * weekend(day("2024-02-01") + dt.timedelta(i))) for i in range(29)}


def test_later_arrivals_change_no_earlier_month(spark):
    rows = [fact(f"2024-01-{d:02}", rid=d, cost=10.0) for d in range(1, 32)]
    later = [fact(f"2024-01-{d:02}", rid=d + 50 * (d % 2), cost=900.0, ingested=dt.datetime(2024, 2, 3)) for d in range(1, 32)]
    made = plan(spark, "2024-01-01", 60)
    before, after = (forecast(known_spend(facts_df(spark, x)), made, "2024-02-01").collect() for x in (rows, rows + later))
    assert sorted(before) == sorted(after) and {r.predicted_cost for r in before} == {10.0}


def test_series_without_history_and_with_credits_are_forecast_as_zero(spark):
    rows = [fact(f"2024-01-{d:02}", rid=d, cost=-5.0) for d in range(1, 32)]
    made = plan(spark, "2024-01-01", 40).union(plan(spark, "2024-01-01", 40, team="new"))
    got = forecast(known_spend(facts_df(spark, rows)), made, "2024-02-01").collect()
    assert len(got) == 18 and {r.predicted_cost for r in got} == {0.0}


def test_accuracy_compares_with_a_flat_forecast(spark):
    rows = [fact(f"2024-01-{d:02}", rid=d, cost=28.0) for d in range(5, 31)] + [fact("2024-02-01", rid=99, cost=30.0)]
    known = known_spend(facts_df(spark, rows))
    predicted = spark.createDataFrame([(day("2024-02-01"), "A", "Compute", 27.0), (day("2024-02-02"), "A", "Compute", 1.0)], "date date, team string, resource_category string, predicted_cost double")
    # January 4 to 31 has 26 days with 28 dollars: 26 a day on average.
    assert [tuple(r) for r in forecast_accuracy(predicted, known).collect()] == [("2024-02", "A", "Compute", 28.0, 30.0, 4.0, 30.0)]


@pytest.mark.parametrize("scale", ["sf001", "sf01", "odd"])
def test_forecasts_beat_the_flat_forecast(spark, request, scale):
    root = request.getfixturevalue(scale)
    got = jobs.forecast_daily_spend(spark, root)
    series = jobs.read_table(spark, root, "team_budgets").count()
    assert got.count() == series * 397 and got.where("predicted_cost IS NULL OR predicted_cost < 0").isEmpty()
    errors = read_current(spark, f"{job_dir(spark, 'forecast_daily_spend', root)}/accuracy")
    assert errors.count() == series * 12
    made, flat = errors.selectExpr("sum(absolute_error)", "sum(flat_absolute_error)").first()
    assert made <= 0.95 * flat, made / flat
    print(scale, made / flat)
