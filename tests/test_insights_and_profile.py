"""Insights, profiles, quality counts and calendar fields on small rows made up for the test, and text that survives CSV."""

import datetime as dt
import statistics

import pytest

from costlens.functions.calendar import with_calendar
from costlens.operators import anomalies, insights, profile, views
from costlens.sources.csv_load import load_cost_table, read_raw_csv
from costlens.sources.export import write_csv
from helpers import fact, facts_df

USUAL = [fact("2024-01-01", cost=10.0 + i % 3, name=f"u{i}") for i in range(60)]


def test_critical_anomalies_are_ranked_by_cost(spark):
    high = [fact("2024-01-02", cost=c, name=n) for c, n in ((90.0, "b"), (90.0, "a"), (95.0, "c"))]
    other = [fact("2024-01-01", team="B", cost=1.0 + i % 2, name="v") for i in range(100)] + [fact("2023-05-05", team="B", cost=20.0, name="top z")]
    got = insights.top_critical_anomalies(anomalies.cost_anomalies(facts_df(spark, USUAL + high + other + other[-1:])), n=4).collect()
    costs = [r[5] for r in USUAL + high]
    z = [round((c - statistics.mean(costs)) / statistics.stdev(costs), 2) for c in (95.0, 90.0, 90.0)]
    assert [(r.resource_name, r.cost, r.severity, r.z_score) for r in got[:3]] == [("c", 95.0, "CRITICAL", z[0]), ("a", 90.0, "CRITICAL", z[1]), ("b", 90.0, "CRITICAL", z[2])]
    assert (got[3].team, got[3].cost) == ("B", 20.0) and got[3].z_score > z[0]  # rare for its series, yet cheaper


def test_top_spending_teams_with_ties_and_missing_costs(spark):
    rows = [fact("2024-01-01", team=t, cost=c) for t, c in (("B", 5.0), ("A", 2.0), ("A", 3.0), ("a", 9.0), (None, 7.0), ("empty", None), ("low", 1.0))]
    assert [tuple(r) for r in insights.top_spending_teams(facts_df(spark, rows)).collect()] == [("a", 9.0), (None, 7.0), ("A", 5.0)]
    few = insights.top_spending_teams(facts_df(spark, rows[-2:])).collect()
    assert [tuple(r) for r in few] == [("low", 1.0), ("empty", None)]


def test_top_overprovisioned_takes_the_costliest_idle_resources(spark):
    rows = [fact("2024-01-01", name=n, cost=c, util=u) for n, c, u in (("d", 400.0, 39), ("c", 400.0, 10), ("busy", 900.0, 40), ("cheap", 300.0, 1), ("e", 500.0, 0), ("e", 301.0, 20), ("f", 301.0, 5))]
    got = insights.top_overprovisioned(views.utilization_efficiency(facts_df(spark, rows))).collect()
    assert [tuple(r) for r in got] == [("e", "A", 400.5, 10.0), ("c", "A", 400.0, 10.0), ("d", "A", 400.0, 39.0)]


def test_profiles_of_teams_and_months(spark):
    rows = [fact("2023-02-01", cost=1.005), fact("2024-02-01", cost=-3.0), fact("2024-03-01", cost=None), fact(None, team=None, cost=0.0), fact("2024-04-01", team="none", cost=None)]
    facts = facts_df(spark, rows)
    assert {tuple(r) for r in profile.team_cost_profile(facts).collect()} == {("A", -3.0, -1.0, 1.01, -1.99), (None, 0.0, 0.0, 0.0, 0.0), ("none", None, None, None, None)}
    assert {tuple(r) for r in profile.monthly_total_spend(facts).collect()} == {(2, -1.99), (3, None), (4, None), (None, 0.0)}


def test_every_quality_rule_counts_its_rows(spark):
    rows = [
        fact(None, cost=1.0, quarter="Q1"),  # also no month and no weekend flag
        fact("2024-01-01", team=None, cat=None, name=None, cost=None, util=None),
        fact("2024-01-01", cost=0.0, util=101),
        fact("2024-01-01", cost=-50.0, util=-1, quarter="q1"),
        fact("2024-01-01", cost=40.0, util=100),
        fact("2024-01-01", cat="Storage", cost=-80.0, quarter="Q3"),
        fact("2024-01-01", cat="Database", cost=20.0, quarter="Q3"),
    ]
    facts = facts_df(spark, rows)
    got = profile.quality_report(facts, views.team_cost_share(facts), anomalies.cost_anomalies(facts), views.utilization_efficiency(facts), views.weekend_vs_weekday(facts))
    assert {r.rule: r.violations for r in got.collect()} == {
        "date_null": 1, "team_null": 1, "resource_category_null": 1, "resource_name_null": 1, "cost_null": 1,
        "cost_not_positive": 3, "utilization_out_of_range": 2, "month_out_of_range": 1, "quarter_invalid": 1,
        "share_out_of_range": 2,  # of -60 dollars in Q3, -80 are 133% and 20 are -33%
        "severity_invalid": 0, "label_invalid": 0, "weekend_flag_invalid": 1,
    }


@pytest.mark.parametrize("day, want", [("2024-03-31", (True, 3, "Q1")), ("2024-04-01", (False, 4, "Q2")), ("2023-12-30", (True, 12, "Q4")), (None, (None, None, None))])
def test_calendar_fields(spark, day, want):
    df = spark.createDataFrame([(day and dt.date.fromisoformat(day), "Q9")], "date date, quarter string")
    assert tuple(with_calendar(df).select("is_weekend", "month", "quarter").first()) == want


def test_names_with_line_breaks_quotes_and_commas_survive_csv(spark, tmp_path):
    names = ['a "b", c', "two\nlines\r\n", "\u241bn \u241b", "C:\\new\\", " é ", '"', "\n"]
    facts = facts_df(spark, [fact("2024-01-01", name=n) for n in names]).drop("record_id", "billing_account", "ingested_at")
    path = str(tmp_path / "export")
    assert write_csv(facts.coalesce(1), path) == len(names)
    (file,) = (tmp_path / "export").glob("*.csv")
    assert len(file.read_text(encoding="utf-8").splitlines()) == len(names) + 1
    for back in (load_cost_table(spark, path, str(tmp_path / "table")), read_raw_csv(spark, path)):
        assert sorted(r.resource_name for r in back.collect()) == sorted(names)
