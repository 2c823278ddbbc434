"""Hand-computed cases for the rules of the cost views and insight queries."""

import datetime as dt

from costlens.operators import anomalies, insights, views
from helpers import fact, facts_df


def test_running_total_never_resets_at_year_end(spark):
    df = facts_df(spark, [fact("2023-12-31", cost=10.0), fact("2023-12-31", cost=5.0), fact("2024-01-01", cost=7.0)])
    rows = views.daily_cost_summary(df).orderBy("date").collect()
    assert [r.total_cost for r in rows] == [15.0, 7.0]
    assert [r.running_total_cost for r in rows] == [15.0, 22.0]


def test_month_over_month_skips_gaps_and_zero(spark):
    rows = [fact("2024-01-10", cost=100.0), fact("2024-03-10", cost=150.0), fact("2024-04-10", cost=0.0), fact("2024-05-10", cost=20.0)]
    out = views.monthly_cost_trend(facts_df(spark, rows)).orderBy("month_start").collect()
    assert [r.mom_pct_change for r in out] == [None, 50.0, -100.0, None]
    assert [r.prev_month_cost for r in out] == [None, 100.0, 150.0, 0.0]


def test_quarter_share_merges_years_and_guards_zero(spark):
    rows = [fact("2023-02-01", team="A", cost=10.0), fact("2024-02-01", team="A", cost=20.0), fact("2024-02-01", team="B", cost=70.0)]
    out = {r.team: r.pct_of_quarter_spend for r in views.team_cost_share(facts_df(spark, rows)).collect()}
    assert out == {"A": 30.0, "B": 70.0}
    zero = [fact("2024-05-01", team="A", cost=5.0), fact("2024-05-01", team="B", cost=-5.0)]
    assert {r.pct_of_quarter_spend for r in views.team_cost_share(facts_df(spark, zero)).collect()} == {None}


def test_anomaly_warning_and_critical(spark):
    nine = [fact("2024-01-01", cost=10.0, rid=i) for i in range(9)] + [fact("2024-01-02", cost=110.0, rid=99)]
    r = anomalies.cost_anomalies(facts_df(spark, nine)).collect()
    assert len(r) == 1
    assert (r[0].baseline_mean, r[0].anomaly_threshold, r[0].z_score, r[0].severity) == (20.0, 83.25, 2.85, "WARNING")
    nineteen = [fact("2024-01-01", cost=10.0, rid=i) for i in range(19)] + [fact("2024-01-02", cost=110.0, rid=99)]
    r = anomalies.cost_anomalies(facts_df(spark, nineteen)).collect()
    assert (r[0].baseline_mean, r[0].anomaly_threshold, r[0].z_score, r[0].severity) == (15.0, 59.72, 4.25, "CRITICAL")


def test_no_anomaly_without_a_spread(spark):
    rows = [fact("2024-01-01", team="solo", cost=500.0)]
    rows += [fact("2024-01-01", team="flat", cost=10.0, rid=i) for i in range(5)]
    rows += [fact("2024-01-01", team=None, cost=10.0, rid=i) for i in range(9)] + [fact("2024-01-02", team=None, cost=110.0)]
    rows += [fact("2024-01-01", team="low", cost=100.0, rid=i) for i in range(9)] + [fact("2024-01-02", team="low", cost=0.0)]
    assert anomalies.cost_anomalies(facts_df(spark, rows)).count() == 0


def test_efficiency_label_boundaries(spark):
    cases = [(39, 301.0, "Overprovisioned"), (40, 301.0, "Normal"), (39, 300.0, "Normal"),
             (81, 501.0, "Optimized-HighLoad"), (81, 500.0, "Efficient"), (80, 501.0, "Normal"), (None, 900.0, "Normal")]
    rows = [fact("2024-01-01", util=u, cost=c, name=f"r{i}") for i, (u, c, _) in enumerate(cases)]
    out = {r.resource_name: r.efficiency_label for r in views.utilization_efficiency(facts_df(spark, rows)).collect()}
    assert out == {f"r{i}": label for i, (_, _, label) in enumerate(cases)}


def test_weekend_split_counts_null_costs(spark):
    rows = [fact("2024-01-06", cost=10.0), fact("2024-01-07", cost=None)]
    r = views.weekend_vs_weekday(facts_df(spark, rows)).collect()
    assert len(r) == 1 and r[0].is_weekend is True
    assert (r[0].avg_cost, r[0].total_cost, r[0].record_count) == (10.0, 10.0, 2)


def test_top_days_ties_go_to_earlier_dates(spark):
    rows = [fact(dt.date(2024, 1, 1) + dt.timedelta(days=i), cost=10.0, rid=i) for i in range(11)]
    out = views.top_expensive_days(facts_df(spark, rows)).collect()
    assert [r.date for r in out] == [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(10)]


def test_latest_month_changes_collapse_equal_team_rows(spark):
    rows = [fact("2024-01-05", team=t, cost=10.0) for t in ("A", "B")] + [fact("2024-02-05", team=t, cost=20.0) for t in ("A", "B")]
    trend = views.monthly_cost_trend(facts_df(spark, rows))
    out = insights.latest_month_changes(trend).collect()
    assert [(r.resource_category, r.year_month, r.total_cost, r.mom_pct_change) for r in out] == [("Compute", "2024-02", 20.0, 100.0)]


def test_cost_is_rounded_to_the_cent_half_away_from_zero(spark):
    rows = [fact("2024-01-01", cost=0.125), fact("2024-01-01", cost=-0.125, rid=2), fact("2024-01-02", cost=12.07161, rid=3)]
    out = views.daily_cost_summary(facts_df(spark, rows)).orderBy("date").collect()
    assert [r.total_cost for r in out] == [0.0, 12.07]
    one = views.team_cost_share(facts_df(spark, rows[:1])).first()
    assert one.total_cost == 0.13


def test_anomaly_streaks_join_consecutive_days_only(spark):
    rows = [fact(f"2024-01-{d:02d}", cost=10.0, rid=d) for d in range(1, 21)]
    # two meters on the 21st add up to one high day
    rows += [fact("2024-01-21", cost=50.0, rid=210), fact("2024-01-21", cost=50.0, rid=211)]
    rows += [fact("2024-01-22", cost=100.0, rid=22), fact("2024-01-25", cost=100.0, rid=25)]
    rows += [fact("2024-01-23", team=None, cost=500.0, rid=23)]
    out = anomalies.anomaly_streaks(facts_df(spark, rows)).orderBy("start_date").collect()
    assert [(r.start_date.day, r.end_date.day, r.days, r.streak_cost) for r in out] == [(21, 22, 2, 200.0), (25, 25, 1, 100.0)]
    assert out[0].daily_line == out[1].daily_line == 83.72


def test_idle_days_average_meters_of_a_day(spark):
    rows = [
        fact("2024-02-01", util=2, cost=3.0, rid=1),
        fact("2024-02-01", util=6, cost=4.0, rid=2),
        fact("2024-02-02", util=5, cost=9.0, rid=3),
        fact("2024-02-03", util=None, cost=9.0, rid=4),
        fact("2024-03-01", util=0, cost=None, rid=5),
    ]
    out = {r.year_month: (r.idle_days, r.idle_cost) for r in views.resource_idle_days(facts_df(spark, rows)).collect()}
    assert out == {"2024-02": (1, 7.0), "2024-03": (1, 0.0)}


def test_restatement_impact_counts_each_record_once(spark):
    from costlens.operators import records

    t0, t1 = dt.datetime(2024, 3, 2, 8), dt.datetime(2024, 3, 20, 8)
    rows = [
        fact("2024-03-01", cost=5.0, rid=1, ingested=t0),
        fact("2024-03-01", cost=5.0, rid=1, ingested=t0),  # the same delivery twice
        fact("2024-03-01", cost=10.0, rid=2, ingested=t0),
        fact("2024-03-01", cost=12.5, rid=2, ingested=t1),  # restated later
        fact("2024-04-01", cost=None, rid=3, ingested=t1),
    ]
    out = {r.year_month: r for r in records.restatement_impact(facts_df(spark, rows)).collect()}
    march = out["2024-03"]
    assert (march.records, march.restated_records, march.first_total, march.latest_total) == (2, 1, 15.0, 17.5)
    assert (march.change, march.change_pct) == (2.5, 16.67)
    april = out["2024-04"]
    assert (april.records, april.first_total, april.change, april.change_pct) == (1, None, None, None)


def test_cost_per_point_ignores_invalid_utilization(spark):
    rows = [
        fact("2024-05-01", util=2, cost=300.0, rid=1),
        fact("2024-05-02", util=4, cost=600.0, rid=2),
        fact("2024-05-03", util=250, cost=100.0, rid=3),  # out of range: cost counts, utilization does not
        fact("2024-06-01", util=0, cost=50.0, rid=4),
    ]
    out = {r.year_month: r for r in views.cost_per_utilization_point(facts_df(spark, rows)).collect()}
    assert (out["2024-05"].total_cost, out["2024-05"].avg_utilization, out["2024-05"].cost_per_point) == (1000.0, 3.0, 333.33)
    assert (out["2024-06"].record_count, out["2024-06"].cost_per_point) == (1, None)
