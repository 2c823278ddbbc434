"""Planned events, the planning calendar and expected cost on rows built here."""

import datetime as dt

import pytest

from costlens.operators import planning
from helpers import fact, facts_df

SPIKES = "spike_id bigint, start_date date, end_date date, team string, resource_category string, multiplier double, note string"
D = dt.date.fromisoformat


def spikes_df(spark, rows):
    return spark.createDataFrame([(i, D(s), D(e), t, c, m, "made-up event") for i, (s, e, t, c, m) in enumerate(rows)], SPIKES)


def test_overlaps_take_the_maximum_and_rows_are_kept(spark):
    ev = spikes_df(spark, [
        ("2024-05-01", "2024-05-10", None, "Compute", 2.0),
        ("2024-05-05", "2024-05-06", "A", None, 3.0),
        ("2024-06-01", "2024-06-01", "A", "Compute", 0.5),
        ("2024-07-10", "2024-07-01", None, None, 9.0),
    ])
    rows = facts_df(spark, [
        fact("2024-05-05", rid=1), fact("2024-05-05", rid=1), fact("2024-05-02", rid=2),
        fact("2024-06-01", rid=3), fact("2024-07-05", rid=4), fact(None, rid=5),
        fact("2024-05-05", team=None, rid=6),
    ])
    out = sorted((r.record_id, r.event_multiplier) for r in planning.with_event_multiplier(rows, ev).collect())
    assert out == [(1, 3.0), (1, 3.0), (2, 2.0), (3, 1.0), (4, 1.0), (5, 1.0), (6, 2.0)]


def test_series_calendar_is_dense(spark):
    series = spark.createDataFrame([("A", "Compute"), ("B", "Storage")], "team string, resource_category string")
    cal = planning.series_calendar(series, "2024-01-01", 365)
    assert cal.count() == 730
    last = cal.agg({"date": "max"}).first()[0]
    assert last == dt.date(2024, 12, 30)


def _planning_tables(spark, growth=True):
    budgets = spark.createDataFrame([("A", "Compute", 3000.0)], "team string, resource_category string, monthly_base double")
    g = spark.createDataFrame([("A", 0.5, "BA-1")] if growth else [("B", 0.5, "BA-1")], "team string, annual_growth double, billing_account string")
    seasonal = spark.createDataFrame([(m, 1.0 + m / 100) for m in range(1, 13)], "month int, factor double")
    weekdays = spark.createDataFrame([(d, 1.0 if d < 5 else 0.5) for d in range(7)], "weekday int, factor double")
    ev = spikes_df(spark, [("2024-01-02", "2024-01-02", "A", None, 2.0)])
    return budgets, g, seasonal, weekdays, ev


def test_expected_cost_formula(spark):
    out = planning.expected_cost(*_planning_tables(spark), start="2024-01-01", days=7).orderBy("date").collect()
    assert len(out) == 7
    # 2024-01-01 is a Monday, day 0; 2024-01-02 has a planned event of 2.0; 2024-01-06 is a Saturday
    assert out[0].expected_cost == round(3000 / 30.0 * 1.01, 2)
    assert out[1].expected_cost == round(3000 / 30.0 * 1.5 ** (1 / 365.0) * 1.01 * 2.0, 2)
    assert out[5].expected_cost == round(3000 / 30.0 * 1.5 ** (5 / 365.0) * 1.01 * 0.5, 2)


def test_expected_cost_fails_without_growth(spark):
    with pytest.raises(Exception, match="growth"):
        planning.expected_cost(*_planning_tables(spark, growth=False), start="2024-01-01", days=3).collect()


def test_burn_rate_runs_within_each_month(spark):
    schema = "date date, team string, resource_category string, actual_cost double, expected_cost double"
    d = dt.date.fromisoformat
    daily = spark.createDataFrame(
        [
            (d("2024-01-30"), "A", "Compute", 5.0, 0.0),
            (d("2024-01-31"), "A", "Compute", 30.0, 20.0),
            (d("2024-02-01"), "A", "Compute", 12.5, 10.0),
            (d("2024-02-02"), "A", "Compute", 0.0, 30.0),
        ],
        schema,
    )
    out = planning.budget_burn_rate(daily).orderBy("date").collect()
    assert [r.mtd_actual for r in out] == [5.0, 35.0, 12.5, 12.5]
    assert [r.mtd_expected for r in out] == [0.0, 20.0, 10.0, 40.0]
    assert [r.month_expected for r in out] == [20.0, 20.0, 40.0, 40.0]
    assert [r.burn_pct for r in out] == [None, 175.0, 125.0, 31.25]
    assert [r.projected_month_cost for r in out] == [None, 35.0, 50.0, 12.5]


def test_overrun_runs_split_at_missing_months(spark):
    schema = "team string, resource_category string, year_month string, actual_cost double, expected_cost double"
    monthly = spark.createDataFrame(
        [
            ("A", "Compute", "2023-11", 111.0, 100.0),
            ("A", "Compute", "2023-12", 120.0, 100.0),
            ("A", "Compute", "2024-01", 130.0, 100.0),
            ("A", "Compute", "2024-02", 110.0, 100.0),  # exactly 10% over: not an overrun
            ("A", "Compute", "2024-03", 50.0, 0.0),
        ],
        schema,
    )
    out = planning.budget_overrun_runs(monthly).orderBy("first_month").collect()
    assert [(r.first_month, r.last_month, r.months, r.overrun_cost, r.max_overrun_pct) for r in out] == [
        ("2023-11", "2024-01", 3, 61.0, 30.0),
        ("2024-03", "2024-03", 1, 50.0, None),
    ]
