"""Charges of closed months, and budgets that repeat the year's spend; all records are made up."""

import datetime as dt
import os

import pytest

from costlens.operators.budgeting import next_year_budgets
from costlens.operators.planning import expected_cost
from costlens.plans.ledger import book_charges
from costlens.sources.versioned import read_current
from helpers import fact, facts_df


def at(text):
    return dt.datetime.fromisoformat(text)


def booked(df):
    return {(r.record_id, r.entry, r.posted_at.isoformat()[:10]): (r.booking_month, r.amount) for r in df.collect()}


def test_late_and_restated_records_go_to_open_months(spark, tmp_path):
    first = [
        fact("2024-01-31", rid=1, cost=10.0, ingested=at("2024-02-05T23:59:59")),  # the books of January are still open
        fact("2024-01-31", rid=2, cost=20.0, ingested=at("2024-02-06T00:00:00")),  # just closed
        fact("2024-01-31", rid=3, cost=5.005, ingested=at("2024-02-01T10:00:00")),
        fact(None, rid=4, cost=None, ingested=at("2024-02-03T00:00:00")),
        fact("2024-03-01", rid=5, cost=1.0, ingested=at("2024-02-20T00:00:00")),  # a month ahead
    ]
    ledger, statement = str(tmp_path / "ledger"), str(tmp_path / "statement")
    got = booked(book_charges(facts_df(spark, first * 2), ledger, statement))
    assert got == {
        (1, "charge", "2024-02-05"): ("2024-01", 10.0),
        (2, "charge", "2024-02-06"): ("2024-02", 20.0),
        (3, "charge", "2024-02-01"): ("2024-01", 5.01),
        (4, "charge", "2024-02-03"): ("2024-01", 0.0),
        (5, "charge", "2024-02-20"): ("2024-03", 1.0),
    }
    files = set(os.listdir(ledger))
    restated = [fact("2024-01-30", rid=3, cost=7.0, team="B", ingested=at("2024-04-05T12:00:00"))]
    after = book_charges(facts_df(spark, first + restated), ledger, statement)
    assert booked(after) == {**got, (3, "charge", "2024-04-05"): ("2024-03", 7.0), (3, "reversal", "2024-04-05"): ("2024-03", -5.01)}
    assert files <= set(os.listdir(ledger))
    assert {(r.booking_month, r.team, r.total) for r in read_current(spark, statement).collect()} == {
        ("2024-01", "A", 15.01), ("2024-02", "A", 20.0), ("2024-03", "A", -4.01), ("2024-03", "B", 7.0),
    }
    # Booking again, or only the news, adds nothing.
    assert book_charges(facts_df(spark, first + restated), ledger, statement).count() == 7


def test_a_batch_that_was_not_finished_is_booked_again(spark, tmp_path):
    ledger, statement = str(tmp_path / "ledger"), str(tmp_path / "statement")
    rows = facts_df(spark, [fact("2024-01-31", rid=1)])
    book_charges(rows, ledger, statement)
    (batch,) = os.listdir(ledger)
    os.remove(os.path.join(ledger, batch, "_SUCCESS"))
    assert book_charges(rows, ledger, statement).count() == 1


@pytest.fixture
def factors(spark):
    growth = spark.createDataFrame([("A", 0.2), ("B", 0.0)], "team string, annual_growth double")
    seasonal = spark.createDataFrame([(m, 1 + m / 100) for m in range(1, 13)], "month int, factor double")
    weekdays = spark.createDataFrame([(d, 0.5 if d > 4 else 1.0) for d in range(7)], "weekday int, factor double")
    events = [(1, dt.date(2024, 5, 1), dt.date(2024, 5, 9), "A", None, 3.0), (2, dt.date(2025, 6, 1), dt.date(2025, 6, 9), None, None, 2.0)]
    spikes = spark.createDataFrame(events, "spike_id long, start_date date, end_date date, team string, resource_category string, multiplier double")
    return growth, seasonal, weekdays, spikes


def test_budgets_repeat_the_spend_of_the_year(spark, factors):
    rows = [fact("2024-03-01", cost=3000.0), fact("2024-12-31", cost=660.0), fact("2023-12-31", cost=9.0), fact("2024-01-01", team="B", cost=-5.0)]
    rows += [fact("2024-01-01", team=None), fact("2024-01-01", cat=None), fact("2024-01-01", team="B", cat="Storage", cost=None)]
    got = next_year_budgets(facts_df(spark, rows), *factors, year=2024).collect()
    assert len(got) == 3 * 12 and {r.monthly_base for r in got if r.team == "B"} == {0.0}
    (base,) = {r.monthly_base for r in got if r.team == "A"}
    # The plan of the year before, with the budget as it stood then, adds up to the spend.
    before = spark.createDataFrame([("A", "Compute", base / 1.2 ** (366 / 365))], "team string, resource_category string, monthly_base double")
    assert expected_cost(before, *factors, start="2024-01-01", days=366).groupBy().sum("expected_cost").first()[0] == pytest.approx(3660, abs=2)
    now = expected_cost(before.selectExpr("team", "resource_category", f"{base}D AS monthly_base"), *factors, start="2025-01-01", days=365)
    months = {r.m: r.s for r in now.groupBy(now.date.substr(1, 7).alias("m")).agg({"expected_cost": "sum"}).withColumnRenamed("sum(expected_cost)", "s").collect()}
    assert {r.year_month: pytest.approx(r.planned_cost, abs=0.2) for r in got if r.team == "A"} == months
