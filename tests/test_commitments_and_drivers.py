"""Spend commitments against every other constant, and change drivers worked out by hand; all records are made up."""

import datetime as dt
import random

import pytest

from costlens.operators.commitments import best_commitments
from costlens.operators.drivers import cost_change_drivers
from helpers import fact, facts_df


@pytest.mark.parametrize("days, discount", [(1, 30), (10, 30), (10, 50), (31, 7), (31, 95)])
def test_no_other_commitment_costs_less(spark, days, discount):
    r = random.Random(days + discount)
    first = dt.date(2024, 3, 1)
    rows, used = [], {}
    for account in ("full", "gaps", "rare", "credits"):
        for i in range(days):
            if account == "full" or r.random() < {"gaps": 0.8, "rare": 0.1, "credits": 0.9}[account]:
                cents = r.choice([500, 500, 700, r.randint(0, 3000)]) * (-1 if account == "credits" and i % 3 else 1)
                rows.append(fact(str(first + dt.timedelta(i)), account=account, cat=None, cost=cents / 100, rid=len(rows)))
                used.setdefault(account, {})[i] = max(cents, 0)
    rows.append(fact("2024-02-29", account="outside", cost=5.0, rid=-1))
    got = {x.billing_account: x for x in best_commitments(facts_df(spark, rows), first, first + dt.timedelta(days - 1), discount).collect()}
    assert set(got) == set(used)
    for account, by_day in used.items():
        u = [by_day.get(i, 0) for i in range(days)]
        cost = lambda c: sum(c * (100 - discount) / 100 + max(x - c, 0) for x in u) / 100
        x = got[account]
        assert x.list_cost == pytest.approx(sum(u) / 100) and x.committed_cost == pytest.approx(cost(x.daily_commitment * 100), abs=0.006)
        assert x.committed_cost <= min(cost(c) for c in range(0, 3001)) + 0.006
        assert x.savings >= 0 and x.savings == pytest.approx(x.list_cost - x.committed_cost, abs=0.006)


def drivers(spark, rows):
    return {(r.team, r.year_month): tuple(r)[3:] for r in cost_change_drivers(facts_df(spark, rows)).collect()}


def test_drivers_of_a_change(spark):
    rows = [
        fact("2024-01-01", name="stays", cost=10.0),
        fact("2024-01-02", name="stays", cost=20.0),
        fact("2024-01-02", name="stays", cost=None),  # a second meter on the same day
        fact("2024-01-05", name="stops", cost=7.0),
        fact("2024-03-01", name="stays", cost=18.0),  # February has no rows: January is the month before
        fact("2024-03-02", name="stays", cost=18.0),
        fact("2024-03-31", name="stays", cost=18.0),
        fact("2024-03-01", name=None, cost=2.5),
        fact("2024-04-01", name=None, cost=2.5),
        fact(None, name="undated", cost=100.0),
        fact("2024-03-01", team="once", cost=1.0),
        fact("2024-01-31", team=None, cat=None, name="n", cost=1.0),
        fact("2024-02-29", team=None, cat=None, name="n", cost=-1.0),
    ]
    assert drivers(spark, rows) == {
        # total, previous, started, stopped, one more day at 15 a day, three days at 3 more each
        ("A", "2024-03"): (56.5, 37.0, 2.5, -7.0, 15.0, 9.0),
        ("A", "2024-04"): (2.5, 56.5, 0.0, -54.0, 0.0, 0.0),
        (None, "2024-02"): (-1.0, 1.0, 0.0, 0.0, 0.0, -2.0),
    }
    assert drivers(spark, []) == {}


def test_drivers_add_up_to_the_change(spark):
    r = random.Random(1)
    rows = [fact(str(dt.date(2024, 1, 1) + dt.timedelta(r.randint(0, 150))), name=f"r{r.randint(0, 9)}", team=r.choice("AB"), cost=r.randint(-500, 9000) / 100) for _ in range(400)]
    for total, before, *parts in drivers(spark, rows).values():
        assert sum(parts) == pytest.approx(total - before, abs=1e-5)
