"""Level shifts against every possible division, and subtotals that add up; all records are made up."""

import datetime as dt
import itertools
import random
import statistics

import numpy as np
import pytest

from costlens.operators.levels import best_starts, level_shifts
from costlens.operators.rollup import DIMENSIONS, cost_rollup
from helpers import fact, facts_df


def cheapest(spend, min_days, price_days):
    """The rule as stated, tried on all divisions."""
    n, best = len(spend), None
    for k in range(n // min_days):
        for starts in itertools.combinations(range(min_days, n - min_days + 1), k):
            edges = [0, *starts, n]
            if all(b - a >= min_days for a, b in zip(edges, edges[1:])) or not starts:
                away = sum(abs(2 * x - 2 * statistics.median(spend[a:b])) for a, b in zip(edges, edges[1:]) for x in spend[a:b])
                best = min(best or (np.inf,), (away * n + 2 * k * price_days * sum(map(abs, spend)), k, starts))
    return list(best[2]) if best else []


@pytest.mark.parametrize("scale", [1, 10**12])
def test_best_division_of_all(scale):
    r = random.Random(6)
    for _ in range(250):
        spend = [r.choice([0, 0, 5, 9, 10, -3]) * scale for _ in range(r.randint(1, 14))]
        if r.random() < 0.5:
            spend = sorted(spend)
        for min_days, price in ((1, 1), (3, 1), (4, 0), (2, 2)):
            assert best_starts(np.array(spend), min_days, price) == cheapest(spend, min_days, price), (spend, min_days, price)


def test_lasting_shifts_are_found_and_spikes_are_not(spark):
    first = dt.date(2024, 1, 1)
    rows = []
    for i in range(120):
        if i % 10:  # days without records spend nothing
            rows.append(fact(str(first + dt.timedelta(i)), cost=10.0 if i < 70 else 30.0, rid=i))
        rows.append(fact(str(first + dt.timedelta(i)), team=None, cat=None, cost=900.0 if i == 50 else 10.0, rid=1000 + i))
    rows += [fact("2024-01-01", team="short", rid=5000), fact(None, cost=1e6, rid=5001), fact("2024-02-02", cost=None, rid=5002)]
    got = [tuple(x) for x in level_shifts(facts_df(spark, rows)).collect()]
    # Day 70 has no records, and its 0 is nearer to the old level.
    assert got == [("A", "Compute", first + dt.timedelta(71), 10.0, 30.0)]
    assert level_shifts(facts_df(spark, [])).count() == 0


def test_subtotals_add_up_and_differ_from_stored_nulls(spark):
    rows = [
        fact("2024-01-01", team="A", name="x", cost=1.0),
        fact("2024-01-02", team=None, name="x", cost=2.0),
        fact("2024-02-01", team="B", cat="Storage", name="X", cost=4.0),
        fact("2024-02-01", team="B", cat="Storage", name=None, cost=None),
        fact(None, team="B", name="y", account="BA-2", cost=8.0),
    ]
    got = cost_rollup(facts_df(spark, rows + rows[:1])).collect()
    flags = list(DIMENSIONS.values())
    grand = [r for r in got if all(r[f] for f in flags)]
    assert [(r.total_cost, r.record_count, r.resource_count) for r in grand] == [(16.0, 6, 3)]
    by_team = {r.team: r.total_cost for r in got if [r[f] for f in flags] == [True, True, False, True]}
    assert by_team == {"A": 2.0, None: 2.0, "B": 12.0}
    for dim, flag in DIMENSIONS.items():
        for whole in (r for r in got if r[flag]):
            parts = [r for r in got if not r[flag] and all(r[d] == whole[d] and r[f] == whole[f] for d, f in DIMENSIONS.items() if d != dim)]
            assert sum(r.total_cost for r in parts) == whole.total_cost and sum(r.record_count for r in parts) == whole.record_count
            assert sum(r.resource_count for r in parts) >= whole.resource_count
