"""Approximate summaries within their error bounds, and the iterative baseline
against a plain loop."""

import math

import numpy as np
import pandas as pd

from costlens.operators import anomalies, approx
from costlens.sources.tables import cost_facts
from helpers import fact, facts_df


def _exact_costs(spark, root):
    pdf = cost_facts(spark, root).select("team", "resource_category", "resource_name", "cost", "date").toPandas()
    return pdf


def test_quantiles_within_rank_error(spark, sf001):
    pdf = _exact_costs(spark, sf001).dropna(subset=["team", "resource_category", "cost"])
    out = approx.approx_cost_quantiles(cost_facts(spark, sf001)).toPandas()
    groups = {k: np.sort(g["cost"].to_numpy()) for k, g in pdf.groupby(["team", "resource_category"])}
    assert len(out) == len(groups)
    for r in out.itertuples():
        xs = groups[(r.team, r.resource_category)]
        n = len(xs)
        assert r.n == n
        assert r.p50 <= r.p95 <= r.p99
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            # ranks (1-based) held by the value v; any of them may stand for it
            lo = np.searchsorted(xs, v, "left") + 1
            hi = np.searchsorted(xs, v, "right")
            assert hi >= lo, "returned value is not a cost of the series"
            assert lo <= target + 0.01 * n and hi >= target - 0.01 * n


def test_active_resources_within_error(spark, sf001):
    recs = spark.read.parquet(f"{sf001}/cost_usage.parquet")
    pdf = recs.select("team", "date", "resource_name").toPandas().dropna()
    pdf["year_month"] = pd.to_datetime(pdf["date"]).dt.strftime("%Y-%m")
    exact = pdf.groupby(["team", "year_month"]).agg(n=("resource_name", "nunique"), rows=("resource_name", "size"))
    out = approx.approx_active_resources_monthly(recs).toPandas().set_index(["team", "year_month"])
    assert len(out) == len(exact)
    for key, e in exact.iterrows():
        got = out.loc[key]
        assert got.record_count == e.rows
        allowed = 1 if e.n < 20 else 0.05 * e.n
        assert abs(got.active_resources - e.n) <= allowed


def test_top_resources_exact_enough(spark, sf001):
    pdf = _exact_costs(spark, sf001).dropna(subset=["resource_name", "cost"])
    sums = pdf.groupby(["team", "resource_category", "resource_name"], dropna=False)["cost"].sum()
    g = pdf.loc[pdf.cost > 0, "cost"].sum()
    twentieth = sums.sort_values(ascending=False).iloc[min(19, len(sums) - 1)]
    out = approx.approx_top_resources(cost_facts(spark, sf001)).toPandas()
    assert len(out) == min(20, len(sums))
    for r in out.itertuples():
        exact = sums[(r.team, r.resource_category, r.resource_name)]
        assert abs(r.approx_total - exact) <= 0.001 * g
        assert exact >= twentieth - 0.002 * g
    returned = set(zip(out.team, out.resource_category, out.resource_name))
    for key, v in sums.items():
        if v > twentieth + 0.002 * g:
            assert key in returned


def _clean_loop(costs):
    kept = np.array(sorted(costs))
    passes = 0
    while len(kept) >= 2:
        m, s = kept.mean(), kept.std(ddof=1)
        if not s > 0:
            break
        keep = kept <= m + 3 * s
        if keep.all():
            break
        kept = kept[keep]
        passes += 1
    s = kept.std(ddof=1) if len(kept) >= 2 else None
    return len(kept), passes, kept.mean(), s


def test_iterative_baseline_matches_loop(spark, sf001):
    # a made-up series with nested outliers, plus a constant and a single-row series
    rows = [fact("2024-01-01", team="A", cost=c, rid=i) for i, c in enumerate([10.0] * 40 + [11.0] * 40 + [60.0, 300.0, 5000.0])]
    rows += [fact("2024-01-01", team="flat", cost=7.0, rid=100 + i) for i in range(5)]
    rows += [fact("2024-01-01", team="one", cost=3.0, rid=200)]
    out = {r.team: r for r in anomalies.iterative_clean_baseline(facts_df(spark, rows)).collect()}
    kept, passes, mean, sd = _clean_loop([10.0] * 40 + [11.0] * 40 + [60.0, 300.0, 5000.0])
    a = out["A"]
    assert (a.rows_kept, a.rows_removed, a.passes) == (kept, 83 - kept, passes)
    assert math.isclose(a.clean_mean, mean, rel_tol=1e-12) and math.isclose(a.clean_stddev, sd, rel_tol=1e-9)
    assert (out["flat"].rows_removed, out["flat"].passes, out["flat"].clean_stddev) == (0, 0, 0.0)
    assert (out["one"].rows_kept, out["one"].passes, out["one"].clean_stddev) == (1, 0, None)

    pdf = _exact_costs(spark, sf001).dropna(subset=["team", "resource_category", "cost"])
    got = {(r.team, r.resource_category): r for r in anomalies.iterative_clean_baseline(cost_facts(spark, sf001)).collect()}
    assert len(got) == pdf.groupby(["team", "resource_category"]).ngroups
    for key, g in pdf.groupby(["team", "resource_category"]):
        kept, passes, mean, sd = _clean_loop(g["cost"].to_list())
        r = got[key]
        assert (r.rows_kept, r.passes) == (kept, passes), key
        assert math.isclose(r.clean_mean, mean, rel_tol=1e-9)


def test_iterative_baseline_continues_across_small_chunks(spark, sf001):
    # chunks of 3 distinct costs force many rounds; the result must not change
    facts = cost_facts(spark, sf001)
    small = {(r.team, r.resource_category): tuple(r) for r in anomalies.iterative_clean_baseline(facts, chunk=3).collect()}
    whole = {(r.team, r.resource_category): tuple(r) for r in anomalies.iterative_clean_baseline(facts).collect()}
    assert small == whole


def test_iterative_baseline_drops_a_long_run_of_outliers_at_once(spark, monkeypatch):
    rounds = []
    highest = anomalies.highest_values
    monkeypatch.setattr(anomalies, "highest_values", lambda *args: rounds.append(1) or highest(*args))
    costs = [10.0] * 3000 + [10000.0 + i for i in range(60)]
    rows = [fact("2024-01-01", cost=c, rid=i) for i, c in enumerate(costs)]
    (got,) = anomalies.iterative_clean_baseline(facts_df(spark, rows), chunk=3).collect()
    assert (got.rows_kept, got.rows_removed, got.passes, got.clean_mean) == (3000, 60, 1, 10.0)
    assert len(rounds) <= 3
