"""Plan shape: no Python in any job but one that searches each series by numpy, no nested-loop or cartesian joins, pruned scans,
and the cost rows are never shuffled to meet their series baseline."""

import contextlib
import io

import pytest

from costlens.plans import jobs

# Jobs that write output when called; their plans are covered by the jobs they compose.
WRITERS = {"validate_cost_export", "publish_cost_snapshot", "export_views", "export_cost_records_csv",
           "nightly_cost_refresh", "merge_cost_updates", "iterative_clean_baseline",
           "load_costs_in_usd", "clean_cost_records", "book_monthly_charges"}
READERS = sorted(
    n for n, f in vars(jobs).items()
    if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__ and n not in WRITERS
)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READERS)
def test_job_plan_stays_in_the_jvm(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    if name == "cost_level_shifts":
        text = text.replace("FlatMapGroupsInPandas", "")
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in text, f"{name} plans {node}"


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(jobs.top_spending_teams(spark, sf001))
    assert "ReadSchema: struct<team:string,cost:double>" in text


def test_baseline_is_broadcast_to_the_cost_rows(spark, sf001):
    text = plan_text(jobs.cost_anomalies(spark, sf001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_event_matching_is_hash_joins(spark, sf001):
    text = plan_text(jobs.event_multiplier(spark, sf001))
    assert text.count("BroadcastHashJoin") >= 4


def test_outlier_chunks_are_limited_before_the_shuffle(spark, sf001):
    from pyspark.sql import functions as F

    from costlens.functions.numeric import CENTS, with_cents
    from costlens.operators import anomalies
    from costlens.sources.tables import cost_facts

    facts = with_cents(cost_facts(spark, sf001))
    values = facts.groupBy("team", "resource_category", CENTS).agg(F.count(F.lit(1)).alias("w"))
    values = values.withColumns({"w1": F.col("w"), "w2": F.col("w")})
    text = plan_text(anomalies.highest_values(values, anomalies.SERIES, 1000))
    assert "WindowGroupLimit" in text and "Partial" in text
