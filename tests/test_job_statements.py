"""Every job that has a DuckDB statement of its result returns exactly those rows."""

import pytest

from costlens.plans import jobs
from costlens.sql import all_job_sql
from oracle import assert_same_rows, spark_rows, sql_rows

# Jobs whose order is part of the result.
ORDERED = {"latest_month_changes", "top_critical_anomalies", "top_spending_teams", "top_overprovisioned", "top_expensive_days", "approx_top_resources"}

NAMES = sorted(n for n in all_job_sql() if hasattr(jobs, n))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_job_matches_statement(spark, request, name, scale):
    root = request.getfixturevalue(scale)
    got = spark_rows(getattr(jobs, name)(spark, root))
    want = sql_rows(root, all_job_sql()[name])
    assert_same_rows(got, want, ordered=name in ORDERED)
