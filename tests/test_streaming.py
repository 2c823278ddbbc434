"""Streaming jobs resume from their checkpoint and end with the batch answer."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from costlens.operators import records, views
from costlens.sources.tables import cost_facts, cost_records
from costlens.streaming import jobs
from helpers import fact, facts_df


def _arrive(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_spend_resumes_and_counts_late_rows(spark, sf001):
    recs = cost_records(spark, sf001)
    src, work = tempfile.mkdtemp(prefix="costlens-src-"), tempfile.mkdtemp(prefix="costlens-work-")
    cut = "timestamp'2024-01-01 00:00:00'"
    _arrive(recs.where(f"ingested_at < {cut}"), src)
    jobs.daily_spend(spark, src, work, 1)
    _arrive(recs.where(f"ingested_at >= {cut}"), src)
    got = jobs.daily_spend(spark, src, work, 1)
    late = F.unix_seconds("ingested_at") - F.unix_date("date").cast("long") * 86400 > 90 * 86400
    facts = cost_facts(spark, sf001).where(F.col("date").isNotNull() & ~late)
    want = facts.groupBy("date", "team", "resource_category").agg(
        (F.sum("cost_cents") / F.lit(100.0)).alias("total_cost"), F.count(F.lit(1)).alias("record_count")
    )
    _same(got, want)


def test_upsert_and_ingest_survive_restarts(spark, sf001):
    recs = cost_records(spark, sf001)
    src = tempfile.mkdtemp(prefix="costlens-src-")
    w1, w2 = tempfile.mkdtemp(prefix="costlens-work-"), tempfile.mkdtemp(prefix="costlens-work-")
    parts = [recs.where(f"month(ingested_at) % 3 = {i}") for i in range(3)]
    for p in parts:
        _arrive(p, src)
        jobs.cost_upsert(spark, src, w1, 1)
        jobs.ingest_costs(spark, src, w2, 1)
    _same(jobs.cost_upsert(spark, src, w1, 1), records.current_cost_records(recs))
    ingested = jobs.ingest_costs(spark, src, w2, 1)
    assert ingested.count() == recs.count()


def test_top_days_stream_equals_batch(spark, sf001):
    src, work = tempfile.mkdtemp(prefix="costlens-src-"), tempfile.mkdtemp(prefix="costlens-work-")
    recs = cost_records(spark, sf001)
    _arrive(recs.where("ingested_at < timestamp'2023-09-01 00:00:00'"), src)
    _arrive(recs.where("ingested_at >= timestamp'2023-09-01 00:00:00'"), src)
    got = [tuple(r) for r in jobs.top_expensive_days(spark, src, work, 1).collect()]
    want = [tuple(r) for r in views.top_expensive_days(cost_facts(spark, sf001)).collect()]
    assert got == want


def test_alerts_exclude_rows_arriving_at_the_same_instant(spark):
    t0 = dt.datetime(2024, 1, 1)
    # made-up history: 30 steady costs, then two equal-time spikes split over two files
    hist = [fact("2024-01-01", cost=10.0 + (i % 2), rid=i, ingested=t0 + dt.timedelta(hours=i)) for i in range(30)]
    spike_t = t0 + dt.timedelta(days=5)
    a = [fact("2024-01-05", cost=100.0, rid=100, ingested=spike_t)]
    b = [fact("2024-01-05", cost=100.0, rid=101, ingested=spike_t), fact("2024-01-06", cost=100.0, rid=102, ingested=spike_t + dt.timedelta(hours=1))]
    src, work = tempfile.mkdtemp(prefix="costlens-src-"), tempfile.mkdtemp(prefix="costlens-work-")
    for rows in (hist, a, b):
        _arrive(facts_df(spark, rows), src)
    out = {r.record_id: r for r in jobs.cost_alerts(spark, src, work, 1).collect()}
    assert set(out) == {100, 101, 102}
    assert out[100].prior_rows == 30 and out[101].prior_rows == 30 and out[102].prior_rows == 32
    assert out[100].baseline_mean == 10.5 and out[100].severity == "CRITICAL"


def test_watermarks_keep_every_in_time_row(spark):
    src = tempfile.mkdtemp(prefix="costlens-src-")
    daily_work, monthly_work = tempfile.mkdtemp(prefix="costlens-work-"), tempfile.mkdtemp(prefix="costlens-work-")
    first = [fact(dt.date(2024, 1, 1) + dt.timedelta(days=i), cost=1.0, rid=i) for i in range(153)]
    at = dt.datetime(2024, 6, 2, 9)
    second = [
        fact("2024-03-05", cost=7.0, rid=1000, ingested=at),  # 89 days late: counted
        fact("2024-01-05", cost=9.0, rid=1001, ingested=at),  # over 90 days late: left out
        fact("2024-05-01", cost=3.0, rid=1002, ingested=at),
    ]
    _arrive(facts_df(spark, first), src)
    jobs.daily_spend(spark, src, daily_work, 1)
    jobs.monthly_spend(spark, src, monthly_work, 1)
    _arrive(facts_df(spark, second), src)
    days = {r.date.isoformat(): r.total_cost for r in jobs.daily_spend(spark, src, daily_work, 1).collect()}
    assert (days["2024-03-05"], days["2024-01-05"], days["2024-05-01"]) == (8.0, 1.0, 4.0)
    months = {r.year_month: r.total_cost for r in jobs.monthly_spend(spark, src, monthly_work, 1).collect()}
    assert (months["2024-01"], months["2024-03"], months["2024-05"]) == (31.0, 38.0, 34.0)


def test_compacted_result_keeps_the_newest_row_per_key(spark):
    from costlens.streaming import common

    root = tempfile.mkdtemp(prefix="costlens-keyed-")
    schema = "k string, v bigint"

    def batch(i, rows):
        common.write_batch(spark.createDataFrame(rows, schema), root, i)

    batch(0, [("a", 1), ("b", 1)])
    batch(1, [("a", 2)])
    batch(2, [("c", 3)])
    first = {tuple(r) for r in common.latest_per_key(spark, root, schema, ("k",), compact_after=2).collect()}
    assert first == {("a", 2), ("b", 1), ("c", 3)}
    batch(3, [("b", 4)])
    batch(4, [("a", 5), ("d", 5)])
    again = {tuple(r) for r in common.latest_per_key(spark, root, schema, ("k",), compact_after=2).collect()}
    whole = {tuple(r) for r in common.latest_per_key(spark, root, schema, ("k",), compact_after=10**6).collect()}
    assert again == whole == {("a", 5), ("b", 4), ("c", 3), ("d", 5)}
    assert len(common.committed_batches(spark, root, after=4)) == 0
    # the second read merged batches 3 and 4 into a new compaction
    assert common._last_compaction(spark, root)[0] == 4
