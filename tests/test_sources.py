"""Loads, validation, snapshots and exports: round trips and failure behaviour."""

import datetime as dt
import glob
import os
import tempfile

import pytest

from costlens.operators.records import current_cost_records
from costlens.plans import incremental, refresh
from costlens.sources import csv_load, export, snapshot, validation
from costlens.sources.tables import cost_facts, cost_records
from costlens.sources.versioned import read_current
from helpers import fact, facts_df

HEADER = "quarter,extra,date,team,resource_category,resource_name,cost,utilization,is_weekend,month"


def write_text(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_strict_load_casts_by_name(spark):
    d = tempfile.mkdtemp(prefix="costlens-load-")
    # made-up export lines: reordered and extra columns, a half-cent, a fractional utilization
    csv = write_text(d, "export.csv", HEADER + "\nQ1,x,2024-01-02,Koi ,Compute,vm-1, 1.005 ,65.7,TRUE,1\nQ1,y,2024-01-03,Koi,Compute,vm-1,NA,,false,1\n")
    out = csv_load.load_cost_table(spark, csv, os.path.join(d, "table")).orderBy("date").collect()
    assert [tuple(r) for r in out] == [
        (dt.date(2024, 1, 2), "Koi ", "Compute", "vm-1", 1.01, 66, True, 1, "Q1"),
        (dt.date(2024, 1, 3), "Koi", "Compute", "vm-1", None, None, False, 1, "Q1"),
    ]


def test_failed_load_keeps_previous_table(spark):
    d = tempfile.mkdtemp(prefix="costlens-load-")
    table = os.path.join(d, "table")
    good = write_text(d, "good.csv", HEADER + "\nQ1,x,2024-01-02,Koi,Compute,vm-1,2.50,10,True,1\n")
    csv_load.load_cost_table(spark, good, table)
    for bad_value in ("abc", "1,234.50"):
        bad = write_text(d, "bad.csv", HEADER + f'\nQ1,x,2024-01-02,Koi,Compute,vm-1,"{bad_value}",10,True,1\n')
        with pytest.raises(csv_load.CostLoadError):
            csv_load.load_cost_table(spark, bad, table)
    assert [r.cost for r in read_current(spark, table).collect()] == [2.5]
    for field, value in (("date", "2023-02-30"), ("is_weekend", "yes")):
        row = {"date": "2024-01-02", "is_weekend": "True"}
        row[field] = value
        bad = write_text(d, "bad2.csv", HEADER + f"\nQ1,x,{row['date']},Koi,Compute,vm-1,1.00,10,{row['is_weekend']},1\n")
        with pytest.raises(csv_load.CostLoadError):
            csv_load.load_cost_table(spark, bad, table)


def test_rerun_gives_the_same_table(spark):
    d = tempfile.mkdtemp(prefix="costlens-load-")
    csv = write_text(d, "e.csv", HEADER + "\nQ1,x,2024-01-02,Koi,Compute,vm-1,2.50,10,True,1\n")
    a = csv_load.load_cost_table(spark, csv, os.path.join(d, "t")).collect()
    b = csv_load.load_cost_table(spark, csv, os.path.join(d, "t")).collect()
    assert a == b and len(read_current(spark, os.path.join(d, "t")).collect()) == 1


def test_validation_quarantines_and_loads(spark):
    schema = ("line_id bigint, file_name string, line_no int, date string, team string, resource_category string, "
              "resource_name string, cost string, utilization string, is_weekend string, month string, quarter string, currency string")
    # made-up export lines with one fault each, one clean line sent twice
    lines = [
        (1, "f", 2, "2024-01-02", "Koi", "Compute", "vm", "1.00", "50", "True", "1", "Q1", "USD"),
        (1, "f", 2, "2024-01-02", "Koi", "Compute", "vm", "1.00", "50", "True", "1", "Q1", "USD"),
        (2, "f", 3, "2024/01/02", " ", "Compute", "vm", "abc", "65.7", "yes", "13", "q2", "USD"),
        (3, "f", 4, "2024-02-30", "Koi", "", "vm", "0.004", "101", "", "", "Q5", "EUR"),
    ]
    df = spark.createDataFrame(lines, schema)
    d = tempfile.mkdtemp(prefix="costlens-valid-")
    got = sorted((r.line_id, r.rule, r.raw_value) for r in validation.validate_export(df, f"{d}/t", f"{d}/q").collect())
    assert got == [
        (2, "cost_invalid", "abc"), (2, "date_invalid", "2024/01/02"), (2, "month_invalid", "13"),
        (2, "quarter_invalid", "q2"), (2, "team_missing", " "), (2, "weekend_invalid", "yes"),
        (3, "category_missing", ""), (3, "cost_not_positive", "0.004"), (3, "date_invalid", "2024-02-30"),
        (3, "month_invalid", ""), (3, "quarter_invalid", "Q5"), (3, "utilization_invalid", "101"),
    ]
    assert read_current(spark, f"{d}/t").count() == 1


def test_snapshot_refuses_existing_version_and_keeps_old_ones(spark):
    d = tempfile.mkdtemp(prefix="costlens-snap-")
    v1 = facts_df(spark, [fact("2024-01-02", cost=1.0), fact(None, cost=2.0, rid=2)])
    snapshot.publish_snapshot(v1, d, "v1")
    with pytest.raises(Exception):
        snapshot.publish_snapshot(facts_df(spark, [fact("2024-03-02", cost=5.0)]), d, "v1")
    snapshot.publish_snapshot(facts_df(spark, [fact("2024-03-02", cost=5.0)]), d, "v2")
    rows = sorted((r.year_month or "", r.record_count, r.total_cost) for r in snapshot.snapshot_summary(spark, d, "v1").collect())
    assert rows == [("", 1, 2.0), ("2024-01", 1, 1.0)]
    assert snapshot.read_snapshot(spark, d, "v1").count() == 2


def test_csv_export_formats_and_round_trips(spark, sf001):
    d = tempfile.mkdtemp(prefix="costlens-csv-")
    recs = cost_records(spark, sf001).select(*csv_load.TABLE_COLUMNS)
    written = export.write_csv(recs, f"{d}/export")
    assert written == recs.count()
    text = "".join(open(p).read() for p in glob.glob(f"{d}/export/*.csv"))
    assert "True" in text and "true" not in text.replace("True", "")
    assert "E7" not in text and "E-" not in text
    back = csv_load.load_cost_table(spark, f"{d}/export", f"{d}/table")
    want = cost_facts(spark, sf001).select(*csv_load.TABLE_COLUMNS)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_plain_decimal_text(spark):
    df = spark.createDataFrame([(12345678.9,), (0.1,), (-3.0,), (25199.310000000005,), (None,)], "x double")
    out = [r[0] for r in df.select(export.plain_decimal(df.x)).collect()]
    assert out == ["12345678.9", "0.1", "-3.0", "25199.310000000005", None]


def test_incremental_merge_is_idempotent_and_order_free(spark, sf001):
    recs = cost_records(spark, sf001)
    want = current_cost_records(recs)
    d = tempfile.mkdtemp(prefix="costlens-merge-")
    # late arrivals first, then everything: the result is still the latest version of each record
    half = recs.where("ingested_at >= timestamp'2024-06-01 00:00:00'")
    incremental.merge_increments(half, d)
    first = incremental.merge_increments(recs, d)
    again = incremental.merge_increments(recs, d)
    for got in (first, again):
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_nightly_refresh_rerun_gives_same_counts(spark, sf001):
    d = tempfile.mkdtemp(prefix="costlens-nightly-")
    recs = cost_records(spark, sf001)
    a = sorted(tuple(r) for r in refresh.nightly_refresh(spark, recs, d).collect())
    b = sorted(tuple(r) for r in refresh.nightly_refresh(spark, recs, d).collect())
    assert a == b
    counts = dict(a)
    assert counts["cost_table"] == recs.count() and counts["digest"] == 1
    facts = cost_facts(spark, sf001)
    for name, df in refresh.cost_views(facts).items():
        assert counts[name] == df.count()
