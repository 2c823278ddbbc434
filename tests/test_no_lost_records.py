"""Records are counted however they arrive, and reports never use an older state of the files."""

import csv
import glob
from datetime import date, datetime

from costlens.operators.records import RECORD_COLUMNS, RECORD_SCHEMA
from costlens.plans import incremental, jobs
from costlens.sources.csv_load import read_export_text
from costlens.sources.export import write_csv
from costlens.streaming import jobs as streams


def record(rid, day, cost, arrived, team="A", name="vm"):
    values = {
        "record_id": rid, "date": day, "team": team, "resource_category": "Compute", "resource_name": name,
        "cost": float(cost), "utilization": 50, "is_weekend": False, "month": day.month, "quarter": "Q1",
        "billing_account": "acc", "ingested_at": arrived,
    }
    return tuple(values[c] for c in RECORD_COLUMNS)


def test_a_partly_merged_arrival_day_is_completed(spark, tmp_path):
    morning = [record(1, date(2024, 1, 1), 10, datetime(2024, 1, 2, 8)), record(2, date(2024, 1, 1), 5, datetime(2024, 1, 2, 9))]
    later = [record(1, date(2024, 1, 1), 12, datetime(2024, 1, 2, 15)), record(3, date(2024, 1, 1), 7, datetime(2024, 1, 2, 16))]
    table = str(tmp_path / "table")
    incremental.merge_increments(spark.createDataFrame(morning, RECORD_SCHEMA), table)
    whole = spark.createDataFrame(morning + later, RECORD_SCHEMA)
    for _ in range(2):
        merged = incremental.merge_increments(whole, table)
        assert {(r.record_id, r.cost) for r in merged.collect()} == {(1, 12.0), (2, 5.0), (3, 7.0)}
    assert len(glob.glob(f"{table}/deltas/batch=*")) == 2


def test_a_future_date_does_not_drop_records_on_time(spark, tmp_path):
    source = str(tmp_path / "in")
    spark.createDataFrame([record(1, date(2031, 1, 1), 1, datetime(2024, 3, 1, 1))], RECORD_SCHEMA).coalesce(1).write.parquet(source)
    for name, job in (("daily", streams.daily_spend), ("monthly", streams.monthly_spend)):
        job(spark, source, str(tmp_path / name))
    on_time = [record(2, date(2024, 3, 1), 20, datetime(2024, 3, 2, 1))]
    spark.createDataFrame(on_time, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    daily = streams.daily_spend(spark, source, str(tmp_path / "daily"))
    assert {(str(r.date), r.total_cost) for r in daily.collect()} == {("2031-01-01", 1.0), ("2024-03-01", 20.0)}
    monthly = streams.monthly_spend(spark, source, str(tmp_path / "monthly"))
    assert {r.year_month for r in monthly.collect()} == {"2031-01", "2024-03"}


def test_anomalies_follow_replaced_files(spark, tmp_path):
    def replace(costs):
        rows = [record(i, date(2024, 1, 1 + i), c, datetime(2024, 2, 1)) for i, c in enumerate(costs)]
        new = spark.createDataFrame(rows, RECORD_SCHEMA).toPandas()
        new["ingested_at"] = new["ingested_at"].astype("datetime64[us]")
        new.to_parquet(tmp_path / "cost_usage.parquet")

    replace([10, 11] * 10 + [100])
    assert [r.cost for r in jobs.cost_anomalies(spark, str(tmp_path)).collect()] == [100.0]
    replace([100, 110] * 10 + [900])
    assert [r.cost for r in jobs.cost_anomalies(spark, str(tmp_path)).collect()] == [900.0]
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_a_new_night_reports_new_records_and_the_same_night_repeats(spark, tmp_path):
    def nightly(n):
        rows = [record(i, date(2024, 1, 1 + i), 10 + i, datetime(2024, 2, 1)) for i in range(n)]
        spark.createDataFrame(rows, RECORD_SCHEMA).write.mode("overwrite").parquet(str(tmp_path / "cost_usage.parquet"))

    def counts():
        return {r.artifact: r.row_count for r in jobs.nightly_cost_refresh(spark, str(tmp_path)).collect()}

    nightly(3)
    first = counts()
    assert first["cost_table"] == 3 and first["digest"] == 1 and counts() == first
    nightly(7)
    assert counts()["cost_table"] == 7


def test_quotes_and_commas_survive_standard_csv(spark, tmp_path):
    name = 'disk "fast", 1 TB'
    write_csv(spark.createDataFrame([(name, 1.5)], "resource_name string, cost double").coalesce(1), str(tmp_path / "out"))
    (part,) = glob.glob(str(tmp_path / "out" / "part-*.csv"))
    with open(part, newline="") as f:
        assert list(csv.reader(f)) == [["resource_name", "cost"], [name, "1.5"]]
    assert read_export_text(spark, str(tmp_path / "out")).first().resource_name == name
