"""A load that keeps what casts, sets the rest aside and publishes the result."""

from costlens.plans.refresh import load_and_publish
from costlens.sources.csv_load import rejects_dir
from costlens.sources.fs import list_dirs
from costlens.sources.snapshot import read_snapshot
from costlens.sources.versioned import read_current

# Made-up export lines: 30 days at 400, one at 900, and one whose cost is no number.
LINES = [
    "date,team,resource_category,resource_name,cost,utilization,is_weekend,month,quarter",
    *(f"2024-01-{day:02},Koi,Compute,vm-1,400.00,5,False,1,Q1" for day in range(1, 31)),
    "2024-01-31,Koi,Compute,vm-1,900.00,5,False,1,Q1",
    '2024-01-31,Koi,Compute,vm-1,"1,234.50",5,False,1,Q1',
]


def test_load_sets_rows_aside_registers_views_counts_and_publishes(spark, tmp_path):
    export, table, snapshots = tmp_path / "export.csv", f"{tmp_path}/table", f"{tmp_path}/snapshots"
    export.write_text("\n".join(LINES))
    facts, counts = load_and_publish(spark, str(export), table, snapshots)
    assert facts.count() == 31
    assert [r.cost for r in read_current(spark, rejects_dir(table)).collect()] == ["1,234.50"]
    assert {r.metric: r.value for r in counts.collect()} == {
        "Raw records": 31, "Anomalies (WARN+)": 1, "Anomalies CRITICAL": 1, "Overprovisioned": 1,
    }
    assert spark.sql("SELECT cost FROM VW_COST_ANOMALIES").first().cost == 900.0
    (version,) = list_dirs(spark, snapshots)
    assert read_snapshot(spark, snapshots, version.removeprefix("version=")).count() == 31
