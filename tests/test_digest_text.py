"""Exact text of the digest lines and brief."""

from costlens.operators import digest

MOM = "resource_category string, year_month string, total_cost double, mom_pct_change double"
TEAMS = "team string, total double"
ANOMS = "team string, resource_category string, resource_name string, cost double, severity string, z_score double"
WASTE = "resource_name string, team string, avg_daily_cost double, avg_utilization double"


def frames(spark, mom=(), teams=(), anoms=(), waste=()):
    return (
        spark.createDataFrame(list(mom), MOM),
        spark.createDataFrame(list(teams), TEAMS),
        spark.createDataFrame(list(anoms), ANOMS),
        spark.createDataFrame(list(waste), WASTE),
    )


def test_lines(spark):
    mom = [("Compute", "2024-12", 1.0, 0.0), ("Database", "2024-12", 2.0, 6.53), ("Storage", "2024-12", 3.0, -3.87), ("Storage", "2024-12", 4.0, None)]
    teams = [("Ledger", 1234567.5), ("Koi", -1234.4)]
    anoms = [("Koi", "Compute", "vm-1", 18007.55, "CRITICAL", 3.25)]
    waste = [("db-7", "Koi", 312.5, 33.5)]
    out = digest.digest_lines(*frames(spark, mom, teams, anoms, waste)).orderBy("section", "position").collect()
    got = {(r.section, r.position): r.line for r in out}
    assert got == {
        ("mom", 1): "  - Compute Cost 0.0%",
        ("mom", 2): "  - Database Cost +6.5%",
        ("mom", 3): "  - Storage Cost -3.9%",
        ("top_teams", 1): "  - Ledger: $1,234,568",
        ("top_teams", 2): "  - Koi: $-1,234",
        ("critical_anomalies", 1): "  - Koi / vm-1: $18,008 (z-score: 3.2, CRITICAL)",
        ("overprovisioned", 1): "  - db-7 (Koi): avg cost $312/day, utilization 34%",
    }


def test_brief_of_empty_inputs(spark):
    out = digest.spend_digest(digest.digest_lines(*frames(spark))).collect()
    assert len(out) == 1
    assert out[0].digest == (
        "Month-over-Month Cost Changes:\n  - No MoM data available\n\n"
        "Top Spending Teams:\n\n\n"
        "Critical Cost Anomalies:\n  - No critical anomalies\n\n"
        "Overprovisioned Resources (high cost, low utilization):\n  - No overprovisioned resources"
    )


def test_brief_orders_lines_by_position(spark):
    teams = [("B", 10.0), ("A", 30.0), ("C", 20.0)]
    text = digest.spend_digest(digest.digest_lines(*frames(spark, teams=teams))).first().digest
    assert "Top Spending Teams:\n  - A: $30\n  - C: $20\n  - B: $10\n\n" in text
