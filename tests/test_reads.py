"""How often reports read the cost table: at scale, reading it is most of their cost."""

import pytest

from costlens.plans import jobs, refresh

#: Reports and the most reads each may take; anomalies need one for the baseline and one for the rows.
READS = {
    "quality_report": 2,
    "digest_lines": 2,
    "build_spend_digest": 2,
    "spend_digest_by_account": 2,
    "load_summary": 2,
    "reconcile_view_totals": 2,
    "latest_month_changes": 1,
    "latest_month_changes_by_account": 1,
    "category_month_changes": 1,
    "planned_event_impact": 1,
    "calibrate_weekday_factors": 1,
    "calibrate_seasonal_factors": 1,
}


def counting(facts, read):
    """``facts``, with the rows that are read from it added to ``read``."""

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return facts.mapInArrow(counted, facts.schema)


@pytest.mark.parametrize("name", READS)
def test_reads_of_the_cost_table(spark, sf001, monkeypatch, name):
    read = spark.sparkContext.accumulator(0)
    facts = jobs.cost_facts(spark, sf001)
    monkeypatch.setattr(jobs, "cost_facts", lambda *_: counting(facts, read))
    getattr(jobs, name)(spark, sf001).collect()
    assert 0 < read.value <= READS[name] * facts.count()


def test_refresh_reads_its_snapshot_three_times_for_all_reports(spark, sf001, monkeypatch, tmp_path):
    read = spark.sparkContext.accumulator(0)
    records, opened = jobs.cost_records(spark, sf001), refresh.read_snapshot
    monkeypatch.setattr(refresh, "read_snapshot", lambda *where: counting(opened(*where), read))
    made = {r.artifact for r in refresh.nightly_refresh(spark, records, str(tmp_path / "run")).collect()}
    assert made == {"cost_table", *refresh.REPORTS}
    assert 0 < read.value <= 3 * records.count()
    before = read.value
    refresh.nightly_refresh(spark, records, str(tmp_path / "run")).collect()
    assert read.value == before
