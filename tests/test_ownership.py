"""Official team names and recovered owners; all records and names are made up."""

import datetime as dt

from costlens.plans.clean import write_clean_table
from costlens.sources.versioned import read_current
from helpers import fact, facts_df

NAMES = ["Koi", "Ledger", "ledger", "Ártic"]


def clean(spark, rows, tmp_path):
    names = spark.createDataFrame([(n, 0.1) for n in NAMES], "team string, annual_growth double")
    return write_clean_table(facts_df(spark, rows), names, str(tmp_path / "clean"), str(tmp_path / "review"))


def by_id(df):
    return {r.record_id: (r.team, r.team_source, r.resource_category) for r in df.collect()}


ROWS = [
    fact("2024-01-01", team="Koi", name="a", rid=1),
    fact("2024-01-01", team=" KOI\t", name="b", rid=2),
    fact("2024-01-01", team="ledger", name="c", rid=3),  # equal to one of two names that differ in case
    fact("2024-01-01", team="LEDGER", name="d", rid=4),  # could be either of them
    fact("2024-01-01", team=None, name="a", rid=5),
    fact("2024-01-01", team="Nobody", name="b", cat=None, rid=6),  # owner and category from records 2
    fact("2024-01-01", team=None, name=None, rid=7),
    fact("2024-01-01", team="Koi", name=None, rid=8),  # no name: shares nothing with record 7
    fact("2024-01-01", team="Koi", name="shared", cat="Storage", rid=9),
    fact("2024-01-01", team="ledger", name="shared", rid=10),
    fact("2024-01-01", team=None, name="shared", cat=None, rid=11),  # two owners, two categories
    fact("2024-01-01", team="ártic ", name="A", rid=12),
    fact("2024-01-01", team=None, name="A ", rid=13),  # names of resources are compared exactly
]


def test_every_way_to_find_a_team(spark, tmp_path):
    got = by_id(clean(spark, ROWS, tmp_path))
    assert got == {
        1: ("Koi", "stored", "Compute"),
        2: ("Koi", "matched", "Compute"),
        3: ("ledger", "stored", "Compute"),
        4: (None, "none", "Compute"),
        5: ("Koi", "resource", "Compute"),
        6: ("Koi", "resource", "Compute"),
        7: (None, "none", "Compute"),
        8: ("Koi", "stored", "Compute"),
        9: ("Koi", "stored", "Storage"),
        10: ("ledger", "stored", "Compute"),
        11: (None, "none", None),
        12: ("Ártic", "matched", "Compute"),
        13: (None, "none", "Compute"),
    }
    assert set(by_id(read_current(spark, str(tmp_path / "review")))) == {4, 7, 11, 13}


def test_only_valid_versions_count_and_repeats_change_nothing(spark, tmp_path):
    late = dt.datetime(2024, 5, 1)
    rows = [
        fact("2024-01-01", team="Koi", name="a", rid=1, cost=1.005),
        fact("2024-01-01", team="ledger", name="a", rid=1, cost=2.345, ingested=late),  # restated: another team
        fact("2024-01-01", team=None, name="a", rid=2, cost=None),
        fact(None, team="Koi", name="z", rid=3),
    ]
    once = sorted(map(tuple, clean(spark, rows, tmp_path).collect()))
    again = sorted(map(tuple, clean(spark, rows * 3, tmp_path).collect()))
    assert once == again and len(once) == 3
    assert [(r[0], r[2], r[3], r[6]) for r in once] == [(1, "ledger", "stored", 2.35), (2, "ledger", "resource", None), (3, "Koi", "stored", 10.0)]
    assert {r.record_id for r in read_current(spark, str(tmp_path / "review")).collect()} == {2, 3}


def test_no_records(spark, tmp_path):
    assert clean(spark, [], tmp_path).count() == 0
