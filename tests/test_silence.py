"""Silent resources are reported once and in time, however arrivals are dealt to batches.  All records are made up."""

import datetime as dt
import tempfile

import pytest

from costlens.streaming.silence import silent_resources
from helpers import fact, facts_df


def at(text):
    return dt.datetime.fromisoformat(text)


def arrival(name, day, when, cost=1.0):
    return fact(day, name=name, cost=cost, ingested=at(when))


ROWS = [
    arrival("stops", "2024-01-01", "2024-01-02T10:00:00"),
    arrival("returns", "2024-01-01", "2024-01-02T10:00:00", 2.0),
    arrival("late", "2023-12-01", "2024-01-02T10:00:00"),  # arrives after its own deadline
    arrival("in time", "2024-01-01", "2024-01-03T00:00:00"),
    arrival("in time", "2024-01-02", "2024-01-08T23:59:59"),
    arrival("stops", "2023-12-30", "2024-01-08T23:59:59", None),  # an older day
    arrival("returns", "2024-01-09", "2024-01-09T00:00:00", 4.0),  # at the very deadline of January 1
    arrival("stops", "2023-12-31", "2024-01-09T00:00:00", 8.0),  # too late for the total
    arrival(None, "2024-01-09", "2024-01-10T00:00:00"),
    fact(None, name="no date", ingested=at("2024-01-17T00:00:00")),  # only moves the clock
]
WANT = {
    ("stops", "2024-01-01", "2024-01-09T00:00:00", 1.0),
    ("returns", "2024-01-01", "2024-01-09T00:00:00", 2.0),
    ("returns", "2024-01-09", "2024-01-17T00:00:00", 6.0),
    ("in time", "2024-01-02", "2024-01-10T00:00:00", 2.0),
}


def reports(df):
    rows = [(r.resource_name, str(r.last_date), r.reported_at.isoformat(), r.total_cost) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("cuts", [[], [3, 7], [1, 2, 3, 4, 5, 6, 7, 8, 9]])
def test_batches_and_restarts_do_not_matter(spark, cuts):
    source, work = tempfile.mkdtemp(prefix="costlens-src-"), tempfile.mkdtemp(prefix="costlens-work-")
    edges = [0, *cuts, len(ROWS)]
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        facts_df(spark, ROWS[a:b]).coalesce(1).write.mode("append").parquet(source)
        if i % 2 or b == len(ROWS):  # stop and start again after every other file
            got = silent_resources(spark, source, work, 1)
    assert reports(got) == WANT
    assert reports(silent_resources(spark, source, work, 1)) == WANT
