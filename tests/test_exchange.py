"""Costs in dollars: which rate a day takes, and what is set aside.  All lines and rates are made up."""

import datetime as dt

from costlens.functions.parsing import parse_cost
from costlens.operators.exchange import rates_in_force
from costlens.sources.usd_load import load_in_usd, quarantined_lines, usd_costs

RATES = [("EUR", dt.date(2024, 3, 1), 1.1), ("EUR", dt.date(2024, 3, 4), 1.2), ("GBP", dt.date(2024, 3, 4), 1.3)]
RATE_SCHEMA = "currency string, rate_date date, usd_per_unit double"
LINE_SCHEMA = "line_id bigint, date string, team string, resource_category string, resource_name string, cost string, currency string"


def lines(spark, rows):
    return spark.createDataFrame([(i, day, "Koi", "Compute", "vm", cost, cur) for i, day, cost, cur in rows], LINE_SCHEMA)


def test_each_day_takes_the_latest_rate_on_or_before_it(spark):
    days = [("EUR", d) for d in (dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2024, 3, 3), dt.date(2024, 3, 4), dt.date(2030, 1, 1))]
    days += [("GBP", dt.date(2024, 3, 3)), ("SEK", dt.date(2024, 3, 4)), ("EUR", None)]
    got = rates_in_force(spark.createDataFrame(days * 2, "currency string, date date"), spark.createDataFrame(RATES, RATE_SCHEMA))
    assert {(r.currency, str(r.date), str(r.rate_date), r.usd_per_unit) for r in got.collect()} == {
        ("EUR", "2024-03-01", "2024-03-01", 1.1),
        ("EUR", "2024-03-03", "2024-03-01", 1.1),  # a Sunday
        ("EUR", "2024-03-04", "2024-03-04", 1.2),
        ("EUR", "2030-01-01", "2024-03-04", 1.2),
    }
    assert got.count() == 4


def test_lines_without_a_dollar_amount_go_to_quarantine(spark, tmp_path):
    rows = [
        (1, "2024-03-03", "10.005", "EUR"),
        (1, "2024-03-03", "10.005", "EUR"),  # sent twice
        (2, "2024-02-30", "5", "USD"),  # no such day, but dollars need no rate
        (3, "2024-02-30", "5", "EUR"),
        (4, "2024-03-05", "5", "SEK"),
        (5, "2024-03-05", "5", ""),
        (6, "2024-03-05", "5", None),
        (7, "2024-03-05", "5", "eur"),
        (8, "2024-03-05", "1,234.50", "EUR"),
        (9, "2024-02-01", "5", "EUR"),  # before the first rate
        (10, "2024-03-05", "0", "GBP"),
    ]
    table = str(tmp_path / "costs")
    got = load_in_usd(lines(spark, rows), spark.createDataFrame(RATES, RATE_SCHEMA), table)
    by_id = {r.line_id: (r.cost, r.usd_per_unit, r.cost_usd) for r in got.collect()}
    assert got.count() == 10
    assert by_id[1] == (10.01, 1.1, 10.01 * 1.1) and by_id[2] == (5.0, 1.0, 5.0) and by_id[10] == (0.0, 1.3, 0.0)
    assert by_id[8] == (None, 1.2, None) and all(by_id[i] == (5.0, None, None) for i in (3, 4, 5, 6, 7, 9))
    assert {r.line_id for r in usd_costs(spark, table).collect()} == {1, 2, 10}
    assert {r.line_id for r in quarantined_lines(spark, table).collect()} == {3, 4, 5, 6, 7, 8, 9}
    # The next load replaces both parts together.
    load_in_usd(lines(spark, rows[:2]), spark.createDataFrame(RATES, RATE_SCHEMA), table)
    assert usd_costs(spark, table).count() == 1 and quarantined_lines(spark, table).count() == 0
    load_in_usd(lines(spark, []), spark.createDataFrame([], RATE_SCHEMA), table)
    assert usd_costs(spark, table).count() == 0


def test_white_space_around_numbers_is_ignored(spark):
    df = spark.createDataFrame([("\t12.5 ",), (" \n7",), ("1 2",)], "raw string")
    assert [r[0] for r in df.select(parse_cost(df.raw)).collect()] == [12.5, 7.0, None]
