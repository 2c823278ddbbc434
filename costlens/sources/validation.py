"""Validation of raw export lines: good lines are loaded, bad ones quarantined.

Every rule is a column expression over the text fields; the rule results of
a line are gathered in one array and exploded, so validation is a single map
pass with no join, and a bad line never fails the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.parsing import (
    field_missing,
    parse_cost,
    parse_date,
    parse_error,
    parse_utilization,
    strip_space,
)
from costlens.sources.csv_load import TABLE_COLUMNS, typed_costs
from costlens.sources.versioned import replace_table

QUARTERS = ("Q1", "Q2", "Q3", "Q4")

RULE_COLUMNS = ("line_id", "file_name", "line_no", "rule", "raw_value")


def _blank(c: str) -> Column:
    raw = F.col(c)
    return field_missing(c, raw) | (F.trim(raw) == "")


def export_rules() -> list[tuple[str, str, Column]]:
    """(rule, checked column, failure condition) for every rule of a line."""
    cost = parse_cost(F.col("cost"))
    util = parse_utilization(F.col("utilization"))
    month = strip_space(F.col("month"))
    return [
        ("date_invalid", "date", parse_date(F.col("date")).isNull()),
        ("team_missing", "team", _blank("team")),
        ("category_missing", "resource_category", _blank("resource_category")),
        ("resource_missing", "resource_name", _blank("resource_name")),
        ("cost_invalid", "cost", cost.isNull()),
        ("cost_not_positive", "cost", cost.isNotNull() & (cost <= 0)),
        (
            "utilization_invalid",
            "utilization",
            parse_error("utilization", F.col("utilization")) | ~F.coalesce(util.between(0, 100), F.lit(True)),
        ),
        ("weekend_invalid", "is_weekend", parse_error("is_weekend", F.col("is_weekend"))),
        (
            "month_invalid",
            "month",
            ~F.coalesce(month.rlike(r"^[+-]?[0-9]+$") & month.try_cast("int").between(1, 12), F.lit(False)),
        ),
        ("quarter_invalid", "quarter", ~F.coalesce(F.col("quarter").isin(*QUARTERS), F.lit(False))),
    ]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``: re-sent lines are identical copies."""
    return lines.dropDuplicates(["line_id"])


def line_violations(lines: DataFrame) -> DataFrame:
    """One row per line and failed rule, with the line's original text of the checked column."""
    checks = F.array(
        *[
            F.when(failed, F.struct(F.lit(rule).alias("rule"), F.col(col).alias("raw_value")))
            for rule, col, failed in export_rules()
        ]
    )
    exploded = lines.select(
        "line_id", "file_name", "line_no", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("v")
    )
    return exploded.select("line_id", "file_name", "line_no", "v.rule", "v.raw_value")


def has_violation(lines: DataFrame) -> Column:
    cond = F.lit(False)
    for _, _, failed in export_rules():
        cond = cond | F.coalesce(failed, F.lit(True))
    return cond


def validate_export(lines: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Load the lines that pass every rule, quarantine the others with their rules.

    Writes the typed good lines as a new version of the cost table and the
    failed (line, rule) rows as a new version of the quarantine table, and
    returns the quarantine rows.
    """
    spark = lines.sparkSession
    unique = distinct_lines(lines)
    violations = line_violations(unique)
    good = unique.where(~has_violation(unique))
    replace_table(typed_costs(good.select(*TABLE_COLUMNS)), table_dir)
    written = replace_table(violations, quarantine_dir)
    return spark.read.parquet(written)
